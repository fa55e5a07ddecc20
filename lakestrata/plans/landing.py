"""Reports over landed transaction rows: files, load days, lateness and dirt.

Each report is one aggregation over the landed rows (grouped by load day, file
or hash), so it reads the table once and combines map-side before shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.functions.flags import FLAG_COLUMNS, HASH_COLUMN, all_flags_pass, row_hash, with_row_flags
from lakestrata.functions.paths import path_format
from lakestrata.functions.timefns import MICROS_PER_HOUR, epoch_ms_to_timestamp, positive_epoch_ms_to_timestamp
from lakestrata.schemas import LANDED_COLUMNS
from lakestrata.session import stored

HOUR_US = MICROS_PER_HOUR


def file_manifest(landed: DataFrame) -> DataFrame:
    """One row per landed file: the format its path implies, the declared format,
    rows and landing times, and whether the path rule misreads or refuses it."""
    per_file = landed.groupBy("source_file").agg(
        F.min("partition_date").alias("partition_date"),
        F.min("source_format").alias("declared_format"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.max("landed_ts").alias("last_landed_ts"),
    )
    pf = path_format(F.col("source_file"))
    return per_file.select(
        "source_file", "partition_date", pf.alias("path_format"), "declared_format",
        (pf.isNull() | (pf != F.col("declared_format"))).alias("format_mismatch"),
        "rows", "first_landed_ts", "last_landed_ts")


def flag_profile(landed: DataFrame) -> DataFrame:
    """Per load day: rows failing each row flag and rows passing all three."""
    flagged = with_row_flags(landed)
    return flagged.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col(FLAG_COLUMNS[0])).alias("bad_event_id"),
        F.count_if(~F.col(FLAG_COLUMNS[1])).alias("bad_timestamp"),
        F.count_if(~F.col(FLAG_COLUMNS[2])).alias("bad_amount"),
        F.count_if(all_flags_pass()).alias("all_pass"),
    ).withColumn("all_pass_rate", F.col("all_pass") / F.col("rows"))


def _lag_us() -> F.Column:
    return F.unix_micros(F.col("landed_ts")) - F.col("timestamp") * F.lit(1000)


def late_arrival_profile(landed: DataFrame) -> DataFrame:
    """Per load day: how late timed events land relative to their event time."""
    timed = F.col("timestamp") > 0
    lag = F.when(timed, _lag_us())
    event_date = F.to_date(epoch_ms_to_timestamp(F.col("timestamp")))
    return landed.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(timed).alias("timed"),
        F.count_if(lag > 2 * HOUR_US).alias("late_2h"),
        F.count_if(lag > 24 * HOUR_US).alias("late_24h"),
        F.count_if(lag < 0).alias("future"),
        (F.max(lag) / F.lit(float(HOUR_US))).alias("max_lag_hours"),
        F.count_distinct(F.when(timed & (event_date < F.col("partition_date")), event_date)).alias("older_event_days"),
    )


def load_sla(landed: DataFrame, max_delay_minutes: float = 30.0) -> DataFrame:
    """Per (load day, file): volume, landing time, newest event and the delay
    between them, flagged when it breaches the delay target."""
    per_file = landed.groupBy("partition_date", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("landed_ts").alias("landed_at"),
        F.max(positive_epoch_ms_to_timestamp(F.col("timestamp"))).alias("newest_event_time"),
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("newest_event_time")) / F.lit(60_000_000.0)
    return per_file.select(
        "partition_date", "source_file", "rows", "landed_at", "newest_event_time",
        F.round(delay, 2).alias("delay_minutes"),
        F.coalesce(delay > F.lit(max_delay_minutes), F.lit(False)).alias("breached"))


def null_rates_by_day(landed: DataFrame, max_rate: float = 0.0001, day_col: str = "partition_date") -> DataFrame:
    """Per load day and column: SQL nulls over rows against the required-field limit."""
    cols = [c for c in landed.columns if c != day_col]
    per_day = landed.groupBy(day_col).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls")) for i, c in enumerate(cols)])
    return (per_day.select(day_col, "rows", F.inline(pairs))
            .withColumn("null_rate", F.col("nulls") / F.col("rows"))
            .withColumn("passed", F.col("null_rate") <= F.lit(max_rate))
            .select(day_col, "column_name", "rows", "nulls", "null_rate", "passed"))


def volume_by_day(landed: DataFrame, expected_min: int = 1000, expected_max: int = 50000) -> DataFrame:
    """Per load day: the volume check as a warning that never blocks."""
    return landed.groupBy("partition_date").agg(F.count(F.lit(1)).alias("row_count")).select(
        "partition_date", F.lit("volume_check").alias("check_name"), "row_count",
        F.col("row_count").between(expected_min, expected_max).alias("passed"),
        F.lit("warning").alias("severity"), F.col("row_count").cast("double").alias("metric_value"),
        F.lit(float(expected_max)).alias("threshold"))


def drift(landed: DataFrame, lookback: int = 7, z_limit: float = 3.0, min_baseline: int = 3) -> DataFrame:
    """Per load day: volume and mean amount against the preceding ``lookback`` load days.

    The window runs over the per-day summary, whose size is the number of days.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    daily = landed.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(amount).alias("amount_mean"),
        F.stddev_samp(amount).alias("amount_stddev"),
    )
    w = Window.orderBy("partition_date").rowsBetween(-lookback, -1)

    def z(value: str) -> F.Column:
        n = F.count(value).over(w)
        mean = F.avg(value).over(w)
        sd = F.stddev_samp(value).over(w)
        return F.when((n >= min_baseline) & F.col(value).isNotNull() & sd.isNotNull() & (sd != 0),
                      (F.col(value) - mean) / sd)

    scored = daily.select("partition_date", "row_count", "amount_mean", "amount_stddev",
                          z("row_count").alias("count_z"), z("amount_mean").alias("amount_z"))
    return scored.withColumn("drifted", F.coalesce(F.abs("count_z") > z_limit, F.lit(False))
                             | F.coalesce(F.abs("amount_z") > z_limit, F.lit(False)))


def duplicate_groups(landed: DataFrame) -> DataFrame:
    """Row hashes carried by several landed rows, telling exact repeats (one version
    of the transaction columns) from conflicting versions."""
    version = F.struct(*[F.col(c) for c in LANDED_COLUMNS])
    hashed = landed.withColumn(HASH_COLUMN, row_hash(F.col("event_id"), F.col("timestamp")))
    groups = hashed.groupBy(HASH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("partition_date").alias("loads"),
        F.min("landed_ts").alias("first_landed_ts"),
        F.max("landed_ts").alias("last_landed_ts"),
    ).where(F.col("rows") >= 2)
    return groups.select(F.col(HASH_COLUMN).alias("row_hash"), "rows", "versions",
                         F.when(F.col("versions") == 1, "repeat").otherwise("conflict").alias("kind"),
                         "loads", "first_landed_ts", "last_landed_ts")


def _distinct_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(F.col(key).alias(f"{flag}_key")).where(F.col(f"{flag}_key").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))


def orphans(landed: DataFrame, shoppers: DataFrame, changes: DataFrame) -> DataFrame:
    """Landed rows whose shopper is null or unknown, and whether the change feed
    later creates that shopper."""
    known = _distinct_keys(shoppers, "shopper_id", "_known")
    created = _distinct_keys(changes.where(F.col("op") == "c"), "shopper_id", "_created")
    rows = (landed.join(known, landed["customer_id"] == known["_known_key"], "left")
            .where(F.col("_known").isNull())
            .join(created, F.col("customer_id") == created["_created_key"], "left"))
    return rows.select(
        "event_id", "timestamp", "amount", "customer_id", "store_id", "source_file", "partition_date",
        F.when(F.col("customer_id").isNull(), "null_key").otherwise("unknown_key").alias("reason"),
        F.coalesce(F.col("_created"), F.lit(False)).alias("resolved_by_changes"))


def referential_integrity_suite(landed: DataFrame, shoppers: DataFrame, stores: DataFrame,
                                products: DataFrame, changes: DataFrame, max_rate: float = 0.0005) -> DataFrame:
    """Orphan rates of every foreign key; null child keys are always orphans. Rows are counted per key
    first, in one pass over the landed rows, so that a busy shopper or store is joined as one row."""
    relations = [("txn_landing", "customer_id", "shoppers", shoppers, "shopper_id"),
                 ("txn_landing", "store_id", "stores", stores, "store_id"),
                 ("txn_landing", "product_id", "products", products, "product_id"),
                 ("shopper_changes", "shopper_id", "shoppers", shoppers, "shopper_id")]

    def keys_of(child: DataFrame, name: str) -> DataFrame:
        placed = [F.struct(F.lit(k).alias("relation"), F.col(key).cast("long").alias("key"))
                  for k, (table, key, *_) in enumerate(relations) if table == name]
        return child.select(F.inline(F.array(*placed)))

    counts = (keys_of(landed, "txn_landing").unionByName(keys_of(changes, "shopper_changes"))
              .groupBy("relation", "key").agg(F.count("*").alias("n")))
    known = reduce(DataFrame.unionByName, (parent.select(F.lit(k).alias("relation"), F.col(key).cast("long").alias("key"), F.lit(True).alias("known"))
                                           for k, (*_, parent, key) in enumerate(relations))).distinct()
    summed = counts.join(known, ["relation", "key"], "left").groupBy("relation").agg(
        F.sum("n").alias("child_rows"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"),
        F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("orphan_rows"))
    names = landed.sparkSession.createDataFrame([(k, f"{child}.{key}", f"{parent}.{pk}") for k, (child, key, parent, _, pk) in enumerate(relations)],
                                                "relation int, child string, parent string")
    out = names.join(summed, "relation", "left").select("child", "parent", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("child_rows", "null_keys", "orphan_rows")))
    rate = F.coalesce(F.try_divide(F.col("orphan_rows").cast("double"), F.col("child_rows").cast("double")), F.lit(0.0))
    return out.withColumn("orphan_rate", rate).withColumn("passed", F.col("orphan_rate") <= F.lit(max_rate))


def store_volume_anomalies(landed: DataFrame, stores: DataFrame, history_days: int = 28, z_limit: float = 3.0,
                           min_history: int = 7) -> DataFrame:
    """Per store and load day: volume and mean amount against that store's own
    profile over its preceding ``history_days`` load days (mean and sample stddev),
    flagged when either departs by more than ``z_limit`` deviations.

    The model window runs per store over its per-day summary (one row per store and
    day), so it is bounded by the calendar, not by the store's transaction count.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    daily = landed.groupBy("store_id", "partition_date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(amount).alias("amount_mean"))
    w = Window.partitionBy("store_id").orderBy("partition_date").rowsBetween(-history_days, -1)

    def z(value: str, prefix: str) -> list:
        n, mean, sd = F.count(value).over(w), F.avg(value).over(w), F.stddev_samp(value).over(w)
        zc = F.when((n >= min_history) & F.col(value).isNotNull() & sd.isNotNull() & (sd != 0),
                    (F.col(value) - mean) / sd)
        return [mean.alias(f"expected_{prefix}"), sd.alias(f"{prefix}_stddev"), zc.alias(f"{prefix}_z")]

    scored = daily.select("store_id", "partition_date", "rows", "amount_mean",
                          *z("rows", "rows"), *z("amount_mean", "amount"))
    flagged = scored.withColumn("anomalous", F.coalesce(F.abs("rows_z") > z_limit, F.lit(False))
                                | F.coalesce(F.abs("amount_z") > z_limit, F.lit(False)))
    dim = F.broadcast(stores.select("store_id", "region", "channel"))
    return flagged.join(dim, "store_id", "left").select(
        "store_id", "region", "channel", "partition_date", "rows", "expected_rows", "rows_stddev", "rows_z",
        "amount_mean", "expected_amount", "amount_stddev", "amount_z", "anomalous")


def distribution_drift(landed: DataFrame, days: int = 7, fewest_days: int = 3, threshold: float = 0.1,
                       sketch_size: int = 4096, points: int = 1000) -> DataFrame:
    """Load days whose amounts are distributed differently from the ``days`` load days before them.

    ``distance`` is the largest difference between the two cumulative distributions. Each day's amounts are reduced to
    a quantile sketch, sketches are merged into the baseline, and the distributions are compared at ``points`` quantiles of
    either, which keeps the error below 0.01. It is null without amounts on both sides or with fewer than ``fewest_days`` days before.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    sketches = landed.groupBy("partition_date").agg(F.count(amount).alias("amounts"), F.kll_sketch_agg_double(amount, sketch_size).alias("sketch"))
    # This window runs over one row per load day.
    numbered = sketches.withColumn("day", F.row_number().over(Window.orderBy("partition_date")))
    earlier = numbered.withColumn("day", F.explode(F.sequence(F.col("day") + 1, F.col("day") + days)))
    baseline = earlier.groupBy("day").agg(F.count("*").alias("days"), F.sum("amounts").alias("baseline_amounts"),
                                          F.kll_merge_agg_double(F.when(F.col("amounts") > 0, F.col("sketch")), sketch_size).alias("base"))
    compared = stored(numbered.join(baseline, "day", "left"), "amount-sketches")
    ranks = F.array(*(F.lit((k + 0.5) / points) for k in range(points)))
    comparable = compared.where(F.col("amounts") > 0).where(F.col("baseline_amounts") > 0).where(F.col("days") >= fewest_days)
    steps = [comparable.select("day", F.explode(F.kll_sketch_get_quantile_double(side, ranks)).alias("x"), F.lit(step).alias("step"))
             for side, step in (("sketch", 1), ("base", -1))]
    ahead = F.sum("step").over(Window.partitionBy("day").orderBy("x"))  # up to and with all equal values
    distances = (steps[0].unionByName(steps[1]).withColumn("ahead", F.abs(ahead)).groupBy("day")
                 .agg((F.max("ahead") / F.lit(float(points))).alias("distance")))
    return compared.join(distances, "day", "left").select(
        "partition_date", "amounts", F.coalesce("baseline_amounts", F.lit(0)).alias("baseline_amounts"), "distance",
        F.coalesce(F.col("distance") > threshold, F.lit(False)).alias("drifted"))
