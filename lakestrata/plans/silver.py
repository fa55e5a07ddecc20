"""Silver: valid, conformed and deduplicated transactions; the current shoppers.

* filter: split rows by the three Bronze flags, naming every failed flag;
* conform: cast to the Silver contract and normalize case and whitespace;
* dedup: keep the version of each transaction id that landed last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.functions.flags import all_flags_pass, failed_flag_names, with_row_flags
from lakestrata.functions.text import collapse_spaces, nfc, strip, strip_lower, strip_upper
from lakestrata.functions.timefns import positive_epoch_ms_to_timestamp
from lakestrata.operators.cdc import apply_changes
from lakestrata.operators.dedup import latest_per_key
from lakestrata.schemas import LANDED_COLUMNS
from lakestrata.session import ship_package

SILVER_COLUMNS = ["event_id", "event_time", "amount", "customer_id", "store_id", "product_id", "quantity",
                  "currency", "payment_method", "channel", "source_file", "partition_date", "landed_ts"]
# Which landed version of a transaction is the latest: last landed, then file, amount, quantity.
LATEST_ORDER = ["landed_ts", "source_file", "amount", "quantity"]


def flag_split(landed: DataFrame) -> DataFrame:
    """Every landed row with ``is_valid`` and the names of its failed flags."""
    flagged = with_row_flags(landed)
    return flagged.select(*LANDED_COLUMNS, "source_file", "partition_date",
                          all_flags_pass().alias("is_valid"), failed_flag_names().alias("failed_flags"))


def valid_rows(landed: DataFrame) -> DataFrame:
    return with_row_flags(landed).where(all_flags_pass()).select(*landed.columns)


def rejected_rows(landed: DataFrame) -> DataFrame:
    return flag_split(landed).where(~F.col("is_valid"))


def quarantine_profile(landed: DataFrame) -> DataFrame:
    """Per load day and combination of failed flags: rejected rows, their files, and their share of the day."""
    counts = flag_split(landed).groupBy("partition_date", F.concat_ws(",", "failed_flags").alias("failed_flags")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))
    # At most eight combinations per day reach the window.
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("partition_date"))
    return counts.withColumn("day_share", share).where(F.col("failed_flags") != "")


def conform(landed: DataFrame) -> DataFrame:
    """Cast to the Silver contract: ids trimmed and lower-cased, event time from a
    positive epoch value, NaN amounts null, codes normalized, empty text null."""
    return landed.select(
        strip_lower(F.col("event_id")).alias("event_id"),
        positive_epoch_ms_to_timestamp(F.col("timestamp")).alias("event_time"),
        F.when(~F.isnan("amount"), F.col("amount")).alias("amount"),
        "customer_id", "store_id", "product_id", "quantity",
        strip_upper(F.col("currency")).alias("currency"),
        strip_lower(F.col("payment_method")).alias("payment_method"),
        strip_lower(F.col("channel")).alias("channel"),
        "source_file", "partition_date", "landed_ts")


def dedup_valid(landed: DataFrame) -> DataFrame:
    """Per exact event_id among valid rows, the version that landed last."""
    cols = [*LANDED_COLUMNS, "source_file", "partition_date", "landed_ts"]
    return latest_per_key(valid_rows(landed).select(*cols), ["event_id"], LATEST_ORDER)


def daily_versions(landed: DataFrame) -> DataFrame:
    """Valid, conformed transactions: the latest version of each id in each load day."""
    conformed = conform(valid_rows(landed)).where(F.col("event_id").isNotNull())
    return latest_per_key(conformed, ["event_id", "partition_date"], LATEST_ORDER).select(*SILVER_COLUMNS)


def transactions(landed: DataFrame) -> DataFrame:
    """The Silver transaction table: valid rows, conformed, one per conformed id."""
    conformed = conform(valid_rows(landed)).where(F.col("event_id").isNotNull())
    return latest_per_key(conformed, ["event_id"], LATEST_ORDER).select(*SILVER_COLUMNS)


FEED_COLUMNS = ["event_time", "amount", "customer_id", "store_id", "product_id", "quantity", "currency", "payment_method", "channel"]


def change_feed(landed: DataFrame) -> DataFrame:
    """Which Silver rows each load day added or changed, in the order in which load days arrive.

    One row per ``load_date`` and ``event_id`` whose Silver row is new or differs in one of ``FEED_COLUMNS``, with the new values and
    the names of the columns that differ. Versions are reduced to one per load day first; the window runs over those of one transaction.
    """
    daily = daily_versions(landed)
    version = F.struct(*LATEST_ORDER, *(c for c in FEED_COLUMNS if c not in LATEST_ORDER))
    days = Window.partitionBy("event_id").orderBy("partition_date")
    silver = daily.select("event_id", "partition_date", F.max(version).over(days).alias("now")).withColumn("before", F.lag("now").over(days))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in FEED_COLUMNS)))
    new = F.col("before").isNull()
    return (silver.withColumn("changed_columns", F.when(new, F.array().cast("array<string>")).otherwise(differing))
            .where(new | (F.size("changed_columns") > 0))
            .select(F.col("partition_date").alias("load_date"), "event_id", F.when(new, "insert").otherwise("update").alias("change"),
                    "changed_columns", *(F.col(f"now.{c}").alias(c) for c in FEED_COLUMNS)))


def normalize_shoppers(current: DataFrame) -> DataFrame:
    """Names in Unicode NFC with single inner spaces (case kept); emails trimmed and
    lower-cased; country codes upper-cased; segments lower-cased."""
    ship_package(current.sparkSession)
    return current.select(
        "shopper_id",
        collapse_spaces(nfc(F.col("full_name"))).alias("full_name"),
        strip_lower(F.col("email")).alias("email"),
        F.upper(strip(F.col("country_code"))).alias("country_code"),
        F.lower(strip(F.col("segment"))).alias("segment"),
        "is_active", "signup_ts", "updated_at")


def shoppers(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    return normalize_shoppers(apply_changes(snapshot, changes))
