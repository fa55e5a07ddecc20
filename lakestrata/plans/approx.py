"""Approximate answers with stated error bounds, for tables too large to scan exactly
in interactive time or to join in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.sketches import key_bitmap, maybe_present, top_keys


def daily_distinct_shoppers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event date: exact transactions and a HyperLogLog++ estimate of distinct
    shoppers (relative standard deviation ``rsd``)."""
    return silver.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("customer_id", rsd).alias("shoppers_est"))


def amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: exact amount count and approximate 50th/90th/99th percentiles; each
    reported value is one of the store's amounts, within about 1/accuracy in rank."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (silver.where(F.col("amount").isNotNull()).groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
            .select("store_id", "amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def orphan_rate_estimate(child: DataFrame, parent: DataFrame, child_key: str = "customer_id",
                         parent_key: str = "shopper_id", log2_bits: int = 24) -> DataFrame:
    """Orphan rate against a fixed-size bitmap of parent keys instead of a join:
    never counts a present key, may miss an orphan whose bit collides."""
    bitmap = key_bitmap(parent, parent_key, log2_bits)
    probed = maybe_present(child.select(child_key), child_key, bitmap, log2_bits)
    one = probed.agg(F.count(F.lit(1)).alias("child_rows"), F.count_if(~F.col("_maybe_present")).alias("orphan_rows_est"))
    return one.withColumn("orphan_rate_est", F.coalesce(
        F.try_divide(F.col("orphan_rows_est").cast("double"), F.col("child_rows").cast("double")), F.lit(0.0)))


def top_shoppers(landed: DataFrame, k: int = 20, support: float = 0.001) -> DataFrame:
    return top_keys(landed.select("customer_id"), "customer_id", k, support)


def shopper_sketches(silver: DataFrame, log2_size: int = 15) -> DataFrame:
    """One theta sketch of the distinct shoppers per UTC event date, of at most 8 * 2**log2_size bytes."""
    return silver.groupBy(F.to_date("event_time").alias("event_date")).agg(F.theta_sketch_agg("customer_id", log2_size).alias("shoppers"))


def returning_shoppers(sketches: DataFrame, days_before: int = 28, log2_size: int = 15) -> DataFrame:
    """Per week with sales: estimated shoppers, and those of them who also bought in the days before it.

    Only the daily sketches are read. They are united over the days of a period, and two periods are intersected.
    """
    monday = F.to_date(F.date_trunc("week", "event_date"))
    weeks = sketches.groupBy(monday.alias("week_start")).agg(F.theta_union_agg("shoppers", log2_size).alias("_week"))
    later = F.sequence(F.date_add(monday, 7), F.date_add("event_date", days_before), F.expr("interval 7 days"))
    before = (sketches.withColumn("week_start", F.explode(later)).groupBy("week_start")
              .agg(F.theta_union_agg("shoppers", log2_size).alias("_before")))
    both = F.when(F.col("_before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("_week", "_before")))
    return weeks.join(before, "week_start", "left").select(
        "week_start", F.theta_sketch_estimate("_week").alias("shoppers_est"), F.coalesce(both, F.lit(0)).cast("long").alias("returning_est"))
