"""Keeping the fact table right while shoppers appear, or are deleted, after their purchases.

Four tables lie below one folder: ``fact`` (partitioned by ``date_key``, with the natural
``customer_id`` beside its surrogate key), ``purchase_days`` (facts per shopper and date, which tells
where a shopper's facts lie without reading any), ``shoppers`` (who is known, and by which change)
and ``repairs`` (the log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.functions.keys import UNKNOWN_KEY, surrogate_key
from lakestrata.plans import gold
from lakestrata.session import stored
from lakestrata.sinks import merge
from lakestrata.sinks.partitions import read_table, replace_partitions

FACT_COLUMNS = ["event_id", "date_key", "shopper_key", "store_key", "product_key", "amount", "quantity"]


def build_facts(silver: DataFrame, snapshot: DataFrame, stores: DataFrame, products: DataFrame, path: str) -> None:
    """Write the fact table while only the shoppers of ``snapshot`` are known."""
    spark = silver.sparkSession
    replace_partitions(gold.star_fact(silver, snapshot, stores, products, keep=["customer_id"]), f"{path}/fact", "date_key")
    (read_table(spark, f"{path}/fact").where("customer_id is not null").groupBy("customer_id", "date_key")
     .agg(F.count("*").alias("facts")).write.parquet(f"{path}/purchase_days"))
    buyers = spark.read.parquet(f"{path}/purchase_days").select(F.col("customer_id").alias("shopper_id"), F.lit(False).alias("known"))
    seen = buyers.union(snapshot.select("shopper_id", F.lit(True))).groupBy("shopper_id").agg(F.max("known").alias("known"))
    merge.write_version(seen.select("shopper_id", F.lit(None).cast("long").alias("last_change_seq"), "known"), f"{path}/shoppers", ["shopper_id"])


def _turns(changes: DataFrame, known_before: DataFrame) -> DataFrame:
    """Per shopper the commit dates on which it became known or unknown.

    A date counts with the highest change so far, so a shopper created and deleted on one date doesn't turn.
    The windows run over the changed dates of one shopper.
    """
    before = known_before.join(changes, "shopper_id", "left_semi").withColumn("commit_date", F.lit(None).cast("date"))
    dates = Window.partitionBy("shopper_id").orderBy(F.col("commit_date").asc_nulls_first())
    decided = before.unionByName(changes).withColumn("known", F.max(F.struct("last_change_seq", "known")).over(dates)["known"])
    turned = F.col("known") != F.coalesce(F.lag("known").over(dates), F.lit(False))
    return (decided.withColumn("turned", turned).where("turned and commit_date is not null")
            .select("shopper_id", "commit_date", "known"))


def repair_facts(changes: DataFrame, path: str) -> DataFrame:
    """Apply shopper changes to the fact table; returns per ``commit_date`` and ``date_key`` the facts
    ``resolved`` (from unknown to a key) and ``unresolved`` (from a key to unknown).

    ``changes`` may hold one commit date or many: the report is the same, and in a catch-up each partition
    is rewritten once instead of once a day. Only partitions whose facts end up with another
    key are rewritten. Who is known is recorded last, so a run that broke off can be repeated, and a repeated
    batch changes nothing.
    """
    spark = changes.sparkSession
    daily = changes.groupBy("shopper_id", F.to_date("committed_at").alias("commit_date")).agg(
        F.max("change_seq").alias("last_change_seq"), F.max_by(F.col("op") != "d", "change_seq").alias("known"))
    places = spark.read.parquet(f"{path}/purchase_days").withColumnRenamed("customer_id", "shopper_id")
    turns = stored(_turns(daily, merge.read_current(spark, f"{path}/shoppers")).join(places, "shopper_id"), "shopper-turns")
    # Turns alternate, so a shopper whose first and last turn differ is back where it was.
    ends = turns.groupBy("shopper_id").agg(F.min_by("known", "commit_date").alias("first"), F.max_by("known", "commit_date").alias("known"))
    changed = ends.where("first = known").select(F.col("shopper_id").alias("customer_id"), "known")
    # One number per date: bounded by the calendar.
    touched = [row[0] for row in turns.join(changed, turns.shopper_id == changed.customer_id, "left_semi").select("date_key").distinct().collect()]
    if touched:
        facts = read_table(spark, f"{path}/fact").where(F.col("date_key").isin(touched))
        key = (F.when(F.col("known"), surrogate_key(F.col("customer_id"))).when(~F.col("known"), F.lit(UNKNOWN_KEY))
               .otherwise(F.col("shopper_key")))
        replace_partitions(facts.join(changed, "customer_id", "left").withColumn("shopper_key", key).select(*facts.columns), f"{path}/fact", "date_key")
    report = turns.groupBy("commit_date", "date_key").agg(
        F.sum(F.when(F.col("known"), F.col("facts")).otherwise(0)).alias("resolved"),
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("facts"))).alias("unresolved"))
    replace_partitions(report, f"{path}/repairs", "commit_date")
    merge.upsert(daily.select("shopper_id", "last_change_seq", "known"), f"{path}/shoppers", ["shopper_id"], ["last_change_seq"])
    return report


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/fact").select(*FACT_COLUMNS)


def unknown_shoppers(spark: SparkSession, path: str) -> DataFrame:
    """Ids that facts refer to and that no known shopper has."""
    bought = spark.read.parquet(f"{path}/purchase_days").withColumnRenamed("customer_id", "shopper_id")
    return merge.read_current(spark, f"{path}/shoppers").where("not known").join(bought, "shopper_id", "left_semi").select("shopper_id")
