"""Transactions of unknown shoppers, held until the change feed creates the shopper or a week has passed.

Messages and changes arrive in one stream of both. A shopper that the snapshot lacks is known from its earliest change
on. Each micro-batch judges its own messages, those of shoppers it brought or dated earlier, and those whose week has
ended meanwhile. A later change can correct an earlier verdict, so the result doesn't depend on the order of delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.operators.dedup import latest_per_key
from lakestrata.streaming import carried

WAIT_US = 7 * 24 * 3_600_000_000
POSITION = ["topic", "partition", "offset"]
HELD = "topic string, partition int, offset long, kafka_ts timestamp, event_id string, customer_id long"
KNOWN = "customer_id long, known_at timestamp"
VERDICT = f"{HELD}, outcome string, known_at timestamp"


def messages_and_changes(decoded: DataFrame, changes: DataFrame) -> DataFrame:
    """One stream of decoded messages (with position) and of changes, which carry ``known_at`` instead."""
    created = (changes.where("op is distinct from 'd'")
               .select(F.col("shopper_id").alias("customer_id"), F.col("committed_at").alias("known_at")))
    return (decoded.where("customer_id is not null").select(*POSITION, "kafka_ts", "event_id", "customer_id")
            .unionByName(created, allowMissingColumns=True))


def judged(held: DataFrame, known: DataFrame, clock: F.Column) -> DataFrame:
    """Held messages with their outcome: ``resolved``, ``expired``, still ``waiting``, or ``known`` all along."""
    limit = F.unix_micros("kafka_ts") + F.lit(WAIT_US)
    outcome = (F.when(F.col("known_at") <= F.col("kafka_ts"), "known").when(F.unix_micros("known_at") <= limit, "resolved")
               .when(F.unix_micros(clock) > limit, "expired").otherwise("waiting"))
    return (held.join(known, "customer_id", "left").withColumn("outcome", outcome)
            .select(*POSITION, "kafka_ts", "event_id", "customer_id", "outcome", F.when(outcome == "resolved", F.col("known_at")).alias("known_at")))


def resolve_batch(batch: DataFrame, batch_id: int, snapshot: DataFrame, path: str) -> None:
    """Judge the messages that one micro-batch of messages and changes concerns."""
    spark = batch.sparkSession
    # A hot account counts as one row here.
    unknown = batch.select("customer_id").distinct().join(snapshot.select(F.col("shopper_id").alias("customer_id")), "customer_id", "left_anti")
    rows = batch.join(unknown, "customer_id").persist()
    try:
        before = carried.read_last(spark, f"{path}/known", KNOWN, batch_id)
        carried.write_batch(before.unionByName(rows.select("customer_id", "known_at").where("known_at is not null"))
                            .groupBy("customer_id").agg(F.min("known_at").alias("known_at")), f"{path}/known", batch_id)
        carried.write_batch(rows.where("known_at is null").select(*POSITION, "kafka_ts", "event_id", "customer_id"), f"{path}/held", batch_id)
        past = carried.read_last(spark, f"{path}/clock", "clock timestamp", batch_id).agg(F.max("clock")).first()[0]
        now = batch.agg(F.max(F.greatest("kafka_ts", "known_at"))).first()[0]
        clock = max((t for t in (past, now) if t is not None), default=None)
        carried.write_batch(spark.createDataFrame([(clock,)], "clock timestamp"), f"{path}/clock", batch_id)
    finally:
        rows.unpersist()
    known = carried.read_last(spark, f"{path}/known", KNOWN, batch_id + 1)
    held = carried.read_batches(spark, f"{path}/held", HELD, batch_id + 1)
    news = known.join(before.withColumnRenamed("known_at", "_before"), "customer_id", "left").where("not known_at <=> _before").select("customer_id")
    limit = F.timestamp_micros(F.unix_micros("kafka_ts") + F.lit(WAIT_US))
    ended = (limit < F.lit(clock)) & (F.lit(past).isNull() | (limit >= F.lit(past)))
    concerned = (held.join(news.withColumn("_news", F.lit(True)), "customer_id", "left")
                 .where((F.col("batch") == batch_id) | F.col("_news") | ended).drop("batch", "_news"))
    carried.write_batch(judged(concerned, known, F.lit(clock)), f"{path}/verdicts", batch_id)


def start_orphan_resolution(decoded: DataFrame, changes: DataFrame, snapshot: DataFrame, path: str, checkpoint_path: str,
                            available_now: bool = False) -> StreamingQuery:
    """Resolve orphans from a stream of decoded messages and one of changes. New verdicts are in ``<path>/verdicts``."""
    return carried.start(messages_and_changes(decoded, changes), lambda batch, batch_id: resolve_batch(batch, batch_id, snapshot, path),
                         checkpoint_path, available_now)


def read_orphans(spark: SparkSession, path: str) -> DataFrame:
    """One row per orphan with its last verdict, taking the streams as ended: those still waiting expire."""
    last = latest_per_key(carried.read_batches(spark, f"{path}/verdicts", VERDICT), POSITION, ["batch"]).where("outcome <> 'known'")
    return last.select(*POSITION, "kafka_ts", "event_id", "customer_id",
                       F.when(F.col("outcome") == "resolved", "resolved").otherwise("expired").alias("outcome"), "known_at")
