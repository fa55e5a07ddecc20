"""Alerts for topic partitions that have fallen silent.

The state holds, per topic partition, the stretches in which messages kept coming. A silence is the time between two
stretches, or since the last one once the newest message of any partition is more than the limit ahead. So a
partition that has stopped is reported although it sends nothing more, and late messages correct earlier alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.operators import stretches
from lakestrata.streaming import carried

LIMIT_US = 30 * 60_000_000
PARTITION = ["topic", "partition"]
ACTIVE = "topic string, partition int, first timestamp, last timestamp"
ALERTS = "topic string, partition int, silent_since timestamp, alert_at timestamp, resumed_at timestamp"


def silences(active: DataFrame, limit_us: int = LIMIT_US) -> DataFrame:
    """Each silence of a partition, with the end that is known so far."""
    clock = active.agg(F.max("last").alias("_clock"))
    following = F.lead("first").over(Window.partitionBy(*PARTITION).orderBy("first"))
    over = F.unix_micros("_clock") - F.unix_micros("last") > limit_us
    return (active.withColumn("resumed_at", following).join(F.broadcast(clock)).where(F.col("resumed_at").isNotNull() | over)  # one row
            .select(*PARTITION, F.col("last").alias("silent_since"),
                    F.timestamp_micros(F.unix_micros("last") + F.lit(limit_us)).alias("alert_at"), "resumed_at"))


def watch_batch(messages: DataFrame, batch_id: int, path: str, limit_us: int = LIMIT_US) -> None:
    """Take in one micro-batch and write the alerts that it raises."""
    spark = messages.sparkSession
    before = carried.read_last(spark, f"{path}/active", ACTIVE, batch_id)
    active = stretches.joined(before.unionByName(stretches.slots(messages, PARTITION, "timestamp", limit_us)), PARTITION, limit_us)
    carried.write_batch(active, f"{path}/active", batch_id)
    now = carried.read_last(spark, f"{path}/active", ACTIVE, batch_id + 1)
    raised = silences(now, limit_us).join(silences(before, limit_us), [*PARTITION, "silent_since"], "left_anti")
    carried.write_batch(raised.select("topic", "partition", "silent_since", "alert_at", "resumed_at"), f"{path}/raised", batch_id)


def start_silence_watch(messages: DataFrame, path: str, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Watch a stream of message envelopes. New alerts are in ``<path>/raised``, one folder for each micro-batch."""
    return carried.start(messages, lambda batch, batch_id: watch_batch(batch, batch_id, path), checkpoint_path, available_now)


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """All silences up to now, one row each."""
    return silences(carried.read_last(spark, f"{path}/active", ACTIVE))
