"""Running per-partition monitor of the message stream.

A streaming aggregate keyed by (topic, partition): its state has one row per
topic partition. Each micro-batch writes the whole result to a folder of its own, so
readers always find a complete table and a replayed batch leaves the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.streaming import carried

MONITOR = "topic string, partition int, messages long, last_offset long, last_broker_ts timestamp, last_event_time timestamp, late_messages long"
LATE_US = 2 * 3_600_000_000


def partition_monitor(decoded: DataFrame) -> DataFrame:
    late = F.col("event_time") < F.timestamp_micros(F.unix_micros("kafka_ts") - F.lit(LATE_US))
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("offset").alias("last_offset"),
        F.max("kafka_ts").alias("last_broker_ts"),
        F.max("event_time").alias("last_event_time"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_messages"),
    )


def start_partition_monitor(decoded: DataFrame, target_path: str, checkpoint_path: str,
                            available_now: bool = False) -> StreamingQuery:
    writer = (partition_monitor(decoded).writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, batch_id: carried.write_batch(batch, target_path, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_partition_monitor(spark: SparkSession, target_path: str) -> DataFrame:
    """The table as the last complete micro-batch left it."""
    return carried.read_last(spark, target_path, MONITOR)
