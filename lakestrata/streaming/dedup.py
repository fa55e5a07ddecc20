"""Dropping repeated transaction ids from the message stream within the watermark.

``dropDuplicatesWithinWatermark`` keeps the first copy of each id seen and
forgets an id once the watermark passes it, so state stays bounded by the
ids of the last two hours of event time. A message without an id is no copy of
another: its position in the topic stands in for the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DELAY = "2 hours"


def dedup_within_watermark(decoded: DataFrame, delay: str = DELAY, key: str = "event_id") -> DataFrame:
    """``decoded`` needs the key, ``event_time`` and the message position (topic, partition, offset)."""
    position = F.struct("topic", "partition", "offset")
    keyed = decoded.withColumn("_copy_of", F.struct(F.col(key), F.when(F.col(key).isNull(), position)))
    return keyed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["_copy_of"]).drop("_copy_of")


def start_dedup(decoded: DataFrame, target_path: str, checkpoint_path: str, delay: str = DELAY,
                available_now: bool = False) -> StreamingQuery:
    writer = (dedup_within_watermark(decoded, delay).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target_path)
