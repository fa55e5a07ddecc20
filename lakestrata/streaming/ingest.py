"""Streaming ingestion of the transaction topic into stream Bronze.

Messages are decoded with the same column expressions as batch, get broker and
event times, a declared 2-hour watermark (no stateful operator follows, so no
row is dropped) and lineage, and are appended partitioned by the UTC event date.
The checkpoint makes a restart resume without writing a message twice; stream
Bronze lives apart from batch Bronze because a file sink owns its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.functions.flags import with_row_flags
from lakestrata.functions.jsonfns import decode_payload
from lakestrata.functions.timefns import epoch_ms_to_timestamp
from lakestrata.schemas import PAYLOAD_COLUMNS
from lakestrata.sources.messages import stream_messages

WATERMARK_DELAY = "2 hours"
STREAM_BRONZE_COLUMNS = [*PAYLOAD_COLUMNS, "kafka_ts", "event_time", "_ingestion_ts", "_topic", "ingestion_date"]


def decode_stream(messages: DataFrame, keep_position: bool = False) -> DataFrame:
    """Typed payload fields, ``kafka_ts`` and ``event_time``; optionally the raw value
    and the message position, so that a bad message can be replayed."""
    extra = ["topic", "partition", "offset", "value"] if keep_position else ["topic"]
    return (messages.select(decode_payload(F.col("value")).alias("_p"), F.col("timestamp").alias("kafka_ts"), *extra)
            .select("_p.*", "kafka_ts", *extra)
            .withColumn("event_time", epoch_ms_to_timestamp(F.col("timestamp"))))


def stream_bronze_rows(messages: DataFrame, watermark: str = WATERMARK_DELAY, with_flags: bool = False) -> DataFrame:
    decoded = decode_stream(messages).withWatermark("event_time", watermark)
    rows = decoded.select(*PAYLOAD_COLUMNS, "kafka_ts", "event_time",
                          F.current_timestamp().alias("_ingestion_ts"), F.col("topic").alias("_topic"),
                          F.to_date("event_time").alias("ingestion_date"))
    return with_row_flags(rows) if with_flags else rows


def start_stream_ingestion(messages: DataFrame, bronze_path: str, checkpoint_path: str, *,
                           with_flags: bool = False, available_now: bool = False,
                           trigger_interval: str = "30 seconds", table_format: str = "parquet") -> StreamingQuery:
    rows = stream_bronze_rows(messages, with_flags=with_flags)
    writer = (rows.writeStream.format(table_format).outputMode("append")
              .option("checkpointLocation", checkpoint_path).partitionBy("ingestion_date"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start(bronze_path)


def run_streaming_ingestion(spark: SparkSession, topic: str, bootstrap_servers: str, checkpoint_path: str,
                            bronze_path: str, *, source: str | None = None, fmt: str = "kafka",
                            file_pattern: str | None = None, with_flags: bool = False,
                            available_now: bool = False, table_format: str = "parquet") -> StreamingQuery:
    """Entry point: subscribe to ``topic`` and append to stream Bronze at ``bronze_path``, a table in ``table_format``."""
    messages = stream_messages(spark, source or "", fmt=fmt, topic=topic, bootstrap_servers=bootstrap_servers,
                               file_pattern=file_pattern)
    return start_stream_ingestion(messages, bronze_path, checkpoint_path, with_flags=with_flags,
                                  available_now=available_now, table_format=table_format)
