"""One Silver table for transactions that arrive as files, as messages, or both ways.

Each path is reduced to one row per transaction by its own rules and then upserted here.
Of two rows for one transaction the one that arrived later wins as a whole; files win a
tie. So the paths may be processed in any order, and again, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.schemas import PAYLOAD_COLUMNS
from lakestrata.sinks import merge

TRANSACTION_COLUMNS = ["event_time" if name == "timestamp" else name for name in PAYLOAD_COLUMNS]
UNIFIED_COLUMNS = [*TRANSACTION_COLUMNS, "source", "arrived_at"]


def _upsert(rows: DataFrame, source: str, arrived_at: Column, path: str) -> None:
    labelled = rows.select(*TRANSACTION_COLUMNS, F.lit(source).alias("source"), arrived_at.alias("arrived_at"),
                           F.lit(source == "batch").alias("_from_files"))
    merge.upsert(labelled, path, ["event_id"], ["arrived_at", "_from_files"])


def upsert_from_files(silver: DataFrame, path: str) -> None:
    """Add Silver transactions built from landed files."""
    _upsert(silver, "batch", F.col("landed_ts"), path)


def upsert_from_messages(stream_silver: DataFrame, path: str) -> None:
    """Add Silver transactions built from messages."""
    _upsert(stream_silver, "stream", F.col("kafka_ts"), path)


def read_unified(spark: SparkSession, path: str) -> DataFrame:
    return merge.read_current(spark, path).select(*UNIFIED_COLUMNS)
