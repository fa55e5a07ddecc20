"""Streams merged into current-state tables at every micro-batch.

Each micro-batch is merged by key into a bucketed Parquet table (see
:mod:`lakestrata.sinks.merge`); merges keep the latest row per key under a total
order, so replaying a batch or splitting the stream differently gives the same
table, and the checkpoint lets a restart resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.functions.flags import all_flags_pass, with_row_flags
from lakestrata.functions.text import strip_lower, strip_upper
from lakestrata.functions.timefns import epoch_ms_to_timestamp
from lakestrata.operators.cdc import changes_as_state, distinct_changes, latest_state, live_rows, snapshot_as_state
from lakestrata.operators.dedup import latest_per_key
from lakestrata.schemas import PAYLOAD_COLUMNS
from lakestrata.sinks import merge

STREAM_SILVER_COLUMNS = ["event_id", "event_time", "amount", "customer_id", "store_id", "product_id", "quantity",
                         "currency", "payment_method", "channel", "kafka_ts"]
MESSAGE_ORDER = ["kafka_ts", "topic", "partition", "offset"]
# A batch of changes touches shoppers in nearly every bucket, so the table is rewritten only once in so many batches.
WAITING_CHANGE_BATCHES = 16


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def conform_messages(decoded: DataFrame) -> DataFrame:
    """Valid decoded messages conformed as Silver rows, with their position."""
    valid = with_row_flags(decoded).where(all_flags_pass())
    return valid.select(
        strip_lower(F.col("event_id")).alias("event_id"),
        epoch_ms_to_timestamp(F.col("timestamp")).alias("event_time"),
        F.when(~F.isnan("amount"), F.col("amount")).alias("amount"),
        "customer_id", "store_id", "product_id", "quantity",
        strip_upper(F.col("currency")).alias("currency"),
        strip_lower(F.col("payment_method")).alias("payment_method"),
        strip_lower(F.col("channel")).alias("channel"),
        "kafka_ts", "topic", "partition", "offset",
    ).where(F.col("event_id").isNotNull())


def merge_silver_batch(batch: DataFrame, silver_path: str) -> None:
    merge.upsert(conform_messages(batch), silver_path, ["event_id"], MESSAGE_ORDER)


def replay_repaired(repaired: DataFrame, decoded: DataFrame, silver_path: str) -> None:
    """Bring the transactions of repaired messages up to date in Silver.

    ``decoded`` holds all messages as they were first read. A repaired message may turn out invalid, such as a
    refund without a positive amount. The transaction then falls back to its latest other valid message, or leaves Silver
    if it has none. A later message is never displaced, and a second replay changes nothing.
    """
    position = ["topic", "partition", "offset"]
    ids = repaired.select(strip_lower(F.col("event_id")).alias("event_id")).where("event_id is not null").distinct()
    columns = [*PAYLOAD_COLUMNS, "kafka_ts", *position]
    versions = conform_messages(decoded.select(*columns).join(repaired.select(*position), position, "left_anti").select(*columns)
                                .unionByName(repaired.select(*columns))).join(ids, "event_id", "left_semi")
    merge.replace_keys(ids, latest_per_key(versions, ["event_id"], MESSAGE_ORDER), silver_path, ["event_id"])


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    cur = merge.read_current(spark, silver_path)
    return cur.select(*STREAM_SILVER_COLUMNS)


def start_silver_upsert(decoded: DataFrame, silver_path: str, checkpoint_path: str,
                        available_now: bool = False) -> StreamingQuery:
    writer = (decoded.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda b, i: merge_silver_batch(b, silver_path)))
    return _trigger(writer, available_now).start()


def seed_shopper_state(snapshot: DataFrame, state_path: str, rows_per_bucket: int = 100_000) -> None:
    """Start the shopper state table from the snapshot, once. The number of buckets, at least four, grows with
    the snapshot, so that a few changes rewrite few rows."""
    if merge.current_version(snapshot.sparkSession, state_path) is None:
        merge.write_version(snapshot_as_state(snapshot), state_path, ["shopper_id"], max(4, snapshot.count() // rows_per_bucket))


def merge_change_batch(batch: DataFrame, state_path: str) -> None:
    merge.merge_rows(changes_as_state(distinct_changes(batch)), state_path, ["shopper_id"], latest_state, most_waiting=WAITING_CHANGE_BATCHES)


def read_shopper_state(spark: SparkSession, state_path: str) -> DataFrame:
    return live_rows(merge.read_current(spark, state_path, latest_state))


def start_change_upsert(changes: DataFrame, snapshot: DataFrame, state_path: str, checkpoint_path: str,
                        available_now: bool = False) -> StreamingQuery:
    seed_shopper_state(snapshot, state_path)
    writer = (changes.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda b, i: merge_change_batch(b, state_path)))
    return _trigger(writer, available_now).start()
