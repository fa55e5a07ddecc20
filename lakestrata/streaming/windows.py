"""Event-time window metrics per topic, dropping events behind the watermark.

``start_windowed_metrics`` leaves the watermark to Spark, which advances it between micro-batches. Each micro-batch writes
the windows that it changed, and ``read_windowed_metrics`` gives every window as last written.

``start_ordered_metrics`` takes the watermark per message: the largest event time among all earlier messages
(ordered by broker time, topic, partition, offset) minus the delay. That maximum is carried from one micro-batch
to the next, so the result doesn't depend on where the stream is cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from lakestrata.operators.dedup import latest_per_key
from lakestrata.streaming import carried

WINDOW = "1 hour"
DELAY = "2 hours"
DELAY_US = 2 * 3_600_000_000
ORDER = ["kafka_ts", "topic", "partition", "offset"]
# The state has one small row for each open window and topic, however many messages there are. Every micro-batch saves each part of it.
STATE_PARTS = 8
WINDOWS = "window_start timestamp, window_end timestamp, topic string, transactions long, revenue double"
NEWEST = "newest timestamp"


def _window_metrics(rows: DataFrame, window: str) -> DataFrame:
    amount = F.when(F.col("amount").isNotNull() & ~F.isnan("amount"), F.col("amount"))
    return (rows.groupBy(F.window("event_time", window).alias("w"), "topic")
            .agg(F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic",
                    "transactions", "revenue"))


def windowed_stream(decoded: DataFrame, window: str = WINDOW, delay: str = DELAY) -> DataFrame:
    return _window_metrics(decoded.withWatermark("event_time", delay), window)


def start_windowed_metrics(decoded: DataFrame, target_path: str, checkpoint_path: str, *,
                           window: str = WINDOW, delay: str = DELAY, available_now: bool = False) -> StreamingQuery:
    """Keep the windows' metrics current at ``target_path``. A micro-batch has a folder of its own, which a
    replay after a restart overwrites, so no window is lost or counted twice."""
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/batch={batch_id}")

    writer = (windowed_stream(decoded, window, delay).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    conf = decoded.sparkSession.conf
    parts = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", min(STATE_PARTS, int(parts)))  # a stream keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", parts)


def read_windowed_metrics(spark: SparkSession, target_path: str) -> DataFrame:
    """One row per window and topic, as the last micro-batch that changed it left it."""
    written = spark.read.parquet(target_path)
    return latest_per_key(written, ["window_start", "topic"], ["batch"]).drop("batch")


def keep_within_watermark(ordered: DataFrame, newest: dt.datetime | None = None, delay_us: int = DELAY_US) -> DataFrame:
    """Messages whose event time is not behind the watermark in force when they arrive; a null event time is always dropped.

    ``ordered`` has the messages in parts (column ``_part``) that follow one another; ``newest`` is the largest event
    time before them. The running maximum is a prefix scan: over the small table of the parts' maxima, and then within each part.
    """
    per_part = ordered.groupBy("_part").agg(F.max("event_time").alias("_part_max"))
    earlier = per_part.select("_part", F.max("_part_max").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.lit(newest).cast("timestamp"), F.col("_before"), F.max("event_time").over(inside))
    scored = ordered.join(F.broadcast(earlier), "_part").withColumn("_seen", seen)  # one row for each part
    watermark = F.timestamp_micros(F.unix_micros("_seen") - F.lit(delay_us))
    return (scored.where(F.col("event_time").isNotNull() & (F.col("_seen").isNull() | (F.col("event_time") >= watermark)))
            .drop("_part", "_before", "_seen"))


def add_ordered_batch(decoded: DataFrame, batch_id: int, path: str, window: str = WINDOW, delay_us: int = DELAY_US) -> None:
    """Add one micro-batch to the open windows and write those that the watermark has passed."""
    spark = decoded.sparkSession
    newest = carried.read_last(spark, f"{path}/newest", NEWEST, batch_id).agg(F.max("newest")).first()[0]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = decoded.repartitionByRange(parts, *ORDER).withColumn("_part", F.spark_partition_id()).persist()
    try:
        latest = ordered.agg(F.max("event_time")).first()[0]
        latest = max((t for t in (newest, latest) if t is not None), default=None)
        added = _window_metrics(keep_within_watermark(ordered, newest, delay_us), window)
        carried.write_batch(carried.read_last(spark, f"{path}/open", WINDOWS, batch_id).unionByName(added)
                            .groupBy("window_start", "window_end", "topic")
                            .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
                            .withColumn("closed", F.coalesce(F.unix_micros("window_end") <= F.unix_micros(F.lit(latest).cast("timestamp")) - F.lit(delay_us), F.lit(False))),
                            f"{path}/current", batch_id)
    finally:
        ordered.unpersist()
    current = carried.read_last(spark, f"{path}/current", f"{WINDOWS}, closed boolean", batch_id + 1)
    carried.write_batch(current.where("closed").drop("closed"), f"{path}/closed", batch_id)
    carried.write_batch(current.where("not closed").drop("closed"), f"{path}/open", batch_id)
    carried.write_batch(spark.createDataFrame([(latest,)], NEWEST), f"{path}/newest", batch_id)


def start_ordered_metrics(decoded: DataFrame, path: str, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Write each window to ``<path>/closed`` once the watermark has passed its end. ``decoded`` needs the messages' position."""
    return carried.start(decoded, lambda batch, batch_id: add_ordered_batch(batch, batch_id, path), checkpoint_path, available_now)


def read_ordered_metrics(spark: SparkSession, path: str) -> DataFrame:
    """All windows, those still open where the stream has ended included."""
    closed = carried.read_batches(spark, f"{path}/closed", WINDOWS).drop("batch")
    return closed.unionByName(carried.read_last(spark, f"{path}/open", WINDOWS))
