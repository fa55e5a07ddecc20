"""Shopping sessions that late events can still extend or join.

Every micro-batch stores its events and then works out anew only the sessions that they touch. A touched session is
counted from the stored events, so a repeated batch counts none twice. Events meet their session by slots
of half an hour, which spreads an account that never pauses over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.operators import stretches
from lakestrata.sinks import merge
from lakestrata.streaming import carried

GAP_US = 30 * 60_000_000
EVENTS = "customer_id long, event_time timestamp, event_id string, product_id long, event_date date"
SESSION = ["customer_id", "session_start", "session_end", "messages", "transactions", "products"]


def _touched(sessions: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sessions within the gap of newly arrived stretches. Those can lie in the slot of a session's end or next to it."""
    near = arrived.select("customer_id", F.col("first").alias("_first"), F.col("last").alias("_last"))
    close = ((F.unix_micros("session_start") - F.unix_micros("_last") <= GAP_US) & (F.unix_micros("_first") - F.unix_micros("session_end") <= GAP_US))
    return sessions.join(near, "customer_id").where(close).select(*SESSION).distinct()


def count_sessions(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """Count the events within sessions given by ``first`` and ``last``."""
    begin, end = (stretches.slot(F.col(c), GAP_US) for c in ("first", "last"))
    places = bounds.select("customer_id", "first", "last", F.explode(F.sequence(begin, end)).alias("_slot"))
    inside = (events.withColumn("_slot", stretches.slot(F.col("event_time"), GAP_US)).join(places, ["customer_id", "_slot"])
              .where("event_time between first and last"))
    return inside.groupBy("customer_id", F.col("first").alias("session_start"), F.col("last").alias("session_end")).agg(
        F.count("*").alias("messages"), F.count_distinct("event_id").alias("transactions"), F.count_distinct("product_id").alias("products"))


def merge_session_batch(decoded: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's events and bring the sessions they touch up to date."""
    spark = decoded.sparkSession
    rows = decoded.where("customer_id is not null and timestamp > 0 and event_time is not null").select(
        "customer_id", "event_time", "event_id", "product_id", F.to_date("event_time").alias("event_date"))
    carried.write_batch(rows, f"{path}/events", batch_id, "event_date")
    events = carried.read_batches(spark, f"{path}/events", EVENTS, batch_id + 1)
    arrived = stretches.slots(events.where(F.col("batch") == batch_id), ["customer_id"], "event_time", GAP_US)
    stored = merge.read_current(spark, f"{path}/sessions")
    old = None if stored is None else _touched(stored.where("messages > 0"), arrived)
    if old is not None:
        arrived = arrived.unionByName(old.select("customer_id", F.col("session_start").alias("first"), F.col("session_end").alias("last")))
    bounds = stretches.joined(arrived, ["customer_id"], GAP_US).persist()
    try:
        span = F.explode(F.sequence(F.to_date("first"), F.to_date("last")))
        dates = [row[0] for row in bounds.select(span.alias("day")).distinct().collect()]  # bounded by the calendar
        changed = count_sessions(events.where(F.col("event_date").isin(dates)), bounds)
        if old is not None:  # a session that was joined to another is marked as gone by a count of 0
            gone = old.join(bounds.withColumnRenamed("first", "session_start"), ["customer_id", "session_start"], "left_anti")
            changed = changed.unionByName(gone.withColumns({c: F.lit(0).cast("long") for c in SESSION[3:]}))
        merge.upsert(changed.withColumn("batch", F.lit(batch_id).cast("long")), f"{path}/sessions", SESSION[:2], ["batch"])
    finally:
        bounds.unpersist()


def start_sessions(decoded: DataFrame, path: str, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Keep a table of sessions at ``path`` current from a stream of decoded messages."""
    return carried.start(decoded, lambda batch, batch_id: merge_session_batch(batch, batch_id, path), checkpoint_path, available_now)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return merge.read_current(spark, f"{path}/sessions").where("messages > 0").select(*SESSION)
