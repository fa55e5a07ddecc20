"""Broker messages: decoding, quarantine, conformance and reconciliation with files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.jsonfns import conforms_to_contract, decode_payload, field_text, quarantine_reason
from lakestrata.functions.timefns import epoch_ms_to_timestamp, hours_since, instant_micros
from lakestrata.schemas import PAYLOAD_COLUMNS

UTC_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z\z"
PLAIN_NUMBER = r"^-?\d+(\.\d+)?\z"


def decode(envelopes: DataFrame) -> DataFrame:
    """Typed transaction fields of each message with its broker time (``kafka_ts``)
    and the event time taken from the epoch-millisecond timestamp."""
    return (envelopes
            .select(decode_payload(F.col("value")).alias("_p"), F.col("timestamp").alias("kafka_ts"),
                    "topic", "partition", "offset")
            .select("_p.*", "kafka_ts", "topic", "partition", "offset")
            .withColumn("event_time", epoch_ms_to_timestamp(F.col("timestamp"))))


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Messages whose value does not decode to a JSON object, with raw bytes and position."""
    reason = quarantine_reason(F.col("value"))
    return envelopes.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"), "key",
                            F.col("value").alias("raw_value"), reason.alias("reason")).where(F.col("reason").isNotNull())


def decodable(envelopes: DataFrame) -> DataFrame:
    """Messages that are not quarantined."""
    return envelopes.where(quarantine_reason(F.col("value")).isNull())


def repaired(envelopes: DataFrame) -> DataFrame:
    """Messages whose event time or amount came as text and can be read, decoded with those fields repaired.

    A time must be UTC (``2024-01-31T08:00:00Z``, up to milliseconds) and an amount a plain decimal
    number; any other text stays null. ``repaired_fields`` names what was repaired.
    """
    time, amount = field_text(F.col("value"), "timestamp"), field_text(F.col("value"), "amount")
    readable = decodable(envelopes).select(
        decode_payload(F.col("value")).alias("_p"), "topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"),
        F.when(time.rlike(UTC_TIME), F.unix_millis(F.try_to_timestamp(time))).alias("_timestamp"),
        F.when(amount.rlike(PLAIN_NUMBER), amount.cast("double")).alias("_amount"))
    fixed = {name: F.coalesce(f"_{name}", f"_p.{name}") for name in ("timestamp", "amount")}
    names = F.array_compact(F.array(*(F.when(F.col(f"_{name}").isNotNull(), F.lit(name)) for name in fixed)))
    return (readable.where("_timestamp is not null or _amount is not null")
            .select("topic", "partition", "offset", "kafka_ts",
                    *(fixed.get(name, F.col(f"_p.{name}")).alias(name) for name in PAYLOAD_COLUMNS), names.alias("repaired_fields")))


def conformance_by_topic(envelopes: DataFrame, target: float = 0.999) -> DataFrame:
    return envelopes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(conforms_to_contract(F.col("value"))).alias("conforming"),
    ).withColumn("conformance_rate", F.col("conforming") / F.col("messages")) \
     .withColumn("passed", F.col("conformance_rate") >= F.lit(target))


def freshness_by_partition(envelopes: DataFrame, as_of: str = "2024-04-01T00:00:00Z", max_hours: float = 24.0) -> DataFrame:
    """Per topic partition: messages, newest event time and its age at ``as_of``."""
    as_of_us = instant_micros(as_of)
    per = decode(envelopes).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.max("event_time").alias("newest_event_time"))
    hours = hours_since(F.col("newest_event_time"), as_of_us)
    age = F.when(F.col("newest_event_time").isNull(), F.lit(float("inf"))).otherwise(hours)
    return per.select("topic", "partition", "messages", "newest_event_time",
                      F.when(F.col("newest_event_time").isNull(), F.lit(float("inf"))).otherwise(F.round(hours, 2))
                      .alias("age_hours"),
                      (age <= F.lit(max_hours)).alias("passed"))


def _ids_with_max_amount(df: DataFrame, side: str) -> DataFrame:
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return (df.where(F.col("event_id").isNotNull() & (F.length("event_id") > 0))
            .groupBy("event_id").agg(F.max(amount).alias(f"{side}_amount"))
            .withColumn(f"_{side}", F.lit(True)))


def reconcile(landed: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Distinct ids seen in files only, on the topic only, or both; for ids on both,
    how many disagree on their largest valid amount."""
    batch = _ids_with_max_amount(landed, "batch")
    stream = _ids_with_max_amount(decode(envelopes), "stream")
    both = batch.join(stream, "event_id", "full_outer")
    category = (F.when(F.col("_batch") & F.col("_stream"), "both").when(F.col("_batch"), "batch_only")
                .otherwise("stream_only"))
    mismatch = F.col("_batch") & F.col("_stream") & ~F.col("batch_amount").eqNullSafe(F.col("stream_amount"))
    return both.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("event_ids"), F.count_if(F.coalesce(mismatch, F.lit(False))).alias("amount_mismatch"))


def unified_bronze(batch_bronze: DataFrame, stream_bronze: DataFrame) -> DataFrame:
    """Batch and stream Bronze rows as one table with a source label; nothing is deduplicated."""
    cols = PAYLOAD_COLUMNS
    b = batch_bronze.select(*cols, epoch_ms_to_timestamp(F.col("timestamp")).alias("event_time"), "ingestion_date",
                            F.lit("batch").alias("source"), F.col("_source_file").alias("ingested_from"))
    s = stream_bronze.select(*cols, "event_time", "ingestion_date", F.lit("stream").alias("source"),
                             F.col("_topic").alias("ingested_from"))
    return b.unionByName(s)
