"""Decoding of single messages; the payloads are made up for the tests."""

from pyspark.sql import functions as F

from lakestrata.functions.jsonfns import decode_payload, quarantine_reason
from lakestrata.functions.timefns import epoch_ms_to_timestamp
from lakestrata.streaming.dedup import dedup_within_watermark


def test_fields_of_another_type_are_null_and_agree_with_quarantine(spark):
    texts = ['{"event_id":"a","amount":1.5}', '{"event_id":123,"amount":"NaN"}', '{"event_id":{"x":1},"quantity":2}',
             '{"event_id":"a"} x', "", None]
    value = F.col("text").cast("binary")
    rows = (spark.createDataFrame([(t,) for t in texts], "text string")
            .select(decode_payload(value).alias("p"), quarantine_reason(value).alias("why")).collect())
    assert [(r.p.event_id, r.p.amount, r.p.quantity, r.why) for r in rows] == [
        ("a", 1.5, None, None), (None, None, None, None), (None, None, 2, None),
        (None, None, None, "malformed"), (None, None, None, "empty_value"), (None, None, None, "null_value")]


def test_time_out_of_range_is_null(spark):
    rows = spark.createDataFrame([(1_704_067_200_000,), (1_704_067_200_000_000_000,), (None,)], "ms long")
    assert [r[0] is None for r in rows.select(epoch_ms_to_timestamp(F.col("ms"))).collect()] == [False, True, True]


def test_messages_without_id_are_no_copies(spark, scratch):
    fields = "event_id string, event_time timestamp, topic string, partition int, offset long"
    rows = [("a", 0), ("a", 1), (None, 2), (None, 3)]
    (spark.createDataFrame([(e, o) for e, o in rows], "event_id string, offset long")
     .select("event_id", F.lit("2024-01-01").cast("timestamp").alias("event_time"), F.lit("t").alias("topic"),
             F.lit(0).alias("partition"), "offset").write.parquet(f"{scratch}/in"))
    stream = dedup_within_watermark(spark.readStream.schema(fields).parquet(f"{scratch}/in"))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint")
             .trigger(availableNow=True).start(f"{scratch}/out"))
    query.awaitTermination()
    kept = [r.event_id for r in spark.read.schema(fields).parquet(f"{scratch}/out").collect()]
    assert sorted(map(str, kept)) == ["None", "None", "a"]


def test_only_single_json_objects_decode(spark):
    # Made-up messages, several of them deliberately malformed.
    cases = {'{"event_id":"a","timestamp":5,"x":1,"x":2}': (None, "a", 5, None), '{"event_id":"a","event_id":"b"}': (None, "b", None, None),
             '{"amount":1,"z":[NaN,1]}': (None, None, None, 1.0), '{"amount":"NaN","event_id":7}': (None, None, None, None),
             '{"amount":1} x}': ("malformed", None, None, None), '{"amount":1},{"amount":2}': ("malformed", None, None, None),
             '{"amount":1}] [{"a":2}': ("malformed", None, None, None), "{'amount':1}": ("malformed", None, None, None)}
    value = F.col("text").cast("binary")
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", quarantine_reason(value).alias("r"), decode_payload(value).alias("p"))
    assert {r.text: (r.r, r.p.event_id if r.p else None, r.p.timestamp if r.p else None, r.p.amount if r.p else None) for r in rows.collect()} == cases
