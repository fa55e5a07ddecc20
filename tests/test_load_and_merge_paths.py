"""Load log, repaired messages, and files and messages merged into one Silver table."""

import datetime as dt
import json

from pyspark.sql import types as T

from lakestrata.plans import bronze, messages, unified
from lakestrata.schemas import LANDED_TRANSACTION, MESSAGE_ENVELOPE
from lakestrata.streaming import upserts

DAY = dt.date(2024, 2, 1)
NOON = dt.datetime(2024, 2, 1, 12)


def test_load_log_counts_each_day(spark, scratch):
    rows = [(f"e{k}", None, 1.0, 1, 1, 1, 1, "EUR", None, None, None, "/f", DAY + dt.timedelta(days=day)) for k, day in enumerate([0, 0, 0, 2])]
    schema = T.StructType([*LANDED_TRANSACTION, T.StructField("source_file", T.StringType()), T.StructField("partition_date", T.DateType())])
    landed = spark.createDataFrame(rows, schema)
    path, log = f"{scratch}/bronze", f"{scratch}/log"
    bronze.load_each_day(spark, landed, path, log, [DAY, DAY + dt.timedelta(days=2)])
    # Day 1 has no rows, and no load of day 5 finds any.
    for start, end in ((0, 2), (5, 5)):
        entries = bronze.reported_load(spark, landed, path, "backfill", DAY + dt.timedelta(days=start), DAY + dt.timedelta(days=end))
        bronze.append_load_log(spark, entries, log)
    found = sorted((r.load_kind, r.load_start.day, r.ingestion_date.day, r.source_rows, r.days_replaced, r.day_rows)
                   for r in spark.read.parquet(log).collect())
    assert found == [("backfill", 1, 1, 4, 3, 3), ("backfill", 1, 2, 4, 3, 0), ("backfill", 1, 3, 4, 3, 1), ("backfill", 6, 6, 0, 1, 0),
                     ("daily", 1, 1, 3, 1, 3), ("daily", 3, 3, 1, 1, 1)]
    assert bronze.read_bronze(spark, path).count() == 4


def test_only_readable_text_fields_are_repaired(spark):
    # Made-up message values for the test.
    values = [{"event_id": "a", "timestamp": " 2024-02-01T00:00:00.5Z ", "amount": 2}, {"timestamp": "2024-02-30T00:00:00Z", "amount": "-1.50"},
              {"timestamp": "2024-02-01 00:00:00", "amount": "NaN"}, {"timestamp": "2024-02-01T00:00:00Z", "amount": "7"},
              {"timestamp": 5, "amount": ""}, {"amount": "1e3"}, {"amount": None}]
    raw = [json.dumps(v).encode() for v in values] + [b'{"amount": "5"', b"", None]
    rows = [("t", 0, k, NOON, None, None if v is None else bytearray(v)) for k, v in enumerate(raw)]
    found = messages.repaired(spark.createDataFrame(rows, MESSAGE_ENVELOPE)).orderBy("offset").collect()
    start = int(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert [(r.offset, r.timestamp, r.amount, r.repaired_fields) for r in found] == [
        (0, start + 500, 2.0, ["timestamp"]), (1, None, -1.5, ["amount"]), (3, start, 7.0, ["timestamp", "amount"])]


def test_later_arrival_wins_whichever_path_runs_first(spark, scratch):
    columns = "event_id string, event_time timestamp, amount double, customer_id long, store_id long, product_id long, quantity int, currency string, payment_method string, channel string"

    def table(arrivals, amount, arrived):
        rows = [(i, NOON, amount, 1, 1, 1, 1, None, None, None, NOON + dt.timedelta(hours=h)) for i, h in arrivals.items()]
        return spark.createDataFrame(rows, f"{columns}, {arrived} timestamp")

    files = table({"tie": 0, "file later": 2, "file only": 0, "message later": 0}, 1.0, "landed_ts")
    stream = table({"tie": 0, "file later": 1, "message only": 0, "message later": 1}, None, "kafka_ts")
    steps = [lambda path: unified.upsert_from_files(files, path), lambda path: unified.upsert_from_messages(stream, path)]
    for name, order in (("a", steps), ("b", steps[::-1] + steps)):
        for step in order:
            step(f"{scratch}/{name}")
        rows = unified.read_unified(spark, f"{scratch}/{name}").collect()
        assert {r.event_id: (r.source, r.amount) for r in rows} == {
            "tie": ("batch", 1.0), "file later": ("batch", 1.0), "file only": ("batch", 1.0),
            "message later": ("stream", None), "message only": ("stream", None)} and len(rows) == 5


def test_replayed_repairs_replace_their_unrepaired_rows(spark, scratch):
    # Made-up messages: an amount sent as text turns out negative, valid, or is followed by a later message.
    def message(offset, event, amount):
        value = f'{{"event_id":"{event}","timestamp":1704067200000,"amount":{amount}}}'.encode()
        return ("t", 0, offset, dt.datetime(2024, 1, 1, 0, offset), None, bytearray(value))

    rows = [message(0, "only", '"-5.0"'), message(1, "again", 7.0), message(2, "again", '"-1"'), message(3, "good", '"3.5"'),
            message(4, "later", '"9"'), message(5, "later", 2.0), message(6, "other", 1.0)]
    envelopes = spark.createDataFrame(rows, MESSAGE_ENVELOPE)
    decoded = messages.decode(messages.decodable(envelopes))
    upserts.merge_silver_batch(decoded, scratch)
    for _ in range(2):
        upserts.replay_repaired(messages.repaired(envelopes), decoded, scratch)
        found = {r.event_id: r.amount for r in upserts.read_stream_silver(spark, scratch).collect()}
        assert found == {"again": 7.0, "good": 3.5, "later": 2.0, "other": 1.0}
