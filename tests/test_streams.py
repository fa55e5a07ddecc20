"""Streaming jobs on a small message log written as several files."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from lakestrata.plans import messages
from lakestrata.schemas import MESSAGE_ENVELOPE
from lakestrata.sources.messages import stream_messages
from lakestrata.streaming import dedup as SD
from lakestrata.streaming import ingest as SI
from lakestrata.streaming import upserts as SU
from lakestrata.streaming import windows as SW

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up message batches for the test: (id, hour and minute of event time or None).
BATCHES = [
    [("a", (10, 0))],
    [("b", (20, 0))],
    [("c", (21, 0)), ("late_next", (12, 0)), ("b", (20, 0))],
    [("late_far", (1, 0)), ("ok", (20, 30)), ("nul", None)],
]


def _ms(hm):
    return int((DAY + dt.timedelta(hours=hm[0], minutes=hm[1])).timestamp() * 1000)


def _write_log(spark, folder):
    offset = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for event_id, hm in batch:
            payload = {"event_id": event_id, "amount": 1.0, "customer_id": 1}
            if hm is not None:
                payload["timestamp"] = _ms(hm)
            broker = DAY + dt.timedelta(hours=22, minutes=offset)
            rows.append(("transactions", 0, offset, broker, None, bytearray(json.dumps(payload).encode())))
            offset += 1
        spark.createDataFrame(rows, MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
        for f in os.listdir(folder):
            p = os.path.join(folder, f)
            if f.endswith(".parquet") and os.path.getmtime(p) > time.time() - 1:
                os.utime(p, (time.time() - 100 + i, time.time() - 100 + i))
        time.sleep(1.1)


def test_ingest_keeps_every_message_and_restart_adds_none(spark, scratch):
    log = f"{scratch}/log"
    _write_log(spark, log)
    out, chk = f"{scratch}/bronze", f"{scratch}/chk"
    for _ in range(2):
        q = SI.start_stream_ingestion(stream_messages(spark, log, max_files_per_batch=1), out, chk, available_now=True)
        q.awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 8
    assert [r["ingestion_date"] for r in rows if r["event_id"] == "nul"] == [None]
    batch = messages.decode(spark.read.parquet(log)).select("event_id", "event_time").collect()
    assert sorted(map(tuple, batch), key=str) == sorted(((r["event_id"], r["event_time"]) for r in rows), key=str)


def test_stream_dedup_and_windows_drop_late_rows(spark, scratch):
    log = f"{scratch}/log"
    _write_log(spark, log)
    decoded = SI.decode_stream(stream_messages(spark, log, max_files_per_batch=1), keep_position=True)
    q = SD.start_dedup(decoded, f"{scratch}/dedup", f"{scratch}/chk1", available_now=True)
    q.awaitTermination()
    ids = sorted(r["event_id"] for r in spark.read.parquet(f"{scratch}/dedup").collect())
    assert "late_far" not in ids and ids.count("b") == 1 and "late_next" in ids
    q = SW.start_windowed_metrics(SI.decode_stream(stream_messages(spark, log, max_files_per_batch=1)),
                                  f"{scratch}/win", f"{scratch}/chk2", available_now=True)
    q.awaitTermination()
    windows = {r["window_start"].hour: r["transactions"] for r in SW.read_windowed_metrics(spark, f"{scratch}/win").collect()}
    assert windows == {10: 1, 12: 1, 20: 3, 21: 1}  # the last ones are open still


def test_silver_upsert_is_independent_of_batching(spark, scratch):
    log = f"{scratch}/log"
    _write_log(spark, log)
    one = SI.decode_stream(stream_messages(spark, log), keep_position=True)
    q = SU.start_silver_upsert(one, f"{scratch}/s1", f"{scratch}/c1", available_now=True)
    q.awaitTermination()
    many = SI.decode_stream(stream_messages(spark, log, max_files_per_batch=1), keep_position=True)
    q = SU.start_silver_upsert(many, f"{scratch}/s2", f"{scratch}/c2", available_now=True)
    q.awaitTermination()
    a = sorted(SU.read_stream_silver(spark, f"{scratch}/s1").collect())
    b = sorted(SU.read_stream_silver(spark, f"{scratch}/s2").collect())
    assert a == b and len(a) == 6


def test_state_of_windows_does_not_grow_with_shuffle_partitions(spark, data_dir, scratch):
    log, out, chk = f"{scratch}/log", f"{scratch}/out", f"{scratch}/chk"
    spark.read.parquet(f"{data_dir}/odd/txn_messages.parquet").limit(50).write.parquet(log)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        SW.start_windowed_metrics(SI.decode_stream(stream_messages(spark, log)), out, chk, available_now=True).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([name for name in os.listdir(f"{chk}/state/0") if name.isdigit()]) == SW.STATE_PARTS
