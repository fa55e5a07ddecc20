"""Jobs on tables that are folders of several files, as a cluster writes them."""

import datetime as dt
import json

import pytest

from lakestrata.plans import runs

NOON = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)
LANDED = ("event_id string, timestamp long, amount double, customer_id long, store_id long, product_id long, quantity int, currency string, "
          "payment_method string, channel string, attrs string, source_file string, source_format string, partition_date date, landed_ts timestamp")
SHOPPERS = ("shopper_id long, full_name string, email string, country_code string, segment string, signup_ts timestamp, updated_at timestamp, "
            "is_active boolean")
CHANGES = ("change_seq long, shopper_id long, op string, committed_at timestamp, "
           "after struct<full_name: string, email: string, country_code: string, segment: string, is_active: boolean>")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up tables: four messages, of which one repeats an id and one has its amount as text, and one landed transaction."""
    folder = str(tmp_path_factory.mktemp("tables"))
    at = int(NOON.timestamp() * 1000)
    sent = [("e1", 5.0, 1), ("e2", 6.0, 2), ("e1", 5.0, 1), ("e3", "7.5", 1)]
    messages = [("transactions", 0, k, NOON, None, bytearray(json.dumps({"event_id": e, "timestamp": at, "amount": amount, "customer_id": c}).encode()))
                for k, (e, amount, c) in enumerate(sent)]
    landed = [("f1", at, 8.0, 1, 1, 1, 1, "EUR", "card", "app", None, "/dt=2024-01-05/json/a.json", "json", NOON.date(), NOON)]
    shoppers = [(k, f"Made Up {k}", f"{k}@mail.test", "DE", "regular", NOON, NOON, True) for k in (1, 2)]
    for name, rows, schema in (("txn_messages", messages, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"),
                               ("txn_landing", landed, LANDED), ("shoppers", shoppers, SHOPPERS), ("shopper_changes", [(1, 2, "d", NOON, None)], CHANGES)):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, column, wanted", [
    (runs.bronze_transactions_unified, "event_id", ["e1", "e1", "e2", "e3", "f1"]),
    (runs.stream_bronze_quality_run, "if(check_name = 'volume_check', metric_value, -1)", [-1, -1, -1, -1, 4]),
    (runs.message_repair_replay, "event_id", ["e3"]),
    (runs.shopper_erasure, "stream_rows", [1]),
    (runs.stream_dedup_within_watermark, "event_id", ["e1", "e2", "e3"]),
    (runs.stream_flagged_bronze, "concat(event_id, _dq_amount_positive)", ["e1true", "e1true", "e2true", "e3true"]),
    (runs.stream_gated_promotion, "check_name", ["freshness:event_time", "null_rate:event_id", "referential_integrity:customer_id→shopper_id", "schema_compliance"]),
    (runs.stream_ingest_bronze, "event_id", ["e1", "e1", "e2", "e3"]),
    (runs.stream_shopper_sessions, "customer_id", [1, 2]),
    (runs.stream_silver_upsert, "event_id", ["e1", "e2", "e3"]),
    (runs.unified_lakehouse_run, "event_id", ["e1", "e2", "e3", "f1"]),
])
def test_streams_read_every_file_of_a_table(spark, tables, job, column, wanted):
    assert sorted(r[0] for r in job(spark, tables).selectExpr(column).collect()) == wanted
