"""Row flags, row hash, path rule, conform and message decoding on small built rows."""

import math

import pytest
from pyspark.sql import functions as F

from lakestrata.functions.flags import with_row_flags
from lakestrata.functions.jsonfns import conforms_to_contract, decode_payload, quarantine_reason
from lakestrata.functions.paths import format_for_path, path_format
from lakestrata.plans import silver


def test_path_rule_python_and_column(spark):
    cases = {"x.json": "json", "/csv/part-0": "csv", "/json/x.parquet": "json", "/a/b.parquet": "parquet",
             "x.JSON": None, "/ndjson/a.jsonl": None, "x.txt": None}
    for path, fmt in cases.items():
        if fmt is None:
            with pytest.raises(ValueError):
                format_for_path(path)
        else:
            assert format_for_path(path) == fmt
    df = spark.createDataFrame([(p,) for p in cases], "p string")
    got = {r[0]: r[1] for r in df.select("p", path_format(F.col("p"))).collect()}
    assert got == cases


def test_flags_and_hash(spark):
    rows = [(None, None, None), ("", -1, -0.01), (" ", 0, 0.0), ("a", 1, float("nan")), ("5", None, 1.0),
            (None, 5, 2.0)]
    df = spark.createDataFrame(rows, "event_id string, timestamp long, amount double")
    out = with_row_flags(df).collect()
    assert [r["_dq_has_event_id"] for r in out] == [False, False, True, True, True, False]
    assert [r["_dq_has_timestamp"] for r in out] == [False, False, False, True, False, True]
    assert [r["_dq_amount_positive"] for r in out] == [True, False, True, True, True, True]
    assert out[0]["_dq_row_hash"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert out[4]["_dq_row_hash"] == out[5]["_dq_row_hash"]


def test_flags_on_text_columns_do_not_fail(spark):
    df = spark.createDataFrame([("a", "1.5", "x"), ("b", "-3", "-2")], "event_id string, timestamp string, amount string")
    out = with_row_flags(df).collect()
    assert [r["_dq_has_timestamp"] for r in out] == [True, False]
    assert [r["_dq_amount_positive"] for r in out] == [True, False]


def test_conform_ignores_case_and_spaces(spark):
    schema = ("event_id string, timestamp long, amount double, customer_id long, store_id long, product_id long, "
              "quantity int, currency string, payment_method string, channel string, attrs string, "
              "source_file string, partition_date date, landed_ts timestamp")
    rows = [(" AB\t", 1000, float("nan"), 1, 2, 3, 1, " eur ", " Card", "WEB ", None, "f", None, None),
            ("ab", 0, 1.5, 1, 2, 3, 1, "EUR", "card", "web", None, "f", None, None),
            ("   ", -5, None, None, None, None, None, "", " ", None, None, "f", None, None)]
    out = silver.conform(spark.createDataFrame(rows, schema)).collect()
    assert out[0]["event_id"] == out[1]["event_id"] == "ab"
    assert out[0]["currency"] == out[1]["currency"] == "EUR"
    assert out[0]["payment_method"] == "card" and out[0]["channel"] == "web"
    assert out[0]["amount"] is None and out[1]["event_time"] is None
    assert out[2]["event_id"] is None and out[2]["currency"] is None and out[2]["payment_method"] is None


def test_message_decoding_and_quarantine(spark):
    # Made-up message values for the test: valid, extra field, mistyped field, truncated, null, empty, junk.
    values = [b'{"event_id":"a","timestamp":1704067200000,"amount":1.5,"quantity":2}',
              b'{"event_id":"b","coupon":"X","amount":NaN}',
              b'{"event_id":"c","amount":"12.5","timestamp":"2024-01-01T00:00:00Z"}',
              b'{"event_id":"d","amo', None, b'', b'\xff\xfe\x00', b'[1,2]']
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "value binary")
    out = df.select(decode_payload(F.col("value")).alias("p"), quarantine_reason(F.col("value")).alias("r"),
                    conforms_to_contract(F.col("value")).alias("c")).collect()
    assert out[0]["p"]["event_id"] == "a" and out[0]["p"]["quantity"] == 2
    assert out[1]["p"]["event_id"] == "b" and math.isnan(out[1]["p"]["amount"])
    assert out[2]["p"]["event_id"] == "c" and out[2]["p"]["amount"] is None and out[2]["p"]["timestamp"] is None
    assert [r["r"] for r in out] == [None, None, None, "malformed", "null_value", "empty_value", "malformed",
                                     "malformed"]
    assert [r["c"] for r in out] == [True, True, False, False, False, False, False, False]
