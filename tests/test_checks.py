"""The five standard checks, the summary and the gate on small built tables."""

import pytest
from pyspark.sql import types as T

from lakestrata.operators import checks as C

AS_OF = "2024-01-31T00:00:00Z"


def _one(spark, df, check):
    return C.run_checks(df, [check], "t", "bronze", run_id="r").collect()[0]


def test_schema_compliance(spark):
    contract = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    ok = spark.createDataFrame([(1, "a", 2.0)], "id long, name string, extra double")
    assert _one(spark, ok, C.schema_compliance(ok.schema, contract))["passed"]
    for ddl in ["id long", "id int, name string", "ID long, name string"]:
        bad = spark.createDataFrame([], ddl)
        r = _one(spark, bad, C.schema_compliance(bad.schema, contract))
        assert not r["passed"] and r["metric_value"] == 0.0


def test_null_rate(spark):
    df = spark.createDataFrame([(None,), ("a",), ("",), ("b",)], "c string")
    r = _one(spark, df, C.null_rate("c", 0.25))
    assert r["passed"] and r["metric_value"] == 0.25
    empty = spark.createDataFrame([], "c string")
    r = _one(spark, empty, C.null_rate("c", 0.25))
    assert not r["passed"] and r["metric_value"] == 1.0
    with pytest.raises(ValueError):
        C.null_rate("c", 0.1, severity="Critical")


def test_referential_integrity_counts_null_keys(spark):
    child = spark.createDataFrame([(1,), (None,), (3,), (3,)], "k long")
    parent = spark.createDataFrame([(1,), (None,)], "p long")
    r = _one(spark, child, C.referential_integrity("k", parent, "p", 0.5))
    assert not r["passed"] and r["metric_value"] == 0.75
    r = _one(spark, spark.createDataFrame([], "k long"), C.referential_integrity("k", parent, "p"))
    assert r["passed"] and r["metric_value"] == 0.0


def test_volume_is_a_warning(spark):
    got = []
    for n in [1, 2, 4, 5]:
        df = spark.range(n)
        r = _one(spark, df, C.volume(2, 4))
        got.append(r["passed"])
        assert r["severity"] == "warning" and r["threshold"] == 4.0
    assert got == [False, True, True, False]


def test_freshness(spark):
    df = spark.createDataFrame([(1706659200000 - 3_600_000,)], "ts long")  # one hour before as_of
    r = _one(spark, df, C.freshness("ts", 1.0, AS_OF, "epoch_ms"))
    assert r["passed"] and r["metric_value"] == 1.0
    future = spark.createDataFrame([(1706659200000 + 7_200_000,)], "ts long")
    r = _one(spark, future, C.freshness("ts", 1.0, AS_OF, "epoch_ms"))
    assert r["passed"] and r["metric_value"] == -2.0
    r = _one(spark, spark.createDataFrame([(None,)], "ts long"), C.freshness("ts", 1.0, AS_OF, "epoch_ms"))
    assert not r["passed"] and r["metric_value"] == float("inf")


def test_summary_and_gate(spark):
    schema = "run_id string, check_name string, table_name string, layer string, passed boolean, severity string"
    rows = [("w", "volume_check", "t", "b", False, "warning"), ("c", "null_rate:x", "t", "b", False, " Critical"),
            ("c", "null_rate:x", "t", "b", False, " Critical"), ("c", "volume_check", "t", "b", True, "warning"),
            ("u", "x", "t", "b", False, "warn")]
    df = spark.createDataFrame(rows, schema).withColumn("details", C.F.col("check_name"))
    gate = {r["run_id"]: r["blocked"] for r in C.promotion_gate(df).collect()}
    assert gate == {"w": False, "c": True, "u": False}
    summary = {r["run_id"]: r for r in C.summarize_runs(df.distinct()).collect()}
    assert summary["c"]["critical_failures"] == 1 and summary["c"]["pass_rate"] == 0.5
    assert summary["w"]["critical_failure_details"] == []


def test_fused_checks_equal_single_checks(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/txn_landing.parquet")
    shoppers = spark.read.parquet(f"{data_dir}/odd/shoppers.parquet")

    def make():
        return [C.null_rate("event_id", 0.0001), C.referential_integrity("customer_id", shoppers, "shopper_id"),
                C.volume(1, 10), C.freshness("timestamp", 24.0, "2024-04-01T00:00:00Z", "epoch_ms")]
    fused = {r["check_name"]: r["metric_value"] for r in C.run_checks(df, make(), "t", "b", run_id="r").collect()}
    single = {}
    for chk in make():
        single.update({r["check_name"]: r["metric_value"] for r in C.run_checks(df, [chk], "t", "b", run_id="r").collect()})
    assert fused == single
