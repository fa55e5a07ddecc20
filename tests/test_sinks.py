"""Partition replace, schema evolution, history appends and key upserts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakestrata.plans import bronze
from lakestrata.sinks.history import append_results, read_history
from lakestrata.sinks.partitions import SchemaConflictError, read_table, replace_partitions
from lakestrata.sources.files import read_source
from lakestrata.streaming import upserts as SU

SCHEMA = "event_id string, timestamp long, amount double"


def _day_rows(spark, day, n, extra=None):
    rows = [(f"{day}-{i}", 1000 + i, float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("ingestion_date", F.lit(day).cast("date"))
    return df.withColumn("coupon", F.lit(extra)) if extra is not None else df


def _counts(spark, path):
    return {str(r[0]): r[1] for r in read_table(spark, path).groupBy("ingestion_date").count().collect()}


def test_replace_only_its_days_and_empty_rerun(spark, scratch):
    path = f"{scratch}/bronze"
    replace_partitions(_day_rows(spark, "2024-01-01", 3), path, "ingestion_date", expect=["2024-01-01"])
    replace_partitions(_day_rows(spark, "2024-01-02", 4), path, "ingestion_date", expect=["2024-01-02"])
    replace_partitions(_day_rows(spark, "2024-01-01", 2), path, "ingestion_date", expect=["2024-01-01"])
    assert _counts(spark, path) == {"2024-01-01": 2, "2024-01-02": 4}
    replace_partitions(_day_rows(spark, "2024-01-01", 2), path, "ingestion_date", expect=["2024-01-01"])
    assert _counts(spark, path) == {"2024-01-01": 2, "2024-01-02": 4}
    empty = _day_rows(spark, "2024-01-01", 0)
    replace_partitions(empty, path, "ingestion_date", expect=[dt.date(2024, 1, 1)])
    assert _counts(spark, path) == {"2024-01-02": 4}


def test_added_column_reads_null_and_changed_type_is_refused(spark, scratch):
    path = f"{scratch}/bronze"
    replace_partitions(_day_rows(spark, "2024-01-01", 2), path, "ingestion_date")
    replace_partitions(_day_rows(spark, "2024-01-02", 2, extra="X"), path, "ingestion_date")
    df = read_table(spark, path)
    assert {r["ingestion_date"].isoformat(): r["coupon"] for r in df.collect()} == {"2024-01-01": None,
                                                                                    "2024-01-02": "X"}
    bad = _day_rows(spark, "2024-01-03", 1).withColumn("amount", F.col("amount").cast("string"))
    with pytest.raises(SchemaConflictError):
        replace_partitions(bad, path, "ingestion_date")
    assert "2024-01-03" not in _counts(spark, path)


def test_file_ingest_keeps_empty_strings_nan_and_nulls(spark, scratch):
    # Made-up landed rows for the test, with an empty id, a space id, NaN and nulls.
    rows = [("", 5, float("nan")), (" ", None, None), (None, 7, -1.0), ("a,b", 8, 2.5)]
    df = spark.createDataFrame(rows, SCHEMA)
    landing = f"{scratch}/landing"
    (df.write.option("header", True).option("escape", '"').option("nullValue", "\\N")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
        f"{landing}/dt=2024-01-05/csv"))
    df.write.json(f"{landing}/dt=2024-01-05/json")
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    for fmt in ["csv", "json"]:
        got = sorted(read_source(spark, f"{landing}/dt=2024-01-05/{fmt}", schema=schema, fmt=fmt).collect(),
                     key=lambda r: str(r[0]))
        assert sorted(map(str, [r[0] for r in got])) == sorted(map(str, [r[0] for r in rows]))
        by_id = {r[0]: r for r in got}
        assert by_id[""]["amount"] != by_id[""]["amount"]  # NaN survives
        assert by_id[" "]["timestamp"] is None
    report = bronze.ingest_load(spark, [(f"{landing}/dt=2024-01-05/json", "json")], f"{scratch}/bronze",
                                load_date="2024-01-05", schema=schema, landing_root=landing)
    assert report.source_rows == 4
    out = bronze.read_bronze(spark, f"{scratch}/bronze").collect()
    assert len(out) == 4 and all(r["_source_file"].startswith("/dt=2024-01-05/json/") for r in out)
    assert {r["ingestion_date"] for r in out} == {dt.date(2024, 1, 5)}


def test_history_append_is_once_per_run(spark, scratch, data_dir):
    hist = spark.read.parquet(f"{data_dir}/odd/dq_history.parquet")
    path = f"{scratch}/history"
    append_results(spark, hist, path)
    first = read_history(spark, path).count()
    append_results(spark, hist, path)
    stored = read_history(spark, path)
    assert stored.count() == first == hist.distinct().count()
    assert dict(stored.dtypes)["run_ts"] == "timestamp"


def test_a_day_of_changes_leaves_the_stored_shoppers_in_place(spark, scratch):
    path = f"{scratch}/state"
    noon = dt.datetime(2024, 1, 5, 12)
    snapshot = spark.range(50).selectExpr("id AS shopper_id", "'made up' AS full_name", "'a@mail.test' AS email", "'DE' AS country_code", "'regular' AS segment",
                                          "timestamp'2023-01-01' AS signup_ts", "timestamp'2023-01-01' AS updated_at", "true AS is_active")
    SU.seed_shopper_state(snapshot, path)
    stored = set(SU.read_shopper_state(spark, path).inputFiles())
    changes = spark.createDataFrame([(k, k, "d", noon, None) for k in range(40)], "change_seq long, shopper_id long, op string, committed_at timestamp, "
                                    "after struct<full_name: string, email: string, country_code: string, segment: string, is_active: boolean>")
    SU.merge_change_batch(changes, path)
    now = SU.read_shopper_state(spark, path)
    assert stored <= set(now.inputFiles()) and sorted(r.shopper_id for r in now.collect()) == list(range(40, 50))


def test_orc_load_keeps_other_days_and_text_formats_are_refused(spark, scratch):
    path = f"{scratch}/orc"
    replace_partitions(_day_rows(spark, "2024-01-01", 3), path, "ingestion_date", fmt="orc")
    replace_partitions(_day_rows(spark, "2024-01-02", 4), path, "ingestion_date", fmt="orc")
    counts = read_table(spark, path, "orc").groupBy("ingestion_date").count().collect()
    assert {str(r[0]): r[1] for r in counts} == {"2024-01-01": 3, "2024-01-02": 4}
    with pytest.raises(ValueError):
        replace_partitions(_day_rows(spark, "2024-01-03", 1), path, "ingestion_date", fmt="csv")


def test_load_refuses_files_outside_its_days_and_swapped_csv_columns(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    rows = spark.createDataFrame([("a", 1, 2.5)], SCHEMA)
    rows.write.json(f"{scratch}/in/undated")
    rows.write.json(f"{scratch}/in/dt=2024-01-05")
    for source, days in [("undated", None), ("dt=2024-01-05", ["2024-01-06"])]:
        with pytest.raises(ValueError):
            bronze.ingest_load(spark, [(f"{scratch}/in/{source}", "json")], f"{scratch}/out", days=days, schema=schema)
    rows.select("amount", "event_id", "timestamp").write.option("header", True).csv(f"{scratch}/in/csv")
    with pytest.raises(Exception, match="header"):
        read_source(spark, f"{scratch}/in/csv", schema=schema, fmt="csv").collect()


def test_empty_rerun_of_a_day_loads_no_rows(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    spark.createDataFrame([("a", 1, 2.5)], SCHEMA).write.json(f"{scratch}/full")
    spark.createDataFrame([], SCHEMA).write.json(f"{scratch}/empty")
    assert bronze.run_batch_ingestion(spark, f"{scratch}/full", f"{scratch}/t", "2024-01-05", "json", schema).source_rows == 1
    assert bronze.run_batch_ingestion(spark, f"{scratch}/empty", f"{scratch}/t", "2024-01-05", "json", schema).source_rows == 0
    assert bronze.read_bronze(spark, f"{scratch}/t").count() == 0
