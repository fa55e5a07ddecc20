"""Backfill, retention and the clustered rewrite keep rows whole and touch only their days."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakestrata.operators.zorder import rewrite_clustered
from lakestrata.plans import bronze


def _bronze(spark, data_dir, scratch):
    landed = spark.read.parquet(f"{data_dir}/odd/txn_landing.parquet")
    path = f"{scratch}/bronze"
    bronze.write_bronze(bronze.bronze_from_landed_table(landed), path)
    return landed, path


def _rows(df):
    return df.drop("_ingestion_ts")


def test_backfill_replaces_only_the_range(spark, data_dir, scratch):
    landed, path = _bronze(spark, data_dir, scratch)
    before = bronze.read_bronze(spark, path).cache()
    before.count()
    bronze.backfill(spark, landed, path, "2024-02-01", "2024-02-29")
    after = bronze.read_bronze(spark, path)
    assert _rows(after).exceptAll(_rows(before)).count() == 0 and _rows(before).exceptAll(_rows(after)).count() == 0
    outside = F.col("ingestion_date") < F.lit(dt.date(2024, 2, 1))
    assert after.where(outside).exceptAll(before.where(outside)).count() == 0
    bronze.backfill(spark, landed, path, "2024-02-01", "2024-02-29")
    assert bronze.read_bronze(spark, path).count() == landed.count()


def test_retention_keeps_whole_recent_days(spark, data_dir, scratch):
    landed, path = _bronze(spark, data_dir, scratch)
    report = bronze.purge_expired(spark, path, "2024-04-15", 90).collect()
    kept = bronze.read_bronze(spark, path)
    cutoff = dt.date(2024, 1, 16)
    assert kept.count() == landed.where(F.col("partition_date") >= F.lit(cutoff)).count()
    assert sum(r["rows"] for r in report) == landed.where(F.col("partition_date") < F.lit(cutoff)).count()


def test_clustered_rewrite_keeps_rows_and_bounds_files(spark, data_dir, scratch):
    _, path = _bronze(spark, data_dir, scratch)
    src = bronze.read_bronze(spark, path)
    target = f"{scratch}/clustered"
    rewrite_clustered(src, target, ["customer_id", "store_id"], "ingestion_date", 8)
    out = bronze.read_bronze(spark, target)
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    day_dirs = [d for d in glob.glob(f"{target}/ingestion_date=*") if os.path.isdir(d)]
    assert day_dirs
    for d in day_dirs:
        assert 1 <= len(glob.glob(f"{d}/*.parquet")) <= 8


def test_lookups_on_clustered_columns_open_few_files(spark, scratch):
    # Made-up sales: every tenth row belongs to customer 7, the others spread over many.
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, 7).otherwise(F.pmod(F.xxhash64("id"), F.lit(3000))).alias("customer_id"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(200)).alias("store_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")).alias("day"))
    rewrite_clustered(rows, scratch, ["customer_id", "store_id"], "day", 8)
    for d in glob.glob(f"{scratch}/day=*"):
        files = [pq.read_table(f, partitioning=None).to_pydict() for f in glob.glob(f"{d}/*.parquet")]
        assert len(files) == 8
        for column, most in (("customer_id", 2), ("store_id", 4)):
            spans = [(min(f[column]), max(f[column])) for f in files]
            assert max(sum(low <= v <= high for low, high in spans) for f in files for v in f[column]) <= most
