"""The check-result history table: append-only, fixed schema, one copy per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.schemas import CHECK_RESULT
from lakestrata.sinks.partitions import read_table, table_schema


def with_result_schema(results: DataFrame) -> DataFrame:
    """Cast to the fixed result schema, so the stored types never depend on the values."""
    cols = []
    for f in CHECK_RESULT.fields:
        c = F.col(f.name)
        if f.name == "run_ts":
            src = dict((x.name, x.dataType) for x in results.schema.fields)[f.name]
            c = F.to_timestamp(c) if src.simpleString() == "string" else c.cast("timestamp")
        cols.append(c.cast(f.dataType).alias(f.name))
    return results.select(*cols)


def append_results(spark: SparkSession, results: DataFrame, history_path: str) -> DataFrame:
    """Append result rows whose run_id is not stored yet; identical rows are kept once.

    Returns the rows that were appended (lazily, from the written table).
    """
    rows = with_result_schema(results).distinct()
    if table_schema(spark, history_path) is not None:
        stored = read_table(spark, history_path).select("run_id").distinct()
        rows = rows.join(stored, "run_id", "left_anti")
    rows = rows.select(*[f.name for f in CHECK_RESULT.fields])
    rows.write.mode("append").parquet(history_path)
    return read_history(spark, history_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(CHECK_RESULT).parquet(history_path)
