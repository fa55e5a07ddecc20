"""Partitioned table writes: replace whole partitions, evolve the schema safely.

Plain Parquet has no transactional partition replace, so a load overwrites in
dynamic mode: only the partitions present in the new rows are replaced and every
other partition is left as it was. A partition whose rerun has no rows is
overwritten with an empty file, so it reads back empty.

New columns are accepted (older partitions read them as null); a column whose type
changed is refused before any file is written. The schema is recorded beside the table,
so neither a write nor a read has to look into every file for it.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


FORMATS = ("parquet", "orc", "delta")
_SCHEMA = "_schema"


class SchemaConflictError(ValueError):
    """A load would change the type of a column the table already has."""


def _recorded_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema that earlier loads recorded beside the table. Columns are only ever added, so the longest is the latest."""
    try:
        last = spark.read.schema("fields int, columns string").json(f"{path.rstrip('/')}/{_SCHEMA}").agg(F.max_by("columns", "fields")).first()[0]
    except AnalysisException:
        return None
    return T.StructType.fromJson(json.loads(last)) if last else None


def table_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of an existing table, or None when there is none yet."""
    try:
        return read_table(spark, path, fmt).schema
    except AnalysisException:
        return None


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by these sinks. Columns that older files lack are null. Only a table
    without a recorded schema has the schemas of all its files merged."""
    reader = spark.read.format(fmt)
    if fmt != "delta":
        recorded = _recorded_schema(spark, path)
        reader = reader.schema(recorded) if recorded else reader.option("mergeSchema", "true")
    return reader.load(path)


def type_conflicts(existing: T.StructType, incoming: T.StructType) -> list[tuple[str, str, str]]:
    """Columns present in both schemas whose types differ: (name, existing, incoming)."""
    old = {f.name: f.dataType for f in existing.fields}
    return [(f.name, old[f.name].simpleString(), f.dataType.simpleString())
            for f in incoming.fields if f.name in old and old[f.name] != f.dataType]


def check_compatible(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Refuse changed column types; record the schema when ``df`` brings new columns."""
    existing = table_schema(spark, path, fmt) or T.StructType()
    conflicts = type_conflicts(existing, df.schema)
    if conflicts:
        desc = ", ".join(f"{n}: {a} -> {b}" for n, a, b in conflicts)
        raise SchemaConflictError(f"refused: column types changed ({desc})")
    added = [field for field in df.schema.fields if field.name not in existing.names]
    if added and fmt != "delta":
        columns = T.StructType(existing.fields + added)
        (spark.createDataFrame([(len(columns), columns.json())], "fields int, columns string")
         .coalesce(1).write.mode("append").json(f"{path.rstrip('/')}/{_SCHEMA}"))


def _partition_value(v) -> str:
    return v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else str(v)


def replace_partitions(df: DataFrame, path: str, partition_col: str, *,
                       expect: Iterable | None = None, fmt: str = "parquet") -> None:
    """Replace the partitions of ``partition_col`` present in ``df``.

    ``expect`` names partitions this load is responsible for; any of them without
    rows in ``df`` is replaced by an empty partition, so an empty rerun empties it.
    Formats that can't hold typed columns in such a table are refused.
    """
    if fmt not in FORMATS:
        raise ValueError(f"a partitioned table can be {', '.join(FORMATS)}, not {fmt}")
    spark = df.sparkSession
    check_compatible(spark, df, path, fmt)
    expected = {_partition_value(v) for v in expect} if expect is not None else set()
    written = Observation("replaced_partitions")
    sep = "\u0001"
    rows = df.observe(written, F.concat_ws(sep, F.collect_set(F.col(partition_col).cast("string"))).alias("values")) \
        if expected else df
    # Rebalance on the partition column: adaptive execution packs each partition
    # into few files and splits an oversized one, instead of every task writing a
    # small file into every partition.
    (rows.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).format(fmt)
     .option("partitionOverwriteMode", "dynamic").save(path))
    if not expected:
        return
    # The set holds one value per partition written: bounded by the load's days.
    try:
        joined = written.get.get("values") or ""
        present = set(joined.split(sep)) if joined else set()
    except Py4JJavaError:
        # No metrics come back when the write saw no rows at all.
        present = {_partition_value(r[0]) for r in df.select(partition_col).distinct().collect()}
    empty_shape = spark.createDataFrame([], df.drop(partition_col).schema)
    if fmt == "delta":
        if missing := ", ".join(f"'{value}'" for value in sorted(expected - present)):
            df.limit(0).write.mode("overwrite").format(fmt).option("replaceWhere", f"{partition_col} in ({missing})").save(path)
        return
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda value: empty_shape.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{partition_col}={value}"),
                      sorted(expected - present)))


def purge_before(spark: SparkSession, path: str, partition_col: str, cutoff: dt.date) -> DataFrame:
    """Empty all partitions of days before ``cutoff``; returns each such day with the rows it held."""
    stored = read_table(spark, path)
    # One row per expired day: bounded by the calendar, not by the data.
    expired = stored.where(F.col(partition_col) < F.lit(cutoff)).groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows")).collect()
    if expired:
        replace_partitions(stored.where(F.lit(False)), path, partition_col, expect=[row[0] for row in expired])
    return spark.createDataFrame(expired, f"{partition_col} date, rows long")
