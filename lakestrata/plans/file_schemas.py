"""Per-file schema checks of landed files against the transaction contract.

Each file's types are inferred from its own contents in one distributed pass per
format, not one scan per file:

* JSON lines: each line is parsed to a variant and ``schema_of_variant_agg``
  merges the line schemas per file;
* CSV: each column of each file gets the narrowest type every value casts to
  (BIGINT, then DOUBLE, then STRING), from per-file aggregates of cast tests;
* Parquet: the footer of each file is read inside a task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.schemas import BRONZE_CONTRACT
from lakestrata.session import ship_package

# Contract types in the spelling the per-file inference reports.
CONTRACT_TYPES = {"string": "STRING", "bigint": "BIGINT", "double": "DOUBLE", "int": "BIGINT"}


def _files(df: DataFrame) -> F.Column:
    return F.col("_metadata.file_path")


def json_file_types(spark: SparkSession, path: str) -> DataFrame:
    """(file, column, type) for every field seen in a file's JSON lines."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(_files(None).alias("file"), "value")
    parsed = lines.select("file", F.try_parse_json(F.regexp_replace(
        "value", r"(:\s*)[-+]?(NaN|Infinity)(\s*[,}])", "$10.5$3")).alias("v"))
    per_file = parsed.groupBy("file").agg(F.schema_of_variant_agg("v").alias("schema"))
    fields = F.regexp_extract_all(F.col("schema"), F.lit(r"(\w+): ([A-Z]+)"), 0)
    exploded = per_file.select("file", F.explode(fields).alias("f"))
    kind = F.split("f", ": ")[1]
    # Spark's JSON inference reads fractional numbers as DOUBLE, not DECIMAL.
    kind = F.when(kind.isin("DECIMAL", "FLOAT"), F.lit("DOUBLE")).otherwise(kind)
    return exploded.select("file", F.split("f", ": ")[0].alias("column"), kind.alias("type"))


def csv_file_types(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """(file, column, type): the narrowest of BIGINT, DOUBLE, STRING that every
    non-null value of the column in that file casts to."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (spark.read.option("recursiveFileLookup", "true").option("header", "true").option("escape", '"')
            .option("nullValue", "\\N").schema(schema).csv(path).select(_files(None).alias("file"), *columns))
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [F.count(v).alias(f"n_{c}"), F.count(v.try_cast("bigint")).alias(f"l_{c}"),
                 F.count(v.try_cast("double")).alias(f"d_{c}")]
    per_file = rows.groupBy("file").agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column"),
                      F.when(F.col(f"n_{c}") == F.col(f"l_{c}"), "BIGINT")
                      .when(F.col(f"n_{c}") == F.col(f"d_{c}"), "DOUBLE").otherwise("STRING").alias("type"))
             for c in columns]
    return per_file.select("file", F.inline(F.array(*pairs)))


def _footer_types(it):
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    names = {"int64": "BIGINT", "int32": "BIGINT", "double": "DOUBLE", "float": "DOUBLE", "string": "STRING",
             "large_string": "STRING"}
    for pdf in it:
        out = []
        for f in pdf["file"]:
            filesystem, p = pafs.FileSystem.from_uri(f)
            for field in pq.read_schema(p, filesystem=filesystem):
                out.append((f, field.name, names.get(str(field.type), str(field.type).upper())))
        yield pd.DataFrame(out, columns=["file", "column", "type"])


def parquet_file_types(spark: SparkSession, path: str) -> DataFrame:
    ship_package(spark)
    files = (spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(path)
             .select(F.col("path").alias("file")))
    return files.mapInPandas(_footer_types, "file string, column string, type string")


def check_file_types(file_types: DataFrame, contract: T.StructType = BRONZE_CONTRACT) -> DataFrame:
    """Per file: contract columns missing or inferred with another type, and the
    verdict. A file's column list is bounded by its header or footer."""
    per_file = file_types.groupBy("file").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "type"))).alias("types"))
    expected = [(f.name, CONTRACT_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString().upper()))
                for f in contract.fields]
    t = F.col("types")
    missing = F.array_compact(F.array(*[F.when(t[c].isNull(), F.lit(c)) for c, _ in expected]))
    mismatched = F.array_compact(F.array(*[
        F.when(t[c].isNotNull() & (t[c] != F.lit(e)), F.concat(F.lit(f"{c}:"), t[c])) for c, e in expected]))
    return per_file.select("file", missing.alias("missing_columns"), mismatched.alias("mismatched_columns"),
                           ((F.size(missing) == 0) & (F.size(mismatched) == 0)).alias("passed"))
