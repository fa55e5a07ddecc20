"""Reading landed files: JSON lines, CSV and Parquet, with file lineage.

A load reads a directory tree recursively. The format is given explicitly or
taken from the path rule (see :mod:`lakestrata.functions.paths`). A given
schema is honoured by every format, so types never depend on inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.paths import format_for_path

# CSV convention of the landing zone: a header line, RFC 4180 quoting (a quote is
# escaped by doubling it), an unquoted empty field or \N is null, and a quoted
# empty field is the empty string. Columns are read by position, so a header that
# differs from the schema fails the load instead of swapping columns.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "escape": '"', "nullValue": "\\N", "mode": "PERMISSIVE"}
JSON_OPTIONS = {"mode": "PERMISSIVE"}


def read_source(spark: SparkSession, source_path: str | Sequence[str], schema: T.StructType | None = None,
                fmt: str | None = None, options: dict | None = None) -> DataFrame:
    """Read a tree of landed files.

    ``fmt`` overrides the path rule; without it a path matching no rule raises
    ``ValueError``. JSON without a schema is inferred and keeps malformed lines in
    ``_corrupt_record``; CSV without a schema infers types from the data.
    """
    paths = [source_path] if isinstance(source_path, str) else list(source_path)
    if fmt is None:
        fmt = format_for_path(paths[0])
    reader = spark.read.option("recursiveFileLookup", "true")
    if fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    elif fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
        if schema is None:
            reader = reader.option("inferSchema", "true")
    elif fmt != "parquet":
        raise ValueError(f"Unsupported source format: {fmt}")
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(paths)


def file_path() -> Column:
    """Path of the file each row was read from, as the scan reports it."""
    return F.col("_metadata.file_path")


def relative_source_file(landing_root: str | None) -> Column:
    """Lineage path of a row's file: its path below ``landing_root`` with a leading
    slash, or the full path when no root is given."""
    path = F.regexp_replace(file_path(), r"^file:(//)?", "")
    if landing_root is None:
        return path
    root = landing_root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):].lstrip("/")
        root = "/" + root
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)


def load_day_from_path(path: Column) -> Column:
    """The load day a landed file belongs to, from its ``dt=YYYY-MM-DD`` folder."""
    return F.to_date(F.nullif(F.regexp_extract(path, r"dt=(\d{4}-\d{2}-\d{2})", 1), F.lit("")))


def read_json_inferred(spark: SparkSession, source_path: str | Sequence[str], sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines without a given schema: types are inferred from the data and a line
    that does not parse stays as a row whose text is in ``_corrupt_record``."""
    return (spark.read.option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").option("samplingRatio", sampling_ratio)
            .json(source_path if isinstance(source_path, str) else list(source_path)))
