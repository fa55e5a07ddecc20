"""Bronze: every received transaction row, flagged and with lineage, by load day.

Bronze keeps bad rows and labels them. A load replaces exactly its own
``ingestion_date`` partitions, so a rerun adds no duplicates and leaves every
other day untouched; new columns are accepted and changed types refused.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.flags import FLAG_COLUMNS, HASH_COLUMN, with_row_flags
from lakestrata.schemas import LANDED_COLUMNS, LANDED_TRANSACTION
from lakestrata.sinks.partitions import purge_before, read_table, replace_partitions
from lakestrata.sources.files import load_day_from_path, read_source, relative_source_file

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("_ingestion_ts", "_source_file", "ingestion_date")
LOAD_LOG = ("load_kind string, load_start date, load_end date, ingestion_date date, source_rows long, days_replaced long, "
            "day_rows long")
BRONZE_COLUMNS = [*LANDED_COLUMNS, *FLAG_COLUMNS, HASH_COLUMN, *LINEAGE_COLUMNS]


def as_date(value: str | dt.date) -> dt.date:
    """A load date; text must be an ISO date (it is never pasted into a predicate)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def bronze_rows(df: DataFrame, *, source_file: Column, ingestion_date: Column,
                ingestion_ts: Column | None = None, data_columns: Sequence[str] | None = None) -> DataFrame:
    """Flags, row hash and lineage on top of the data columns; no row is dropped."""
    cols = list(data_columns) if data_columns is not None else list(LANDED_COLUMNS)
    extra = [c for c in df.columns if c not in cols and not c.startswith("_") and c not in
             ("source_file", "source_format", "partition_date", "landed_ts", "ingestion_date")]
    base = df.select(*[F.col(c) for c in cols + extra], source_file.alias("_source_file"),
                     ingestion_date.cast("date").alias("ingestion_date"))
    flagged = with_row_flags(base)
    return flagged.select(*cols, *extra, *FLAG_COLUMNS, HASH_COLUMN,
                          (ingestion_ts if ingestion_ts is not None else F.current_timestamp()).alias("_ingestion_ts"),
                          "_source_file", "ingestion_date")


def bronze_from_landed_table(landed: DataFrame, ingestion_ts: Column | None = None) -> DataFrame:
    """Bronze rows from a table of already-read landed rows that carries its own
    lineage (``source_file``) and load day (``partition_date``)."""
    return bronze_rows(landed, source_file=F.col("source_file"), ingestion_date=F.col("partition_date"),
                       ingestion_ts=ingestion_ts)


@dataclass
class LoadReport:
    days: list[dt.date]
    source_rows: int
    bronze_path: str


def _read_sources(spark: SparkSession, sources: Sequence[tuple[str, str]], schema: T.StructType,
                  landing_root: str | Sequence[str] | None) -> DataFrame:
    frames = []
    roots = landing_root if isinstance(landing_root, (list, tuple)) else [landing_root] * len(sources)
    for (path, fmt), root in zip(sources, roots):
        df = read_source(spark, path, schema=schema, fmt=fmt)
        frames.append(df.select(*[f.name for f in schema.fields],
                                relative_source_file(root).alias("_path")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _refuse_stray_files(files: list[str], days: list[dt.date] | None) -> None:
    """Raise for files that belong to no load day, or to none of ``days``."""
    wanted = None if days is None else {d.isoformat() for d in days}
    found = {f: re.search(r"dt=(\d{4}-\d{2}-\d{2})", f) for f in files}
    stray = sorted(f for f, day in found.items() if day is None or (wanted is not None and day[1] not in wanted))
    if stray:
        raise ValueError(f"{len(stray)} landed files are in no folder of a load day of this load, such as {stray[0]}")


def observed_rows(observation: Observation) -> int:
    """The row count that a write observed. A write of no files runs no task and has no metrics: 0 rows."""
    try:
        return int(observation.get["rows"])
    except Py4JJavaError:
        return 0


def ingest_load(spark: SparkSession, sources: Sequence[tuple[str, str]], bronze_path: str,
                load_date: str | dt.date | None = None, *, days: Iterable[str | dt.date] | None = None,
                schema: T.StructType = LANDED_TRANSACTION, landing_root: str | Sequence[str] | None = None,
                fmt: str = "parquet") -> LoadReport:
    """Load landed files into Bronze, replacing the load days' partitions.

    ``sources`` lists (path, format) pairs read with ``schema`` and that explicit
    format. With ``load_date`` every row belongs to that day; otherwise each file's
    day comes from its ``dt=YYYY-MM-DD`` folder, and ``days`` names the days the
    load is responsible for (any of them without rows ends up empty). A file whose
    folder names no day, or a day outside ``days``, fails the load before it writes.
    """
    expected = [as_date(d) for d in days] if days is not None else None
    if load_date is not None:
        expected = [as_date(load_date)]
    raw = _read_sources(spark, sources, schema, landing_root) if sources else None
    if raw is None:
        if expected:
            empty = spark.createDataFrame([], schema)
            bronze = bronze_rows(empty, source_file=F.lit(None).cast("string"),
                                 ingestion_date=F.lit(None).cast("date"), data_columns=[f.name for f in schema.fields])
            replace_partitions(bronze.where(F.lit(False)), bronze_path, "ingestion_date", expect=expected, fmt=fmt)
        return LoadReport(expected or [], 0, bronze_path)
    if load_date is None:
        _refuse_stray_files(raw.inputFiles(), expected)
    day = F.lit(expected[0]) if load_date is not None else load_day_from_path(F.col("_path"))
    obs = Observation("bronze_load")
    counted = raw.observe(obs, F.count(F.lit(1)).alias("rows"))
    bronze = bronze_rows(counted, source_file=F.col("_path"), ingestion_date=day,
                         data_columns=[f.name for f in schema.fields])
    replace_partitions(bronze, bronze_path, "ingestion_date", expect=expected, fmt=fmt)
    rows = observed_rows(obs)
    log.info("loaded %d source rows into %s for %s", rows, bronze_path, expected)
    return LoadReport(expected or [], rows, bronze_path)


def run_batch_ingestion(spark: SparkSession, source_path: str, bronze_path: str, partition_date: str | dt.date,
                        fmt: str | None = None, schema: T.StructType = LANDED_TRANSACTION,
                        landing_root: str | None = None, table_format: str = "parquet") -> LoadReport:
    """Load one day's landed files (one format) into its partition of Bronze, a table in ``table_format``."""
    from lakestrata.functions.paths import format_for_path
    return ingest_load(spark, [(source_path, fmt or format_for_path(source_path))], bronze_path,
                       load_date=partition_date, schema=schema, landing_root=landing_root, fmt=table_format)


def write_bronze(bronze: DataFrame, bronze_path: str, days: Iterable | None = None) -> None:
    replace_partitions(bronze, bronze_path, "ingestion_date", expect=days)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return read_table(spark, bronze_path)


def days_between(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    a, b = as_date(start), as_date(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def backfill(spark: SparkSession, landed: DataFrame, bronze_path: str, start: str | dt.date,
             end: str | dt.date) -> list[dt.date]:
    """Reload the load days ``start``..``end`` (inclusive) from ``landed`` rows in one
    job; each day is replaced as one partition, days outside the range are untouched,
    and a day of the range without rows is left empty."""
    days = days_between(start, end)
    rows = landed.where(F.col("partition_date").between(F.lit(days[0]), F.lit(days[-1])))
    write_bronze(bronze_from_landed_table(rows), bronze_path, days)
    return days


def reported_load(spark: SparkSession, landed: DataFrame, bronze_path: str, kind: str,
                  start: str | dt.date, end: str | dt.date) -> list[tuple]:
    """Reload the load days ``start``..``end`` and return one entry of the load log (``LOAD_LOG``) per day.

    An entry has the rows that the whole load read and those that Bronze holds for the day
    afterwards. A day without source rows is emptied and reported with 0 rows.
    """
    days = days_between(start, end)
    read = Observation("reported_load")
    rows = landed.where(F.col("partition_date").between(F.lit(days[0]), F.lit(days[-1]))).observe(read, F.count(F.lit(1)).alias("rows"))
    write_bronze(bronze_from_landed_table(rows), bronze_path, days)
    # One count per day of the load.
    held = dict(read_bronze(spark, bronze_path).where(F.col("ingestion_date").between(F.lit(days[0]), F.lit(days[-1])))
                .groupBy("ingestion_date").count().collect())
    return [(kind, days[0], days[-1], day, observed_rows(read), len(days), held.get(day, 0)) for day in days]


def load_each_day(spark: SparkSession, landed: DataFrame, bronze_path: str, log_path: str, days: Sequence[dt.date]) -> None:
    """Load every one of ``days`` on its own and append the loads to the load log.

    A load touches no other day, so eight run at a time. The first one goes alone, as it creates the table.
    """
    def load(day: dt.date) -> list[tuple]:
        return reported_load(spark, landed, bronze_path, "daily", day, day)

    with ThreadPoolExecutor(8) as pool:
        entries = [entry for load_entries in [*map(load, days[:1]), *pool.map(load, days[1:])] for entry in load_entries]
    append_load_log(spark, entries, log_path)


def append_load_log(spark: SparkSession, entries: list[tuple], log_path: str) -> None:
    spark.createDataFrame(entries, LOAD_LOG).coalesce(1).write.mode("append").parquet(log_path)


def retention_cutoff(as_of: str | dt.date, retention_days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=retention_days)


def retention_split(bronze: DataFrame, as_of: str | dt.date, retention_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """(kept, expired) Bronze rows: whole load days on or after ``as_of`` minus the
    retention are kept. The filter is on the partition column, so it prunes files."""
    cutoff = F.lit(retention_cutoff(as_of, retention_days))
    return bronze.where(F.col("ingestion_date") >= cutoff), bronze.where(F.col("ingestion_date") < cutoff)


def purge_expired(spark: SparkSession, bronze_path: str, as_of: str | dt.date, retention_days: int = 90) -> DataFrame:
    """Empty the expired load days of a Bronze table; returns one row per expired day
    with its row count (the report of what expired)."""
    return purge_before(spark, bronze_path, "ingestion_date", retention_cutoff(as_of, retention_days))
