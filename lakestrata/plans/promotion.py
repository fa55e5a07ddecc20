"""Promotion from Bronze to Silver gated by the critical checks, and the daily chain.

A load day is promoted only when none of its critical checks fails: schema
compliance, the null rate of ``event_id`` and the rate of unknown shoppers.
Blocked days contribute nothing to Silver. Per-day checks of many days are one
grouped aggregate; the daily chain runs one day at a time and can be rerun.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.operators import checks as C
from lakestrata.operators.dedup import latest_per_key
from lakestrata.plans import bronze, gold, silver
from lakestrata.schemas import BRONZE_CONTRACT
from lakestrata.sinks import merge
from lakestrata.sinks.history import append_results
from lakestrata.sinks.partitions import read_table, replace_partitions, table_schema

log = logging.getLogger(__name__)

DAY = "partition_date"


def critical_checks(df: DataFrame, shoppers: DataFrame) -> list[C.Check]:
    return [
        C.schema_compliance(df.schema, BRONZE_CONTRACT),
        C.null_rate("event_id", 0.0001),
        C.referential_integrity("customer_id", shoppers, "shopper_id", 0.0005),
    ]


def blocked_days(results: DataFrame) -> DataFrame:
    """(day, blocked) per checked day; the table has one row per day."""
    crit_fail = (~F.col("passed")) & (C.normalized_severity() == "critical")
    return results.groupBy(DAY).agg(F.coalesce(F.bool_or(crit_fail), F.lit(False)).alias("blocked"))


@dataclass
class DailyPaths:
    bronze: str
    history: str
    silver: str
    beaten: str
    gold: str

    @classmethod
    def under(cls, work: str) -> "DailyPaths":
        return cls(f"{work}/bronze", f"{work}/dq_history", f"{work}/silver", f"{work}/silver_beaten", f"{work}/gold_daily")


def _event_dates(silver_rows: DataFrame) -> set[dt.date]:
    """Event dates of the rows: as many as the calendar has, not the data."""
    return {row[0] for row in silver_rows.select(F.to_date("event_time")).distinct().collect()}


def _replace(ids: DataFrame, rows: DataFrame, path: str) -> None:
    if merge.current_version(ids.sparkSession, path) is None:
        merge.write_version(rows, path, ["event_id"])
    else:
        merge.replace_keys(ids, rows, path, ["event_id"])


def promote(spark: SparkSession, checked: DataFrame, landed: DataFrame, shoppers: DataFrame,
            paths: DailyPaths) -> tuple[DataFrame, set[dt.date]]:
    """Check each load day, store the results, and let the rows of unblocked days replace what Silver holds of these days.

    ``checked`` holds the rows to check and ``landed`` the same days as landed. Silver keeps the
    latest version of each event id, so days may come in any order or again. Versions from other load
    days that lost to it are kept beside Silver: when a reloaded day no longer holds a row, the version before it
    returns, or the row goes if there is none. A blocked day changes nothing until it is promoted after a reload,
    and neither does a day without rows, as there is nothing to check.
    Returns (day, blocked) per day, and the event dates of all rows that were added, changed or removed.
    """
    # A few rows per load day, needed for the history and for the verdicts.
    results = C.run_checks(checked, critical_checks(checked, shoppers), "transactions", "bronze", group_by=[DAY]).cache()
    append_results(spark, results.drop(DAY), paths.history)
    verdicts = blocked_days(results).collect()
    days = spark.createDataFrame(verdicts, f"{DAY} date, blocked boolean")
    results.unpersist()
    promoted = [row[DAY] for row in verdicts if not row["blocked"]]
    versions = silver.daily_versions(landed.where(F.col(DAY).isin(promoted)))
    stored = merge.read_current(spark, paths.silver)
    touched = set()
    if stored is None:
        versions = versions.cache()
        ids = versions.select("event_id").distinct()
    else:
        reloaded = F.col(DAY).isin(promoted)
        beaten = merge.read_current(spark, paths.beaten)
        known = stored.unionByName(beaten)
        ids = versions.select("event_id").unionByName(known.where(reloaded).select("event_id")).distinct().cache()
        touched = _event_dates(stored.join(ids, "event_id", "left_semi"))
        # A run that stopped between the two writes below leaves a version in both tables.
        others = known.where(~reloaded).join(ids, "event_id", "left_semi").distinct()
        versions = versions.unionByName(others).cache()
    latest = latest_per_key(versions, ["event_id"], silver.LATEST_ORDER)
    touched |= _event_dates(latest)
    # One version per load day, so the day tells the latest from the others.
    _replace(ids, versions.join(latest.select("event_id", DAY), ["event_id", DAY], "left_anti").select(*versions.columns), paths.beaten)
    _replace(ids, latest, paths.silver)
    versions.unpersist()
    ids.unpersist()
    return days, touched


def promote_all_days(spark: SparkSession, landed: DataFrame, shoppers: DataFrame, work: str) -> DataFrame:
    """Promote every load day whose critical checks pass; returns Silver."""
    paths = DailyPaths.under(work)
    promote(spark, landed, landed, shoppers, paths)
    return merge.read_current(spark, paths.silver).select(*silver.SILVER_COLUMNS)


def run_days(spark: SparkSession, landed: DataFrame, shoppers: DataFrame, days, paths: DailyPaths) -> DataFrame:
    """The daily chain for a set of load days; returns (day, blocked) per day.

    Load the days into Bronze (replacing exactly their partitions), check each day
    and store its results, replace what Silver holds of the unblocked days, and recompute the Gold daily rows of every event date that gained or lost a row.
    One call for several days leaves the same tables as one call per day, and a rerun of
    a day finds everything in place and changes nothing.
    """
    ds = [bronze.as_date(d) for d in days]
    day_rows = landed.where(F.col(DAY).isin(ds))
    bronze.write_bronze(bronze.bronze_from_landed_table(day_rows), paths.bronze, ds)
    loaded = (bronze.read_bronze(spark, paths.bronze).where(F.col("ingestion_date").isin(ds))
              .withColumnRenamed("ingestion_date", DAY))
    verdicts, touched = promote(spark, loaded, day_rows, shoppers, paths)
    if touched:
        event_date = F.to_date("event_time")
        dates = touched - {None}
        affected = event_date.isin(list(dates))
        if None in touched:
            affected = affected | event_date.isNull()
        recomputed = gold.daily_metrics(merge.read_current(spark, paths.silver).where(affected))
        replace_partitions(recomputed, paths.gold, "event_date", expect=dates)
    log.info("load days %s..%s processed", min(ds) if ds else None, max(ds) if ds else None)
    return verdicts


def run_day(spark: SparkSession, landed: DataFrame, shoppers: DataFrame, day: str | dt.date,
            paths: DailyPaths) -> bool:
    """The daily chain for one load day (the load day is the argument); returns
    whether the day was promoted."""
    row = run_days(spark, landed, shoppers, [day], paths).first()
    return bool(row is not None and not row["blocked"])


def run_all_days(spark: SparkSession, landed: DataFrame, shoppers: DataFrame, work: str) -> DataFrame:
    """The daily chain over every load day of ``landed``; returns Gold."""
    paths = DailyPaths.under(work)
    # One entry per load day: bounded by the calendar.
    days = [r[0] for r in landed.select(DAY).distinct().orderBy(DAY).collect()]
    run_days(spark, landed, shoppers, days, paths)
    if table_schema(spark, paths.gold) is None:
        return gold.daily_metrics(silver.transactions(landed.where(F.lit(False))))
    return read_table(spark, paths.gold).select("event_date", "revenue", "transactions", "shoppers", "avg_amount")
