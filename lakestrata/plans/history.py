"""Reports over the stored history of check results.

Runs were sometimes appended twice, so identical rows count once (NaN equal to
NaN, as in grouping); severities are read trimmed and lower-cased and only
``critical`` blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.operators.checks import normalized_severity, promotion_gate, summarize_runs


def distinct_results(history: DataFrame) -> DataFrame:
    return history.distinct()


def summary_by_run(history: DataFrame) -> DataFrame:
    return summarize_runs(distinct_results(history))


def gate_by_run(history: DataFrame) -> DataFrame:
    return promotion_gate(distinct_results(history)).select(
        "run_id", "table_name", "layer", "blocked", "failed_critical_checks")


def run_ts_utc(c: F.Column) -> F.Column:
    """ISO-8601 text without a zone, read as UTC (the session zone is UTC)."""
    return F.to_timestamp(c)


def trend(history: DataFrame) -> DataFrame:
    """Daily pass rate per table and layer and its change from the previous day with
    results. The lag window runs over the per-day summary."""
    rows = distinct_results(history).withColumn("run_date", F.to_date(run_ts_utc(F.col("run_ts"))))
    daily = rows.groupBy("run_date", "table_name", "layer").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("passed")).alias("passed"))
    daily = daily.withColumn("pass_rate", F.col("passed") / F.col("checks"))
    w = Window.partitionBy("table_name", "layer").orderBy("run_date")
    return (daily.withColumn("prev_pass_rate", F.lag("pass_rate").over(w))
            .withColumn("pass_rate_change", F.col("pass_rate") - F.col("prev_pass_rate"))
            .select("run_date", "table_name", "layer", "checks", "passed", "pass_rate", "prev_pass_rate",
                    "pass_rate_change"))


def incidents(history: DataFrame) -> DataFrame:
    """Unbroken series of failures of each check, from the first failure to the pass that ends it.

    The window runs over one check's results, of which each run adds one.
    """
    check = ["table_name", "layer", "check_name"]
    in_order = Window.partitionBy(*check).orderBy("_at", "run_id", "passed")
    failed = F.col("passed") == F.lit(False)
    opens = failed & ~F.coalesce(F.lag(failed).over(in_order), F.lit(False))
    numbered = (distinct_results(history).withColumn("_at", run_ts_utc(F.col("run_ts")))
                .withColumn("_opens", opens.cast("int")).withColumn("incident", F.sum("_opens").over(in_order).cast("int")))
    return numbered.where(F.col("incident") > 0).groupBy(*check, "incident").agg(
        F.min(F.when(failed, F.col("_at"))).alias("opened_at"),
        F.max(F.when(failed, F.col("_at"))).alias("last_failed_at"),
        F.min(F.when(F.col("passed"), F.col("_at"))).alias("closed_at"),
        F.count_if(failed).alias("failures"),
        F.bool_or(failed & (normalized_severity() == "critical")).alias("critical"))
