"""The five standard data-quality checks, evaluated together in one pass.

A check is declarative: aggregate measures over the table plus a verdict built
from them. All checks on a table go into a single ``agg`` (one scan), and the
one-row result is turned into result rows with ``inline``. A referential check
adds one left join of the counts per child key to the distinct parent keys, so every
child row is counted once. Verdicts use unrounded values; rates are reported to 6 decimals, hours
to 2, and a value equal to its threshold passes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.timefns import instant_micros, hours_since
from lakestrata.schemas import CHECK_RESULT_COLUMNS, SEVERITIES

INF = float("inf")


def _severity(s: str) -> str:
    if s not in SEVERITIES:
        raise ValueError(f"unknown severity {s!r}; expected one of {SEVERITIES}")
    return s


@dataclass
class Check:
    """One check: measures aggregated over the rows and a result built from them.

    ``measures`` maps a local name to an aggregate expression, a count or (named ``newest``) a maximum; ``result`` gets the
    aggregated columns by local name and returns (passed, metric_value, details).
    ``parent`` optionally names (child_key, parent DataFrame, parent_key) to join.
    """
    check_name: str
    severity: str
    threshold: float
    measures: dict[str, Callable[[], Column]]
    result: Callable[[dict[str, Column]], tuple[Column, Column, Column]]
    parent: tuple[str, DataFrame, str] | None = None
    static: tuple[bool, float, str] | None = None
    tag: str = field(default_factory=lambda: uuid.uuid4().hex[:8])


def schema_compliance(df_schema: T.StructType, contract: T.StructType) -> Check:
    """Every contract column exists with exactly the contract's type. Names are
    case-sensitive; extra columns, order and top-level nullability are ignored."""
    actual = {f.name: f.dataType for f in df_schema.fields}
    missing = sorted(f.name for f in contract.fields if f.name not in actual)
    mismatched = sorted(f"{f.name} ({f.dataType.simpleString()} expected, {actual[f.name].simpleString()} found)"
                        for f in contract.fields if f.name in actual and actual[f.name] != f.dataType)
    ok = not missing and not mismatched
    details = "the table has every required column in its required type"
    if not ok:
        parts = []
        if missing:
            parts.append("absent: " + ", ".join(missing))
        if mismatched:
            parts.append("of another type: " + ", ".join(mismatched))
        details = "; ".join(parts)
    return Check("schema_compliance", "critical", 1.0, {}, lambda m: (None, None, None),
                 static=(ok, 1.0 if ok else 0.0, details))


def null_rate(column: str, max_rate: float, severity: str = "critical") -> Check:
    """Share of rows where the column is SQL null; an empty table fails with 1.0."""
    def result(m):
        rows, nulls = m["rows"], m["nulls"]
        rate = F.try_divide(nulls.cast("double"), rows.cast("double"))
        passed = F.when(rows == 0, F.lit(False)).otherwise(rate <= F.lit(max_rate))
        metric = F.when(rows == 0, F.lit(1.0)).otherwise(F.round(rate, 6))
        details = F.when(rows == 0, F.lit("no rows to judge; look for a failed load")).otherwise(
            F.format_string("null in %d of %d rows, %.3f%%", nulls, rows, rate * 100))
        return passed, metric, details
    return Check(f"null_rate:{column}", _severity(severity), float(max_rate),
                 {"rows": lambda: F.count(F.lit(1)), "nulls": lambda: F.count_if(F.col(column).isNull())}, result)


def referential_integrity(child_key: str, parent: DataFrame, parent_key: str,
                          max_rate: float = 0.0005) -> Check:
    """Share of child rows whose key is null or matches no parent key; rows are
    counted, not keys, and an empty child passes with 0."""
    def result(m):
        rows, orphans = m["rows"], m["orphans"]
        rate = F.coalesce(F.try_divide(orphans.cast("double"), rows.cast("double")), F.lit(0.0))
        passed = rate <= F.lit(max_rate)
        details = F.format_string("%d rows point to no parent, %.3f%%", orphans, rate * 100)
        return passed, F.round(rate, 6), details
    return Check(f"referential_integrity:{child_key}→{parent_key}", "critical", float(max_rate),
                 {"rows": lambda: F.count(F.lit(1))}, result,
                 parent=(child_key, parent, parent_key))


def volume(expected_min: int, expected_max: int) -> Check:
    """Row count within [min, max]; always a warning, so it never blocks promotion."""
    def result(m):
        rows = m["rows"]
        passed = rows.between(expected_min, expected_max)
        details = F.format_string(f"%d rows, where {expected_min} to {expected_max} are usual", rows)
        return passed, rows.cast("double"), details
    return Check("volume_check", "warning", float(expected_max), {"rows": lambda: F.count(F.lit(1))}, result)


def freshness(column: str, max_hours: float, as_of: str | dt.datetime, kind: str = "timestamp") -> Check:
    """Hours from the newest value to ``as_of``; negative for a future value and
    +infinity when the column has no value. ``kind``: timestamp, date or epoch_ms."""
    as_of_us = instant_micros(as_of)

    def result(m):
        newest = m["newest"]
        hours = hours_since(newest, as_of_us, kind)
        age = F.when(newest.isNull(), F.lit(INF)).otherwise(hours)
        passed = age <= F.lit(float(max_hours))
        metric = F.when(newest.isNull(), F.lit(INF)).otherwise(F.round(hours, 2))
        details = F.when(newest.isNull(), F.lit(f"no row has a time; the limit is {max_hours} hours")).otherwise(
            F.format_string(f"newest time is %.1f hours old; the limit is {max_hours} hours", hours))
        return passed, metric, details
    return Check(f"freshness:{column}", "critical", float(max_hours), {"newest": lambda: F.max(column)}, result)


def run_checks(df: DataFrame, checks: Sequence[Check], table_name: str, layer: str, *,
               run_id: str | None = None, run_ts: dt.datetime | None = None,
               group_by: Sequence[str] = ()) -> DataFrame:
    """Evaluate the checks over ``df`` in one aggregate and return result rows.

    With ``group_by`` the checks are evaluated per group (for example per load
    day) and the group columns lead each result row.
    """
    measures = {f"m{i}_{name}": aggregate for i, chk in enumerate(checks) for name, aggregate in chk.measures.items()}
    parents = {i: chk.parent for i, chk in enumerate(checks) if chk.parent is not None}
    # Rows are first reduced to one per child key, so a hot key meets its parent once.
    measured = df.groupBy(*group_by, *[F.col(child_key).alias(f"_child_{i}") for i, (child_key, _, _) in parents.items()]).agg(
        F.count(F.lit(1)).alias("_rows"), *[aggregate().alias(name) for name, aggregate in measures.items()])
    totals = [F.max(name).alias(name) if name.endswith("_newest") else F.coalesce(F.sum(name), F.lit(0)).alias(name)
              for name in measures]
    for i, (_, parent, parent_key) in parents.items():
        keys = parent.select(F.col(parent_key).alias(f"_parent_{i}")).where(F.col(f"_parent_{i}").isNotNull()).distinct()
        measured = measured.join(keys, F.col(f"_child_{i}") == F.col(f"_parent_{i}"), "left")
        orphans = F.sum(F.when(F.col(f"_parent_{i}").isNull(), F.col("_rows")))
        totals.append(F.coalesce(orphans, F.lit(0)).alias(f"m{i}_orphans"))
    measured = measured.groupBy(*group_by).agg(*(totals or [F.sum("_rows").alias("_rows")]))

    structs = []
    for i, chk in enumerate(checks):
        if chk.static is not None:
            passed, metric, details = (F.lit(chk.static[0]), F.lit(chk.static[1]), F.lit(chk.static[2]))
        else:
            m = {name: F.col(f"m{i}_{name}") for name in (*chk.measures, *(["orphans"] if chk.parent else []))}
            passed, metric, details = chk.result(m)
        structs.append(F.struct(
            F.lit(chk.check_name).alias("check_name"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
            F.lit(chk.severity).alias("severity"),
            metric.cast("double").alias("metric_value"),
            F.lit(chk.threshold).cast("double").alias("threshold"),
            details.cast("string").alias("details"),
        ))
    exploded = measured.select(*group_by, F.inline(F.array(*structs)))
    if run_id is not None:
        run_id_col = F.lit(run_id)
    else:
        # Derived from the labels, the group and every measured value: rerunning on
        # the same rows gives the same run id (stored once), changed rows a new one.
        measured_cols = [c for c in measured.columns if c not in group_by]
        run_id_col = F.md5(F.concat_ws("|", F.lit(table_name), F.lit(layer),
                                       *[F.col(g).cast("string") for g in group_by],
                                       *[F.col(c).cast("string") for c in measured_cols]))
        exploded = measured.select(*group_by, run_id_col.alias("_run_id"), F.inline(F.array(*structs)))
        run_id_col = F.col("_run_id")
    run_ts_col = F.lit(run_ts) if run_ts is not None else F.current_timestamp()
    out = exploded.select(
        *group_by,
        run_id_col.alias("run_id"), "check_name", F.lit(table_name).alias("table_name"), F.lit(layer).alias("layer"),
        "passed", "severity", "metric_value", "threshold", "details", run_ts_col.cast("timestamp").alias("run_ts"))
    return out.select(*group_by, *CHECK_RESULT_COLUMNS)


def normalized_severity(c: Column | None = None) -> Column:
    return F.lower(F.trim(F.col("severity") if c is None else c))


def summarize_runs(results: DataFrame) -> DataFrame:
    """Per run: checks, passes, failures, critical failures, pass rate and the sorted
    details of critical failures. A run's rows are bounded by its check count."""
    sev = normalized_severity()
    crit_fail = (~F.col("passed")) & (sev == "critical")
    return (results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count_if(crit_fail).alias("critical_failures"),
        F.array_sort(F.collect_list(F.when(crit_fail, F.col("details")))).alias("critical_failure_details"),
    ).withColumn("pass_rate", F.coalesce(F.try_divide(F.col("passed").cast("double"), F.col("total_checks").cast("double")), F.lit(0.0)))
     .select("run_id", "total_checks", "passed", "failed", "critical_failures", "pass_rate", "critical_failure_details"))


def promotion_gate(results: DataFrame) -> DataFrame:
    """Per run: blocked when any critical check failed, with the failing check names."""
    sev = normalized_severity()
    crit_fail = (~F.col("passed")) & (sev == "critical")
    return results.groupBy("run_id").agg(
        F.min("table_name").alias("table_name"),
        F.min("layer").alias("layer"),
        F.coalesce(F.bool_or(crit_fail), F.lit(False)).alias("blocked"),
        F.array_sort(F.collect_set(F.when(crit_fail, F.col("check_name")))).alias("failed_critical_checks"),
    )
