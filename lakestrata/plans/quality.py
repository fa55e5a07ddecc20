"""Quality runs: the standard checks on a table, stored once, with summary and gate.

A run evaluates all its checks in one pass, appends the results to the history
under a fresh ``run_id`` (a run already stored is skipped), and derives the
summary and the promotion gate from the stored rows, so all three agree.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.operators import checks as C
from lakestrata.schemas import BRONZE_CONTRACT, CHECK_RESULT_COLUMNS
from lakestrata.sinks.history import append_results, read_history

log = logging.getLogger(__name__)

AS_OF = "2024-04-01T00:00:00Z"


@dataclass
class QualityRun:
    run_id: str
    results: DataFrame
    summary: DataFrame
    gate: DataFrame

    def blocked(self) -> bool:
        row = self.gate.select("blocked").first()
        return bool(row[0]) if row else False


def standard_checks(df: DataFrame, parent: DataFrame, *, contract: T.StructType = BRONZE_CONTRACT,
                    null_column: str = "event_id", max_null_rate: float = 0.0001,
                    child_key: str = "customer_id", parent_key: str = "shopper_id", max_orphan_rate: float = 0.0005,
                    volume_range: tuple[int, int] = (1000, 2_000_000), time_column: str = "timestamp",
                    time_kind: str = "epoch_ms", max_age_hours: float = 24.0, as_of: str = AS_OF) -> list[C.Check]:
    return [
        C.schema_compliance(df.schema, contract),
        C.null_rate(null_column, max_null_rate),
        C.referential_integrity(child_key, parent, parent_key, max_orphan_rate),
        C.volume(*volume_range),
        C.freshness(time_column, max_age_hours, as_of, time_kind),
    ]


def run_quality(spark: SparkSession, df: DataFrame, checks: Sequence[C.Check], table_name: str, layer: str,
                history_path: str, run_id: str | None = None, run_ts: dt.datetime | None = None) -> QualityRun:
    run_id = run_id or str(uuid.uuid4())
    results = C.run_checks(df, checks, table_name, layer, run_id=run_id, run_ts=run_ts)
    append_results(spark, results, history_path)
    stored = read_history(spark, history_path).where(F.col("run_id") == run_id).select(*CHECK_RESULT_COLUMNS)
    run = QualityRun(run_id, stored, C.summarize_runs(stored), C.promotion_gate(stored))
    totals, gate = run.summary.first(), run.gate.first()
    if totals and gate:
        log.info("quality run %s on %s/%s: %d checks, %d passed, %d failed (%d critical), pass rate %.3f", run_id, table_name,
                 layer, totals.total_checks, totals.passed, totals.failed, totals.critical_failures, totals.pass_rate)
        if gate.blocked:
            log.warning("promotion of %s/%s is blocked by %s", table_name, layer, ", ".join(gate.failed_critical_checks))
    return run
