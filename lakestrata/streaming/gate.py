"""Promotion gated per micro-batch.

Every micro-batch of decoded messages is checked with the critical standard
checks (schema, null ids, unknown shoppers, freshness). The results go to the
history under a run id derived from the query and batch ids, and the batch's
conformed rows are written to Silver only when no critical check failed. Both
writes are keyed by the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestrata.operators import checks as C
from lakestrata.schemas import STREAM_BRONZE_CONTRACT
from lakestrata.sinks.history import append_results, read_history
from lakestrata.streaming.upserts import conform_messages


def gate_batch(batch: DataFrame, batch_id: int, shoppers: DataFrame, silver_path: str, history_path: str,
               query_name: str, as_of: str | None = None) -> bool:
    """Check one micro-batch, its age as of ``as_of`` or now, and write it when nothing critical fails."""
    spark = batch.sparkSession
    run_id = f"{query_name}-{batch_id}"
    checks = [
        C.schema_compliance(batch.schema, STREAM_BRONZE_CONTRACT),
        C.null_rate("event_id", 0.0001),
        C.referential_integrity("customer_id", shoppers, "shopper_id", 0.0005),
        C.freshness("event_time", 24.0, as_of or dt.datetime.now(dt.timezone.utc)),
    ]
    results = C.run_checks(batch, checks, "transactions_stream", "silver_gate", run_id=run_id)
    append_results(spark, results, history_path)
    stored = read_history(spark, history_path).where(F.col("run_id") == run_id)
    blocked = C.promotion_gate(stored).select("blocked").first()
    if blocked is not None and blocked[0]:
        return False
    conform_messages(batch).write.mode("overwrite").parquet(f"{silver_path.rstrip('/')}/batch_id={batch_id}")
    return True


def start_gated_promotion(decoded: DataFrame, shoppers: DataFrame, silver_path: str, history_path: str,
                          checkpoint_path: str, query_name: str = "stream_gate",
                          as_of: str | None = None, available_now: bool = False) -> StreamingQuery:
    writer = (decoded.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda b, i: gate_batch(b, i, shoppers, silver_path, history_path, query_name, as_of)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
