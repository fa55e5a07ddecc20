"""Runnable jobs: each takes a session and the folder of source tables
(``<tables_dir>/<name>.parquet``), runs one plan over the whole tables and
returns its result as a DataFrame. Tables the jobs write go to a fresh folder
below the cluster's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata import session as S
from lakestrata.operators import cdc as CDC
from lakestrata.operators import checks as C
from lakestrata.operators.zorder import rewrite_clustered
from lakestrata.plans import (approx, bronze, discovery, erasure, gold, history, landing, late_shoppers, messages, quality,
                              silver, unified)
from lakestrata.schemas import CHECK_RESULT_COLUMNS, SHOPPER_STATE_COLUMNS, SILVER_CONTRACT, STREAM_BRONZE_CONTRACT
from lakestrata.sinks import merge
from lakestrata.sinks.history import append_results, read_history
from lakestrata.sinks.partitions import purge_before, read_table, replace_partitions
from lakestrata.sources.messages import read_messages, stream_messages
from lakestrata.streaming import dedup as SD
from lakestrata.streaming import gate as SG
from lakestrata.streaming import ingest as SI
from lakestrata.streaming import monitor as SM
from lakestrata.streaming import upserts as SU
from lakestrata.streaming import orphans, sessions, silence
from lakestrata.streaming import windows as SW

AS_OF = "2024-04-01T00:00:00Z"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    S.use_utc(spark)
    return S.table(spark, tables_dir, name)


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    S.use_utc(spark)
    return read_messages(spark, f"{tables_dir.rstrip('/')}/txn_messages.parquet")


def _stream_path(tables_dir: str, name: str) -> str:
    """The path of a table for a file stream, which takes a single file only by a pattern. A table is one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    S.use_utc(spark)
    return stream_messages(spark, _stream_path(tables_dir, "txn_messages"), fmt="parquet")


def _change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (spark.readStream.schema(_t(spark, tables_dir, "shopper_changes").schema)
            .parquet(_stream_path(tables_dir, "shopper_changes")))


def _silver(spark, tables_dir) -> DataFrame:
    return silver.transactions(_t(spark, tables_dir, "txn_landing"))


def _silver_shoppers(spark, tables_dir) -> DataFrame:
    return silver.shoppers(_t(spark, tables_dir, "shoppers"), _t(spark, tables_dir, "shopper_changes"))


def _bronze_table(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Load Bronze from the landed rows (all load days in one job) and return its path."""
    path = f"{work}/bronze"
    landed = _t(spark, tables_dir, "txn_landing")
    bronze.write_bronze(bronze.bronze_from_landed_table(landed), path)
    return path


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Landing reports

def landing_file_manifest(spark, tables_dir):
    return landing.file_manifest(_t(spark, tables_dir, "txn_landing"))


def bronze_flag_profile(spark, tables_dir):
    return landing.flag_profile(_t(spark, tables_dir, "txn_landing"))


def late_arrival_profile(spark, tables_dir):
    return landing.late_arrival_profile(_t(spark, tables_dir, "txn_landing"))


def load_sla(spark, tables_dir):
    return landing.load_sla(_t(spark, tables_dir, "txn_landing"))


def null_rates_by_load_day(spark, tables_dir):
    return landing.null_rates_by_day(_t(spark, tables_dir, "txn_landing"))


def volume_by_load_day(spark, tables_dir):
    return landing.volume_by_day(_t(spark, tables_dir, "txn_landing"))


def load_day_drift(spark, tables_dir):
    return landing.drift(_t(spark, tables_dir, "txn_landing"))


def duplicate_hash_groups(spark, tables_dir):
    return landing.duplicate_groups(_t(spark, tables_dir, "txn_landing"))


def orphan_transactions(spark, tables_dir):
    """Writes the orphan rows to a quarantine table and returns it as written."""
    out = f"{S.work_path(spark, 'orphans')}/quarantine"
    landing.orphans(_t(spark, tables_dir, "txn_landing"), _t(spark, tables_dir, "shoppers"),
                    _t(spark, tables_dir, "shopper_changes")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def referential_integrity_suite(spark, tables_dir):
    return landing.referential_integrity_suite(
        _t(spark, tables_dir, "txn_landing"), _t(spark, tables_dir, "shoppers"), _t(spark, tables_dir, "stores"),
        _t(spark, tables_dir, "products"), _t(spark, tables_dir, "shopper_changes"))


# Bronze maintenance

def backfill_range(spark, tables_dir, start="2024-02-01", end="2024-02-29"):
    work = S.work_path(spark, "backfill")
    path = _bronze_table(spark, tables_dir, work)
    bronze.backfill(spark, _t(spark, tables_dir, "txn_landing"), path, start, end)
    return bronze.read_bronze(spark, path).select(*bronze.BRONZE_COLUMNS)


def bronze_load_report(spark, tables_dir, start="2024-02-01", end="2024-02-29"):
    """Loads every landed day on its own, then reloads ``start``..``end`` at once; returns the load log."""
    work = S.work_path(spark, "load_report")
    landed = _t(spark, tables_dir, "txn_landing")
    # One entry per load day: bounded by the calendar.
    days = [r[0] for r in landed.select("partition_date").distinct().orderBy("partition_date").collect()]
    bronze.load_each_day(spark, landed, f"{work}/bronze", f"{work}/load_log", days)
    bronze.append_load_log(spark, bronze.reported_load(spark, landed, f"{work}/bronze", "backfill", start, end), f"{work}/load_log")
    return spark.read.schema(bronze.LOAD_LOG).parquet(f"{work}/load_log")


def retention_purge(spark, tables_dir, as_of="2024-04-15", retention_days=90):
    """Expires old load days of Bronze, writes how many rows each held, and returns the rest."""
    work = S.work_path(spark, "retention")
    path = _bronze_table(spark, tables_dir, work)
    report = bronze.purge_expired(spark, path, as_of, retention_days)
    report.write.parquet(f"{work}/expired_days")
    return bronze.read_bronze(spark, path).select(*bronze.BRONZE_COLUMNS)


def clustered_rewrite(spark, tables_dir, columns=("customer_id", "store_id"), files_per_day=8):
    work = S.work_path(spark, "zorder")
    path = _bronze_table(spark, tables_dir, work)
    target = f"{work}/bronze_clustered"
    rewrite_clustered(bronze.read_bronze(spark, path), target, list(columns), "ingestion_date", files_per_day)
    return bronze.read_bronze(spark, target).select(*bronze.BRONZE_COLUMNS)


# Quality runs

def bronze_quality_run(spark, tables_dir):
    work = S.work_path(spark, "quality")
    path = _bronze_table(spark, tables_dir, work)
    df = bronze.read_bronze(spark, path)
    checks = quality.standard_checks(df, _t(spark, tables_dir, "shoppers"))
    run = quality.run_quality(spark, df, checks, "transactions", "bronze", f"{work}/dq_history")
    return run.results


def silver_quality_run(spark, tables_dir):
    work = S.work_path(spark, "quality_silver")
    df = _silver(spark, tables_dir)
    checks = quality.standard_checks(df, _silver_shoppers(spark, tables_dir), contract=SILVER_CONTRACT,
                                     null_column="amount", time_column="event_time", time_kind="timestamp")
    return quality.run_quality(spark, df, checks, "transactions", "silver", f"{work}/dq_history").results


def stream_bronze_quality_run(spark, tables_dir):
    work = S.work_path(spark, "quality_stream")
    df = _stream_bronze(spark, tables_dir, work)
    checks = quality.standard_checks(df, _t(spark, tables_dir, "shoppers"), contract=STREAM_BRONZE_CONTRACT,
                                     time_column="event_time", time_kind="timestamp")
    return quality.run_quality(spark, df, checks, "transactions_stream", "bronze", f"{work}/dq_history").results


def results_append(spark, tables_dir):
    work = S.work_path(spark, "history")
    path = f"{work}/dq_history"
    hist = _t(spark, tables_dir, "dq_history")
    append_results(spark, hist, path)
    append_results(spark, hist, path)
    return read_history(spark, path)


def summary_by_run(spark, tables_dir):
    return history.summary_by_run(_t(spark, tables_dir, "dq_history"))


def promotion_gate_by_run(spark, tables_dir):
    return history.gate_by_run(_t(spark, tables_dir, "dq_history"))


def quality_trend(spark, tables_dir):
    return history.trend(_t(spark, tables_dir, "dq_history"))


def quality_incidents(spark, tables_dir):
    return history.incidents(_t(spark, tables_dir, "dq_history"))


# Silver

def silver_quarantine_profile(spark, tables_dir):
    return silver.quarantine_profile(_t(spark, tables_dir, "txn_landing"))


def silver_filter(spark, tables_dir):
    """Writes every row with its verdict, valid rows in one partition for Silver and rejected
    rows with the flags they failed in the other; returns the table as written."""
    path = f"{S.work_path(spark, 'silver_filter')}/rows"
    split = silver.flag_split(_t(spark, tables_dir, "txn_landing"))
    split.write.partitionBy("is_valid").parquet(path)
    return spark.read.schema(split.schema).parquet(path).select(*split.columns)


def silver_conform(spark, tables_dir):
    return silver.conform(_t(spark, tables_dir, "txn_landing"))


def silver_dedup(spark, tables_dir):
    return silver.dedup_valid(_t(spark, tables_dir, "txn_landing"))


def silver_transactions(spark, tables_dir):
    """Builds Silver, writes it partitioned by UTC event date with rejected rows in
    quarantine, and returns the table as written."""
    work = S.work_path(spark, "silver")
    landed = _t(spark, tables_dir, "txn_landing")
    silver.rejected_rows(landed).write.mode("overwrite").parquet(f"{work}/quarantine")
    _write_silver(landed, f"{work}/silver")
    return spark.read.parquet(f"{work}/silver").select(*silver.SILVER_COLUMNS)


def _write_silver(landed: DataFrame, path: str) -> None:
    (silver.transactions(landed).withColumn("event_date", F.to_date("event_time")).hint("rebalance", "event_date")
     .write.mode("overwrite").partitionBy("event_date").parquet(path))


def silver_change_feed(spark, tables_dir):
    """Writes the feed partitioned by load day, replacing the days it holds, and returns it as written."""
    path = f"{S.work_path(spark, 'silver_feed')}/feed"
    feed = silver.change_feed(_t(spark, tables_dir, "txn_landing"))
    replace_partitions(feed, path, "load_date")
    return read_table(spark, path).select(*feed.columns)


def silver_retention_purge(spark, tables_dir, oldest_day="2024-02-15"):
    """Expires the event dates of Silver before ``oldest_day``, writes how many rows each held, and
    returns the rest. Gold tables are not touched, so they keep the metrics of expired dates."""
    work = S.work_path(spark, "silver_retention")
    _write_silver(_t(spark, tables_dir, "txn_landing"), f"{work}/silver")
    purge_before(spark, f"{work}/silver", "event_date", dt.date.fromisoformat(oldest_day)).write.parquet(f"{work}/expired_days")
    return read_table(spark, f"{work}/silver").select(*silver.SILVER_COLUMNS)


def silver_shoppers(spark, tables_dir):
    """Writes the Silver shopper table as a new version, replacing the previous state."""
    path = f"{S.work_path(spark, 'silver_shoppers')}/shoppers"
    merge.write_version(_silver_shoppers(spark, tables_dir), path, ["shopper_id"])
    return merge.read_current(spark, path)


def gated_promotion(spark, tables_dir):
    from lakestrata.plans import promotion
    work = S.work_path(spark, "promotion")
    landed = _t(spark, tables_dir, "txn_landing")
    return promotion.promote_all_days(spark, landed, _t(spark, tables_dir, "shoppers"), work)


def daily_lakehouse_run(spark, tables_dir):
    from lakestrata.plans import promotion
    work = S.work_path(spark, "daily")
    landed = _t(spark, tables_dir, "txn_landing")
    return promotion.run_all_days(spark, landed, _t(spark, tables_dir, "shoppers"), work)


# Change feed

def cdc_apply_shoppers(spark, tables_dir):
    work = S.work_path(spark, "shoppers")
    state = CDC.apply_changes(_t(spark, tables_dir, "shoppers"), _t(spark, tables_dir, "shopper_changes"))
    merge.write_version(state, f"{work}/shoppers", ["shopper_id"])
    return merge.read_current(spark, f"{work}/shoppers").select(*SHOPPER_STATE_COLUMNS)


def cdc_apply_incremental(spark, tables_dir):
    """Applies the feed one UTC commit day at a time, in ascending order. Each day is merged into the table the
    previous day left; the table's files are rewritten once in several days."""
    path = f"{S.work_path(spark, 'shoppers_daily')}/state"
    SU.seed_shopper_state(_t(spark, tables_dir, "shoppers"), path)
    # Changes are laid out by day once, so that a day's merge reads only its own.
    daily = f"{S.work_path(spark, 'changes_daily')}/changes"
    changes = _t(spark, tables_dir, "shopper_changes").withColumn("commit_date", F.to_date("committed_at"))
    changes.hint("rebalance", "commit_date").write.partitionBy("commit_date").parquet(daily)
    feed = spark.read.schema(changes.schema).parquet(daily)
    # One entry per commit day: bounded by the calendar, not by the feed's size.
    for day in [r[0] for r in feed.select("commit_date").distinct().orderBy("commit_date").collect()]:
        SU.merge_change_batch(feed.where(F.col("commit_date") == F.lit(day)).drop("commit_date"), path)
    return SU.read_shopper_state(spark, path)


def shopper_history(spark, tables_dir):
    return CDC.version_history(_t(spark, tables_dir, "shoppers"), _t(spark, tables_dir, "shopper_changes"))


def cdc_feed_validation(spark, tables_dir):
    """Writes invalid changes to a quarantine table; returns every change's verdict."""
    verdicts = CDC.validate_feed(_t(spark, tables_dir, "shopper_changes"), _t(spark, tables_dir, "shoppers"))
    verdicts.where(~F.col("is_valid")).write.mode("overwrite").parquet(
        f"{S.work_path(spark, 'cdc_validation')}/quarantine")
    return verdicts


def cdc_feed_audit(spark, tables_dir):
    return CDC.feed_audit(_t(spark, tables_dir, "shopper_changes"), _t(spark, tables_dir, "shoppers"))


def stream_cdc_upsert(spark, tables_dir):
    work = S.work_path(spark, "stream_cdc")
    q = SU.start_change_upsert(_change_stream(spark, tables_dir), _t(spark, tables_dir, "shoppers"), f"{work}/state", f"{work}/checkpoint",
                               available_now=True)
    _await(q)
    return SU.read_shopper_state(spark, f"{work}/state")


# Gold

def gold_daily_metrics(spark, tables_dir):
    """Writes the Gold daily table, replacing the event dates it recomputes."""
    path = f"{S.work_path(spark, 'gold_daily')}/gold_daily"
    replace_partitions(gold.daily_metrics(_silver(spark, tables_dir)), path, "event_date")
    return read_table(spark, path).select("event_date", "revenue", "transactions", "shoppers", "avg_amount")


def gold_store_daily_metrics(spark, tables_dir):
    return gold.store_daily_metrics(_silver(spark, tables_dir), _t(spark, tables_dir, "stores"))


def gold_shopper_lifetime(spark, tables_dir):
    return gold.shopper_lifetime(_silver(spark, tables_dir))


def gold_segment_revenue_as_of(spark, tables_dir):
    """Writes the Gold table and returns it as written."""
    path = f"{S.work_path(spark, 'gold_segments')}/segment_revenue"
    versions = CDC.version_history(_t(spark, tables_dir, "shoppers"), _t(spark, tables_dir, "shopper_changes"))
    gold.segment_revenue_as_of(_silver(spark, tables_dir), versions).write.parquet(path)
    return spark.read.parquet(path)


def gold_top_products_daily(spark, tables_dir):
    return gold.top_products_daily(_silver(spark, tables_dir))


def gold_also_bought(spark, tables_dir):
    """Writes the Gold table and returns it as written."""
    return S.stored(gold.also_bought(_silver(spark, tables_dir), _t(spark, tables_dir, "shoppers")), "gold-also-bought")


def gold_category_region_revenue(spark, tables_dir):
    return gold.category_region_revenue(_silver(spark, tables_dir), _t(spark, tables_dir, "stores"),
                                        _t(spark, tables_dir, "products"))


def gold_dim_store(spark, tables_dir):
    return gold.dim_store(_t(spark, tables_dir, "stores"))


def gold_dim_product(spark, tables_dir):
    return gold.dim_product(_t(spark, tables_dir, "products"))


def gold_dim_shopper(spark, tables_dir):
    return gold.dim_shopper(_silver_shoppers(spark, tables_dir))


def gold_star_fact(spark, tables_dir):
    """Writes the fact table partitioned by date_key and returns it as written."""
    path = f"{S.work_path(spark, 'gold_fact')}/fact"
    fact = gold.star_fact(_silver(spark, tables_dir), _silver_shoppers(spark, tables_dir),
                          _t(spark, tables_dir, "stores"), _t(spark, tables_dir, "products"))
    fact.hint("rebalance", "date_key").write.mode("overwrite").partitionBy("date_key").parquet(path)
    return spark.read.parquet(path).select("event_id", "date_key", "shopper_key", "store_key", "product_key",
                                           "amount", "quantity")


def late_shopper_fact_repair(spark, tables_dir):
    """Builds the fact table with the shoppers of the snapshot, catches up on the change feed and returns what changed."""
    path = S.work_path(spark, "late_shoppers")
    late_shoppers.build_facts(_silver(spark, tables_dir), _t(spark, tables_dir, "shoppers"), _t(spark, tables_dir, "stores"),
                              _t(spark, tables_dir, "products"), path)
    return late_shoppers.repair_facts(_t(spark, tables_dir, "shopper_changes"), path)


def shopper_erasure(spark, tables_dir):
    """Builds the tables that hold shopper ids, erases deleted shoppers from each and returns the erasure log."""
    work = S.work_path(spark, "erasure")
    changes = _t(spark, tables_dir, "shopper_changes")
    _write_silver(_t(spark, tables_dir, "txn_landing"), f"{work}/silver")
    _bronze_table(spark, tables_dir, work)
    versions = CDC.version_history(_t(spark, tables_dir, "shoppers"), changes)
    replace_partitions(versions.withColumn("bucket", F.pmod(F.xxhash64("shopper_id"), F.lit(64)).cast("int")), f"{work}/history", "bucket")
    replace_partitions(messages.quarantine(_envelopes(spark, tables_dir)).withColumn("day", F.to_date("kafka_ts")), f"{work}/quarantine", "day")
    erased = S.stored(erasure.deleted_shoppers(changes), "deleted-shoppers")
    stream = _stream_bronze(spark, tables_dir, work)

    def kept(name):
        return read_table(spark, f"{work}/{name}")

    log = erasure.erasure_log(erased, {
        "bronze_rows": erasure.erase(kept("bronze"), erased, f"{work}/bronze", "ingestion_date"),
        "stream_rows": erasure.erase(stream, erased, f"{work}/bronze_stream_erased", "ingestion_date", copy=True),
        "silver_rows": erasure.erase(kept("silver"), erased, f"{work}/silver", "event_date"),
        "history_versions": erasure.erase(kept("history"), erased, f"{work}/history", "bucket", owner=F.col("shopper_id")),
        "quarantined_messages": erasure.erase(kept("quarantine"), erased, f"{work}/quarantine", "day",
                                              owner=erasure.id_in_text(F.col("key")))})
    log.write.mode("append").parquet(f"{work}/erasure_log")
    return spark.read.parquet(f"{work}/erasure_log")


# Messages

def message_quarantine(spark, tables_dir):
    """Writes undecodable messages to a quarantine table, and the others decoded to Bronze;
    returns the quarantine as written."""
    work = S.work_path(spark, "message_quarantine")
    envelopes = _envelopes(spark, tables_dir)
    messages.quarantine(envelopes).write.parquet(f"{work}/quarantine")
    messages.decode(messages.decodable(envelopes)).write.parquet(f"{work}/bronze")
    return spark.read.parquet(f"{work}/quarantine")


def conformance_by_topic(spark, tables_dir):
    return messages.conformance_by_topic(_envelopes(spark, tables_dir))


def freshness_by_topic_partition(spark, tables_dir):
    return messages.freshness_by_partition(_envelopes(spark, tables_dir), AS_OF)


def batch_stream_reconciliation(spark, tables_dir):
    return messages.reconcile(_t(spark, tables_dir, "txn_landing"), _envelopes(spark, tables_dir))


def _stream_bronze(spark, tables_dir, work, with_flags=False) -> DataFrame:
    path = f"{work}/bronze_stream"
    q = SI.start_stream_ingestion(_message_stream(spark, tables_dir), path, f"{work}/checkpoint",
                                  with_flags=with_flags, available_now=True)
    _await(q)
    cols = SI.STREAM_BRONZE_COLUMNS + (["_dq_has_event_id", "_dq_has_timestamp", "_dq_amount_positive",
                                        "_dq_row_hash"] if with_flags else [])
    return spark.read.parquet(path).select(*cols)


def stream_ingest_bronze(spark, tables_dir):
    return _stream_bronze(spark, tables_dir, S.work_path(spark, "stream_bronze"))


def stream_flagged_bronze(spark, tables_dir):
    return _stream_bronze(spark, tables_dir, S.work_path(spark, "stream_bronze_flags"), with_flags=True)


def bronze_transactions_unified(spark, tables_dir):
    work = S.work_path(spark, "unified")
    batch = bronze.read_bronze(spark, _bronze_table(spark, tables_dir, work))
    return messages.unified_bronze(batch, _stream_bronze(spark, tables_dir, work))


def stream_windowed_metrics(spark, tables_dir):
    """Streams the topic into hourly windows, and returns them with those still open at its end."""
    work = S.work_path(spark, "stream_windows")
    decoded = SI.decode_stream(_message_stream(spark, tables_dir), keep_position=True).drop("value")
    _await(SW.start_ordered_metrics(decoded, f"{work}/windows", f"{work}/checkpoint", available_now=True))
    return SW.read_ordered_metrics(spark, f"{work}/windows")


def stream_silence_alerts(spark, tables_dir):
    work = S.work_path(spark, "stream_silence")
    _await(silence.start_silence_watch(_message_stream(spark, tables_dir), f"{work}/watch", f"{work}/checkpoint", available_now=True))
    return silence.read_silences(spark, f"{work}/watch")


def stream_orphan_resolution(spark, tables_dir):
    work = S.work_path(spark, "stream_orphans")
    decoded = SI.decode_stream(_message_stream(spark, tables_dir), keep_position=True)
    _await(orphans.start_orphan_resolution(decoded, _change_stream(spark, tables_dir), _t(spark, tables_dir, "shoppers"),
                                           f"{work}/orphans", f"{work}/checkpoint", available_now=True))
    return orphans.read_orphans(spark, f"{work}/orphans")


def stream_shopper_sessions(spark, tables_dir):
    work = S.work_path(spark, "stream_sessions")
    decoded = SI.decode_stream(_message_stream(spark, tables_dir))
    _await(sessions.start_sessions(decoded, f"{work}/sessions", f"{work}/checkpoint", available_now=True))
    return sessions.read_sessions(spark, f"{work}/sessions")


def stream_freshness_monitor(spark, tables_dir):
    work = S.work_path(spark, "monitor")
    decoded = SI.decode_stream(_message_stream(spark, tables_dir), keep_position=True)
    _await(SM.start_partition_monitor(decoded, f"{work}/monitor", f"{work}/checkpoint", available_now=True))
    return SM.read_partition_monitor(spark, f"{work}/monitor")


def _stream_silver(spark, tables_dir, work) -> str:
    """Build Silver from the message stream and return its path."""
    decoded = SI.decode_stream(_message_stream(spark, tables_dir), keep_position=True)
    _await(SU.start_silver_upsert(decoded, f"{work}/silver", f"{work}/checkpoint_silver", available_now=True))
    return f"{work}/silver"


def stream_silver_upsert(spark, tables_dir):
    return SU.read_stream_silver(spark, _stream_silver(spark, tables_dir, S.work_path(spark, "stream_silver")))


def message_repair_replay(spark, tables_dir):
    """Repairs messages whose time or amount is text, replays them into the stream's Silver table and
    returns them."""
    work = S.work_path(spark, "repair")
    path = _stream_silver(spark, tables_dir, work)
    envelopes = _envelopes(spark, tables_dir)
    messages.repaired(envelopes).write.parquet(f"{work}/repaired")
    repaired = spark.read.parquet(f"{work}/repaired")
    SU.replay_repaired(repaired, messages.decode(messages.decodable(envelopes)), path)
    return repaired


def unified_lakehouse_run(spark, tables_dir):
    """Loads both Bronze tables, merges files and messages into one Silver table, writes its Gold daily
    metrics and returns the Silver table."""
    work = S.work_path(spark, "unified_run")
    _bronze_table(spark, tables_dir, work)
    _stream_bronze(spark, tables_dir, work)
    path = f"{work}/silver_unified"
    unified.upsert_from_files(_silver(spark, tables_dir), path)
    unified.upsert_from_messages(SU.read_stream_silver(spark, _stream_silver(spark, tables_dir, work)), path)
    rows = unified.read_unified(spark, path)
    replace_partitions(gold.daily_metrics(rows), f"{work}/gold_daily", "event_date")
    return rows


def stream_dedup_within_watermark(spark, tables_dir):
    work = S.work_path(spark, "stream_dedup")
    decoded = SI.decode_stream(_message_stream(spark, tables_dir), keep_position=True).drop("value")
    _await(SD.start_dedup(decoded, f"{work}/dedup", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/dedup")


def stream_gated_promotion(spark, tables_dir):
    work = S.work_path(spark, "stream_gate")
    decoded = SI.decode_stream(_message_stream(spark, tables_dir), keep_position=True).drop("value")
    q = SG.start_gated_promotion(decoded, _t(spark, tables_dir, "shoppers"), f"{work}/silver", f"{work}/dq_history",
                                 f"{work}/checkpoint", as_of=AS_OF, available_now=True)
    _await(q)
    return read_history(spark, f"{work}/dq_history").select(*CHECK_RESULT_COLUMNS)


# Approximate

def approx_daily_distinct_shoppers(spark, tables_dir):
    return approx.daily_distinct_shoppers(_silver(spark, tables_dir))


def approx_amount_quantiles(spark, tables_dir):
    return approx.amount_quantiles(_silver(spark, tables_dir))


def approx_orphan_rate(spark, tables_dir):
    return approx.orphan_rate_estimate(_t(spark, tables_dir, "txn_landing"), _t(spark, tables_dir, "shoppers"))


def approx_top_shoppers(spark, tables_dir):
    return approx.top_shoppers(_t(spark, tables_dir, "txn_landing"))


def approx_returning_shoppers(spark, tables_dir):
    """Stores one sketch per event date and answers every week from those alone."""
    return approx.returning_shoppers(S.stored(approx.shopper_sketches(_silver(spark, tables_dir)), "shopper-sketches"))


def distribution_drift(spark, tables_dir):
    return landing.distribution_drift(_t(spark, tables_dir, "txn_landing"))


def rule_discovery(spark, tables_dir):
    return discovery.discovered_rules(_t(spark, tables_dir, "txn_landing"))


def store_volume_anomalies(spark, tables_dir):
    return landing.store_volume_anomalies(_t(spark, tables_dir, "txn_landing"), _t(spark, tables_dir, "stores"))
