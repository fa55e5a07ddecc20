"""Jobs for ``spark-submit``: load a day of files, ingest a topic, or check a table."""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakestrata.plans import bronze, quality
from lakestrata.session import use_utc
from lakestrata.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)
    batch = jobs.add_parser("batch", help="load one day of landed files into Bronze")
    batch.add_argument("source", help="folder of the day's files")
    batch.add_argument("bronze", help="Bronze table")
    batch.add_argument("day", type=dt.date.fromisoformat, help="load day, YYYY-MM-DD")
    batch.add_argument("--format", choices=["json", "csv", "parquet"], help="default: judged by the source path")
    stream = jobs.add_parser("stream", help="append a topic's messages to stream Bronze until stopped")
    stream.add_argument("topic")
    stream.add_argument("servers", help="host:port of the brokers, separated by commas")
    stream.add_argument("bronze", help="stream Bronze table")
    stream.add_argument("checkpoint", help="folder where the stream keeps its place")
    stream.add_argument("--once", action="store_true", help="stop when all present messages are read")
    for loader in (batch, stream):
        loader.add_argument("--table-format", choices=["parquet", "orc", "delta"], default="parquet", help="format of the Bronze table")
    check = jobs.add_parser("check", help="run the standard checks on Bronze; exit with 1 when promotion is blocked")
    check.add_argument("bronze", help="Bronze table")
    check.add_argument("shoppers", help="table of known shoppers")
    check.add_argument("history", help="table that keeps all check results")
    check.add_argument("--as-of", help="time from which freshness is judged; default: now")
    return parser


def run(spark: SparkSession, arguments: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name; returns the exit code."""
    args = _parser().parse_args(arguments)
    use_utc(spark)
    if args.job == "batch":
        report = bronze.run_batch_ingestion(spark, args.source, args.bronze, args.day, fmt=args.format, table_format=args.table_format)
        print(f"{report.source_rows} rows loaded for {args.day}")
    elif args.job == "stream":
        ingest.run_streaming_ingestion(spark, args.topic, args.servers, args.checkpoint, args.bronze,
                                       available_now=args.once, table_format=args.table_format).awaitTermination()
    else:
        table = bronze.read_bronze(spark, args.bronze)
        as_of = args.as_of or dt.datetime.now(dt.timezone.utc).isoformat()
        checks = quality.standard_checks(table, spark.read.parquet(args.shoppers), as_of=as_of)
        result = quality.run_quality(spark, table, checks, "transactions", "bronze", args.history)
        result.results.select("check_name", "passed", "severity", "details").show(truncate=False)
        return int(result.blocked())
    return 0


if __name__ == "__main__":
    raise SystemExit(run(SparkSession.builder.appName("lakestrata").getOrCreate()))
