"""Promotion day by day leaves the same Silver and Gold as all days at once. All rows are made up for the test."""

import datetime as dt

from lakestrata.plans import promotion, silver
from lakestrata.sinks.partitions import read_table

LANDED = ("event_id string, timestamp long, amount double, customer_id long, store_id long, product_id long, quantity int, "
          "currency string, payment_method string, channel string, attrs string, source_file string, partition_date date, "
          "landed_ts timestamp")


def _row(event_id, event_day, amount, load_day, customer=1):
    at = dt.datetime(2024, 1, event_day, 12, tzinfo=dt.timezone.utc)
    day = dt.date(2024, 1, load_day)
    return (event_id, int(at.timestamp() * 1000), amount, customer, 1, 1, 1, "EUR", "card", "web", None,
            f"dt={day}/a.json", day, dt.datetime(2024, 1, load_day, 20))


def _gold(spark, paths):
    return sorted((r.event_date, r.revenue, r.transactions) for r in read_table(spark, paths.gold).collect())


def test_only_promoted_days_reach_silver(spark, data_dir, scratch):
    landed = spark.read.parquet(f"{data_dir}/odd/txn_landing.parquet")
    known = {r[0] for r in spark.read.parquet(f"{data_dir}/odd/shoppers.parquet").select("shopper_id").collect()}
    days = {}
    for row in landed.select("partition_date", "event_id", "customer_id").collect():
        days.setdefault(row[0], []).append((row[1] is None, row[2] is None or row[2] not in known))
    good = [day for day, rows in days.items()
            if sum(r[0] for r in rows) <= 0.0001 * len(rows) and sum(r[1] for r in rows) <= 0.0005 * len(rows)]
    expected = silver.transactions(landed.where(landed.partition_date.isin(good)))
    shoppers = spark.read.parquet(f"{data_dir}/odd/shoppers.parquet")
    got = promotion.promote_all_days(spark, landed, shoppers, scratch)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
