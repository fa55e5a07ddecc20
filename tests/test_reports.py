"""Incidents, revenue by segment at purchase, rejected rows and the job runner, on rows made up for the test."""

import datetime as dt

from lakestrata import cli
from lakestrata.plans import gold, history, silver


def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_incidents_run_from_first_failure_to_next_pass(spark):
    rows = [(f"r{day}", "c", "t", "l", passed, severity, f"2024-01-0{day}T00:00:00")
            for day, passed, severity in [(1, False, "warning"), (2, False, " Critical"), (3, True, "critical"), (4, True, "critical"),
                                          (5, False, "warning")]]
    results = spark.createDataFrame([*rows, rows[0]], "run_id string, check_name string, table_name string, layer string, "
                                                      "passed boolean, severity string, run_ts string")
    got = [tuple(r)[3:] for r in history.incidents(results).orderBy("incident").collect()]
    assert got == [(1, _at(1), _at(2), _at(3), 2, True), (2, _at(5), _at(5), None, 1, False)]


def test_revenue_counts_for_the_segment_at_purchase(spark):
    versions = spark.createDataFrame([(1, 1, " New ", _at(1), _at(10)), (1, 2, "loyal", _at(10), None)],
                                     "shopper_id long, version int, segment string, valid_from timestamp, valid_to timestamp")
    sales = spark.createDataFrame([("a", _at(2), 1.1, 1), ("b", _at(10), 2.2, 1), ("c", _at(3), None, None), ("d", _at(3), 4.0, 8)],
                                  "event_id string, event_time timestamp, amount double, customer_id long")
    got = {r.segment: (r.month, float(r.revenue), r.transactions, r.shoppers)
           for r in gold.segment_revenue_as_of(sales, versions).collect()}
    month = dt.date(2024, 1, 1)
    assert got == {"new": (month, 1.1, 1, 1), "loyal": (month, 2.2, 1, 1), None: (month, 4.0, 2, 1)}


def test_quarantine_profile_adds_up_to_the_rejected_rows(spark, data_dir):
    landed = spark.read.parquet(f"{data_dir}/odd/txn_landing.parquet")
    profile = silver.quarantine_profile(landed).collect()
    assert sum(r["rows"] for r in profile) == silver.rejected_rows(landed).count() > 0
    assert all(0 < r.day_share <= 1 and r.files <= r["rows"] for r in profile)


def test_jobs_load_a_day_and_report_a_blocked_check(spark, scratch, capsys):
    spark.createDataFrame([("a", 1, 1.0, 5)], "event_id string, timestamp long, amount double, customer_id long").write.json(f"{scratch}/json")
    spark.range(3).withColumnRenamed("id", "shopper_id").write.parquet(f"{scratch}/shoppers")
    assert cli.run(spark, ["batch", f"{scratch}/json/", f"{scratch}/bronze", "2024-01-15"]) == 0
    assert "1 rows loaded for 2024-01-15" in capsys.readouterr().out
    assert cli.run(spark, ["check", f"{scratch}/bronze", f"{scratch}/shoppers", f"{scratch}/history"]) == 1
