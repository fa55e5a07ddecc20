"""Approximate queries stay within their stated bounds against exact answers."""

import pytest
from pyspark.sql import functions as F

from lakestrata.plans import approx, silver


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/txn_landing.parquet")


def test_orphan_estimate_never_overcounts(spark, data_dir, landed):
    shoppers = spark.read.parquet(f"{data_dir}/sf0.01/shoppers.parquet")
    exact = landed.join(shoppers.select(F.col("shopper_id").alias("customer_id")), "customer_id", "left_anti").count()
    for bits in (24, 8):
        est = approx.orphan_rate_estimate(landed, shoppers, log2_bits=bits).first()
        assert exact - 0.01 * est["child_rows"] <= est["orphan_rows_est"] <= exact


def test_distinct_and_quantiles(spark, landed):
    s = silver.transactions(landed)
    exact = {r[0]: r[1] for r in s.groupBy(F.to_date("event_time")).agg(F.count_distinct("customer_id")).collect()}
    for r in approx.daily_distinct_shoppers(s).collect():
        assert abs(r["shoppers_est"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]] + 1
    amounts = {}
    for r in s.where(F.col("amount").isNotNull()).select("store_id", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in approx.amount_quantiles(s).collect():
        vals = amounts[r["store_id"]]
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1e-9


def test_top_shoppers(spark, landed):
    top = approx.top_shoppers(landed).collect()
    counts = {r[0]: r[1] for r in landed.where("customer_id is not null").groupBy("customer_id").count().collect()}
    n = sum(counts.values())
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert counts[r["customer_id"]] <= r["count_est"] <= counts[r["customer_id"]] + 0.001 * n
    heavy = {k for k, v in counts.items() if v > 0.05 * n}
    assert heavy <= {r["customer_id"] for r in top}
