"""Each report over the whole tables equals its reference SQL run in DuckDB."""

import pytest

from lakestrata.plans import landing_sql as L
from lakestrata.plans import runs
from lakestrata.plans import silver_gold_sql as G
from tests.compare import assert_same

CASES = [
    (runs.landing_file_manifest, L.FILE_MANIFEST_SQL),
    (runs.bronze_flag_profile, L.FLAG_PROFILE_SQL),
    (runs.late_arrival_profile, L.LATE_ARRIVAL_SQL),
    (runs.load_sla, L.LOAD_SLA_SQL),
    (runs.null_rates_by_load_day, L.NULL_RATES_BY_DAY_SQL),
    (runs.volume_by_load_day, L.VOLUME_BY_DAY_SQL),
    (runs.load_day_drift, L.DRIFT_SQL),
    (runs.duplicate_hash_groups, L.DUPLICATE_GROUPS_SQL),
    (runs.orphan_transactions, L.ORPHANS_SQL),
    (runs.referential_integrity_suite, L.REFERENTIAL_INTEGRITY_SQL),
    (runs.silver_filter, G.SILVER_FILTER_SQL),
    (runs.silver_conform, G.SILVER_CONFORM_SQL),
    (runs.silver_dedup, G.SILVER_DEDUP_SQL),
    (runs.silver_transactions, G.SILVER_TRANSACTIONS_SQL),
    (runs.gold_daily_metrics, G.GOLD_DAILY_METRICS_SQL),
    (runs.gold_store_daily_metrics, G.GOLD_STORE_DAILY_METRICS_SQL),
    (runs.gold_shopper_lifetime, G.GOLD_SHOPPER_LIFETIME_SQL),
    (runs.gold_top_products_daily, G.GOLD_TOP_PRODUCTS_DAILY_SQL),
    (runs.gold_dim_store, G.GOLD_DIM_STORE_SQL),
    (runs.gold_dim_product, G.GOLD_DIM_PRODUCT_SQL),
    (runs.gold_also_bought, G.GOLD_ALSO_BOUGHT_SQL),
    (runs.gold_dim_shopper, G.GOLD_DIM_SHOPPER_SQL),
    (runs.gold_star_fact, G.GOLD_STAR_FACT_SQL),
    (runs.gold_category_region_revenue, G.GOLD_CATEGORY_REGION_SQL),
    (runs.silver_shoppers, G.SILVER_SHOPPERS_SQL),
    (runs.silver_change_feed, G.SILVER_CHANGE_FEED_SQL),
    (runs.cdc_apply_shoppers, G.CDC_APPLY_SHOPPERS_SQL),
    (runs.stream_cdc_upsert, G.CDC_APPLY_SHOPPERS_SQL),
    (runs.cdc_feed_audit, G.CDC_FEED_AUDIT_SQL),
    (runs.summary_by_run, G.DQ_SUMMARY_BY_RUN_SQL),
    (runs.promotion_gate_by_run, G.DQ_GATE_BY_RUN_SQL),
    (runs.quality_trend, G.DQ_TREND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), tables, sql)
