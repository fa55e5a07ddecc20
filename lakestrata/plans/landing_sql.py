"""Reference SQL (DuckDB dialect) stating what the landing reports return, over the
tables registered as views under their own names. Tests compare the Spark plans
with these statements."""

FLAG_PASS_SQL = """coalesce(length(event_id) > 0, false) AND coalesce("timestamp" > 0, false)
  AND coalesce(NOT (amount < 0), true)"""

FILE_MANIFEST_SQL = """
SELECT source_file, min(partition_date) AS partition_date,
  CASE WHEN source_file LIKE '%.json' OR source_file LIKE '%/json/%' THEN 'json'
       WHEN source_file LIKE '%.parquet' OR source_file LIKE '%/parquet/%' THEN 'parquet'
       WHEN source_file LIKE '%.csv' OR source_file LIKE '%/csv/%' THEN 'csv' END AS path_format,
  min(source_format) AS declared_format,
  coalesce(path_format <> min(source_format), true) AS format_mismatch,
  count(*) AS rows, min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts
FROM txn_landing GROUP BY source_file
"""

FLAG_PROFILE_SQL = """
SELECT partition_date, count(*) AS rows,
  count(*) FILTER (WHERE NOT coalesce(length(event_id) > 0, false)) AS bad_event_id,
  count(*) FILTER (WHERE NOT coalesce("timestamp" > 0, false)) AS bad_timestamp,
  count(*) FILTER (WHERE NOT coalesce(NOT (amount < 0), true)) AS bad_amount,
  count(*) FILTER (WHERE """ + FLAG_PASS_SQL + """) AS all_pass,
  all_pass / rows AS all_pass_rate
FROM txn_landing GROUP BY partition_date
"""

LATE_ARRIVAL_SQL = """
WITH t AS (SELECT partition_date, "timestamp" > 0 AS timed,
  CASE WHEN "timestamp" > 0 THEN epoch_us(landed_ts) - "timestamp" * 1000 END AS lag,
  CASE WHEN "timestamp" > 0 THEN CAST(make_timestamp("timestamp" * 1000) AS DATE) END AS event_date
  FROM txn_landing)
SELECT partition_date, count(*) AS rows, count(*) FILTER (WHERE timed) AS timed,
  count(*) FILTER (WHERE lag > 7200000000) AS late_2h, count(*) FILTER (WHERE lag > 86400000000) AS late_24h,
  count(*) FILTER (WHERE lag < 0) AS future, max(lag) / 3600000000.0 AS max_lag_hours,
  count(DISTINCT event_date) FILTER (WHERE event_date < partition_date) AS older_event_days
FROM t GROUP BY partition_date
"""

LOAD_SLA_SQL = """
WITH f AS (SELECT partition_date, source_file, count(*) AS rows, max(landed_ts) AS landed_at,
  max(CASE WHEN "timestamp" > 0 THEN "timestamp" END) AS newest_ms FROM txn_landing GROUP BY ALL)
SELECT partition_date, source_file, rows, landed_at, make_timestamp(newest_ms * 1000) AS newest_event_time,
  round((epoch_us(landed_at) - newest_ms * 1000) / 60000000.0, 2) AS delay_minutes,
  coalesce((epoch_us(landed_at) - newest_ms * 1000) / 60000000.0 > 30, false) AS breached
FROM f
"""

VOLUME_BY_DAY_SQL = """
SELECT partition_date, 'volume_check' AS check_name, count(*) AS row_count,
  count(*) BETWEEN 1000 AND 50000 AS passed, 'warning' AS severity, CAST(count(*) AS DOUBLE) AS metric_value,
  50000.0 AS threshold
FROM txn_landing GROUP BY partition_date
"""

NULL_RATE_COLUMNS = ["event_id", "timestamp", "amount", "customer_id", "store_id", "product_id", "quantity",
                     "currency", "payment_method", "channel", "attrs", "source_file", "source_format", "landed_ts"]

NULL_RATES_BY_DAY_SQL = "\nUNION ALL\n".join(
    f"""SELECT partition_date, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
  nulls / rows AS null_rate, nulls / rows <= 0.0001 AS passed FROM txn_landing GROUP BY partition_date"""
    for c in NULL_RATE_COLUMNS)

DUPLICATE_GROUPS_SQL = """
WITH h AS (SELECT md5(concat_ws('|', event_id, CAST("timestamp" AS VARCHAR))) AS row_hash, * FROM txn_landing)
SELECT row_hash, count(*) AS rows,
  count(DISTINCT (event_id, "timestamp", amount, customer_id, store_id, product_id, quantity, currency,
                  payment_method, channel, attrs)) AS versions,
  CASE WHEN versions = 1 THEN 'repeat' ELSE 'conflict' END AS kind,
  count(DISTINCT partition_date) AS loads, min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts
FROM h GROUP BY row_hash HAVING count(*) >= 2
"""

ORPHANS_SQL = """
SELECT t.event_id, t."timestamp", t.amount, t.customer_id, t.store_id, t.source_file, t.partition_date,
  CASE WHEN t.customer_id IS NULL THEN 'null_key' ELSE 'unknown_key' END AS reason,
  t.customer_id IS NOT NULL AND t.customer_id IN (SELECT shopper_id FROM shopper_changes WHERE op = 'c') AS resolved_by_changes
FROM txn_landing t
WHERE t.customer_id IS NULL OR t.customer_id NOT IN (SELECT shopper_id FROM shoppers WHERE shopper_id IS NOT NULL)
"""

REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{ck}' AS child, '{parent}.{pk}' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE c.{ck} IS NULL) AS null_keys,
  count(*) FILTER (WHERE c.{ck} IS NULL OR c.{ck} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)) AS orphan_rows,
  coalesce(orphan_rows / nullif(child_rows, 0), 0.0) AS orphan_rate, orphan_rate <= 0.0005 AS passed
FROM {child} c"""
    for child, ck, parent, pk in [("txn_landing", "customer_id", "shoppers", "shopper_id"),
                                  ("txn_landing", "store_id", "stores", "store_id"),
                                  ("txn_landing", "product_id", "products", "product_id"),
                                  ("shopper_changes", "shopper_id", "shoppers", "shopper_id")])

DRIFT_SQL = """
WITH d AS (SELECT partition_date, count(*) AS row_count,
    avg(amount) FILTER (WHERE NOT isnan(amount)) AS amount_mean,
    stddev_samp(amount) FILTER (WHERE NOT isnan(amount)) AS amount_stddev
  FROM txn_landing GROUP BY partition_date),
b AS (SELECT *,
    count(row_count) OVER w AS nc, avg(row_count) OVER w AS mc, stddev_samp(row_count) OVER w AS sc,
    count(amount_mean) OVER w AS na, avg(amount_mean) OVER w AS ma, stddev_samp(amount_mean) OVER w AS sa
  FROM d WINDOW w AS (ORDER BY partition_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT partition_date, row_count, amount_mean, amount_stddev,
  CASE WHEN nc >= 3 AND sc IS NOT NULL AND sc <> 0 THEN (row_count - mc) / sc END AS count_z,
  CASE WHEN na >= 3 AND amount_mean IS NOT NULL AND sa IS NOT NULL AND sa <> 0 THEN (amount_mean - ma) / sa END AS amount_z,
  coalesce(abs(count_z) > 3, false) OR coalesce(abs(amount_z) > 3, false) AS drifted
FROM b
"""
