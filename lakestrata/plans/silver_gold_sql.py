"""Reference SQL (DuckDB dialect) stating what the Silver, Gold, change-feed and
history reports return, over the tables registered as views under their names."""

from lakestrata.plans.landing_sql import FLAG_PASS_SQL


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


# Columns that break ties between rows equal in the ordering columns, in table order.
DEDUP_TIEBREAK = ['"timestamp"', "customer_id", "store_id", "product_id", "currency", "payment_method", "channel",
                  "attrs", "partition_date"]
SILVER_TIEBREAK = ["event_time", "customer_id", "store_id", "product_id", "currency", "payment_method", "channel",
                   "partition_date"]


def _tiebreak(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


SILVER_CONFORM_SELECT = f"""
  nullif(lower({_strip('event_id')}), '') AS event_id,
  CASE WHEN "timestamp" > 0 THEN make_timestamp("timestamp" * 1000) END AS event_time,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
  customer_id, store_id, product_id, quantity,
  nullif(upper({_strip('currency')}), '') AS currency,
  nullif(lower({_strip('payment_method')}), '') AS payment_method,
  nullif(lower({_strip('channel')}), '') AS channel,
  source_file, partition_date, landed_ts"""

SILVER_CONFORM_SQL = f"SELECT {SILVER_CONFORM_SELECT} FROM txn_landing"

SILVER_FILTER_SQL = f"""
SELECT event_id, "timestamp", amount, customer_id, store_id, product_id, quantity, currency, payment_method,
  channel, attrs, source_file, partition_date, {FLAG_PASS_SQL} AS is_valid,
  list_filter([CASE WHEN NOT coalesce(length(event_id) > 0, false) THEN 'has_event_id' END,
               CASE WHEN NOT coalesce("timestamp" > 0, false) THEN 'has_timestamp' END,
               CASE WHEN NOT coalesce(NOT (amount < 0), true) THEN 'amount_positive' END], lambda x: x IS NOT NULL)
    AS failed_flags
FROM txn_landing
"""

SILVER_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT event_id, "timestamp", amount, customer_id, store_id, product_id, quantity, currency, payment_method,
    channel, attrs, source_file, partition_date, landed_ts,
    row_number() OVER (PARTITION BY event_id ORDER BY landed_ts DESC, source_file DESC, amount DESC NULLS LAST,
                       quantity DESC NULLS LAST, {_tiebreak(DEDUP_TIEBREAK)}) AS rn
  FROM txn_landing WHERE {FLAG_PASS_SQL}) WHERE rn = 1
"""

SILVER_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_ts DESC, source_file DESC,
                               amount DESC NULLS LAST, quantity DESC NULLS LAST, {_tiebreak(SILVER_TIEBREAK)}) AS rn
  FROM (SELECT {SILVER_CONFORM_SELECT} FROM txn_landing WHERE {FLAG_PASS_SQL})
  WHERE event_id IS NOT NULL) WHERE rn = 1
"""

_SILVER = f"({SILVER_TRANSACTIONS_SQL})"
_CENTS = "CAST(round(amount, 2) AS DECIMAL(12,2))"

GOLD_DAILY_METRICS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, sum({_CENTS}) AS revenue, count(*) AS transactions,
  count(DISTINCT customer_id) AS shoppers, CAST(sum({_CENTS}) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount
FROM {_SILVER} s GROUP BY 1
"""

GOLD_STORE_DAILY_METRICS_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, s.store_id, st.region, st.channel, sum({_CENTS}) AS revenue,
  count(*) AS transactions, count(DISTINCT customer_id) AS shoppers
FROM {_SILVER} s LEFT JOIN stores st ON s.store_id = st.store_id GROUP BY ALL
"""

GOLD_SHOPPER_LIFETIME_SQL = f"""
SELECT customer_id, min(event_time) AS first_purchase, max(event_time) AS last_purchase, count(*) AS transactions,
  count(*) FILTER (WHERE amount < 0) AS refunds, sum({_CENTS}) AS net_spend, count(DISTINCT store_id) AS stores
FROM {_SILVER} s WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

GOLD_TOP_PRODUCTS_DAILY_SQL = f"""
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, revenue, transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY revenue DESC, product_id) AS rank FROM (
    SELECT CAST(event_time AS DATE) AS event_date, product_id, sum({_CENTS}) AS revenue, count(*) AS transactions
    FROM {_SILVER} s WHERE product_id IS NOT NULL GROUP BY ALL) WHERE revenue IS NOT NULL)
WHERE rank <= 5
"""

GOLD_ALSO_BOUGHT_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM {_SILVER} s WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT shopper_id FROM shoppers WHERE lower({_strip('segment')}) = 'guest')),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 2)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, common_buyers, affinity FROM (
  SELECT p.*, common_buyers * common_buyers / (x.n * y.n) AS affinity,
    row_number() OVER (PARTITION BY p.product_id ORDER BY common_buyers * common_buyers / y.n DESC, companion_id) AS rank
  FROM pairs p JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = companion_id)
WHERE rank <= 5
"""

GOLD_DIM_STORE_SQL = """
SELECT md5(CAST(store_id AS VARCHAR)) AS store_key, store_id, store_code, store_name, region, country_code, timezone,
  channel, closed_on IS NULL OR closed_on > DATE '2024-04-01' AS is_open FROM stores
UNION ALL SELECT 'unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

GOLD_DIM_PRODUCT_SQL = """
SELECT md5(CAST(product_id AS VARCHAR)) AS product_key, product_id, sku, title, category, unit_price, is_active
FROM products UNION ALL SELECT 'unknown', NULL, NULL, NULL, NULL, NULL, NULL
"""

CDC_APPLY_SHOPPERS_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_seq) * FROM shopper_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY change_seq DESC) AS rn FROM ch)
         WHERE rn = 1)
SELECT shopper_id, full_name, email, country_code, segment, is_active, signup_ts, updated_at, last_change_seq FROM (
  SELECT coalesce(l.shopper_id, s.shopper_id) AS shopper_id,
    CASE WHEN l.shopper_id IS NULL THEN s.full_name ELSE l.after.full_name END AS full_name,
    CASE WHEN l.shopper_id IS NULL THEN s.email ELSE l.after.email END AS email,
    CASE WHEN l.shopper_id IS NULL THEN s.country_code ELSE l.after.country_code END AS country_code,
    CASE WHEN l.shopper_id IS NULL THEN s.segment ELSE l.after.segment END AS segment,
    CASE WHEN l.shopper_id IS NULL THEN s.is_active ELSE l.after.is_active END AS is_active,
    s.signup_ts,
    CASE WHEN l.shopper_id IS NULL THEN s.updated_at ELSE l.committed_at END AS updated_at,
    l.change_seq AS last_change_seq, l.op AS op
  FROM shoppers s FULL OUTER JOIN last l ON s.shopper_id = l.shopper_id)
WHERE op IS NULL OR op <> 'd'
"""

SILVER_SHOPPERS_SQL = f"""
SELECT shopper_id, regexp_replace({_strip('nfc_normalize(full_name)')}, '\\s+', ' ', 'g') AS full_name,
  nullif(lower({_strip('email')}), '') AS email, upper({_strip('country_code')}) AS country_code,
  lower({_strip('segment')}) AS segment, is_active, signup_ts, updated_at
FROM ({CDC_APPLY_SHOPPERS_SQL})
"""

GOLD_DIM_SHOPPER_SQL = f"""
SELECT md5(CAST(shopper_id AS VARCHAR)) AS shopper_key, shopper_id, full_name, email, country_code, segment, is_active
FROM ({SILVER_SHOPPERS_SQL}) UNION ALL SELECT 'unknown', NULL, NULL, NULL, NULL, NULL, NULL
"""


def _key(column: str, parent: str, key: str) -> str:
    return f"CASE WHEN {column} IN (SELECT {key} FROM {parent}) THEN md5(CAST({column} AS VARCHAR)) ELSE 'unknown' END"


GOLD_STAR_FACT_SQL = f"""
WITH known AS ({CDC_APPLY_SHOPPERS_SQL})
SELECT event_id, CAST(strftime(event_time, '%Y%m%d') AS INTEGER) AS date_key, {_key('customer_id', 'known', 'shopper_id')} AS shopper_key,
  {_key('store_id', 'stores', 'store_id')} AS store_key, {_key('product_id', 'products', 'product_id')} AS product_key,
  {_CENTS} AS amount, quantity
FROM {_SILVER} s
"""

GOLD_CATEGORY_REGION_SQL = f"""
WITH sold AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, region, category, {_CENTS} AS cents
  FROM {_SILVER} s LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id))
SELECT 'month_region_category' AS level, month, region, category, sum(cents) AS revenue, count(*) AS transactions FROM sold GROUP BY ALL
UNION ALL SELECT 'month_region', month, region, NULL, sum(cents), count(*) FROM sold GROUP BY ALL
UNION ALL SELECT 'month', month, NULL, NULL, sum(cents), count(*) FROM sold GROUP BY ALL
"""

_FEED = ["event_time", "amount", "customer_id", "store_id", "product_id", "quantity", "currency", "payment_method", "channel"]

SILVER_CHANGE_FEED_SQL = f"""
WITH days AS (SELECT DISTINCT partition_date AS day FROM txn_landing),
valid AS (SELECT {SILVER_CONFORM_SELECT} FROM txn_landing WHERE {FLAG_PASS_SQL}),
silver AS (SELECT * FROM (
  SELECT day, valid.*, row_number() OVER (PARTITION BY day, event_id ORDER BY landed_ts DESC, source_file DESC,
    amount DESC NULLS LAST, quantity DESC NULLS LAST, {_tiebreak(SILVER_TIEBREAK)}) AS rn
  FROM days JOIN valid ON partition_date <= day WHERE event_id IS NOT NULL) WHERE rn = 1),
followed AS (SELECT *, lag(event_id) OVER w AS before_id, {', '.join(f'lag({c}) OVER w AS before_{c}' for c in _FEED)}
  FROM silver WINDOW w AS (PARTITION BY event_id ORDER BY day)),
compared AS (SELECT *, list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM before_{c} THEN '{c}' END" for c in _FEED)}],
  lambda x: x IS NOT NULL) AS differing FROM followed)
SELECT day AS load_date, event_id, CASE WHEN before_id IS NULL THEN 'insert' ELSE 'update' END AS change,
  CASE WHEN before_id IS NULL THEN [] ELSE differing END AS changed_columns, {', '.join(_FEED)}
FROM compared WHERE before_id IS NULL OR len(differing) > 0
"""

CDC_FEED_AUDIT_SQL = """
WITH known AS (SELECT shopper_id FROM shoppers UNION SELECT shopper_id FROM shopper_changes WHERE op = 'c')
SELECT CAST(committed_at AS DATE) AS commit_date, count(*) AS deliveries, count(DISTINCT change_seq) AS changes,
  count(*) - count(DISTINCT change_seq) AS redelivered,
  count(DISTINCT change_seq) FILTER (WHERE op = 'c') AS inserts,
  count(DISTINCT change_seq) FILTER (WHERE op = 'u') AS updates,
  count(DISTINCT change_seq) FILTER (WHERE op = 'd') AS deletes,
  count(DISTINCT change_seq) FILTER (WHERE op = 'r') AS reads,
  count(DISTINCT change_seq) FILTER (WHERE op IN ('u', 'd') AND shopper_id NOT IN (SELECT shopper_id FROM known))
    AS unknown_targets
FROM shopper_changes GROUP BY 1
"""

_DISTINCT_HISTORY = "(SELECT DISTINCT * FROM dq_history)"

DQ_SUMMARY_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS total_checks, count(*) FILTER (WHERE passed) AS passed,
  count(*) FILTER (WHERE NOT passed) AS failed,
  count(*) FILTER (WHERE NOT passed AND lower(trim(severity)) = 'critical') AS critical_failures,
  count(*) FILTER (WHERE passed) / count(*) AS pass_rate,
  coalesce(list_sort(list(details) FILTER (WHERE NOT passed AND lower(trim(severity)) = 'critical')), [])
    AS critical_failure_details
FROM {_DISTINCT_HISTORY} h GROUP BY run_id
"""

DQ_GATE_BY_RUN_SQL = f"""
SELECT run_id, min(table_name) AS table_name, min(layer) AS layer,
  coalesce(bool_or(NOT passed AND lower(trim(severity)) = 'critical'), false) AS blocked,
  coalesce(list_sort(list(DISTINCT check_name) FILTER (WHERE NOT passed AND lower(trim(severity)) = 'critical')), [])
    AS failed_critical_checks
FROM {_DISTINCT_HISTORY} h GROUP BY run_id
"""

DQ_TREND_SQL = f"""
WITH d AS (SELECT CAST(CAST(run_ts AS TIMESTAMP) AS DATE) AS run_date, table_name, layer, count(*) AS checks,
  count(*) FILTER (WHERE passed) AS passed FROM {_DISTINCT_HISTORY} h GROUP BY ALL)
SELECT run_date, table_name, layer, checks, passed, passed / checks AS pass_rate,
  lag(passed / checks) OVER (PARTITION BY table_name, layer ORDER BY run_date) AS prev_pass_rate,
  pass_rate - prev_pass_rate AS pass_rate_change
FROM d
"""
