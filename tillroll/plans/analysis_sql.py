"""Reference SQL (DuckDB dialect) for the reports and checks in ``analysis``, used by the tests."""

from tillroll.plans.receipts_sql import (FIRST_PRICE_LEVEL, FIRST_QUANTITY_LEVEL, LOOKED_UP, PRICE_CASCADE,
                                         QUANTITY_CASCADE, RECEIPT_REPORT_SQL, WITH_FACTS)

CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at - INTERVAL 7 HOUR) AS DATE) AS month
  FROM receipts WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       count(*) AS customers, count(*) / any_value(size) AS share
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month"""

PRODUCT_AFFINITY_SQL = """
WITH baskets AS (
  SELECT DISTINCT receipt_id, global_product_id AS upc FROM receiptitemdetails
  WHERE global_product_id <> '' AND receipt_id IN (SELECT id FROM receipts)),
products AS (SELECT upc, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.upc AS upc_a, b.upc AS upc_b, count(*) AS receipts_both, any_value(pa.n) AS receipts_a,
       any_value(pb.n) AS receipts_b,
       count(*) * CAST((SELECT count(DISTINCT receipt_id) FROM baskets) AS DOUBLE)
         / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id AND a.upc < b.upc
JOIN products pa ON pa.upc = a.upc JOIN products pb ON pb.upc = b.upc
GROUP BY a.upc, b.upc HAVING count(*) >= 3"""

IMPUTATION_TREND_SQL = f"""{WITH_FACTS},
uploads AS (SELECT receipt_id, min(uploaded_at) AS uploaded_at FROM receipt_uploads GROUP BY 1),
flagged AS (
  SELECT CAST(date_trunc('month', uploaded_at) AS DATE) AS upload_month, matched_retailer_id, receipt_id,
         total_price IS NULL OR total_price > 1000 AS t,
         receipt_item_id IS NOT NULL AND (price IS NULL OR price > 1000) AS p,
         receipt_item_id IS NOT NULL AND (quantity IS NULL OR quantity > 50) AS q
  FROM facts LEFT JOIN uploads USING (receipt_id))
SELECT upload_month, matched_retailer_id AS retailer_id, count(*) AS report_rows,
       count(DISTINCT receipt_id) AS receipts, count(DISTINCT receipt_id) FILTER (t) AS totals_imputed,
       count(*) FILTER (p) AS prices_imputed, count(*) FILTER (q) AS quantities_imputed,
       count(*) FILTER (p OR q) AS items_imputed
FROM flagged GROUP BY 1, 2"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT *, receipt_item_price * receipt_item_quantity AS spent
  FROM ({RECEIPT_REPORT_SQL}) WHERE receipt_item_id IS NOT NULL)
SELECT CAST(date_trunc('month', receipt_created_at_timestamp) AS DATE) AS month,
       receipt_item_primary_category_name AS category, retailer_type,
       count(DISTINCT receipt_id) AS receipts, sum(receipt_item_quantity) AS units, sum(spent) AS spend,
       coalesce(sum(spent) FILTER (receipt_item_price_imputed_flag OR receipt_item_quantity_imputed_flag), 0)
         AS imputed_spend
FROM lines GROUP BY 1, 2, 3"""

# The hidden lines stand in the items once each, without values; the levels come out the same.
IMPUTATION_BACKTEST_SQL = f"""
WITH hidden AS (
  SELECT receipt_item_id FROM (
    SELECT receipt_item_id, count(*) OVER () AS n,
           row_number() OVER (ORDER BY md5('7:' || receipt_item_id), receipt_item_id) AS place
    FROM (SELECT DISTINCT receipt_item_id FROM main.receiptitems WHERE receipt_item_id IS NOT NULL))
  WHERE place <= ceil(0.3 * n)),
receiptitems AS (
  SELECT receipt_item_id, price, quantity FROM main.receiptitems
  WHERE receipt_item_id NOT IN (SELECT receipt_item_id FROM hidden)
  UNION ALL SELECT receipt_item_id, NULL, NULL FROM hidden),
{LOOKED_UP.removeprefix("WITH ")},
tested AS (
  SELECT {FIRST_PRICE_LEVEL} AS price_level, {FIRST_QUANTITY_LEVEL} AS quantity_level,
         {PRICE_CASCADE} AS price_guess, {QUANTITY_CASCADE} AS quantity_guess,
         CAST(NULLIF(o.price, '(null)') AS DOUBLE) AS actual_price,
         CAST(NULLIF(o.quantity, '(null)') AS DOUBLE) AS actual_quantity
  FROM looked JOIN hidden USING (receipt_item_id) JOIN main.receiptitems o USING (receipt_item_id)),
cases AS (
  SELECT 'price' AS measure, price_level AS level, price_guess - actual_price AS error
  FROM tested WHERE actual_price <= 1000
  UNION ALL SELECT 'quantity', quantity_level, quantity_guess - actual_quantity
  FROM tested WHERE actual_quantity <= 50)
SELECT measure, level, count(*) AS rows, avg(abs(error)) AS mean_abs_error, sqrt(avg(error * error)) AS rmse
FROM cases GROUP BY measure, level"""


def _check(table: str, check: str, failing: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS rows_checked,
  count(*) FILTER ({failing}) AS rows_failed FROM {table} t"""


def _reference(table: str, check: str, column: str, other: str, key: str = "id") -> str:
    return _check(table, check, f"{column} IS NOT NULL AND CAST({column} AS VARCHAR) NOT IN "
                                f"(SELECT CAST({key} AS VARCHAR) FROM {other} WHERE {key} IS NOT NULL)")


def _number(table: str, column: str) -> str:
    return _check(table, column, f"{column} <> '(null)' AND NOT regexp_full_match({column}, '-?[0-9]+([.][0-9]+)?')")


def _repeated(table: str) -> str:
    return f"""SELECT '{table}', 'repeated', (SELECT count(*) FROM {table}),
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"""


RECEIPT_INTEGRITY_AUDIT_SQL = " UNION ALL ".join([
    _reference("receipts", "customer", "customer_id", "customers"),
    _reference("receipts", "retailer", "retailer_id", "retailers"),
    _number("receipts", "total_price"),
    _reference("receiptitemdetails", "receipt", "receipt_id", "receipts"),
    _reference("receiptitemdetails", "brand", "brand_id", "brands"),
    _reference("receiptitemdetails", "primary_category", "primary_category_id", "productcategories"),
    _reference("receiptitemdetails", "secondary_category", "secondary_category_id", "productcategories"),
    _reference("receiptitemdetails", "tertiary_category", "tertiary_category_id", "productcategories"),
    _reference("receiptitemdetails", "item", "receipt_item_id", "receiptitems", "receipt_item_id"),
    _repeated("receiptitemdetails"),
    _reference("receiptitems", "detail", "receipt_item_id", "receiptitemdetails", "receipt_item_id"),
    _number("receiptitems", "price"),
    _number("receiptitems", "quantity"),
    _repeated("receiptitems"),
])

CUSTOMERS_IN_ANY_PERIOD_SQL = """
WITH active AS (
  SELECT DISTINCT ret.id AS retailer_id, customer_id, date_trunc('month', created_at - INTERVAL 7 HOUR)::DATE AS month
  FROM receipts r LEFT JOIN retailers ret ON CAST(ret.id AS VARCHAR) = r.retailer_id
  WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
months AS (SELECT DISTINCT retailer_id, month FROM active)
SELECT a.retailer_id, a.month AS first_month, b.month AS last_month, count(DISTINCT c.customer_id) AS customers
FROM months a JOIN months b ON a.retailer_id IS NOT DISTINCT FROM b.retailer_id AND a.month <= b.month
JOIN active c ON c.retailer_id IS NOT DISTINCT FROM a.retailer_id AND c.month BETWEEN a.month AND b.month
GROUP BY ALL"""

LIVE_RECEIPT_CHECK_SQL = """
WITH lines AS (SELECT DISTINCT receipt_id, receipt_item_id FROM receiptitemdetails),
vals AS (
  SELECT DISTINCT receipt_item_id, CAST(nullif(price, '(null)') AS DECIMAL(18,4)) AS price,
    CAST(nullif(quantity, '(null)') AS DECIMAL(18,4)) AS quantity
  FROM receiptitems),
line_values AS (SELECT receipt_item_id, sum(CAST(price AS DECIMAL(19,4)) * CAST(quantity AS DECIMAL(19,4))) AS value
  FROM vals WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY 1),
sums AS (
  SELECT receipt_id, count(*) AS lines, count(*) FILTER (value IS NULL) AS lines_open, sum(value) AS item_total
  FROM lines LEFT JOIN line_values USING (receipt_item_id) GROUP BY 1)
SELECT id AS receipt_id, CAST(nullif(total_price, '(null)') AS DECIMAL(18,4)) AS total_price, coalesce(lines, 0) AS lines,
  coalesce(lines_open, 0) AS lines_open, item_total, CAST(nullif(total_price, '(null)') AS DECIMAL(18,4)) - item_total AS difference
FROM receipts LEFT JOIN sums ON receipt_id = id"""
