"""Reference SQL (DuckDB dialect) for the receipt jobs, used by the tests to
check the Spark results. Each constant reads the stored tables registered as
views under their own names and states what one job returns."""

# Shared WITH items: cleaned receipts and items, and the fact rows.
_FACTS = """
r AS (
  SELECT id AS receipt_id, customer_id, retailer_id,
         CAST(NULLIF(total_price, '(null)') AS DECIMAL(18,4)) AS total_price, created_at
  FROM receipts),
i AS (
  SELECT receipt_item_id,
         CAST(NULLIF(price, '(null)') AS DECIMAL(18,4)) AS price,
         CAST(NULLIF(quantity, '(null)') AS DECIMAL(18,4)) AS quantity
  FROM receiptitems),
facts AS (
  SELECT r.receipt_id, r.customer_id, r.retailer_id, r.total_price, r.created_at,
         c.gender, c.birth_date, c.education, c.state, c.id AS customer_key,
         d.receipt_item_id, d.global_product_id, d.brand_id, d.primary_category_id,
         d.secondary_category_id, d.tertiary_category_id, i.price, i.quantity,
         b.name AS brand_name, ret.id AS matched_retailer_id, ret.retailer_type
  FROM r
  LEFT JOIN customers c ON c.id = r.customer_id
  LEFT JOIN receiptitemdetails d ON d.receipt_id = r.receipt_id
  LEFT JOIN i ON i.receipt_item_id = d.receipt_item_id
  LEFT JOIN brands b ON CAST(b.id AS VARCHAR) = d.brand_id
  LEFT JOIN retailers ret ON CAST(ret.id AS VARCHAR) = r.retailer_id)"""

_MODES = """
cats AS (SELECT DISTINCT primary_category_id FROM facts WHERE primary_category_id IS NOT NULL),
pv AS (SELECT primary_category_id, price AS v, count(*) AS n FROM facts
       WHERE primary_category_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
qv AS (SELECT primary_category_id, quantity AS v, count(*) AS n FROM facts
       WHERE primary_category_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2),
pm AS (SELECT primary_category_id, min(v) AS mode_price FROM (
         SELECT *, max(n) OVER (PARTITION BY primary_category_id) AS top FROM pv)
       WHERE n = top GROUP BY 1),
qm AS (SELECT primary_category_id, min(v) AS mode_quantity FROM (
         SELECT *, max(n) OVER (PARTITION BY primary_category_id) AS top FROM qv)
       WHERE n = top GROUP BY 1),
modes AS (SELECT cats.primary_category_id, pm.mode_price, qm.mode_quantity FROM cats
          LEFT JOIN pm USING (primary_category_id) LEFT JOIN qm USING (primary_category_id))"""


def _clip_quantity(kept: str) -> str:
    return (f"CASE WHEN quantity - mode_quantity < 10 THEN {kept} "
            f"WHEN quantity - mode_quantity > 10 THEN mode_quantity END")


def _level1(kept_quantity: str) -> str:
    return f"""
clipped AS (
  SELECT f.receipt_id, f.receipt_item_id, f.retailer_id, f.global_product_id,
         f.primary_category_id, f.price, f.quantity, m.mode_price, m.mode_quantity,
         CASE WHEN price - mode_price < 10 THEN price
              WHEN price - mode_price > 10 THEN mode_price END AS clipped_price,
         {_clip_quantity(kept_quantity)} AS clipped_quantity
  FROM facts f LEFT JOIN modes m USING (primary_category_id)
  WHERE f.global_product_id IS NOT NULL AND f.primary_category_id IS NOT NULL),
l1w AS (
  SELECT retailer_id, global_product_id, mode_price, mode_quantity,
         avg(clipped_price) OVER (PARTITION BY retailer_id, global_product_id) AS p1,
         avg(clipped_price) OVER (PARTITION BY global_product_id) AS p2,
         avg(clipped_price) OVER (PARTITION BY retailer_id) AS p3,
         avg(clipped_quantity) OVER (PARTITION BY retailer_id, global_product_id) AS q1,
         avg(clipped_quantity) OVER (PARTITION BY global_product_id) AS q2,
         avg(clipped_quantity) OVER (PARTITION BY retailer_id) AS q3
  FROM clipped),
l1 AS (
  SELECT retailer_id, global_product_id,
         CAST(coalesce(any_value(p1), any_value(p2), any_value(p3), min(mode_price)) AS DOUBLE)
           AS avg_price,
         CAST(coalesce(any_value(q1), any_value(q2), any_value(q3), min(mode_quantity)) AS DOUBLE)
           AS avg_quantity
  FROM l1w GROUP BY retailer_id, global_product_id)"""


def _mean(name: str, keys: str) -> str:
    return f"""
{name} AS (
  SELECT {keys}, CAST(avg(price) AS DOUBLE) AS avg_price,
         CAST(avg(quantity) AS DOUBLE) AS avg_quantity
  FROM facts WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY {keys})"""


_MEANS = ",".join([
    _mean("l2", "brand_id, primary_category_id"),
    _mean("l3", "gender, retailer_type, brand_id"),
    _mean("l4", "gender, retailer_type, primary_category_id"),
    _mean("l5", "gender, retailer_id"),
    _mean("l6", "gender, education, state"),
    _mean("l7", "gender"),
])

_LOOKUP_JOINS = """
  LEFT JOIN l1 ON l1.retailer_id = f.retailer_id AND l1.global_product_id = f.global_product_id
  LEFT JOIN l2 ON l2.brand_id = f.brand_id AND l2.primary_category_id = f.primary_category_id
  LEFT JOIN l3 ON l3.gender = f.gender AND l3.retailer_type = f.retailer_type
              AND l3.brand_id = f.brand_id
  LEFT JOIN l4 ON l4.gender = f.gender AND l4.retailer_type = f.retailer_type
              AND l4.primary_category_id = f.primary_category_id
  LEFT JOIN l5 ON l5.gender = f.gender AND l5.retailer_id = f.retailer_id
  LEFT JOIN l6 ON l6.gender = f.gender AND l6.education = f.education AND l6.state = f.state
  LEFT JOIN l7 ON l7.gender = f.gender"""

_LEVEL_COLS = ", ".join(
    f"l{n}.avg_price AS l{n}_price, l{n}.avg_quantity AS l{n}_quantity" for n in range(1, 8))


def _looked_up(kept_quantity: str = "quantity") -> str:
    return f"""WITH {_FACTS}, {_MODES}, {_level1(kept_quantity)}, {_MEANS},
looked AS (SELECT f.*, {_LEVEL_COLS} FROM facts f {_LOOKUP_JOINS})"""


WITH_FACTS = f"WITH {_FACTS}"
#: Fact rows with the values of all seven levels beside them, as ``looked``.
LOOKED_UP = _looked_up()
PRICE_CASCADE = "coalesce(" + ", ".join(f"l{n}_price" for n in range(1, 8)) + ")"
QUANTITY_CASCADE = "coalesce(" + ", ".join(f"l{n}_quantity" for n in range(1, 8)) + ")"

TABLE_SCAN_SQL = "SELECT * FROM receipts"

HEAD_ROWS_SQL = "SELECT * FROM receipts ORDER BY id LIMIT 5"

SENTINEL_TO_NULL_SQL = """
SELECT receipt_item_id, NULLIF(price, '(null)') AS price, NULLIF(quantity, '(null)') AS quantity
FROM receiptitems"""

BLANK_TO_NULL_SQL = """
SELECT id, NULLIF(gender, '') AS gender, NULLIF(education, '') AS education FROM customers"""

FILTER_COMPLETE_SQL = """
SELECT * FROM receiptitems
WHERE NULLIF(price, '(null)') IS NOT NULL AND NULLIF(quantity, '(null)') IS NOT NULL"""

RETYPE_NUMERIC_SQL = """
SELECT id, customer_id, retailer_id,
       CAST(NULLIF(total_price, '(null)') AS DECIMAL(18,4)) AS total_price, created_at
FROM receipts"""

CLEAN_RECEIPT_MEASURES_SQL = """
SELECT receipt_item_id, CAST(NULLIF(price, '(null)') AS DECIMAL(18,4)) AS price,
       CAST(NULLIF(quantity, '(null)') AS DECIMAL(18,4)) AS quantity
FROM receiptitems"""

CUSTOMER_AGE_SQL = """
SELECT id, birth_date, CAST(year(current_date) - year(birth_date) AS INTEGER) AS age
FROM customers"""

UTC_TO_MST_SQL = """
SELECT id, created_at, created_at - INTERVAL 7 HOUR AS created_at_mst FROM receipts"""

PROJECT_LABELS_SQL = """
SELECT id AS customer_id, NULLIF(gender, '') AS customer_gender,
       CAST(year(current_date) - year(birth_date) AS INTEGER) AS customer_age,
       NULLIF(education, '') AS customer_education, state AS customer_state
FROM customers"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM receiptitems"

CAST_KEY_JOIN_SQL = """
SELECT d.receipt_item_id, d.brand_id, b.name AS brand_name
FROM receiptitemdetails d LEFT JOIN brands b ON CAST(b.id AS VARCHAR) = d.brand_id"""

CATEGORY_NAME_LOOKUP_SQL = """
SELECT d.receipt_item_id,
  (SELECT name FROM productcategories pc WHERE CAST(pc.id AS VARCHAR) = d.primary_category_id)
    AS primary_category_name,
  (SELECT name FROM productcategories pc WHERE CAST(pc.id AS VARCHAR) = d.secondary_category_id)
    AS secondary_category_name,
  (SELECT name FROM productcategories pc WHERE CAST(pc.id AS VARCHAR) = d.tertiary_category_id)
    AS tertiary_category_name
FROM receiptitemdetails d"""

RECEIPT_ITEM_FACTS_SQL = f"""WITH {_FACTS}
SELECT receipt_id, customer_id, retailer_id, total_price, created_at, gender, birth_date,
       education, state, receipt_item_id, global_product_id, brand_id, primary_category_id,
       secondary_category_id, tertiary_category_id, price, quantity, brand_name,
       matched_retailer_id, retailer_type
FROM facts"""

CATEGORY_MODE_SQL = f"WITH {_FACTS}, {_MODES} SELECT * FROM modes"

CLIP_TO_MODE_SQL = f"""WITH {_FACTS}, {_MODES}, {_level1('quantity')}
SELECT receipt_id, receipt_item_id, primary_category_id, price, mode_price, clipped_price,
       quantity, mode_quantity, clipped_quantity
FROM clipped"""

HIERARCHICAL_CLIPPED_MEAN_SQL = f"WITH {_FACTS}, {_MODES}, {_level1('quantity')} SELECT * FROM l1"

MEAN_BY_BRAND_CATEGORY_SQL = f"WITH {_FACTS}, {_MEANS} SELECT * FROM l2"
MEAN_BY_BRAND_SQL = f"WITH {_FACTS}, {_MEANS} SELECT * FROM l3"
MEAN_BY_CATEGORY_SQL = f"WITH {_FACTS}, {_MEANS} SELECT * FROM l4"
MEAN_BY_RETAILER_SQL = f"WITH {_FACTS}, {_MEANS} SELECT * FROM l5"
MEAN_BY_DEMOGRAPHIC_SQL = f"WITH {_FACTS}, {_MEANS} SELECT * FROM l6"
MEAN_BY_GENDER_SQL = f"WITH {_FACTS}, {_MEANS} SELECT * FROM l7"

NAMED_VIEWS_SQL = f"""WITH {_FACTS}, {_MODES}, {_level1('quantity')}, {_MEANS}
SELECT 'imputed_retailer_upc' AS view_name, count(*) AS rows FROM l1
UNION ALL SELECT 'imputed_brand_category', count(*) FROM l2
UNION ALL SELECT 'imputed_brand', count(*) FROM l3
UNION ALL SELECT 'imputed_category', count(*) FROM l4
UNION ALL SELECT 'imputed_retailer', count(*) FROM l5
UNION ALL SELECT 'imputed_demographic', count(*) FROM l6
UNION ALL SELECT 'imputed_gender', count(*) FROM l7"""

MULTI_KEY_LOOKUP_SQL = _looked_up() + """
SELECT receipt_id, receipt_item_id, """ + ", ".join(
    f"l{n}_price, l{n}_quantity" for n in range(1, 8)) + " FROM looked"

IMPUTE_PRICE_SQL = _looked_up() + f"""
SELECT receipt_id, receipt_item_id, price,
  CASE WHEN receipt_item_id IS NULL THEN NULL
       WHEN price IS NULL OR price > 1000 THEN {PRICE_CASCADE}
       ELSE CAST(price AS DOUBLE) END AS price_out,
  receipt_item_id IS NOT NULL AND (price IS NULL OR price > 1000) AS price_imputed
FROM looked"""

IMPUTE_QUANTITY_SQL = _looked_up() + f"""
SELECT receipt_id, receipt_item_id, quantity,
  CASE WHEN receipt_item_id IS NULL THEN NULL
       WHEN quantity IS NULL OR quantity > 50 THEN {QUANTITY_CASCADE}
       ELSE CAST(quantity AS DOUBLE) END AS quantity_out,
  receipt_item_id IS NOT NULL AND (quantity IS NULL OR quantity > 50) AS quantity_imputed
FROM looked"""

IMPUTE_RECEIPT_TOTAL_SQL = _looked_up() + f"""
SELECT receipt_id, any_value(total_price) AS total_price,
  CASE WHEN any_value(total_price) IS NULL OR any_value(total_price) > 1000
       THEN sum(CASE WHEN receipt_item_id IS NOT NULL THEN
                  CASE WHEN price < 100 THEN CAST(price AS DOUBLE) ELSE {PRICE_CASCADE} END
                END)
       ELSE CAST(any_value(total_price) AS DOUBLE) END AS total_out,
  any_value(total_price) IS NULL OR any_value(total_price) > 1000 AS total_imputed
FROM looked GROUP BY receipt_id"""

IMPUTATION_FLAGS_SQL = f"""WITH {_FACTS}
SELECT receipt_id, receipt_item_id,
  total_price IS NULL OR total_price > 1000 AS total_imputed,
  receipt_item_id IS NOT NULL AND (price IS NULL OR price > 1000) AS price_imputed,
  receipt_item_id IS NOT NULL AND (quantity IS NULL OR quantity > 50) AS quantity_imputed
FROM facts"""

RECEIPT_WINDOW_SUM_SQL = f"""WITH {_FACTS}
SELECT receipt_id, receipt_item_id, price,
       sum(price) OVER (PARTITION BY receipt_id) AS receipt_price_sum
FROM facts"""

FIRST_PRICE_LEVEL = "CASE " + " ".join(
    f"WHEN l{n}_price IS NOT NULL THEN {n}" for n in range(1, 8)) + " END"
FIRST_QUANTITY_LEVEL = "CASE " + " ".join(
    f"WHEN l{n}_quantity IS NOT NULL THEN {n}" for n in range(1, 8)) + " END"

IMPUTATION_LEVEL_COVERAGE_SQL = _looked_up() + f"""
SELECT measure, level, count(*) AS rows FROM (
  SELECT 'price' AS measure, {FIRST_PRICE_LEVEL} AS level FROM looked
  WHERE receipt_item_id IS NOT NULL AND (price IS NULL OR price > 1000)
  UNION ALL
  SELECT 'quantity', {FIRST_QUANTITY_LEVEL} FROM looked
  WHERE receipt_item_id IS NOT NULL AND (quantity IS NULL OR quantity > 50))
GROUP BY measure, level"""


def _report(as_written: bool) -> str:
    kept = "price" if as_written else "quantity"
    item_guard = "" if as_written else "receipt_item_id IS NOT NULL AND "
    if as_written:
        total = f"""CASE WHEN total_price IS NULL OR total_price > 1000 THEN
              sum(coalesce(CASE WHEN price < 100 THEN CAST(price AS DOUBLE) END,
                           {PRICE_CASCADE})) OVER (PARTITION BY receipt_id)
            WHEN total_price < 1000 THEN CAST(total_price AS DOUBLE) END"""
        total_flag = "total_price IS NULL"
    else:
        total = f"""CASE WHEN total_price IS NULL OR total_price > 1000 THEN
              sum(CASE WHEN receipt_item_id IS NOT NULL THEN coalesce(
                    CASE WHEN price < 100 THEN CAST(price AS DOUBLE) END, {PRICE_CASCADE}) END)
                OVER (PARTITION BY receipt_id)
            ELSE CAST(total_price AS DOUBLE) END"""
        total_flag = "total_price IS NULL OR total_price > 1000"
    return _looked_up(kept) + f"""
SELECT customer_key AS customer_id,
  NULLIF(gender, '') AS customer_gender,
  CAST(year(current_date) - year(birth_date) AS INTEGER) AS customer_age,
  NULLIF(education, '') AS customer_education,
  state AS customer_state,
  matched_retailer_id AS retailer_id, retailer_type, receipt_id,
  {total} AS receipt_total_price,
  {total_flag} AS receipt_total_price_imputed_flag,
  created_at - INTERVAL 7 HOUR AS receipt_created_at_timestamp,
  receipt_item_id,
  (SELECT name FROM productcategories pc WHERE CAST(pc.id AS VARCHAR) = primary_category_id)
    AS receipt_item_primary_category_name,
  (SELECT name FROM productcategories pc WHERE CAST(pc.id AS VARCHAR) = secondary_category_id)
    AS receipt_item_secondary_category_name,
  (SELECT name FROM productcategories pc WHERE CAST(pc.id AS VARCHAR) = tertiary_category_id)
    AS receipt_item_tertiary_category_name,
  brand_name AS receipt_item_brand_name,
  global_product_id AS receipt_item_product_upc,
  CASE WHEN {item_guard}(price IS NULL OR price > 1000) THEN {PRICE_CASCADE}
       ELSE CAST(price AS DOUBLE) END AS receipt_item_price,
  {item_guard}(price IS NULL OR price > 1000) AS receipt_item_price_imputed_flag,
  CASE WHEN {item_guard}(quantity IS NULL OR quantity > 50) THEN {QUANTITY_CASCADE}
       ELSE CAST(quantity AS DOUBLE) END AS receipt_item_quantity,
  {item_guard}(quantity IS NULL OR quantity > 50) AS receipt_item_quantity_imputed_flag
FROM looked"""


RECEIPT_REPORT_SQL = _report(as_written=False)
RECEIPT_REPORT_AS_WRITTEN_SQL = _report(as_written=True)

RECEIPTS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(DISTINCT id) AS count_of_receipts FROM receipts GROUP BY customer_id"""

REPEAT_CUSTOMERS_SQL = """
SELECT customer_id FROM receipts GROUP BY customer_id HAVING count(DISTINCT id) >= 3"""

MAX_TOTAL_PER_CUSTOMER_SQL = """
SELECT customer_id, max(CAST(NULLIF(total_price, '(null)') AS DECIMAL(18,4))) AS max_total
FROM receipts GROUP BY customer_id"""

_RETAIL_IDS = """CASE WHEN customer_id IS NULL THEN CAST([] AS VARCHAR[])
       WHEN count(*) > count(retailer_id)
         THEN list_append(list_sort(list_distinct(list(retailer_id))), NULL)
       ELSE list_sort(list_distinct(list(retailer_id))) END"""

RETAILERS_PER_CUSTOMER_SQL = f"""
SELECT customer_id, {_RETAIL_IDS} AS retail_ids FROM receipts GROUP BY customer_id"""

CTAS_IF_ABSENT_SQL = RETAILERS_PER_CUSTOMER_SQL

CUSTOMER_RECEIPT_SUMMARY_SQL = f"""
SELECT customer_id, count(DISTINCT id) AS count_of_receipts,
  count(DISTINCT id) >= 3 AS is_repeat,
  max(CAST(NULLIF(total_price, '(null)') AS DECIMAL(18,4))) AS max_total,
  {_RETAIL_IDS} AS retail_ids
FROM receipts GROUP BY customer_id"""

ORDERED_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY customer_id DESC NULLS FIRST) AS position, customer_id,
       max_total
FROM (SELECT customer_id, max(CAST(NULLIF(total_price, '(null)') AS DECIMAL(18,4))) AS max_total
      FROM receipts GROUP BY customer_id)"""

IMPUTATION_BY_RETAILER_TYPE_SQL = f"""WITH {_FACTS}
SELECT retailer_type, count(*) AS rows, count(DISTINCT receipt_id) AS receipts,
  count(DISTINCT CASE WHEN total_price IS NULL OR total_price > 1000 THEN receipt_id END)
    AS receipts_total_imputed,
  count(CASE WHEN receipt_item_id IS NOT NULL AND (price IS NULL OR price > 1000) THEN 1 END)
    AS rows_price_imputed,
  count(CASE WHEN receipt_item_id IS NOT NULL AND (quantity IS NULL OR quantity > 50) THEN 1 END)
    AS rows_quantity_imputed
FROM facts GROUP BY retailer_type"""
