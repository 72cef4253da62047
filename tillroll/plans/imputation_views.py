"""The seven imputation levels as SQL views over the stored receipt tables.

Spark resolves a view's text anew in each query, so the views show rows that were
added to the tables after the views were made. They give the same rows as the levels
in ``tillroll.operators.imputation``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.operators.imputation import CLIP_GAP, LEVELS, MEAN_LEVELS, level
from tillroll.sinks.catalog import quote_name
from tillroll.sources.tables import table_path

FACTS_VIEW = "imputation_facts"

FACTS_SQL = """
SELECT r.retailer_id, c.gender, c.education, c.state, ret.retailer_type, d.global_product_id, d.brand_id,
       d.primary_category_id, CAST(nullif(i.price, '(null)') AS DECIMAL(18,4)) AS price,
       CAST(nullif(i.quantity, '(null)') AS DECIMAL(18,4)) AS quantity
FROM {receipts} r
LEFT JOIN {customers} c ON c.id = r.customer_id
LEFT JOIN {receiptitemdetails} d ON d.receipt_id = r.id
LEFT JOIN {receiptitems} i ON i.receipt_item_id = d.receipt_item_id
LEFT JOIN {retailers} ret ON CAST(ret.id AS STRING) = r.retailer_id"""


def _clipped(measure: str) -> str:
    return f"""CASE WHEN {measure} - mode_{measure} < {CLIP_GAP} THEN {measure}
       WHEN {measure} - mode_{measure} > {CLIP_GAP} THEN mode_{measure} END"""


def _first_mean(measure: str) -> str:
    means = ", ".join(f"CAST({t}.{measure}_sum AS DOUBLE) / nullif({t}.{measure}_n, 0)"
                      for t in ("pairs", "upcs", "shops"))
    return f"coalesce({means}, CAST(pairs.{measure}_mode AS DOUBLE)) AS avg_{measure}"


_SUMS = "sum(price_sum) AS price_sum, sum(price_n) AS price_n, sum(quantity_sum) AS quantity_sum, " \
        "sum(quantity_n) AS quantity_n"

CLIPPED_MEANS_SQL = f"""
WITH modes AS (
  SELECT primary_category_id, mode(price, true) AS mode_price, mode(quantity, true) AS mode_quantity
  FROM {FACTS_VIEW} GROUP BY primary_category_id),
clipped AS (
  SELECT retailer_id, global_product_id, mode_price, mode_quantity,
         {_clipped("price")} AS price, {_clipped("quantity")} AS quantity
  FROM {FACTS_VIEW} JOIN modes USING (primary_category_id) WHERE global_product_id IS NOT NULL),
pairs AS (
  SELECT retailer_id, global_product_id, sum(price) AS price_sum, count(price) AS price_n,
         sum(quantity) AS quantity_sum, count(quantity) AS quantity_n,
         min(mode_price) AS price_mode, min(mode_quantity) AS quantity_mode
  FROM clipped GROUP BY retailer_id, global_product_id),
upcs AS (SELECT global_product_id, {_SUMS} FROM pairs GROUP BY global_product_id),
shops AS (SELECT retailer_id, {_SUMS} FROM pairs GROUP BY retailer_id)
SELECT pairs.retailer_id, pairs.global_product_id, {_first_mean("price")}, {_first_mean("quantity")}
FROM pairs JOIN upcs ON upcs.global_product_id = pairs.global_product_id
JOIN shops ON shops.retailer_id <=> pairs.retailer_id"""


def _means_sql(keys: tuple[str, ...]) -> str:
    names = ", ".join(keys)
    return f"""
SELECT {names}, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       CAST(sum(quantity) AS DOUBLE) / count(*) AS avg_quantity
FROM {FACTS_VIEW} WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY {names}"""


def create_level_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Makes the views and returns the names of the seven levels."""
    stored = {t: f"parquet.{quote_name(table_path(data_dir, t))}"
              for t in ("receipts", "customers", "receiptitemdetails", "receiptitems", "retailers")}
    views = {FACTS_VIEW: FACTS_SQL.format(**stored), level(1).view_name: CLIPPED_MEANS_SQL}
    views |= {lv.view_name: _means_sql(lv.keys) for lv in MEAN_LEVELS}
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return [lv.view_name for lv in LEVELS]
