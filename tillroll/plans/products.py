"""What the receipt lines tell about the products on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import imputation as imp
from tillroll.operators.receipts import clean_items, text_key
from tillroll.operators.sizing import broadcast_if_small
from tillroll.plans.analysis import facts_with_hidden_lines
from tillroll.plans.receipts import stored_levels
from tillroll.sinks.catalog import computed_once, replace_table
from tillroll.sources.tables import read_tables

PRODUCT_MASTER_SQL = """
WITH details AS (
  SELECT CASE WHEN regexp_full_match(global_product_id, '0[0-9]{12}') THEN global_product_id[2:] ELSE global_product_id END AS upc,
    receipt_item_id, b.id AS brand, c.id AS category
  FROM (SELECT DISTINCT * FROM receiptitemdetails) d
  LEFT JOIN brands b ON CAST(b.id AS VARCHAR) = d.brand_id
  LEFT JOIN productcategories c ON CAST(c.id AS VARCHAR) = d.primary_category_id
  WHERE global_product_id <> ''),
usual_brand AS (SELECT upc, brand FROM details WHERE brand IS NOT NULL GROUP BY upc, brand
  QUALIFY row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, brand) = 1),
usual_category AS (SELECT upc, category FROM details WHERE category IS NOT NULL GROUP BY upc, category
  QUALIFY row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, category) = 1),
prices AS (
  SELECT upc, CAST(nullif(price, '(null)') AS DECIMAL(18,4)) AS price
  FROM (SELECT DISTINCT upc, receipt_item_id FROM details) JOIN (SELECT DISTINCT * FROM receiptitems) USING (receipt_item_id)),
usual_price AS (SELECT upc, price FROM prices WHERE price <= 1000 GROUP BY upc, price
  QUALIFY row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, price) = 1)
SELECT d.upc AS product_upc, count(DISTINCT receipt_item_id) AS lines, any_value(ub.brand) AS brand_id, any_value(b.name) AS brand_name,
  any_value(uc.category) AS primary_category_id, any_value(c.name) AS category_name,
  count(DISTINCT receipt_item_id) FILTER (d.category <> uc.category) AS lines_elsewhere, any_value(up.price) AS usual_price
FROM details d LEFT JOIN usual_brand ub USING (upc) LEFT JOIN usual_category uc USING (upc) LEFT JOIN usual_price up USING (upc)
LEFT JOIN brands b ON b.id = ub.brand LEFT JOIN productcategories c ON c.id = uc.category
GROUP BY d.upc"""


def product_code(code: str | Column) -> Column:
    """A scanned code as a product's 12 digits; some scanners put a 0 before them. NULL without a code."""
    text = F.col(code) if isinstance(code, str) else code
    return F.when(text.rlike(r"^0[0-9]{12}\z"), F.substring(text, 2, 12)).when(text != "", text)


def _most_frequent(rows: DataFrame, value: str) -> DataFrame:
    """Each product's most frequent value; of equally frequent ones the smallest."""
    counts = rows.where(F.col(value).isNotNull()).groupBy("product_upc", value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("product_upc").agg(F.max(F.struct("n", (-F.col(value)).alias("least"), value))[value].alias(value))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list of products, each with the brand, category and price that most of its lines name.

    Repeated rows count once, and text that names no brand or category is passed over.
    `lines_elsewhere` counts lines that put the product in another category than the usual one."""
    t = read_tables(spark, data_dir, "receiptitemdetails", "receiptitems", "brands", "productcategories")
    brands = t["brands"].select(text_key("id").alias("_brand"), F.col("id").alias("brand_id"))
    categories = t["productcategories"].select(text_key("id").alias("_category"), F.col("id").alias("primary_category_id"))
    named = (t["receiptitemdetails"].where(product_code("global_product_id").isNotNull()).distinct()
             .select(product_code("global_product_id").alias("product_upc"), "receipt_item_id",
                     F.col("brand_id").alias("_brand"), F.col("primary_category_id").alias("_category")))
    details = computed_once(named.join(brands, "_brand", "left").join(categories, "_category", "left").drop("_brand", "_category"), "product-lines")

    # A line is elsewhere unless the usual category is the only one it names.
    category = F.col("primary_category_id")
    lines = details.groupBy("product_upc", "receipt_item_id").agg(F.min(category).alias("low"), F.max(category).alias("high"))
    lines = computed_once(lines, "products-by-line")
    counts = lines.groupBy("product_upc", "low", F.col("low").eqNullSafe(F.col("high")).alias("only")).agg(F.count("receipt_item_id").alias("n"))
    usual_category = _most_frequent(details, "primary_category_id")
    elsewhere = category.isNotNull() & F.col("low").isNotNull() & ~(F.col("only") & (F.col("low") == category))
    products = counts.join(usual_category, "product_upc", "left").groupBy("product_upc", "primary_category_id").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(elsewhere, F.col("n"))), F.lit(0)).cast("long").alias("lines_elsewhere"))

    prices = clean_items(t["receiptitems"].distinct()).where(F.col("price") <= imp.PRICE_LIMIT)
    usual_price = _most_frequent(lines.select("product_upc", "receipt_item_id").join(prices, "receipt_item_id"), "price")
    return (products.join(_most_frequent(details, "brand_id"), "product_upc", "left")
            .join(usual_price.withColumnRenamed("price", "usual_price"), "product_upc", "left")
            .join(t["brands"].select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name")), "brand_id", "left")
            .join(t["productcategories"].select(F.col("id").alias("primary_category_id"), F.col("name").alias("category_name")), "primary_category_id", "left")
            .select("product_upc", "lines", "brand_id", "brand_name", "primary_category_id", "category_name", "lines_elsewhere", "usual_price"))


#: What can tell an item's price, each alone: groups of columns whose values must all be known.
PRICE_CLUES = {
    "product": ("product",),
    "brand_and_category": ("brand_id", "primary_category_id"),
    "brand": ("brand_id",),
    "narrow_category": ("tertiary_category_id",),
    "category": ("primary_category_id",),
    "any": (),
}


#: Items whose prices tell well enough how much prices differ.
ENOUGH_ITEMS = 4


def _clue(columns: tuple[str, ...]) -> Column:
    """The values of `columns` as one text; NULL if one is unknown."""
    known = [F.nullif(F.col(c), F.lit("")) for c in columns]
    return F.concat(*(F.concat(c, F.lit("|")) for c in known)) if known else F.lit("")


def learn_prices(facts: DataFrame) -> DataFrame:
    """A price model from item rows with plausible prices: for each value of a clue, the median
    price of its items, and how far from it they usually are.

    Few items say little about that, so groups of them are judged by the clue's larger groups too."""
    rows = facts.where(F.col("receipt_item_id").isNotNull() & F.col("price").between(0, imp.PRICE_LIMIT)).withColumn(
        "product", product_code("global_product_id"))
    clues = F.array(*(F.struct(F.lit(name).alias("clue"), _clue(columns).alias("value")) for name, columns in PRICE_CLUES.items()))
    # prices that occur, not means between two of them: many items of a product have exactly its usual price
    quarter = lambda share: F.expr(f"percentile_disc({share}) within group (order by cast(price as double))")
    groups = computed_once(
        rows.select("price", F.inline(clues)).where("value is not null").groupBy("clue", "value").agg(
            F.count(F.lit(1)).alias("n"), quarter(0.5).alias("price"), ((quarter(0.75) - quarter(0.25)) / 2).alias("off_by")), "prices")
    usual = groups.where(F.col("n") >= ENOUGH_ITEMS).groupBy("clue").agg(F.median("off_by").alias("usually_off_by"))
    judged = (F.col("off_by") * F.col("n") + F.col("usually_off_by") * ENOUGH_ITEMS) / (F.col("n") + ENOUGH_ITEMS)
    return groups.join(usual, "clue", "left").select("clue", "value", "n", "price", F.coalesce(judged, "off_by").alias("off_by"))


def estimated_price(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Adds `model_price`: the median price by the clue that is least often far off; 0 if nothing was learnt."""
    columns = rows.columns
    rows = rows.withColumn("product", product_code("global_product_id"))
    for name, clue in PRICE_CLUES.items():
        said = model.where(F.col("clue") == name).select(F.col("value").alias(f"_{name}"), F.struct("off_by", "price").alias(f"by_{name}"))
        # only clues with many values have the rows shuffled to meet them
        rows = rows.join(broadcast_if_small(said, imp.SMALL_LEVEL_ROWS), _clue(clue) == F.col(f"_{name}"), "left")
    best = F.array_min(F.array_compact(F.array(*(F.col(f"by_{name}") for name in PRICE_CLUES))))
    return rows.select(*columns, F.coalesce(best["price"], F.lit(0.0)).alias("model_price"))


def price_model(spark: SparkSession, data_dir: str, table: str = "item_price_model") -> DataFrame:
    """Missing and implausible item prices, estimated by a learnt model beside the seven imputation levels.

    To compare the two, the values of 30% of the item lines are hidden from both, and those
    lines are returned too. The model is stored as `table`; `estimated_price` prices other
    receipts with it."""
    facts, known = facts_with_hidden_lines(spark, data_dir, "tertiary_category_id")
    model = replace_table(learn_prices(known), table)
    hidden = F.coalesce("is_test", F.lit(False))
    rows = imp.attach_levels(facts.where(hidden | imp.price_needs_imputing()), stored_levels(known))
    return estimated_price(rows, model).select(
        "receipt_id", "receipt_item_id", hidden.alias("is_hidden"), F.col("price").alias("actual_price"),
        imp.cascade("price").alias("cascade_price"), "model_price")
