"""Receipt fact rows and the per-customer questions.

The fact table joins every receipt to its customer, its item detail lines,
the values of those lines, the brand and the retailer. Every join is a left
join from the receipt side, so a receipt without items keeps one row.
Text ids are compared exactly as stored: the numeric id of a dimension is
written as plain decimal text and compared with the stored text, so ``'0960'``,
``''`` or ``' 42'`` match nothing and NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import clean_measure


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with ``total_price`` as an exact decimal ('(null)' -> NULL)."""
    return receipts.withColumn("total_price", clean_measure("total_price"))


def clean_items(items: DataFrame, marks: tuple[str, ...] = ()) -> DataFrame:
    """Receipt items with price and quantity as exact decimals, and the columns ``marks`` as they are."""
    return items.select("receipt_item_id",
                        clean_measure("price").alias("price"),
                        clean_measure("quantity").alias("quantity"), *marks)


def text_key(c: str | Column) -> Column:
    """A numeric id written as plain decimal text, for joins with text ids."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


# Lookup tables (brands, retailers, categories) are plain scans of stored
# files: the planner broadcasts such a scan only when its size estimate, taken
# from the files, is under spark.sql.autoBroadcastJoinThreshold, and shuffles
# it otherwise. No job is spent counting them.


def brand_names(brands: DataFrame) -> DataFrame:
    return brands.select(text_key("id").alias("_brand_key"), F.col("name").alias("brand_name"))


def retailer_lookup(retailers: DataFrame) -> DataFrame:
    return retailers.select(text_key("id").alias("_retailer_key"),
                            F.col("id").alias("matched_retailer_id"), "retailer_type")


def left_join_skew_safe(left: DataFrame, right: DataFrame, left_key: str,
                        right_key: str, right_keys: DataFrame | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, safe when one key
    holds a large share of ``right``.

    In a left outer join, adaptive execution can split only the left side's
    skewed partitions. So the join is written as an inner join, whose two
    sides can both be split, plus the left rows without a match from an anti
    join against the distinct right keys (combined map-side, so a hot key
    ships as one row); ``right_keys`` can give those keys from one column of
    the base table ``right`` was built from. NULL keys match nothing and keep
    their left row.
    """
    source = right.select(right_key) if right_keys is None else right_keys
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    keys = source.select(F.col(source.columns[0]).alias("_rk")).distinct()
    unmatched = left.join(keys, left[left_key] == keys["_rk"], "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


#: A task joins this many rows of one key with ease.
HOT_ROWS = 1_000_000
_KEY_GROUPS = 4096


def has_hot_key(keys: DataFrame) -> bool:
    """Whether a key of a one-column table may be in more than HOT_ROWS rows. Rows are
    counted by groups of keys, so that only a few thousand counts are shuffled."""
    key = F.col(keys.columns[0])
    counts = keys.where(key.isNotNull()).groupBy(F.pmod(F.xxhash64(key), F.lit(_KEY_GROUPS)).alias("_group")).count()
    most, usual = counts.agg(F.max("count"), F.avg("count")).first()
    return (most or 0) > HOT_ROWS + 2 * (usual or 0)


def receipt_item_facts(receipts: DataFrame, customers: DataFrame | None, details: DataFrame,
                       items: DataFrame, brands: DataFrame, retailers: DataFrame,
                       keep_customer_key: bool = False, marks: tuple[str, ...] = ()) -> DataFrame:
    """One row per receipt x detail line x item row (left joins throughout).

    Join order keeps the big shuffles on their natural keys: detail lines meet
    their item values on ``receipt_item_id``; receipts meet customers on
    ``customer_id`` (a hot guest account is split by AQE's skew handling);
    the two then meet on ``receipt_id``. Where a key is hot, the line joins are
    written so that it can be split on either side (see ``left_join_skew_safe``);
    this shuffles rows twice, so other tables are joined plainly.
    Brands and retailers are lookup tables and are broadcast after a size
    check. Without ``customers`` the rows are the same but lack the customer's
    own columns, and that join is saved. ``marks`` names further columns of
    ``items`` to keep.
    """
    r = clean_receipts(receipts).select(
        F.col("id").alias("receipt_id"), "customer_id", "retailer_id", "total_price", "created_at")
    person = ["gender", "birth_date", "education", "state"] if customers is not None else []
    if person:
        c = customers.select(F.col("id").alias("customer_key"), *person)
        r = r.join(c, r["customer_id"] == c["customer_key"], "left")

    d = details.select("receipt_item_id", F.col("receipt_id").alias("_line_receipt_id"),
                       "global_product_id", "brand_id", "primary_category_id",
                       "secondary_category_id", "tertiary_category_id")
    i = clean_items(items, marks).withColumnRenamed("receipt_item_id", "_item_id")
    # Every detail line is kept in ``lines``, so its receipt ids are the
    # details' own: both sets of keys come from one column of one base table.
    item_ids, receipt_ids = items.select("receipt_item_id"), details.select("receipt_id")
    hot_item = has_hot_key(item_ids)
    if hot_item:
        lines = left_join_skew_safe(d, i, "receipt_item_id", "_item_id", right_keys=item_ids)
    else:
        lines = d.join(i, d["receipt_item_id"] == i["_item_id"], "left")
    lines = lines.drop("_item_id")
    # the lines of a hot item may all be on one receipt
    if hot_item or has_hot_key(receipt_ids):
        facts = left_join_skew_safe(r, lines, "receipt_id", "_line_receipt_id", right_keys=receipt_ids)
    else:
        facts = r.join(lines, r["receipt_id"] == lines["_line_receipt_id"], "left")

    b = brand_names(brands)
    facts = facts.join(b, facts["brand_id"] == b["_brand_key"], "left")
    ret = retailer_lookup(retailers)
    facts = facts.join(ret, facts["retailer_id"] == ret["_retailer_key"], "left")

    cols = ["receipt_id", "customer_id", "retailer_id", "total_price", "created_at",
            *person, "receipt_item_id",
            "global_product_id", "brand_id", "primary_category_id", "secondary_category_id",
            "tertiary_category_id", "price", "quantity", "brand_name",
            "matched_retailer_id", "retailer_type", *marks]
    if keep_customer_key:
        cols.append("customer_key")
    return facts.select(*cols)


# ---------------------------------------------------------------------------
# The per-customer questions. Each groups receipts by customer_id; NULL is one
# group. A hot customer is pre-aggregated map-side before the shuffle.


def receipts_per_customer(receipts: DataFrame) -> DataFrame:
    """Distinct receipts per customer."""
    return receipts.groupBy("customer_id").agg(
        F.count_distinct("id").alias("count_of_receipts"))


def repeat_customers(receipts: DataFrame, min_receipts: int = 3) -> DataFrame:
    """Customers with at least ``min_receipts`` distinct receipts."""
    return (receipts_per_customer(receipts)
            .filter(F.col("count_of_receipts") >= min_receipts)
            .select("customer_id"))


def max_total_per_customer(receipts: DataFrame) -> DataFrame:
    """Largest cleaned total per customer; outliers kept, NULL totals ignored."""
    return (clean_receipts(receipts).groupBy("customer_id")
            .agg(F.max("total_price").alias("max_total")))


def _sorted_retailer_ids(ids: Column) -> Column:
    """Unwrap an array of single-field structs, then sort ascending; array_sort
    puts the NULL element last."""
    return F.array_sort(F.transform(ids, lambda s: s["retailer_id"]))


def retailers_per_customer(receipts: DataFrame) -> DataFrame:
    """Distinct retailer ids per customer as an array, ascending, NULL last.

    A NULL retailer id is kept as one element by collecting it inside a
    struct (``collect_set`` drops bare NULLs). The NULL customer matches no
    customer, so its array is empty.
    """
    per = receipts.groupBy("customer_id").agg(
        F.collect_set(F.struct("retailer_id")).alias("_ids"))
    return per.select(
        "customer_id",
        F.when(F.col("customer_id").isNull(), F.array().cast("array<string>"))
        .otherwise(_sorted_retailer_ids(F.col("_ids"))).alias("retail_ids"))


def customer_receipt_summary(receipts: DataFrame, min_receipts: int = 3) -> DataFrame:
    """All four questions in one aggregation over receipts."""
    r = clean_receipts(receipts)
    per = r.groupBy("customer_id").agg(
        F.count_distinct("id").alias("count_of_receipts"),
        F.max("total_price").alias("max_total"),
        F.collect_set(F.struct("retailer_id")).alias("_ids"))
    return per.select(
        "customer_id", "count_of_receipts",
        (F.col("count_of_receipts") >= min_receipts).alias("is_repeat"),
        "max_total",
        F.when(F.col("customer_id").isNull(), F.array().cast("array<string>"))
        .otherwise(_sorted_retailer_ids(F.col("_ids"))).alias("retail_ids"))


def category_names(rows: DataFrame, categories: DataFrame,
                   id_cols: tuple[str, ...] = ("primary_category_id", "secondary_category_id",
                                               "tertiary_category_id"),
                   name_cols: tuple[str, ...] = ("primary_category_name", "secondary_category_name",
                                                 "tertiary_category_name")) -> DataFrame:
    """Name each category id from the one category table.

    The id is matched as plain decimal text. The lookup carries the number of
    categories per id; a row whose id names two categories fails the job
    instead of picking one of them.
    """
    names = (categories.groupBy(text_key("id").alias("_cat_key"))
             .agg(F.min("name").alias("_cat_name"), F.count(F.lit(1)).alias("_cat_n")))
    out = rows
    for id_col, name_col in zip(id_cols, name_cols):
        n = names.select(F.col("_cat_key").alias(f"_k_{name_col}"),
                         F.col("_cat_name").alias(f"_v_{name_col}"),
                         F.col("_cat_n").alias(f"_n_{name_col}"))
        out = out.join(n, out[id_col] == n[f"_k_{name_col}"], "left")
        out = out.withColumn(
            name_col,
            F.when(F.col(f"_n_{name_col}") > 1,
                   F.raise_error(F.concat(F.lit("category id names more than one category: "),
                                          F.col(id_col))))
            .otherwise(F.col(f"_v_{name_col}"))
        ).drop(f"_k_{name_col}", f"_v_{name_col}", f"_n_{name_col}")
    return out


def brand_name_lookup(details: DataFrame, brands: DataFrame) -> DataFrame:
    """Detail lines with the name of the brand whose id, as decimal text,
    equals the stored brand id text."""
    b = brand_names(brands)
    return details.join(b, details["brand_id"] == b["_brand_key"], "left").drop("_brand_key")
