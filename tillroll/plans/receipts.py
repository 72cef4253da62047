"""Receipt jobs: cleaning, fact rows, imputation levels, the item report and
the per-customer questions.

Every function here takes ``(spark, data_dir)`` (plus optional parameters),
reads the receipt tables from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cleaning import blank_to_null as _blank_to_null
from tillroll.functions.cleaning import clean_measure, sentinel_to_null as _sentinel_to_null
from tillroll.functions.datetime import age_in_years, utc_to_fixed_offset
from tillroll.operators import imputation as imp
from tillroll.operators import receipts as rc
from tillroll.operators.level_store import FACT_COLUMNS, add_delivery, current_levels
from tillroll.operators.ordering import with_position
from tillroll.plans.imputation_views import create_level_views
from tillroll.session import run_dir
from tillroll.sinks.catalog import (computed_once, create_table_if_absent, replace_table,
                                    replace_tables)
from tillroll.sources.tables import read_table, read_tables

RECEIPT_TABLES = ("receipts", "customers", "receiptitemdetails", "receiptitems", "brands",
                  "retailers", "productcategories")

# Display labels of the item report, in column order. A column's name in
# DataFrames is its label lower-cased, with ' - ' and spaces as '_'.
REPORT_LABELS = (
    "Customer - id", "Customer - Gender", "Customer - Age", "Customer - Education",
    "Customer - State",
    "Retailer - id", "Retailer - Type",
    "Receipt - id", "Receipt - Total Price", "Receipt - Total Price Imputed FLAG",
    "Receipt - Created at timestamp",
    "Receipt item - id", "Receipt item - Primary Category Name",
    "Receipt item - Secondary Category Name", "Receipt item - Tertiary Category Name",
    "Receipt item - Brand Name", "Receipt item - Product UPC", "Receipt item - Price",
    "Receipt item - Price Imputed Flag", "Receipt item - Quantity",
    "Receipt item - Quantity Imputed Flag",
)
CUSTOMER_LABELS = REPORT_LABELS[:5]


def column_name(label: str) -> str:
    return label.lower().replace(" - ", "_").replace(" ", "_")


def to_labels(df: DataFrame, labels=REPORT_LABELS) -> DataFrame:
    return df.select(*[F.col(column_name(lb)).alias(lb) for lb in labels])


def from_labels(df: DataFrame, labels=REPORT_LABELS) -> DataFrame:
    return df.select(*[F.col(f"`{lb}`").alias(column_name(lb)) for lb in labels])


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *RECEIPT_TABLES)


def fact_rows(spark: SparkSession, data_dir: str, with_customers: bool = True,
              keep_customer_key: bool = False) -> DataFrame:
    t = _tables(spark, data_dir)
    return rc.receipt_item_facts(t["receipts"], t["customers"] if with_customers else None,
                                 t["receiptitemdetails"], t["receiptitems"], t["brands"],
                                 t["retailers"], keep_customer_key=keep_customer_key)


# ---------------------------------------------------------------------------
# Cleaning and scalar rules


def table_scan(spark: SparkSession, data_dir: str, table: str = "receipts") -> DataFrame:
    """A stored table read whole, every column as stored."""
    return read_table(spark, data_dir, table)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` receipts with the smallest id (a distributed top-n)."""
    return read_table(spark, data_dir, "receipts").orderBy("id").limit(n)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item prices and quantities with the exact text '(null)' as NULL."""
    items = read_table(spark, data_dir, "receiptitems")
    return items.select("receipt_item_id", _sentinel_to_null("price").alias("price"),
                        _sentinel_to_null("quantity").alias("quantity"))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer gender and education with the exact empty string as NULL."""
    c = read_table(spark, data_dir, "customers")
    return c.select("id", _blank_to_null("gender").alias("gender"),
                    _blank_to_null("education").alias("education"))


def filter_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows whose price and quantity are both present ('(null)' counts as
    missing), values returned as stored text."""
    items = read_table(spark, data_dir, "receiptitems")
    return items.filter(_sentinel_to_null("price").isNotNull()
                        & _sentinel_to_null("quantity").isNotNull())


def retype_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with the total as an exact decimal; non-numbers fail the job."""
    return rc.clean_receipts(read_table(spark, data_dir, "receipts"))


def clean_receipt_measures(spark: SparkSession, data_dir: str,
                           items_table: str = "receiptitems_clean",
                           receipts_table: str = "receipts_clean") -> DataFrame:
    """Write cleaned copies of receipt items and receipts as tables and return
    the cleaned items. A non-numeric value fails the job before anything is
    replaced."""
    t = read_tables(spark, data_dir, "receiptitems", "receipts")
    return replace_tables({receipts_table: rc.clean_receipts(t["receipts"]),
                           items_table: rc.clean_items(t["receiptitems"])})[items_table]


def customer_age(spark: SparkSession, data_dir: str,
                 as_of: str | _dt.date | None = None) -> DataFrame:
    c = read_table(spark, data_dir, "customers")
    return c.select("id", "birth_date", age_in_years("birth_date", as_of).alias("age"))


def utc_to_mst(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "receipts")
    return r.select("id", "created_at", utc_to_fixed_offset("created_at").alias("created_at_mst"))


def customer_block(customers: DataFrame, as_of=None) -> DataFrame:
    return customers.select(
        F.col("id").alias("customer_id"),
        _blank_to_null("gender").alias("customer_gender"),
        age_in_years("birth_date", as_of).alias("customer_age"),
        _blank_to_null("education").alias("customer_education"),
        F.col("state").alias("customer_state"))


def project_labels(spark: SparkSession, data_dir: str, as_of=None,
                   table: str = "customer_block") -> DataFrame:
    """The report's customer block, written under its display labels."""
    block = customer_block(read_table(spark, data_dir, "customers"), as_of)
    stored = replace_table(to_labels(block, CUSTOMER_LABELS), table)
    return from_labels(stored, CUSTOMER_LABELS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows with exact repeats removed (NULL equals NULL)."""
    return read_table(spark, data_dir, "receiptitems").distinct()


# ---------------------------------------------------------------------------
# Joins and lookups


def receipt_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(spark, data_dir)


def cast_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "receiptitemdetails", "brands")
    return rc.brand_name_lookup(t["receiptitemdetails"], t["brands"]) \
        .select("receipt_item_id", "brand_id", "brand_name")


def category_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "receiptitemdetails", "productcategories")
    return rc.category_names(t["receiptitemdetails"], t["productcategories"]).select(
        "receipt_item_id", "primary_category_name", "secondary_category_name",
        "tertiary_category_name")


# ---------------------------------------------------------------------------
# Imputation levels


def category_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.category_mode(fact_rows(spark, data_dir, with_customers=False))


def clip_to_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = computed_once(fact_rows(spark, data_dir, with_customers=False), "facts")
    return imp.clip_to_mode(facts, imp.category_mode(facts)).select(
        "receipt_id", "receipt_item_id", "primary_category_id", "price", "mode_price",
        "clipped_price", "quantity", "mode_quantity", "clipped_quantity")


def _level1(facts: DataFrame, as_written: bool = False) -> DataFrame:
    return imp.hierarchical_clipped_mean(
        imp.clip_to_mode(facts, imp.category_mode(facts), as_written))


def hierarchical_clipped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _level1(computed_once(fact_rows(spark, data_dir, with_customers=False), "facts"))


def mean_by_brand_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.mean_level(fact_rows(spark, data_dir, with_customers=False), 2)


def mean_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.mean_level(fact_rows(spark, data_dir), 3)


def mean_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.mean_level(fact_rows(spark, data_dir), 4)


def mean_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.mean_level(fact_rows(spark, data_dir), 5)


def mean_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.mean_level(fact_rows(spark, data_dir), 6)


def mean_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.mean_level(fact_rows(spark, data_dir), 7)


def _level_tables(facts: DataFrame) -> dict[int, DataFrame]:
    return {1: _level1(facts)} | {lv.number: imp.mean_level(facts, lv.number)
                                  for lv in imp.MEAN_LEVELS}


def named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven levels as temporary views under their published
    names; return each view's name and row count. The views read the tables as
    they are when queried; the counts come from fact rows that are built once."""
    create_level_views(spark, data_dir)
    facts = computed_once(fact_rows(spark, data_dir), "facts")
    counts = None
    for number, table in _level_tables(facts).items():
        c = table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(imp.level(number).view_name).alias("view_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def stored_levels(facts: DataFrame, as_written: bool = False) -> dict[int, DataFrame]:
    """All seven levels, computed once: level 1, and one table of statistics for the others."""
    # in order of UPC it takes far less space, and may then be sent to all tasks that look values up
    level1 = computed_once(_level1(facts, as_written).sortWithinPartitions("global_product_id"), "level1")
    return {1: level1, **imp.levels_from_stats(computed_once(imp.mean_level_stats(facts), "levels"))}


def levels_by_delivery(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Feeds the receipts to a store of imputation levels, a delivery per year of purchase, and
    returns all levels as they then are: level, the values of its keys, and its means.

    Given the store of an earlier run, deliveries that it holds are not read again."""
    store = store or run_dir(spark, "levels")
    year = F.coalesce(F.year("created_at").cast("string"), F.lit("undated"))
    facts = computed_once(fact_rows(spark, data_dir).select(*FACT_COLUMNS, year.alias("delivery")), "facts")
    for row in facts.select("delivery").distinct().orderBy("delivery").collect():
        add_delivery(spark, store, row.delivery, facts.where(F.col("delivery") == row.delivery))
    levels = [table.select(F.lit(number).alias("level"), F.array(*imp.level(number).keys).alias("keys"), "avg_price", "avg_quantity")
              for number, table in current_levels(spark, store).items()]
    return reduce(DataFrame.unionByName, levels)


#: What the imputation levels, and the lookup of a row's levels, need of the fact rows.
LEVEL_COLUMNS = ("receipt_id", "receipt_item_id", "price", "quantity", *dict.fromkeys(k for lv in imp.LEVELS for k in lv.keys))


class Imputation:
    """Fact rows with the seven levels attached: all of them (``rows``), or those
    that a row's imputed values may come from (``used``). With ``columns``, the fact
    rows have these only; others are then neither shuffled nor stored.

    The fact rows feed the modes, the levels and the final rows; level 1 and
    the statistics of levels 2-7 are looked up several times. Each of the three
    is computed once and stored, so the planner also knows how large it is.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_written: bool = False, columns: tuple[str, ...] = ("*",)):
        self.as_written = as_written
        self.tables = _tables(spark, data_dir)
        self.facts = computed_once(fact_rows(spark, data_dir, keep_customer_key=True).select(*columns), "facts")
        self.levels = stored_levels(self.facts, as_written)

    @property
    def rows(self) -> DataFrame:
        return imp.attach_levels(self.facts, self.levels)

    @property
    def used(self) -> DataFrame:
        return imp.attach_used_levels(self.facts, self.levels)


def multi_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Imputation(spark, data_dir, columns=LEVEL_COLUMNS).rows
    cols = ["receipt_id", "receipt_item_id"]
    for lv in imp.LEVELS:
        cols += [f"l{lv.number}_price", f"l{lv.number}_quantity"]
    return rows.select(*cols)


def impute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Imputation(spark, data_dir, columns=LEVEL_COLUMNS).used
    return rows.select("receipt_id", "receipt_item_id", "price",
                       imp.imputed_price().alias("price_out"),
                       imp.price_needs_imputing().alias("price_imputed"))


def impute_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = Imputation(spark, data_dir, columns=LEVEL_COLUMNS).used
    return rows.select("receipt_id", "receipt_item_id", "quantity",
                       imp.imputed_quantity().alias("quantity_out"),
                       imp.quantity_needs_imputing().alias("quantity_imputed"))


def impute_receipt_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per receipt: the cleaned total, its replacement and the flag.

    Item contributions are summed per receipt with a grouped aggregate."""
    rows = Imputation(spark, data_dir, columns=(*LEVEL_COLUMNS, "total_price")).used
    per = rows.groupBy("receipt_id").agg(
        F.any_value("total_price").alias("total_price"),
        F.sum(imp.item_total_contribution()).alias("_item_sum"))
    return per.select("receipt_id", "total_price", imp.imputed_total().alias("total_out"),
                      imp.total_imputed_flag().alias("total_imputed"))


def imputation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = fact_rows(spark, data_dir, with_customers=False)
    return facts.select("receipt_id", "receipt_item_id",
                        imp.total_needs_imputing().alias("total_imputed"),
                        imp.price_needs_imputing().alias("price_imputed"),
                        imp.quantity_needs_imputing().alias("quantity_imputed"))


def receipt_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with the sum of its receipt's item prices. The sums are
    aggregated per receipt and joined back, which gives every row of a
    receipt the same value without holding a receipt's rows in one task."""
    facts = computed_once(fact_rows(spark, data_dir, with_customers=False), "facts")
    sums = facts.groupBy(F.col("receipt_id").alias("_rid")).agg(
        F.sum("price").cast("decimal(18,4)").alias("receipt_price_sum"))
    return facts.join(sums, facts["receipt_id"] == sums["_rid"], "left").select(
        "receipt_id", "receipt_item_id", "price", "receipt_price_sum")


def imputation_level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows needing a price or quantity, counted by the first level that
    supplied a value (NULL level: none did)."""
    rows = Imputation(spark, data_dir, columns=LEVEL_COLUMNS).used.filter(imp.has_item())
    needs = rows.select(
        F.inline(F.array(
            F.struct(F.lit("price").alias("measure"),
                     imp.price_needs_imputing().alias("needed"),
                     imp.first_level("price").alias("level")),
            F.struct(F.lit("quantity").alias("measure"),
                     imp.quantity_needs_imputing().alias("needed"),
                     imp.first_level("quantity").alias("level")))))
    return (needs.filter("needed").groupBy("measure", "level")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# The item report


def report_rows(imputation: Imputation, as_of=None) -> DataFrame:
    """The 21 report columns for every fact row."""
    return with_category_names(unnamed_report_rows(imputation, as_of), imputation)


def with_category_names(rows: DataFrame, imputation: Imputation) -> DataFrame:
    named = rc.category_names(rows, imputation.tables["productcategories"])
    return named.withColumnsRenamed({f"{c}_category_name": f"receipt_item_{c}_category_name" for c in ("primary", "secondary", "tertiary")}) \
        .select(*map(column_name, REPORT_LABELS))


def unnamed_report_rows(imputation: Imputation, as_of=None) -> DataFrame:
    """The report's rows with the ids of their categories."""
    w = imputation.as_written
    rows = imp.with_receipt_sums(imputation.used, w)
    return rows.select(
        F.col("customer_key").alias("customer_id"),
        _blank_to_null("gender").alias("customer_gender"),
        age_in_years("birth_date", as_of).alias("customer_age"),
        _blank_to_null("education").alias("customer_education"),
        F.col("state").alias("customer_state"),
        F.col("matched_retailer_id").alias("retailer_id"),
        "retailer_type",
        "receipt_id",
        imp.imputed_total(w).alias("receipt_total_price"),
        imp.total_imputed_flag(w).alias("receipt_total_price_imputed_flag"),
        utc_to_fixed_offset("created_at").alias("receipt_created_at_timestamp"),
        "receipt_item_id",
        "primary_category_id", "secondary_category_id", "tertiary_category_id",
        F.col("brand_name").alias("receipt_item_brand_name"),
        F.col("global_product_id").alias("receipt_item_product_upc"),
        imp.imputed_price(w).alias("receipt_item_price"),
        imp.price_needs_imputing(w).alias("receipt_item_price_imputed_flag"),
        imp.imputed_quantity(w).alias("receipt_item_quantity"),
        imp.quantity_needs_imputing(w).alias("receipt_item_quantity_imputed_flag"))


def write_report(spark: SparkSession, data_dir: str, table: str, as_of=None,
                 as_written: bool = False) -> DataFrame:
    # Spark samples the rows before it deals them out in order; with the rows
    # stored, the sample and the write only read them. Categories are named after
    # that, so that ids are shuffled and not names.
    imputation = Imputation(spark, data_dir, as_written)
    rows = computed_once(unnamed_report_rows(imputation, as_of), "report")
    order = [F.col(c).asc_nulls_last() for c in ("customer_id", "receipt_id")]
    named = with_category_names(rows.repartitionByRange(*order), imputation)
    stored = replace_table(to_labels(named.orderBy(*order)), table)
    return from_labels(stored)


def receipt_report(spark: SparkSession, data_dir: str, as_of=None,
                   table: str = "receipt_report") -> DataFrame:
    """The cleaned and imputed item report, stored as a table under its
    display labels, ordered by customer and receipt."""
    return write_report(spark, data_dir, table, as_of, as_written=False)


def receipt_report_as_written(spark: SparkSession, data_dir: str, as_of=None,
                              table: str = "receipt_report_as_written") -> DataFrame:
    """The report under its as-written rules (see ``imputation``), kept to compare
    with the corrected report."""
    return write_report(spark, data_dir, table, as_of, as_written=True)


# ---------------------------------------------------------------------------
# Per-customer questions


def receipts_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.receipts_per_customer(read_table(spark, data_dir, "receipts"))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.repeat_customers(read_table(spark, data_dir, "receipts"))


def max_total_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.max_total_per_customer(read_table(spark, data_dir, "receipts"))


def retailers_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.retailers_per_customer(read_table(spark, data_dir, "receipts"))


def customer_receipt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.customer_receipt_summary(read_table(spark, data_dir, "receipts"))


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest total per customer, numbered in descending customer order with
    the NULL customer first."""
    per = max_total_per_customer(spark, data_dir)
    return with_position(per, "customer_id", descending=True, nulls_first=True) \
        .select("position", "customer_id", "max_total")


def ctas_if_absent(spark: SparkSession, data_dir: str,
                   table: str = "question4answer") -> DataFrame:
    """Store the retailers-per-customer answer for a dashboard unless the
    table already exists; return the stored rows."""
    return create_table_if_absent(retailers_per_customer(spark, data_dir), table)


def imputation_by_retailer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each load the cascade fills, per retailer type (NULL for
    receipts without a matched retailer): report rows, distinct receipts,
    receipts whose total was imputed, and item rows whose price or quantity
    was imputed."""
    rows = fact_rows(spark, data_dir, with_customers=False)
    total_flag = imp.total_imputed_flag()
    return rows.groupBy("retailer_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("receipt_id").alias("receipts"),
        F.count_distinct(F.when(total_flag, F.col("receipt_id"))).alias("receipts_total_imputed"),
        F.count(F.when(imp.price_needs_imputing(), 1)).alias("rows_price_imputed"),
        F.count(F.when(imp.quantity_needs_imputing(), 1)).alias("rows_quantity_imputed"))
