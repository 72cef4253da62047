"""Reports and checks on the receipt tables: how customers stay, what sells with
what, how much of the data is imputed and how well, and what is broken.

Every function takes ``(spark, data_dir)`` (plus optional parameters) and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.cleaning import sentinel_to_null
from tillroll.functions.datetime import utc_to_fixed_offset
from tillroll.operators import imputation as imp
from tillroll.operators.ml import mark_test_rows
from tillroll.operators.receipts import receipt_item_facts, retailer_lookup, text_key
from tillroll.plans.receipts import LEVEL_COLUMNS, Imputation, fact_rows, report_rows, stored_levels
from tillroll.session import run_dir
from tillroll.sinks.catalog import computed_once
from tillroll.sources.tables import read_table, read_tables


def _month(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, and the share of them that
    bought again each number of months later. Receipts without a customer or a
    time are left out."""
    receipts = read_table(spark, data_dir, "receipts").dropna(subset=["customer_id", "created_at"])
    active = receipts.select("customer_id", _month(utc_to_fixed_offset("created_at")).alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months_after = F.months_between("month", "cohort_month").cast("int")
    counts = active.join(first, "customer_id").groupBy(
        "cohort_month", months_after.alias("months_after")).agg(F.count(F.lit(1)).alias("customers"))
    # The whole cohort is active in its first month, so that count is its size.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("share", F.col("customers") / size)


def customers_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different customers of each retailer in every run of months.

    Stored are, per retailer and month, the customers by the month in which they came last
    before. In a run of months, a customer counts in the first of them with a receipt: the one
    whose month before lies outside the run. So any run is answered exactly from these
    counts, and a new month only adds rows to them."""
    t = read_tables(spark, data_dir, "receipts", "retailers")
    retailers = retailer_lookup(t["retailers"])
    receipts = t["receipts"].dropna(subset=["customer_id", "created_at"])
    active = (receipts.join(retailers, receipts["retailer_id"] == retailers["_retailer_key"], "left")
              .select(F.col("matched_retailer_id").alias("retailer_id"), "customer_id", _month(utc_to_fixed_offset("created_at")).alias("month")).distinct())
    before = F.lag("month").over(Window.partitionBy("retailer_id", "customer_id").orderBy("month"))
    returns = computed_once(active.withColumn("before", before).groupBy("retailer_id", "month", "before").agg(
        F.count(F.lit(1)).alias("n")), "monthly-returns")
    starts = returns.select(F.col("retailer_id").alias("_retailer"), F.col("month").alias("first_month")).distinct()
    is_new = F.col("before").isNull() | (F.col("before") < F.col("first_month"))
    new = (returns.join(starts, F.col("retailer_id").eqNullSafe(F.col("_retailer")) & (F.col("first_month") <= F.col("month")))
           .groupBy("retailer_id", "first_month", F.col("month").alias("last_month")).agg(F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("n")))
    so_far = Window.partitionBy("retailer_id", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return new.select("retailer_id", "first_month", "last_month", F.sum("n").over(so_far).alias("customers"))


def product_affinity(spark: SparkSession, data_dir: str, min_receipts: int = 3) -> DataFrame:
    """Pairs of products on at least ``min_receipts`` common receipts, and how many
    times more often than by chance (lift).

    A product on fewer receipts cannot be in such a pair, so these are dropped
    before pairs are formed."""
    t = read_tables(spark, data_dir, "receipts", "receiptitemdetails")
    upc = F.col("global_product_id")
    baskets = computed_once(
        t["receiptitemdetails"].where(upc.isNotNull() & (upc != ""))
        .join(t["receipts"].select(F.col("id").alias("receipt_id")), "receipt_id", "left_semi")
        .select("receipt_id", upc.alias("upc")).distinct(), "baskets")
    n = baskets.select("receipt_id").distinct().count()
    products = baskets.groupBy("upc").agg(F.count(F.lit(1)).alias("receipts")).where(
        F.col("receipts") >= min_receipts)
    frequent = baskets.join(products, "upc")
    a = frequent.select("receipt_id", F.col("upc").alias("upc_a"), F.col("receipts").alias("receipts_a"))
    b = frequent.select("receipt_id", F.col("upc").alias("upc_b"), F.col("receipts").alias("receipts_b"))
    pairs = a.join(b, "receipt_id").where("upc_a < upc_b").groupBy(
        "upc_a", "upc_b", "receipts_a", "receipts_b").agg(F.count(F.lit(1)).alias("receipts_both"))
    lift = F.col("receipts_both") * F.lit(float(n)) / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.where(F.col("receipts_both") >= min_receipts).select(
        "upc_a", "upc_b", "receipts_both", "receipts_a", "receipts_b", lift.alias("lift"))


def imputation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed receipts and items per upload month and retailer, to see whether a
    partner's data quality drifts. A receipt uploaded twice counts at its first time."""
    uploads = read_table(spark, data_dir, "receipt_uploads").groupBy("receipt_id").agg(
        _month(F.min("uploaded_at")).alias("upload_month"))
    rows = fact_rows(spark, data_dir, with_customers=False).join(uploads, "receipt_id", "left")
    price, quantity = imp.price_needs_imputing(), imp.quantity_needs_imputing()
    return rows.groupBy("upload_month", F.col("matched_retailer_id").alias("retailer_id")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("receipt_id").alias("receipts"),
        F.count_distinct(F.when(imp.total_needs_imputing(), F.col("receipt_id"))).alias("totals_imputed"),
        F.count_if(price).alias("prices_imputed"),
        F.count_if(quantity).alias("quantities_imputed"),
        F.count_if(price | quantity).alias("items_imputed"))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and units per month, primary category and retailer type after
    imputation, with the part of the spend that rests on imputed values. Report
    rows equal in every column count once."""
    report = report_rows(Imputation(spark, data_dir)).where(F.col("receipt_item_id").isNotNull())
    # columns that only tell rows apart are compared by their digest, which is shorter
    used = ["receipt_id", "receipt_item_id", "receipt_created_at_timestamp", "receipt_item_primary_category_name", "retailer_type",
            "receipt_item_price", "receipt_item_price_imputed_flag", "receipt_item_quantity", "receipt_item_quantity_imputed_flag"]
    others = F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in report.columns if c not in used)))
    rows = report.select(*used, F.unhex(F.md5(others)).alias("others")).distinct()
    spend = F.col("receipt_item_price") * F.col("receipt_item_quantity")
    imputed = F.col("receipt_item_price_imputed_flag") | F.col("receipt_item_quantity_imputed_flag")
    return rows.groupBy(
        _month(F.col("receipt_created_at_timestamp")).alias("month"),
        F.col("receipt_item_primary_category_name").alias("category"), "retailer_type").agg(
        F.count_distinct("receipt_id").alias("receipts"),
        F.sum("receipt_item_quantity").alias("units"),
        F.sum(spend).alias("spend"),
        F.coalesce(F.sum(F.when(imputed, spend)), F.lit(0.0)).alias("imputed_spend"))


def facts_with_hidden_lines(spark: SparkSession, data_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Fact rows with `is_test` on 30% of the item lines (else NULL), and the same rows with
    the prices and quantities of these lines hidden. They have the columns that the levels
    need, and `columns`."""
    t = read_tables(spark, data_dir, "receipts", "customers", "receiptitemdetails", "receiptitems", "brands", "retailers")
    lines = computed_once(t["receiptitems"].select("receipt_item_id").dropna().distinct(), "lines")
    items = mark_test_rows(t["receiptitems"], lines).withColumn("is_test", F.when(F.col("is_test"), True))
    facts = receipt_item_facts(t["receipts"], t["customers"], t["receiptitemdetails"], items, t["brands"], t["retailers"], marks=("is_test",))
    facts = computed_once(facts.select(*LEVEL_COLUMNS, *columns, "is_test"), "backtest")
    return facts, facts.withColumns({m: F.when(F.col("is_test").isNull(), F.col(m)) for m in ("price", "quantity")})


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each imputation level on known values: the values of 30% of the item
    lines are hidden, the levels computed from the rest, and the hidden plausible
    values compared with the first level that has one."""
    facts, known = facts_with_hidden_lines(spark, data_dir)
    rows = imp.attach_levels(facts.where("is_test"), stored_levels(known))

    def case(measure: str, limit: int) -> Column:
        actual = F.col(measure)
        return F.struct(
            F.lit(measure).alias("measure"), imp.first_level(measure).alias("level"),
            (actual <= limit).alias("usable"), (imp.cascade(measure) - actual.cast("double")).alias("error"))

    cases = rows.select(F.inline(F.array(
        case("price", imp.PRICE_LIMIT), case("quantity", imp.QUANTITY_LIMIT)))).where("usable")
    return cases.groupBy("measure", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


# ---------------------------------------------------------------------------
# Broken references, unreadable numbers and repeated rows

#: Per table and check: the column that names a row elsewhere, and that table and column.
REFERENCES = {
    "receipts": {
        "customer": ("customer_id", "customers", "id"),
        "retailer": ("retailer_id", "retailers", "id"),
    },
    "receiptitemdetails": {
        "receipt": ("receipt_id", "receipts", "id"),
        "brand": ("brand_id", "brands", "id"),
        "primary_category": ("primary_category_id", "productcategories", "id"),
        "secondary_category": ("secondary_category_id", "productcategories", "id"),
        "tertiary_category": ("tertiary_category_id", "productcategories", "id"),
        "item": ("receipt_item_id", "receiptitems", "receipt_item_id"),
    },
    "receiptitems": {"detail": ("receipt_item_id", "receiptitemdetails", "receipt_item_id")},
}
#: Text columns that must hold numbers; the check has the column's name.
NUMBERS = {"receipts": ("total_price",), "receiptitemdetails": (), "receiptitems": ("price", "quantity")}
#: Tables in which no row should be there twice.
WITHOUT_REPEATS = ("receiptitemdetails", "receiptitems")
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def _failures(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One row per check and different row that fails it, with its number of copies.

    Keys that name nothing are found and stored first, from the keys alone. They should be few,
    and the planner then doesn't shuffle whole rows to meet them."""
    columns = [F.col(c) for c in tables[name].columns]
    rows = tables[name].withColumn("_copies", F.lit(1).cast("long"))
    if name in WITHOUT_REPEATS:
        rows = tables[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    failed = {c: F.when(~sentinel_to_null(c).rlike(NUMBER_TEXT), copies) for c in NUMBERS[name]}
    if name in WITHOUT_REPEATS:
        failed["repeated"] = copies - 1
    for check, (column, other, key) in REFERENCES[name].items():
        # keys of one type are compared as they are, which is shorter than their text
        alike = tables[name].schema[column].dataType == tables[other].schema[key].dataType
        as_key = F.col if alike else text_key
        named = tables[name].select(as_key(column).alias(f"_{check}")).dropna().distinct()
        missing = computed_once(named.join(tables[other].select(as_key(key).alias(f"_{check}")).distinct(), f"_{check}", "left_anti"), "missing-keys")
        rows = rows.join(missing, as_key(column) == F.col(f"_{check}"), "left")
        failed[check] = F.when(F.col(f"_{check}").isNotNull(), copies)
    return rows.select(
        F.lit(name).alias("table_name"),
        F.inline(F.array(*[F.struct(F.lit(check).alias("check_name"), n.alias("copies"))
                           for check, n in failed.items()])),
        F.to_json(F.struct(*columns)).alias("row")).where("copies > 0")


def receipt_integrity_audit(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rows of the receipt tables that fail each check, counted; the rows themselves are
    written as JSON to the ``quarantine`` folder, by table and check. The tables stay
    as they are."""
    tables = read_tables(spark, data_dir, "receipts", "customers", "receiptitemdetails", "receiptitems",
                         "brands", "retailers", "productcategories")
    folder = quarantine or run_dir(spark, "quarantine")
    failures, sizes = [], []
    for name in REFERENCES:
        checks = [*REFERENCES[name], *NUMBERS[name], *(["repeated"] if name in WITHOUT_REPEATS else [])]
        failures.append(_failures(tables, name))
        sizes.append(tables[name].agg(F.count(F.lit(1)).alias("rows_checked")).select(
            F.lit(name).alias("table_name"), F.explode(F.array(*map(F.lit, checks))).alias("check_name"),
            "rows_checked"))
    receipts, details, items = failures
    found = receipts.unionByName(details).unionByName(items)
    found.write.partitionBy("table_name", "check_name").parquet(folder)
    counts = (spark.read.schema(found.schema).parquet(folder).groupBy("table_name", "check_name")
              .agg(F.sum("copies").alias("rows_failed")))
    return sizes[0].unionByName(sizes[1]).unionByName(sizes[2]).join(
        counts, ["table_name", "check_name"], "left").fillna(0, ["rows_failed"])
