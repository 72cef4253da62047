"""Receipt jobs against reference SQL, at a small scale and on the table copy
with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import receipts as jobs
from tillroll.plans import receipts_sql as sql

from .compare import assert_same_rows
from .conftest import sf_dir

CASES = [
    ("table_scan", sql.TABLE_SCAN_SQL),
    ("head_rows", sql.HEAD_ROWS_SQL),
    ("sentinel_to_null", sql.SENTINEL_TO_NULL_SQL),
    ("blank_to_null", sql.BLANK_TO_NULL_SQL),
    ("filter_complete", sql.FILTER_COMPLETE_SQL),
    ("retype_numeric", sql.RETYPE_NUMERIC_SQL),
    ("customer_age", sql.CUSTOMER_AGE_SQL),
    ("utc_to_mst", sql.UTC_TO_MST_SQL),
    ("distinct_rows", sql.DISTINCT_ROWS_SQL),
    ("cast_key_join", sql.CAST_KEY_JOIN_SQL),
    ("category_name_lookup", sql.CATEGORY_NAME_LOOKUP_SQL),
    ("receipt_item_facts", sql.RECEIPT_ITEM_FACTS_SQL),
    ("category_mode", sql.CATEGORY_MODE_SQL),
    ("clip_to_mode", sql.CLIP_TO_MODE_SQL),
    ("hierarchical_clipped_mean", sql.HIERARCHICAL_CLIPPED_MEAN_SQL),
    ("mean_by_brand_category", sql.MEAN_BY_BRAND_CATEGORY_SQL),
    ("mean_by_brand", sql.MEAN_BY_BRAND_SQL),
    ("mean_by_category", sql.MEAN_BY_CATEGORY_SQL),
    ("mean_by_retailer", sql.MEAN_BY_RETAILER_SQL),
    ("mean_by_demographic", sql.MEAN_BY_DEMOGRAPHIC_SQL),
    ("mean_by_gender", sql.MEAN_BY_GENDER_SQL),
    ("named_views", sql.NAMED_VIEWS_SQL),
    ("multi_key_lookup", sql.MULTI_KEY_LOOKUP_SQL),
    ("impute_price", sql.IMPUTE_PRICE_SQL),
    ("impute_quantity", sql.IMPUTE_QUANTITY_SQL),
    ("impute_receipt_total", sql.IMPUTE_RECEIPT_TOTAL_SQL),
    ("imputation_flags", sql.IMPUTATION_FLAGS_SQL),
    ("receipt_window_sum", sql.RECEIPT_WINDOW_SUM_SQL),
    ("imputation_level_coverage", sql.IMPUTATION_LEVEL_COVERAGE_SQL),
    ("receipts_per_customer", sql.RECEIPTS_PER_CUSTOMER_SQL),
    ("repeat_customers", sql.REPEAT_CUSTOMERS_SQL),
    ("max_total_per_customer", sql.MAX_TOTAL_PER_CUSTOMER_SQL),
    ("retailers_per_customer", sql.RETAILERS_PER_CUSTOMER_SQL),
    ("customer_receipt_summary", sql.CUSTOMER_RECEIPT_SUMMARY_SQL),
    ("ordered_report", sql.ORDERED_REPORT_SQL),
    ("imputation_by_retailer_type", sql.IMPUTATION_BY_RETAILER_TYPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query):
    d = sf_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, query)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_receipt_report(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(jobs.receipt_report(spark, d), d, sql.RECEIPT_REPORT_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_receipt_report_as_written(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(jobs.receipt_report_as_written(spark, d), d,
                     sql.RECEIPT_REPORT_AS_WRITTEN_SQL)


def test_stored_answer_is_kept(spark):
    first = jobs.ctas_if_absent(spark, sf_dir("sf0.001"), "kept_answer").count()
    assert jobs.ctas_if_absent(spark, sf_dir("odd"), "kept_answer").count() == first


def test_both_cleaned_tables_are_stored(spark):
    d = sf_dir("odd")
    jobs.clean_receipt_measures(spark, d, "cleaned_items", "cleaned_receipts")
    assert_same_rows(spark.table("cleaned_items"), d, sql.CLEAN_RECEIPT_MEASURES_SQL)
    assert_same_rows(spark.table("cleaned_receipts"), d, sql.RETYPE_NUMERIC_SQL)


def test_the_report_is_shuffled_in_order_once_before_categories_are_named(spark, monkeypatch):
    plans, replace_table = [], jobs.replace_table

    def planned(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return replace_table(df, name)

    monkeypatch.setattr(jobs, "replace_table", planned)
    stored = jobs.receipt_report(spark, sf_dir("odd"), table="report_in_order")
    assert plans[0].count("rangepartitioning") == 1
    assert plans[0].index("BroadcastHashJoin") < plans[0].index("rangepartitioning")  # the plan's top comes first
    files = {}
    for file, *keys in stored.select(F.input_file_name(), "customer_id", "receipt_id").collect():
        files.setdefault(file, []).append([(k is None, k or 0) for k in keys])
    rows = [row for file in sorted(files) for row in files[file]]
    assert rows == sorted(rows)
