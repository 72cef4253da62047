"""Reports and checks on the receipt tables against reference SQL, and the model comparison against numpy."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import analysis as jobs
from tillroll.plans import analysis_sql as sql
from tillroll.plans import ml

from .compare import assert_same_rows
from .conftest import sf_dir

CASES = [
    ("customer_retention", sql.CUSTOMER_RETENTION_SQL),
    ("customers_in_any_period", sql.CUSTOMERS_IN_ANY_PERIOD_SQL),
    ("product_affinity", sql.PRODUCT_AFFINITY_SQL),
    ("imputation_trend", sql.IMPUTATION_TREND_SQL),
    ("monthly_category_sales", sql.MONTHLY_CATEGORY_SALES_SQL),
    ("imputation_backtest", sql.IMPUTATION_BACKTEST_SQL),
    ("receipt_integrity_audit", sql.RECEIPT_INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query):
    d = sf_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, query)


def test_failing_rows_are_set_aside(spark, scratch_dir):
    folder = f"{scratch_dir}/quarantine"
    audit = jobs.receipt_integrity_audit(spark, sf_dir("odd"), folder).where("rows_failed > 0").collect()
    kept = spark.read.parquet(folder).groupBy("table_name", "check_name").sum("copies").collect()
    assert {tuple(r) for r in kept} == {(r.table_name, r.check_name, r.rows_failed) for r in audit}


def test_all_baseline_values_by_least_squares(spark):
    d = sf_dir("sf0.001")
    split = ml.ml.train_test_split(spark.read.parquet(f"{d}/patient_progress.parquet"), "patient_no").toPandas()
    x = np.column_stack([np.ones(len(split)), split[ml.BASELINE_VALUES].to_numpy(float)])
    y, test = split.progression.to_numpy(float), split.is_test.to_numpy(bool)
    weights = np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
    got = {r.model: r for r in ml.progression_model_comparison(spark, d).collect()}
    assert set(got) == {"mean", "bmi", "all"}
    assert got["all"].rmse == pytest.approx(np.sqrt(np.mean((x[test] @ weights - y[test]) ** 2)), rel=1e-6)
    assert got["mean"].rmse == pytest.approx(np.sqrt(np.mean((y[~test].mean() - y[test]) ** 2)), rel=1e-9)
    assert got["all"].n_test == test.sum() and got["bmi"].r2 < 1


def test_missing_numbers_are_no_failure(spark, scratch_dir):
    numbers = {"receipts": ["total_price"], "receiptitems": ["price", "quantity"]}
    for name in ("receipts", "customers", "receiptitemdetails", "receiptitems", "brands", "retailers", "productcategories"):
        table = spark.read.parquet(f"{sf_dir('odd')}/{name}.parquet")
        table.withColumns({c: F.lit("(null)") for c in numbers.get(name, [])}).write.parquet(f"{scratch_dir}/{name}.parquet")
    audit = {r.check_name: r.rows_failed for r in jobs.receipt_integrity_audit(spark, scratch_dir).collect()}
    assert audit["total_price"] == audit["price"] == audit["quantity"] == 0


def test_combinations_of_baseline_values(spark):
    d = sf_dir("sf0.001")
    rows = spark.read.parquet(f"{d}/patient_progress.parquet").toPandas()
    fold = np.array([int(hashlib.md5(f"7:{n}".encode()).hexdigest()[:8], 16) % 10 for n in rows.patient_no])
    y = rows.progression.to_numpy(float)
    got = {r.features: r for r in ml.baseline_feature_search(spark, d).collect()}
    assert len(got) == 1023
    for names in ("bmi", "age,sex,s6", ",".join(ml.BASELINE_VALUES)):
        x = np.column_stack([np.ones(len(rows)), rows[names.split(",")].to_numpy(float)])
        guess = np.empty(len(rows))
        for k in range(10):
            guess[fold == k] = x[fold == k] @ np.linalg.lstsq(x[fold != k], y[fold != k], rcond=None)[0]
        assert got[names].rmse == pytest.approx(np.sqrt(np.mean((guess - y) ** 2)), rel=1e-6)
        assert got[names].r2 == pytest.approx(1 - np.sum((guess - y) ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)
