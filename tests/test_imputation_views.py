"""The level views against reference SQL, and after rows were added to the tables."""

import os
import shutil

import pytest

from tillroll.plans import receipts_sql as sql
from tillroll.plans.imputation_views import create_level_views

from .compare import assert_same_rows
from .conftest import sf_dir

LEVEL_SQL = [sql.HIERARCHICAL_CLIPPED_MEAN_SQL, sql.MEAN_BY_BRAND_CATEGORY_SQL, sql.MEAN_BY_BRAND_SQL,
             sql.MEAN_BY_CATEGORY_SQL, sql.MEAN_BY_RETAILER_SQL, sql.MEAN_BY_DEMOGRAPHIC_SQL, sql.MEAN_BY_GENDER_SQL]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_views_hold_the_levels(spark, scale):
    d = sf_dir(scale)
    for name, query in zip(create_level_views(spark, d), LEVEL_SQL, strict=True):
        assert_same_rows(spark.table(name), d, query)


def test_views_show_rows_added_later(spark, scratch_dir):
    for table in ("receipts", "customers", "receiptitemdetails", "receiptitems", "retailers"):
        os.mkdir(f"{scratch_dir}/{table}.parquet")
        shutil.copy(f"{sf_dir('odd')}/{table}.parquet", f"{scratch_dir}/{table}.parquet/part-0.parquet")
    create_level_views(spark, scratch_dir)
    before = spark.table("imputed_gender").count()
    # a made-up customer of a gender that no other has, with the first item there is
    items = f"{scratch_dir}/receiptitemdetails.parquet"
    line = spark.read.parquet(items).join(spark.read.parquet(f"{scratch_dir}/receiptitems.parquet")
                                          .where("price > '0' and quantity > '0'"), "receipt_item_id").first()
    customers = spark.read.parquet(f"{scratch_dir}/customers.parquet")
    spark.createDataFrame([(-5, "new", None, None, None)], customers.schema).write.mode("append").parquet(
        f"{scratch_dir}/customers.parquet")
    receipts = spark.read.parquet(f"{scratch_dir}/receipts.parquet")
    spark.createDataFrame([(line.receipt_id, -5, None, "1", None)], receipts.schema).write.mode("append").parquet(
        f"{scratch_dir}/receipts.parquet")
    assert spark.table("imputed_gender").count() == before + 1
