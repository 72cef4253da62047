"""Hand-sized cases: the imputation boundaries, the as-written rules, scalar rules, and a real folder of CSV files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tillroll.functions.datetime import age_in_years, utc_to_fixed_offset
from tillroll.operators import landing as landing_ops
from tillroll.plans import receipts
from tillroll.sources import csv_text
from tillroll.sources.landing import read_landing_folder


@pytest.fixture()
def golden_dir(spark, scratch_dir):
    """Small receipt tables (made up for the test) reaching each level."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    save("customers", [(1, "F", None, "BA", "CO"), (2, "", None, "", "CO"), (3, None, None, None, None)],
         "id long, gender string, birth_date date, education string, state string")
    save("retailers", [(10, "grocery")], "id long, retailer_type string")
    save("brands", [(1, "B1")], "id long, name string")
    save("productcategories", [(1, "Cat1")], "id long, name string")
    t = dt.datetime(2024, 7, 1, 12, 0)
    save("receipts", [(100, 1, "10", "(null)", t), (101, 1, "10", "1000", t), (102, 1, "10", "1500", t),
                      (103, 2, None, "9.5", t), (104, 3, None, "(null)", t), (105, 1, "10", "(null)", t)],
         "id long, customer_id long, retailer_id string, total_price string, created_at timestamp_ntz")
    det = [("a", 100, "U1", "1", "1"), ("b", 100, "U1", "1", "1"), ("c", 100, "U1", "1", "1"),
           ("d", 101, "U1", "1", "1"), ("e", 101, "U1", "1", "1"), ("f", 102, "U1", "1", "1"),
           ("g", 102, None, "1", "1"), ("h", 103, None, None, None), ("i", 103, None, None, None),
           ("j", 104, None, None, None)]
    save("receiptitemdetails", [(a, b, c, d, e, None, None) for a, b, c, d, e in det],
         "receipt_item_id string, receipt_id long, global_product_id string, brand_id string, "
         "primary_category_id string, secondary_category_id string, tertiary_category_id string")
    save("receiptitems", [("a", "2", "1"), ("b", "2", "1"), ("c", "(null)", "(null)"), ("d", "12", "1"),
                          ("e", "5", "4"), ("f", "2000", "60"), ("g", "(null)", "2"), ("h", "150", "3"),
                          ("i", "(null)", "1"), ("j", "(null)", "(null)")],
         "receipt_item_id string, price string, quantity string")
    return scratch_dir


def _items(df):
    return {r["receipt_item_id"]: (r["receipt_item_price"], r["receipt_item_quantity"])
            for r in df.collect() if r["receipt_item_id"]}


def _totals(df):
    return {r["receipt_id"]: (r["receipt_total_price"], r["receipt_total_price_imputed_flag"])
            for r in df.collect()}


def _close(got, expected):
    for k, v in expected.items():
        for g, e in zip(got[k], v):
            if isinstance(e, float):
                assert g == pytest.approx(e), (k, got[k], v)
            else:
                assert g == e, (k, got[k], v)


def test_golden_report(spark, golden_dir):
    df = receipts.receipt_report(spark, golden_dir, table="golden_report")
    _close(_items(df), {"a": (2.0, 1.0), "b": (2.0, 1.0), "c": (2.75, 1.6), "d": (12.0, 1.0),
                        "e": (5.0, 4.0), "f": (2.75, 1.6), "g": (404.2, 2.0), "h": (150.0, 3.0),
                        "i": (150.0, 1.0), "j": (None, None)})
    _close(_totals(df), {100: (6.75, True), 101: (1000.0, False), 102: (406.95, True),
                         103: (9.5, False), 104: (None, True), 105: (None, True)})
    no_items = [r for r in df.collect() if r["receipt_id"] == 105][0]
    assert no_items["receipt_item_price"] is None and no_items["receipt_item_price_imputed_flag"] is False
    assert no_items["receipt_item_quantity_imputed_flag"] is False
    stored = spark.table("golden_report")
    assert stored.columns[0] == "Customer - id" and "Receipt - Total Price Imputed FLAG" in stored.columns


def test_golden_report_as_written(spark, golden_dir):
    df = receipts.receipt_report_as_written(spark, golden_dir, table="golden_report_as_written")
    _close(_items(df), {"c": (2.75, 4.4), "f": (2.75, 4.4), "g": (404.2, 2.0), "i": (150.0, 1.0)})
    _close(_totals(df), {100: (6.75, True), 101: (None, False), 102: (406.95, False),
                         103: (9.5, False), 104: (None, True), 105: (404.2, True)})
    no_items = [r for r in df.collect() if r["receipt_id"] == 105][0]
    assert no_items["receipt_item_price"] == pytest.approx(404.2)
    assert no_items["receipt_item_price_imputed_flag"] is True


def test_level_one_single_row_per_pair_when_upc_in_two_categories(spark, golden_dir):
    d = spark.read.parquet(f"{golden_dir}/receiptitemdetails.parquet")
    moved = d.withColumn("primary_category_id", F.when(F.col("receipt_item_id") == "e", "2")
                         .otherwise(F.col("primary_category_id")))
    other = f"{golden_dir}/moved"
    os.makedirs(other)
    for name in ["customers", "retailers", "brands", "productcategories", "receipts", "receiptitems"]:
        spark.read.parquet(f"{golden_dir}/{name}.parquet").write.parquet(f"{other}/{name}.parquet")
    moved.write.parquet(f"{other}/receiptitemdetails.parquet")
    l1 = receipts.hierarchical_clipped_mean(spark, other).collect()
    assert [(r["retailer_id"], r["global_product_id"]) for r in l1] == [("10", "U1")]
    assert receipts.receipt_report(spark, other, table="moved_report").count() == 11


def test_duplicate_category_id_fails(spark, golden_dir):
    cats = spark.createDataFrame([(1, "Cat1"), (1, "Other")], "id long, name string")
    rows = spark.read.parquet(f"{golden_dir}/receiptitemdetails.parquet")
    from tillroll.operators.receipts import category_names
    with pytest.raises(Exception, match="more than one category"):
        category_names(rows, cats).collect()


def test_text_keys_match_exactly(spark):
    from tillroll.operators.receipts import brand_name_lookup
    brands = spark.createDataFrame([(42, "Acme"), (960, "Zed")], "id long, name string")
    details = spark.createDataFrame([("a", "42"), ("b", "042"), ("c", " 42"), ("d", ""), ("e", None),
                                     ("f", "x"), ("g", "960"), ("h", "0960")],
                                    "receipt_item_id string, brand_id string")
    got = {r["receipt_item_id"]: r["brand_name"] for r in brand_name_lookup(details, brands).collect()}
    assert got == {"a": "Acme", "b": None, "c": None, "d": None, "e": None, "f": None,
                   "g": "Zed", "h": None}


def test_non_numeric_text_fails(spark, golden_dir, scratch_dir):
    bad = f"{scratch_dir}/bad"
    os.makedirs(bad)
    spark.createDataFrame([(1, 1, "1", "12,5", None)],
                          "id long, customer_id long, retailer_id string, total_price string, "
                          "created_at timestamp_ntz").write.parquet(f"{bad}/receipts.parquet")
    with pytest.raises(Exception, match="not a number"):
        receipts.retype_numeric(spark, bad).collect()


def test_scalar_rules(spark):
    df = spark.createDataFrame([(dt.date(1990, 12, 31), dt.datetime(2024, 7, 1, 12, 0))],
                               "b date, t timestamp_ntz")
    r = df.select(age_in_years("b", "2024-01-01").alias("age"),
                  utc_to_fixed_offset("t").alias("mst")).first()
    assert r["age"] == 34 and r["mst"] == dt.datetime(2024, 7, 1, 5, 0)
    winter = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 30),)], "t timestamp_ntz")
    assert winter.select(utc_to_fixed_offset("t")).first()[0] == dt.datetime(2023, 12, 31, 17, 30)


def test_real_csv_folder(spark, scratch_dir):
    """A folder of CSV files on disk read with the file source (contents made
    up for the test)."""
    folder = f"{scratch_dir}/inbound"
    os.makedirs(f"{folder}/sub")
    files = {
        "iidw_sales 2020.csv": "Id,Amount\n1,5\n1,5\n",
        "sales_copy.csv": "Id,Amount\n1,5\n",
        "2021_returns.csv": "Amount,Id,Reason\n7,R1,late\n",
        "quoted.csv": 'id,text\n1,"a, b"\n2,"say ""hi"""\n3,"two\nlines"\n4,café\n5,\n6,NA\n',
        "dupes.csv": "v,v,va\n1,2,3\n",
        "empty.csv": "id,name\n",
        "notes.txt": "x\n", "UPPER.CSV": "x\n", "sub/x.csv": "x\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    landed = read_landing_folder(spark, folder)
    names = sorted(r["file_name"] for r in landed.collect())
    assert names == sorted(["iidw_sales 2020.csv", "sales_copy.csv", "2021_returns.csv",
                            "quoted.csv", "dupes.csv", "empty.csv"])
    parsed = csv_text.parsed_files(landed)
    cells = {(r["file_name"], r["record_no"]): list(r["cells"])
             for r in csv_text.data_records(parsed, keep=["file_name"]).collect()}
    assert cells[("quoted.csv", 1)] == ["1", "a, b"]
    assert cells[("quoted.csv", 2)] == ["2", 'say "hi"']
    assert cells[("quoted.csv", 3)] == ["3", "two\nlines"]
    assert cells[("quoted.csv", 4)] == ["4", "café"]
    assert cells[("quoted.csv", 5)] == ["5", ""]
    assert cells[("quoted.csv", 6)] == ["6", "NA"]
    named = landing_ops.with_data_class(landing_ops.with_table_names(landed))
    got = {r["file_name"]: (r["table_name"], r["data_class"]) for r in named.collect()}
    assert got["iidw_sales 2020.csv"] == ("iidwsales2020", "warehouse_data")
    assert got["sales_copy.csv"] == ("salescopy", "adhoc_data")
    assert got["2021_returns.csv"] == ("ii2021returns", "adhoc_data")
    recs = {(r["path"].split("/")[-1], r["record_no"]): json.loads(r["record"])
            for r in landing_ops.json_records(parsed).collect()}
    assert recs[("iidw_sales 2020.csv", 1)] == {"id": "1", "amount": "5"}


def test_name_collision_fails(spark):
    files = spark.createDataFrame([("/l/a_b.csv", "a_b.csv"), ("/l/ab.csv", "ab.csv")],
                                  "path string, file_name string")
    with pytest.raises(Exception, match="same table name"):
        landing_ops.with_table_names(files).collect()


def test_unique_header_names(spark):
    from tillroll.functions.naming import unique_with_suffix
    df = spark.createDataFrame([(["v", "v", "va"],), (["sku", "sku", "sku_a"],), (["a", "a", "a"],)],
                               "h array<string>")
    got = [r[0] for r in df.select(unique_with_suffix("h")).collect()]
    assert got == [["v", "vaa", "va"], ["sku", "skua", "sku_a"], ["a", "aa", "aaa"]]


def test_hot_key_join_is_a_left_join(spark):
    from tillroll.operators.receipts import left_join_skew_safe
    # One key holds most right rows; some left keys are NULL or unmatched.
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d")], "k long, l string")
    right = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (None, 7)],
                                  "rk long, v long")
    expect = sorted(map(tuple, left.join(right, left["k"] == right["rk"], "left").collect()), key=str)
    for keys in (None, right.select("rk")):
        got = left_join_skew_safe(left, right, "k", "rk", right_keys=keys)
        assert sorted(map(tuple, got.select("k", "l", "rk", "v").collect()), key=str) == expect


def test_clean_measures_replace_both_tables_or_none(spark, tmp_path):
    from tillroll.plans.receipts import clean_receipt_measures

    def write(folder, total, price):
        spark.createDataFrame([(1, total)], "id long, total_price string") \
            .write.parquet(f"{folder}/receipts.parquet")
        spark.createDataFrame([("a", price, "2")], "receipt_item_id string, price string, quantity string") \
            .write.parquet(f"{folder}/receiptitems.parquet")
        return str(folder)

    names = {"items_table": "both_items", "receipts_table": "both_receipts"}
    clean_receipt_measures(spark, write(tmp_path / "good", "3.50", "(null)"), **names)
    with pytest.raises(Exception):
        # made-up text that is no number
        clean_receipt_measures(spark, write(tmp_path / "bad", "9.00", "cheap"), **names)
    assert [float(r.total_price) for r in spark.table("both_receipts").collect()] == [3.5]
    assert [r.price for r in spark.table("both_items").collect()] == [None]
