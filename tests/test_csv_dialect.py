"""CSV parsing against Python's csv module, on text generated for the test."""

import csv
import io
import random

from pyspark.sql import functions as F

from tillroll.operators import landing
from tillroll.operators.ml import nearest_neighbours
from tillroll.sources.csv_text import data_records, parsed_files


def _made_up_files(n=400):
    rng = random.Random(5)
    pieces = ["a", "b c", "", ",", ",", "\n", "\r\n", '"', '""', ' "', "5\" pipe", '"x,y"', '"p\nq"', "é"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))) for _ in range(n)]


def test_cells_match_the_csv_module(spark):
    texts = _made_up_files() + [",b,c\n1,,3", '1,5" pipe\n2,6" pipe\n', 'a,b\n"open,1\n2']
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, content string")
    parsed = parsed_files(files)
    headers = {r.path: r.header for r in parsed.select("path", "header").collect()}
    records = {(r.path, r.record_no): r.cells for r in data_records(parsed).collect()}
    for i, text in enumerate(texts):
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        got = ([headers[str(i)]] if headers[str(i)] is not None else [])
        got += [records[str(i), k] for k in range(1, len(rows))]
        assert got == rows, text


def test_master_table_keeps_new_and_clashing_columns(spark):
    contents = ["Id,Colour\n1,red\n", "Store Name,Store_Name\nx,y\n", "sku,sku,sku.1\n7,8,9\n"]
    files = spark.createDataFrame(
        [(i, f"/f{i}.csv", f"f{i}.csv", "o", c) for i, c in enumerate(contents)],
        "file_id long, path string, file_name string, owner string, content string").withColumns(
        {"created_at": F.lit(None).cast("timestamp_ntz"), "modified_at": F.lit(None).cast("timestamp_ntz")})
    rows = landing.master_rows(files, ["Id"]).drop("filetype", "filename", "user", "createtime", "modifytime")
    assert rows.columns[:2] == ["Id", "Colour"]
    held = sorted(sorted(v for v in row if v is not None) for row in rows.collect())
    assert held == [["1", "red"], ["7", "8", "9"], ["x", "y"]]


def test_far_test_rows_and_extreme_training_rows_have_neighbours(spark):
    train = spark.createDataFrame([(i, float(i % 10), 1) for i in range(50)] + [(50, 1e6, 2)], "id long, x double, label int")
    test = spark.createDataFrame([(100, 2000.0, 0), (101, 3.0, 0)], "id long, x double, label int")
    found = nearest_neighbours(train, test, ["x"], "id", "label", 3).groupBy("test_id").agg(F.sort_array(F.collect_list("train_id"))).collect()
    assert {r[0]: r[1] for r in found} == {100: [9, 19, 29], 101: [3, 13, 23]}
