"""Deliveries that come again, clashing headers, real folders, and files that jobs write.
The file contents are made up for these tests."""

import datetime as dt
import json
import os
import re

from tillroll.plans import landing
from tillroll.streaming import file_drops


def deliver(spark, folder, *files):
    """A deliveries table holding (file name, content) pairs, delivered in this order."""
    day = dt.datetime(2024, 1, 1)
    rows = [(i, "org1", "/landing/org1/inbound", name, None, None, day + dt.timedelta(i), content)
            for i, (name, content) in enumerate(files)]
    spark.createDataFrame(rows, "file_id long, org_code string, dir_path string, file_name string, owner string, "
                                "created_at timestamp_ntz, modified_at timestamp_ntz, content string").write.parquet(
        f"{folder}/landed_files.parquet")
    return folder


def test_one_json_lines_file_per_csv_file(spark, scratch_dir):
    d = deliver(spark, scratch_dir, ("x y.csv", "Id\n" + "\n".join(map(str, range(50)))), ("z.csv", "Id\n7\n"))
    landing.csv_to_jsonl(spark, d, f"{scratch_dir}/out")
    found = {}
    for folder, _, names in os.walk(f"{scratch_dir}/out"):
        for name in names:
            if name.startswith("part-"):
                with open(os.path.join(folder, name)) as lines:
                    found[os.path.basename(folder)] = [json.loads(line)["id"] for line in lines]
    assert sorted(found.values()) == [[str(i) for i in range(50)], ["7"]]


def test_export_reports_its_path(spark, scratch_dir):
    d = deliver(spark, scratch_dir, ("x.csv", "Id\n1\n"))
    out = landing.sparse_json_export(spark, d, "shop", f"{scratch_dir}/out")
    assert out.schema["record"].metadata == {"path": f"{scratch_dir}/out/shop.json"}


def test_streamed_deliveries_are_tables(spark, scratch_dir):
    d = deliver(spark, scratch_dir, ("x.csv", "Id\n1\n"), ("x.csv", "Id\n1\n2\n"), ("a-b.csv", "Id\n5\n"))
    out = f"{scratch_dir}/out"
    file_drops.file_drop_stream_load(spark, d, out)
    database = file_drops.drops_database(out)
    assert sorted(r.record["Id"] for r in spark.table(f"{database}.x").collect()) == ["1", "1", "2"]
    assert spark.table(f"{database}.a_b").first().record == {"Id": "5"}


def test_columns_that_hold_the_same_values(spark, scratch_dir):
    d = deliver(spark, scratch_dir, ("a.csv", "Retailer,n\nr1,1\nr2,2\nr2,\n"), ("b.csv", "store,Other\nr1,1\nr2,2\nr3,9\n"), ("c.csv", "Other,n\n"))
    got = {(r.column_a, r.column_b): (r.values_a, r.values_b, r.shared, r.proposed) for r in landing.column_matches(spark, d).collect()}
    assert got == {("Retailer", "store"): (2, 3, 2, True), ("Other", "n"): (3, 2, 2, False)}
