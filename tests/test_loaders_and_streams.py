"""Loaders and streaming jobs: counts against the plain-Python reading,
reruns, rejections and restarts."""

import glob
import gzip
import json
import os
import threading

import pytest

from tillroll.plans import receipts
from tillroll.sinks.catalog import at_once
from tillroll.streaming import file_drops, receipts as receipt_stream

from . import landing_reference as ref
from .conftest import sf_dir


def appendable(f) -> int:
    """Records a text warehouse accepts from the file: none if any value is
    longer than 255 characters."""
    _, records = ref.header_and_records(f)
    return 0 if any(len(c) > 255 for r in records for c in r) else len(records)


def record_counts(d):
    out = {}
    for f in ref.inventory(d):
        header, records = ref.header_and_records(f)
        out[f["path"]] = (f, header, len(records))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_receipt_stream_matches_batch_and_restarts(spark, scale, scratch_dir):
    d = sf_dir(scale)
    batch = sorted(map(tuple, receipts.retype_numeric(spark, d).collect()), key=str)
    # Deliver the receipts in two files; stop after the first, then restart.
    src = f"{scratch_dir}/src"
    all_rows = spark.read.parquet(f"{d}/receipts.parquet")
    all_rows.filter("id % 2 = 0").write.parquet(f"{src}/part1")
    out = f"{scratch_dir}/out"
    receipt_stream.clean_receipt_stream(spark, f"{src}/*", out)
    all_rows.filter("id % 2 = 1 or id is null").write.parquet(f"{src}/part2")
    receipt_stream.clean_receipt_stream(spark, f"{src}/*", out)
    receipt_stream.clean_receipt_stream(spark, f"{src}/*", out)
    got = sorted(map(tuple, spark.read.parquet(f"{out}/receipts_clean").collect()), key=str)
    assert got == batch


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_file_drop_stream(spark, scale, scratch_dir):
    d = sf_dir(scale)
    expected = {}
    for dl in ref.deliveries(d):
        if ref.INBOUND.match(dl["dir_path"]) and dl["file_name"].endswith(".csv"):
            _, records = ref.header_and_records(dl)
            expected[dl["file_id"]] = (dl["dir_path"] + "/" + dl["file_name"],
                                       ref.table_name(dl["file_name"]), len(records))
    src = f"{scratch_dir}/src"
    dl = spark.read.parquet(f"{d}/landed_files.parquet")
    dl.filter("file_id % 2 = 0").write.parquet(f"{src}/a")
    out = f"{scratch_dir}/out"
    file_drops.load_file_drops(spark, f"{src}/*", out)
    dl.filter("file_id % 2 = 1").write.parquet(f"{src}/b")
    file_drops.load_file_drops(spark, f"{src}/*", out)
    file_drops.load_file_drops(spark, f"{src}/*", out)
    got = {r["file_id"]: (r["path"], r["table_name"], r["records_loaded"])
           for r in file_drops.load_log(spark, out).collect()}
    assert got == expected
    assert file_drops.load_log(spark, out).count() == len(expected)


def test_catalog_statements_overlap_and_keep_their_order():
    together = threading.Barrier(4, timeout=20)

    def statement(n):
        together.wait()  # goes on only when four wait
        return n

    assert at_once(statement, range(8)) == list(range(8))
