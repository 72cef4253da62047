"""Receipts from rows that arrive in any order, with a stop between, against SQL over the whole tables."""

from pyspark.sql import functions as F

from tillroll.plans.analysis_sql import LIVE_RECEIPT_CHECK_SQL
from tillroll.streaming import late_lines

from .compare import assert_same_rows
from .conftest import sf_dir


def test_any_order_gives_the_same_receipts(spark, scratch_dir):
    d, sources = sf_dir("odd"), {}
    tables = {name: spark.read.parquet(f"{d}/{name}.parquet") for name in ("receipts", "receiptitemdetails", "receiptitems")}
    for part in (0, 1):
        for name, table in tables.items():
            sources[name] = f"{scratch_dir}/{name}"
            table.where(F.abs(F.xxhash64(*table.columns)) % 2 == part).coalesce(2).write.mode("append").parquet(sources[name])
        late_lines.load_arrivals(spark, sources, f"{scratch_dir}/out", max_files_per_trigger=1)
    assert_same_rows(late_lines.published_receipts(spark, f"{scratch_dir}/out"), d, LIVE_RECEIPT_CHECK_SQL)
