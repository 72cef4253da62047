"""Streaming clean-up of arriving receipts.

Receipts are read as a file stream, their totals cleaned ('(null)' to NULL,
text to exact decimal) and appended to a Parquet table folder. The file sink
and the checkpoint make each receipt land exactly once across stops and
restarts. There is no watermark and no state, so receipts that arrive late
(old ``created_at``) are appended like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.receipts import clean_receipts
from tillroll.session import run_dir


def table_stream_path(data_dir: str, name: str) -> str:
    """A path glob matching the stored table ``name`` whether it is one
    Parquet file or a folder of them (file streams need a glob or folder)."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def clean_receipt_stream(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process everything available in ``source`` and stop; a later call with
    the same ``out_dir`` continues where this one ended."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cleaned = clean_receipts(reader.parquet(source))
    query = (cleaned.writeStream.format("parquet")
             .option("path", f"{out_dir}/receipts_clean")
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def receipt_stream_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the clean-up stream over the receipts table and return the
    cleaned table (read through the sink's commit log)."""
    out = out_dir or run_dir(spark, "receipt-stream")
    clean_receipt_stream(spark, table_stream_path(data_dir, "receipts"), out)
    return spark.read.parquet(f"{out}/receipts_clean")
