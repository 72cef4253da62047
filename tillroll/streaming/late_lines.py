"""Receipts put together from rows that arrive late and in any order.

Receipts, their item lines and the lines' values are three streams. Each batch stores what
has arrived, finds the receipts that it touches (a value names its line, the line its
receipt) and publishes these anew from all their rows so far. A receipt's latest row holds.
Batches write to folders of their own number, so a batch repeated after a stop replaces itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.receipts import clean_items, clean_receipts
from tillroll.session import run_dir
from tillroll.sinks.catalog import computed_once
from tillroll.streaming.receipts import table_stream_path

_COLUMNS = {
    "receipts": {"receipt_id": "id", "total_price": "total_price"},
    "receiptitemdetails": {"receipt_id": "receipt_id", "receipt_item_id": "receipt_item_id"},
    "receiptitems": {"receipt_item_id": "receipt_item_id", "price": "price", "quantity": "quantity"},
}
_ARRIVED = "receipt_id long, receipt_item_id string, total_price decimal(18,4), price decimal(18,4), quantity decimal(18,4), batch_id long, source string"
_PUBLISHED = "receipt_id long, total_price decimal(18,4), lines long, lines_open long, item_total decimal(38,8), difference decimal(38,8), batch_id long"


def check_totals(receipts: DataFrame, details: DataFrame, items: DataFrame) -> DataFrame:
    """Each receipt's total (receipt_id, total_price) beside the sum over its different lines.

    A line is open while it has no value row with both price and quantity. Equal value rows count once."""
    lines = details.select("receipt_id", "receipt_item_id").where("receipt_item_id is not null").distinct()
    values = (items.dropna(subset=["price", "quantity"]).select("receipt_item_id", "price", "quantity").distinct()
              .groupBy("receipt_item_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("value")))
    sums = lines.join(values, "receipt_item_id", "left").groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("value").isNull(), 1)).alias("lines_open"),
        F.sum("value").cast("decimal(38,8)").alias("item_total"))
    return receipts.join(sums, "receipt_id", "left").select(
        "receipt_id", "total_price", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "lines_open")), "item_total",
        (F.col("total_price") - F.col("item_total")).cast("decimal(38,8)").alias("difference"))


def _publish(out_dir: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # partitions of this batch only, which an earlier try at it may have left
        replace = lambda df, folder, *parts: (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
                                              .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *parts).parquet(f"{out_dir}/{folder}"))
        replace(batch, "arrived", "source")
        arrived = spark.read.schema(_ARRIVED).parquet(f"{out_dir}/arrived").where(F.col("batch_id") <= batch_id)
        receipts, details, items = (arrived.where(F.col("source") == name) for name in _COLUMNS)
        new = arrived.where(F.col("batch_id") == batch_id)
        late = details.join(new.where("source = 'receiptitems'").select("receipt_item_id").distinct(), "receipt_item_id", "left_semi")
        touched = computed_once(new.select("receipt_id").union(late.select("receipt_id")).where("receipt_id is not null").distinct(), "touched-receipts")
        lines = details.join(touched, "receipt_id", "left_semi")
        replace(check_totals(receipts.join(touched, "receipt_id", "left_semi"), lines,
                             items.join(lines.select("receipt_item_id").distinct(), "receipt_item_id", "left_semi")), "published")

    return load


def load_arrivals(spark: SparkSession, sources: dict[str, str], out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Takes in everything that has arrived in the folders of the three tables, and stops;
    a later call with the same ``out_dir`` goes on from there."""
    streams = []
    for name, columns in _COLUMNS.items():
        reader = spark.readStream.schema(spark.read.parquet(sources[name]).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(sources[name])
        rows = clean_receipts(rows) if name == "receipts" else clean_items(rows) if name == "receiptitems" else rows
        fields = [f.split() for f in _ARRIVED.split(", ")][:5]
        streams.append(rows.select(*((F.col(columns[c]) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in fields),
                                   F.lit(name).alias("source")))
    query = (reduce(DataFrame.union, streams).writeStream.foreachBatch(_publish(out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def published_receipts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest row of each receipt."""
    rows = spark.read.schema(_PUBLISHED).parquet(f"{out_dir}/published")
    latest = rows.groupBy("receipt_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["receipt_id", "batch_id"]).drop("batch_id")


def live_receipt_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receipts whose recorded total can be held against their items, whatever order their rows arrive in."""
    out = out_dir or run_dir(spark, "live-receipts")
    load_arrivals(spark, {name: table_stream_path(data_dir, name) for name in _COLUMNS}, out)
    return published_receipts(spark, out)
