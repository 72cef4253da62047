"""Jobs over the landing area of delivered CSV files.

The deliveries table holds one row per delivered file version, with the
whole file as text. Every job starts from the inventory: the latest version
of each ``*.csv`` file in the scanned inbound folders.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.naming import unique_with_suffix
from tillroll.operators import landing as ops
from tillroll.session import run_dir
from tillroll.sinks.catalog import computed_once
from tillroll.sources import csv_text
from tillroll.sources.landing import csv_inventory, inventory_columns
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

DELIVERIES = "landed_files"

# Data columns of the known file layouts, which come first in the consolidated master table.
MASTER_COLUMNS = [
    "Id", "Customer_ID", "Retailer_ID", "Total_Price", "Created_At", "Amount", "Reason",
    "store_id", "Store_Name", "City", "State", "Opened", "sku", "sku_1", "sku_a", "discount",
    "notes", "id_2", "comment", "rating", "name",
]
PROVENANCE_COLUMNS = ["filetype", "filename", "user", "createtime", "modifytime"]

# Headers of the receipt-export and returns layouts stacked by union_by_name.
RECEIPT_EXPORT_HEADER = "Id,Customer_ID,Retailer_ID,Total_Price,Created_At"
RETURNS_HEADER = "Amount,Id,Reason"


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows including each file's content."""
    return csv_inventory(read_table(spark, data_dir, DELIVERIES))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.parsed_files(inventory(spark, data_dir))


def parsed_once(files: DataFrame) -> DataFrame:
    """Files cut into records and stored, for jobs that use them several times."""
    return computed_once(csv_text.parsed_files(files).drop("content"), "parsed-files")


def _master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsed_once(inventory(spark, data_dir))
    return ops.master_rows(parsed, MASTER_COLUMNS, parsed)


def csv_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory(spark, data_dir).select(*inventory_columns())


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.long_cells(parsed(spark, data_dir))


def csv_header_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.header_positions(parsed(spark, data_dir)).withColumn(
        "column_type", F.lit("string"))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inferred_types(parsed(spark, data_dir))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_text.header_positions(parsed(spark, data_dir)).withColumn(
        "lower_name", F.lower("column_name"))


def dedupe_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(spark, data_dir).filter(F.col("header").isNotNull())
    pairs = p.select("path", F.posexplode(F.arrays_zip(
        F.col("header").alias("column_name"),
        unique_with_suffix("header").alias("unique_name"))).alias("position", "h"))
    return pairs.select("path", (F.col("position") + 1).cast("int").alias("position"),
                        "h.column_name", "h.unique_name")


def table_name_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_table_names(inventory(spark, data_dir)).select(
        "path", "file_name", "table_name")


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_data_class(inventory(spark, data_dir)).select(
        "path", "file_name", "data_class")


def file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    files = inventory(spark, data_dir)
    recs = csv_text.data_records(csv_text.parsed_files(files)).select("path", "record_no")
    return recs.join(ops.provenance(files), "path")


def csv_to_jsonl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every CSV record as a JSON object. The records of each file are also written as
    one JSON Lines file, in its own folder ``path=...`` below ``out_dir``."""
    records = computed_once(ops.json_records(parsed(spark, data_dir)), "json-records")
    (records.repartition("path").sortWithinPartitions("path", "record_no").select("path", "record")
     .write.partitionBy("path").text(out_dir or run_dir(spark, "jsonl-files")))
    return records


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-export and returns files stacked by column name as text."""
    files = inventory(spark, data_dir)
    p = csv_text.parsed_files(files).filter(
        F.array_join("header", ",").isin(RECEIPT_EXPORT_HEADER, RETURNS_HEADER))
    p = p.withColumn("_names", F.col("header"))
    maps = ops.record_maps(p, F.col("_names"))
    columns = []
    for h in (RECEIPT_EXPORT_HEADER, RETURNS_HEADER):
        columns += [c for c in h.split(",") if c not in columns]
    return maps.select(*[F.col("cells")[c].alias(c) for c in columns])


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed CSV records in one de-duplicated table with provenance,
    exported as keyed JSON Lines (see ``sparse_json_export``)."""
    rows = computed_once(_master_rows(spark, data_dir), "master-rows")
    export_json(rows, run_dir(spark, "master-table"))
    return rows


def export_json(rows: DataFrame, out_dir: str, client: str = "testorg") -> str:
    """Write rows as JSON Lines, NULL fields left out, to ``<out_dir>/<client>.json``
    (a folder of part files), log that path and return it."""
    path = f"{out_dir.rstrip('/')}/{client}.json"
    rows.select(ops.export_record(rows).alias("value")).write.mode("errorifexists").text(path)
    log.info("wrote %s", path)
    return path


def sparse_json_export(spark: SparkSession, data_dir: str, client: str = "testorg",
                       out_dir: str | None = None) -> DataFrame:
    """Write the master table as JSON Lines to ``<out_dir>/<client>.json`` and
    return the written records read back from that path, which is logged and stands
    in the metadata of their column as ``path``."""
    rows = _master_rows(spark, data_dir)
    path = export_json(rows, out_dir or run_dir(spark, "json-export"), client)
    return spark.read.text(path).select(F.col("value").alias("record", metadata={"path": path}))


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the master table as UTF-8 CSV with a header row (a folder named
    master_table.csv of part files) and return the rows as they read back."""
    rows = _master_rows(spark, data_dir)
    path = f"{(out_dir or run_dir(spark, 'csv-export')).rstrip('/')}/master_table.csv"
    fmt = "yyyy-MM-dd HH:mm:ss"
    (rows.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", fmt).option("encoding", "UTF-8").csv(path))
    schema = rows.schema
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("timestampNTZFormat", fmt).csv(path))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every landed CSV column: data records, empty cells, cells
    missing from short records, distinct non-empty values, the longest cell
    and the inferred type.

    Distinct values are counted exactly by Spark's two-level distinct
    aggregation, so no column's values are ever gathered in one task.
    """
    p = parsed(spark, data_dir)
    cells = csv_text.long_cells(p)
    value = F.col("value")
    stats = cells.groupBy("path", "position").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(value == "", 1)).alias("empty_cells"),
        F.count(F.when(value.isNull(), 1)).alias("missing_cells"),
        F.count_distinct(F.nullif(value, F.lit(""))).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"))
    types = ops.inferred_types(p)
    out = types.join(stats, ["path", "position"], "left")
    return out.select(
        "path", "position", "column_name",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("empty_cells", F.lit(0)).cast("long").alias("empty_cells"),
        F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.col("max_length").cast("int").alias("max_length"),
        "inferred_type")


def column_matches(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of master-table columns that hold the same values under different names.

    Columns are compared by all their different values; ``proposed`` ones share at least
    ``min_similarity`` of them (of those that either has) and never stand side by side in a file."""
    parsed = parsed_once(inventory(spark, data_dir))
    names = ops.master_column_names(parsed).groupBy("path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "final"))), lambda s: s["final"]).alias("_names"))
    cells = ops.record_maps(parsed.join(names, "path"), F.col("_names")).select(F.explode("cells").alias("column", "value"))
    values = computed_once(cells.where("value is not null").distinct(), "column-values")
    sizes = values.groupBy("column").agg(F.count(F.lit(1)).alias("n"))

    def pairs(sets: DataFrame) -> DataFrame:
        return sets.select(F.explode("columns").alias("column_a"), "columns").select(
            "column_a", F.explode("columns").alias("column_b")).where("column_a < column_b")

    shared = pairs(values.groupBy("value").agg(F.collect_set("column").alias("columns"))).groupBy(
        "column_a", "column_b").agg(F.count(F.lit(1)).alias("shared"))
    apart = pairs(names.select(F.array_distinct("_names").alias("columns"))).distinct().withColumn("_together", F.lit(True))
    similarity = F.col("shared") / (F.col("values_a") + F.col("values_b") - F.col("shared"))
    return (shared.join(sizes.toDF("column_a", "values_a"), "column_a").join(sizes.toDF("column_b", "values_b"), "column_b")
            .join(apart, ["column_a", "column_b"], "left")
            .select("column_a", "column_b", "values_a", "values_b", "shared", similarity.alias("similarity"),
                    ((similarity >= min_similarity) & F.col("_together").isNull()).alias("proposed")))
