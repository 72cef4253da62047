"""Streaming loader for delivered files.

Deliveries (one row per delivered file version, with its content) are read
as a stream. Each micro-batch keeps the deliveries whose folder and name
qualify, parses their CSV records and appends them to the table named after
the file (a view in the catalog; each record a map from header name to cell text, repeated header
names numbered '.1', '.2'), and logs one row per delivery with its record count.

Every write of a batch goes to folders keyed by the batch id and replaces
only those folders, so a batch that is retried after a failure rewrites
exactly its own output: nothing is lost or loaded twice across stops and
restarts. A path delivered again is a new delivery and is loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.naming import numbered_repeats, table_name_from_file
from tillroll.sinks import warehouse
from tillroll.sinks.catalog import quote_path
from tillroll.sources import csv_text
from tillroll.sources.landing import file_path, is_inbound_csv
from tillroll.session import run_dir
from tillroll.streaming.receipts import table_stream_path

RECORD_SCHEMA = "file_id long, record_no long, record map<string,string>, batch_id long, table_name string"


def _load_batch(out_dir: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        deliveries = (batch.filter(is_inbound_csv())
                      .withColumn("path", file_path())
                      .withColumn("table_name", table_name_from_file("file_name")))
        parsed = csv_text.parsed_files(deliveries)
        records = csv_text.data_records(parsed, keep=["file_id", "path", "table_name"]).select(
            "file_id", "table_name", "record_no",
            F.map_from_arrays(numbered_repeats("header"), F.transform(
                F.sequence(F.lit(0), F.size("header") - 1),
                lambda i: csv_text.cell_at(F.col("cells"), i))).alias("record"),
            F.lit(batch_id).alias("batch_id"))
        (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "table_name").parquet(f"{out_dir}/tables"))
        log = parsed.select("file_id", "path", "table_name",
                            F.col("n_records").alias("records_loaded"),
                            F.lit(batch_id).alias("batch_id"))
        (log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out_dir}/load_log"))
    return load


def drops_database(out_dir: str) -> str:
    """The database that holds the tables loaded to ``out_dir``."""
    return f"tillroll_drops_{warehouse.table_key(out_dir)[:12]}"


def _register_tables(spark: SparkSession, out_dir: str) -> None:
    """Names each loaded table in the catalog. They are views of one partitioned table,
    so batches that come later cost one statement, not one per table."""
    database = drops_database(out_dir)
    warehouse.create_database(spark, database, f"{out_dir}/_catalog")
    everything = warehouse.qualified(database, "_all_records")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {everything} ({RECORD_SCHEMA}) USING parquet "
              f"PARTITIONED BY (batch_id, table_name) LOCATION {quote_path(out_dir + '/tables')}")
    spark.sql(f"ALTER TABLE {everything} RECOVER PARTITIONS")
    names = [r.table_name for r in load_log(spark, out_dir).select("table_name").distinct().collect()]
    warehouse.check_identifiers(names)
    known = {t.name for t in spark.catalog.listTables(database)}
    for name in names:
        if warehouse.catalog_identifier(name) not in known:
            spark.sql(f"CREATE VIEW {warehouse.qualified(database, name)} AS SELECT file_id, record_no, record "
                      f"FROM {everything} WHERE table_name = {quote_path(name)}")


def load_file_drops(spark: SparkSession, source: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Load everything available in ``source`` and stop; a later call with
    the same ``out_dir`` resumes after the last committed batch. The tables are
    then found in the catalog, in ``drops_database(out_dir)``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(_load_batch(out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    _register_tables(spark, out_dir)


def load_log(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "file_id long, path string, table_name string, records_loaded long, batch_id long"
    return spark.read.schema(schema).parquet(f"{out_dir}/load_log").drop("batch_id")


def loaded_records(spark: SparkSession, out_dir: str, table_name: str) -> DataFrame:
    """The records appended so far to one table."""
    return (spark.read.schema(RECORD_SCHEMA).parquet(f"{out_dir}/tables")
            .filter(F.col("table_name") == table_name).drop("batch_id"))


def file_drop_stream_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the deliveries table through the loader; one row per loaded
    delivery with its record count."""
    out = out_dir or run_dir(spark, "file-drops")
    load_file_drops(spark, table_stream_path(data_dir, "landed_files"), out)
    return load_log(spark, out)
