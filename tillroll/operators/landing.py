"""Operators over landed CSV files: typed inference, provenance, JSON
records and the consolidated master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.naming import (WAREHOUSE_MARKERS, data_class, numbered_repeats,
                                       safe_column_name, table_name_from_file)
from tillroll.operators.sizing import broadcast_if_small
from tillroll.sources import csv_text

# Placeholder file type given to every consolidated record.
FILETYPE_PLACEHOLDER = "to_be_assigned"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def with_table_names(files: DataFrame) -> DataFrame:
    """Add ``table_name``; two files giving the same name fail the job."""
    named = files.withColumn("table_name", table_name_from_file("file_name"))
    clash = F.count(F.lit(1)).over(Window.partitionBy("table_name"))
    return named.withColumn(
        "table_name",
        F.when(clash > 1, F.raise_error(F.concat(
            F.lit("two landed files give the same table name: "), F.col("table_name"))))
        .otherwise(F.col("table_name")))


def with_data_class(files: DataFrame, markers=WAREHOUSE_MARKERS) -> DataFrame:
    return files.withColumn("data_class", data_class("file_name", markers))


def inferred_types(parsed: DataFrame, records=csv_text.data_records) -> DataFrame:
    """Per file and header position: 'bigint' if every non-empty cell is a
    64-bit integer, else 'double' if every non-empty cell is a decimal number,
    else 'string'. No non-empty cell gives 'double'; a file without data
    records types every column 'string'."""
    cells = csv_text.long_cells(parsed, records)
    value = F.col("value")
    nonempty = value.isNotNull() & (value != "")
    is_int = value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull()
    is_num = value.rlike(DECIMAL_TEXT)
    votes = cells.groupBy("path", "position").agg(
        F.count(F.when(nonempty, 1)).alias("_n"),
        F.bool_and(~nonempty | is_int).alias("_int"),
        F.bool_and(~nonempty | is_num).alias("_num"))
    heads = csv_text.header_positions(parsed.withColumn("_has_rows", F.col("n_records") > 0),
                                      keep=["path", "_has_rows"])
    out = heads.join(votes, ["path", "position"], "left")
    kind = (F.when(~F.col("_has_rows"), "string")
            .when(F.col("_n") == 0, "double")
            .when(F.col("_int"), "bigint")
            .when(F.col("_num"), "double")
            .otherwise("string"))
    return out.select("path", "position", "column_name", kind.alias("inferred_type"))


def provenance(files: DataFrame) -> DataFrame:
    """Provenance columns of each file, to be attached to its records."""
    return files.select(
        "path", F.lit(FILETYPE_PLACEHOLDER).alias("filetype"),
        F.col("file_name").alias("filename"), F.col("owner").alias("user"),
        F.col("created_at").alias("createtime"), F.col("modified_at").alias("modifytime"))


def json_records(parsed: DataFrame) -> DataFrame:
    """One JSON object per data record: header names lower-cased as keys,
    cell texts as string values ('' for empty cells, null for cells missing
    from a short record). When two headers give the same key the rightmost
    cell wins."""
    recs = csv_text.data_records(parsed)
    keys = F.transform("header", lambda h: F.lower(h))
    n = F.size("header")
    keep = F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.size(F.filter(
        F.slice(keys, i + 2, n), lambda k: k == F.element_at(keys, i + 1))) == 0)
    record = F.to_json(F.map_from_arrays(
        F.transform(keep, lambda i: F.element_at(keys, i + 1)),
        F.transform(keep, lambda i: csv_text.cell_at(F.col("cells"), i))))
    return recs.select("path", "record_no", record.alias("record"))


def record_maps(parsed: DataFrame, names: Column, records=csv_text.data_records) -> DataFrame:
    """Data records as maps from the given per-file column names to cell
    text, empty cells and cells missing from short records as NULL."""
    recs = records(parsed, keep=["path", "_names"])
    values = F.transform("_names", lambda _n, i: F.nullif(csv_text.cell_at(F.col("cells"), i),
                                                          F.lit("")))
    return recs.select("path", "record_no", F.map_from_arrays("_names", values).alias("cells"))


def master_column_names(parsed: DataFrame) -> DataFrame:
    """Per file and position, the master-table column name: repeats get
    '.1', '.2'; other characters than letters, digits and '_' become '_';
    of names equal ignoring case all but the first in byte order get '_2',
    '_3' ... The renaming table has one row per distinct name (schema-sized)."""
    heads = parsed.filter(F.col("header").isNotNull()).select(
        "path", F.posexplode(numbered_repeats("header")).alias("i", "name"))
    heads = heads.withColumn("safe", safe_column_name("name"))
    # two names of one file may have become one
    again = F.row_number().over(Window.partitionBy("path", "safe").orderBy("i"))
    heads = heads.withColumn("safe", F.when(again > 1, F.concat_ws("__", "safe", again)).otherwise(F.col("safe")))
    distinct = heads.select("safe").distinct()
    rank = F.dense_rank().over(Window.partitionBy(F.lower("safe")).orderBy(
        F.col("safe").cast("binary")))
    renames = broadcast_if_small(distinct.withColumn(
        "final", F.when(rank == 1, F.col("safe")).otherwise(
            F.concat(F.col("safe"), F.lit("_"), rank.cast("string")))))
    return heads.join(renames, "safe").select("path", "i", "final")


def master_rows(files: DataFrame, columns: list[str] | None = None, parsed: DataFrame | None = None,
                records=csv_text.data_records) -> DataFrame:
    """All records of all files stacked by column name, with provenance,
    exact repeats removed (NULL equal to NULL).

    ``columns`` come first (a column no file holds is all NULL); every other
    column found follows in order of first appearance. Names are read back for
    this, one row per distinct name, never data. Files parsed before can be given
    as ``parsed``, with ``records`` to get their data records.
    """
    parsed = parsed or csv_text.parsed_files(files)
    names = master_column_names(parsed)
    per_file = names.groupBy("path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "final"))),
                    lambda s: s["final"]).alias("_names"))
    parsed = parsed.join(broadcast_if_small(per_file), "path")
    firsts = names.join(files.select("path", "file_id"), "path").groupBy("final").agg(
        F.min(F.struct("file_id", "i")).alias("_o"))
    found = [r["final"] for r in firsts.orderBy("_o").select("final").collect()]
    columns = [*(columns or []), *(c for c in found if c not in (columns or []))]
    maps = record_maps(parsed, F.col("_names"), records)
    wide = maps.select("path", *[F.col("cells")[c].alias(c) for c in columns])
    out = wide.join(provenance(files), "path").drop("path")
    return out.distinct()


def export_record(df: DataFrame) -> Column:
    """A row as one JSON object of text values, NULL fields left out; times
    as 'yyyy-MM-dd HH:mm:ss' with fractional seconds when present."""
    return F.to_json(F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]))
