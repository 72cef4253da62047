"""CSV parsing of whole-file text with Spark's regular-expression functions.

Dialect: comma separator; a field that begins with a double quote is quoted:
``""`` inside is one quote, commas and line breaks are data, and what follows
the closing quote belongs to the field. A quote elsewhere is text, and a quote
never closed holds the rest of the file. A record ends at a line break (``\\n``,
``\\r\\n`` or ``\\r``) outside quotes. The first record is the header.

Records and cells are each found by one linear regex scan inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:{QUOTED}(?:"[^,\r\n]*+|\z)|(?!")[^,\r\n]*+)'
RECORD_PATTERN = rf'({FIELD}(?:,{FIELD})*+)(?:\r\n|\n|\r|\z)'
# a comma is put before the record, so that no match is empty
CELL_PATTERN = rf',({QUOTED}(?:"[^,]*+|\z)|(?!")[^,]*+)'


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_texts(content: str | Column) -> Column:
    """Array of record texts; blank lines are skipped."""
    found = F.regexp_extract_all(_c(content), F.lit(RECORD_PATTERN), 1)
    return F.filter(found, lambda r: r != F.lit(""))


def unquote(cell: Column) -> Column:
    inner = F.regexp_extract(cell, f"^({QUOTED})", 1)
    rest = F.substring(cell, F.length(inner) + 2, F.length(cell))
    return F.when(cell.startswith('"'), F.concat(
        F.replace(F.substring(inner, F.lit(2), F.length(inner)), F.lit('""'), F.lit('"')), rest)).otherwise(cell)


def cell_texts(record: str | Column) -> Column:
    """Array of cell texts of one record, quotes removed ('' for empty)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(record)), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, unquote)


def parsed_files(files: DataFrame) -> DataFrame:
    """Files with ``header`` (array of names), ``record_texts`` (the data
    records, still unsplit) and ``n_records``. Files without any record get a
    NULL header and no records. Cells are split only after the records are
    exploded to one row each (``data_records``), so a large file never holds
    all its cells in one row."""
    recs = files.withColumn("_recs", record_texts("content"))
    return recs.withColumn(
        "header", F.when(F.size("_recs") > 0, cell_texts(F.element_at("_recs", 1)))
    ).withColumn(
        "record_texts", F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
    ).withColumn("n_records", F.size("record_texts").cast("long")).drop("_recs")


def data_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per data record: ``record_no`` from 1 and ``cells``."""
    keep = keep or ["path"]
    return (parsed.select(*keep, "header",
                          F.posexplode("record_texts").alias("record_no", "_text"))
            .withColumn("record_no", (F.col("record_no") + 1).cast("long"))
            .withColumn("cells", cell_texts("_text")).drop("_text"))


def cell_at(cells: Column, i: Column) -> Column:
    """Cell at 0-based position ``i``; NULL past the end of a short record."""
    return F.when(i < F.size(cells), F.element_at(cells, (i + 1).cast("int")))


def header_positions(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per header position (from 1) of every file with a header."""
    keep = keep or ["path"]
    return parsed.filter(F.col("header").isNotNull()).select(
        *keep, F.posexplode("header").alias("position", "column_name")
    ).withColumn("position", (F.col("position") + 1).cast("int"))


def long_cells(parsed: DataFrame, records=data_records) -> DataFrame:
    """One row per data record and header position: the cell text, '' for an
    empty cell and NULL where a short record has no cell; cells beyond the
    header are dropped. ``records`` gives the data records of parsed files."""
    recs = records(parsed)
    return recs.select(
        "path", "record_no",
        F.posexplode(F.arrays_zip(F.col("header").alias("name"),
                                  F.sequence(F.lit(0), F.size("header") - 1).alias("i")))
        .alias("position", "h"), "cells"
    ).select("path", "record_no", (F.col("position") + 1).cast("int").alias("position"),
             F.col("h.name").alias("column_name"), cell_at(F.col("cells"), F.col("h.i")).alias("value"))
