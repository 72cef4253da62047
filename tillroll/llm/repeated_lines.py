"""Drops lines that many documents share, such as menus, notices and signatures.

Lines are hashed and dealt to tasks in ranges of their hashes, each range sorted by
hash, document and place in it. A task streams through its range and settles each run
of equal hashes as it ends. Runs that may go on in another range, and very long ones, are
passed on line by line and settled by counting, so no task ever holds a common line's
whole run. What comes back are compressed bitmaps of the lines to keep, not texts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tillroll.llm.similar_sets import maybe_among
from tillroll.llm.stored import stored
from tillroll.sources.tables import read_table

#: Lines of one run that a task holds at most.
HELD_LINES = 1_000_000

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What counts as the same line: no white space at its ends, A-Z read as a-z."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _changes(rows: pa.Table, *columns: str) -> np.ndarray:
    """Whether each row but the first differs from the one before; true for the first."""
    out = np.zeros(rows.num_rows, bool)
    out[:1] = True
    for column in columns:
        values = rows[column].to_numpy()
        out[1:] |= values[1:] != values[:-1]
    return out


def _doomed(rows: pa.Table, least_documents: int, keep_first: bool) -> np.ndarray:
    """Which lines of complete runs go."""
    starts = _changes(rows, "high", "low")
    first = np.flatnonzero(starts)
    documents = np.add.reduceat(_changes(rows, "high", "low", "row_key").astype(np.int64), first)
    size = np.diff(np.append(first, len(starts)))
    gone = np.repeat(documents >= least_documents, size)
    if keep_first:
        row, line = (rows[c].to_numpy() for c in ("row_key", "line"))
        gone &= (row != np.repeat(row[first], size)) | (line != np.repeat(line[first], size))
    return gone


def _settler(least_documents: int, keep_first: bool):
    def settle(batches):
        def marked(rows: pa.Table, settled: bool):
            rows = rows.append_column("settled", pa.array(np.full(rows.num_rows, settled)))
            yield from rows.combine_chunks().to_batches(max_chunksize=100_000)

        def closed(rows: pa.Table):
            yield from marked(rows.filter(pa.array(_doomed(rows, least_documents, keep_first))), True)

        run, held, passed_on = None, [], True  # the range's first run may have begun before it
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if not rows.num_rows:
                continue
            starts = _changes(rows, "high", "low")
            last = (rows["high"][-1].as_py(), rows["low"][-1].as_py())
            starts[0] = run is not None and run != (rows["high"][0].as_py(), rows["low"][0].as_py())
            run, begins = last, np.flatnonzero(starts)
            held.append(rows.slice(0, begins[0]) if len(begins) else rows)
            if passed_on or sum(map(len, held)) > HELD_LINES:
                yield from marked(pa.concat_tables(held), False)
                held, passed_on = [], True
            if len(begins):
                if held:
                    yield from closed(pa.concat_tables(held))
                if begins[-1] > begins[0]:
                    yield from closed(rows.slice(begins[0], begins[-1] - begins[0]))
                held, passed_on = [rows.slice(begins[-1])], False
        if held:
            yield from marked(pa.concat_tables(held), False)

    return settle


@F.arrow_udf(BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    """A compressed bitmap of the lines up to the last one dropped: 1 for those to keep."""
    out = []
    for dropped in lines.to_pylist():
        kept = np.ones(-(-(max(dropped) + 1) // 8) * 8, bool)
        kept[dropped] = False
        out.append(zlib.compress(np.packbits(kept).tobytes()))
    return pa.array(out, pa.binary())


def _row_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(id_column, text_column)


def repeated_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1, keep_first: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Finds the lines that stand in `least_documents` documents or more.

    Lines are compared by `line_key`; those of fewer than `least_chars` characters always
    stay. With keep_first, the line stays where it occurs first, by id and place. A null text
    has no such line. Rows equal in id and text are one document. Other columns are not looked at.

    Returns, for each document that loses lines, row_key (hash of id and text), n_dropped and
    keep_bitmap; see `without_lines`.
    """
    line = F.struct(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))
    lines = (docs.select(F.col(id_column).alias("doc_id"), _row_key(id_column, text_column).alias("row_key"),
                         F.posexplode(F.split(text_column, "\n")).alias("line", "text"))
             .select("doc_id", "row_key", "line", line_key(F.col("text")).alias("key"))
             .where(F.char_length("key") >= least_chars).select(line.alias("hash"), "doc_id", "row_key", "line").select("hash.*", "doc_id", "row_key", "line"))
    order = ["high", "low", "doc_id", "row_key", "line"]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = lines.schema["doc_id"].dataType.simpleString()
    marked = stored(ranges.mapInArrow(_settler(least_documents, keep_first),
                                      f"high long, low long, doc_id {kind}, row_key long, line int, settled boolean"), "marked-lines")
    place = F.struct("doc_id", "row_key", "line")
    unsettled = marked.where("not settled")
    common = (unsettled.groupBy("high", "low", "row_key").agg(F.min(place).alias("first")).groupBy("high", "low")
              .agg(F.count("*").alias("n"), F.min("first").alias("first")).where(F.col("n") >= least_documents))
    # few rows: two runs a range at most, and those longer than a task holds
    late = unsettled.join(F.broadcast(common), ["high", "low"])
    if keep_first:
        late = late.where((F.col("row_key") != F.col("first.row_key")) | (F.col("line") != F.col("first.line")))
    dropped = marked.where("settled").select("row_key", "line").union(late.select("row_key", "line"))
    return stored(dropped.groupBy("row_key").agg(F.collect_set("line").alias("lines"))
                  .select("row_key", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep_bitmap")), "keep-bitmaps")


@F.arrow_udf(StringType())
def _kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        lines = text.as_py().split("\n")
        kept = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8)).tolist()
        out.append("\n".join([line for i, line in enumerate(lines) if i >= len(kept) or kept[i]]))
    return pa.array(out, pa.string())


def without_lines(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cuts the lines that `repeated_lines` has found out of their texts and adds n_dropped.

    Every row of `docs` comes back; a null text stays null. Only texts that may lose lines are shuffled.
    """
    columns = [c for c in docs.columns if c != "n_dropped"]
    marked = maybe_among(docs.select(F.struct(*columns).alias("row"), _row_key(id_column, text_column).alias("row_key")), dropped, "row_key")
    none = F.lit(0).cast("long").alias("n_dropped")
    # the bitmaps grow with the corpus, so they are not for broadcasting
    found = marked.where("maybe").join(dropped.hint("merge"), "row_key", "left").select("row.*", "n_dropped", "keep_bitmap")
    cut = found.where("n_dropped is not null").withColumn(text_column, _kept_lines(text_column, "keep_bitmap"))
    return (marked.where("not maybe").select("row.*", none)
            .union(found.where("n_dropped is null").select(*columns, none)).union(cut.select(*columns, "n_dropped")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines found in ten documents or more: its lines, those dropped, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(
        F.regexp_count("text", F.lit("\n")), F.lit(0)).cast("long").alias("n_breaks"))
    kept = without_lines(docs, repeated_lines(docs, keep_first=False))
    return kept.select("doc_id", (F.col("n_breaks") + 1).alias("n_lines"), "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
