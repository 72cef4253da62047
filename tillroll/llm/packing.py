"""Batches of texts of similar length, with the least padding.

All texts of a batch are padded to the length of its bucket. A dynamic program
over the histogram of all lengths places the buckets' limits where the padding
is least; inside a bucket, texts fill batches up to a budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stored import stored
from tillroll.sources.tables import read_table

BUCKETS = 16
BATCH_TOKENS = 65_536
#: Texts of one bucket that are numbered together.
TEXTS_NUMBERED_TOGETHER = 10_000


def count_tokens(text: Column) -> Column:
    """Words and single punctuation marks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]")), F.lit(0)).cast("long")


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """The limits, at most `buckets` of the rising `lengths`, that leave the least padding.

    counts: the texts of each length. If the bucket that ends at length j begins after i, the padding up
    to j is a line in length j, with a slope and height that depend on i alone. The lowest of the lines so
    far is found by moving along their lower hull, so each bucket takes one pass over the lengths.
    """
    sizes = [0, *lengths.tolist()]
    n = [0, *np.cumsum(counts).tolist()]
    tokens = [0, *np.cumsum(lengths * counts).tolist()]
    best, cuts = [0] + [None] * len(lengths), []
    for _ in range(min(buckets, len(lengths))):
        padding, cut, hull, at = [None] * len(sizes), [0] * len(sizes), [], 0
        for j in range(1, len(sizes)):
            if best[j - 1] is not None:
                line = (-n[j - 1], best[j - 1] + tokens[j - 1], j - 1)
                while len(hull) - at >= 2 and _never_lowest(hull[-2], hull[-1], line):
                    hull.pop()
                hull.append(line)
            while len(hull) - at >= 2 and hull[at + 1][0] * sizes[j] + hull[at + 1][1] <= hull[at][0] * sizes[j] + hull[at][1]:
                at += 1
            if hull:
                slope, height, cut[j] = hull[at]
                padding[j] = slope * sizes[j] + height + sizes[j] * n[j] - tokens[j]
        best = padding
        cuts.append(cut)
    at, limits = len(lengths), []
    for cut in reversed(cuts):
        limits.append(sizes[at])
        at = cut[at]
    return np.array(limits[::-1], np.int64)


def _never_lowest(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether, of three lines of falling slope, the middle one is nowhere below both others."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def pack(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, length_column: str = "n_tokens") -> DataFrame:
    """Adds to each row its bucket_length, batch_id, slot in the batch and padding.

    A batch holds as many rows as fit in `batch_tokens` at the bucket's length, and
    one row at least. Rows of no length (null or 0) get no batch: the new columns
    are null there. Every row is returned; columns of the new names are replaced.
    """
    length = F.col(length_column)
    seen = lengths.where(length > 0).groupBy(length.alias("length")).agg(F.count("*").alias("n")).orderBy("length").toPandas()
    limits = bucket_limits(*(seen[c].to_numpy(np.int64) for c in ("length", "n")), buckets)
    within = np.bincount(np.searchsorted(limits, seen["length"]), seen["n"], len(limits)).astype(int)
    bucket = sum((F.when(length > int(x), 1).otherwise(0) for x in limits), F.lit(1))
    of_bucket = lambda values: F.element_at(F.array(*(F.lit(int(x)) for x in values)).cast("array<bigint>"), F.col("_bucket"))
    groups = np.ceil(within / TEXTS_NUMBERED_TOGETHER)
    if not len(limits):
        limits, groups = [1], [1]
    rows = lengths.withColumn("_bucket", F.when(length > 0, bucket))
    rows = rows.withColumns({
        "_group": F.when(length > 0, F.pmod(F.xxhash64(*lengths.columns), of_bucket(groups))).otherwise(F.pmod(F.xxhash64(*lengths.columns), F.lit(997))),
        "bucket_length": of_bucket(limits)})
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    place = F.row_number().over(Window.partitionBy("_bucket", "_group").orderBy(length.desc(), *lengths.columns)) - 1
    return (rows.withColumn("_place", F.when(length > 0, place))
            .withColumns({"batch_id": F.concat_ws("-", "bucket_length", "_group", F.floor(F.col("_place") / fit)),
                          "slot": (F.col("_place") % fit).cast("int"), "padding": F.col("bucket_length") - length})
            .withColumn("batch_id", F.when(length > 0, F.col("batch_id")))
            .drop("_bucket", "_group", "_place"))


def pack_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deals texts to batches: their ids, lengths in tokens and places; see `pack`."""
    return pack(stored(docs.select(id_column, count_tokens(F.col(text_column)).alias("n_tokens")), "lengths"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents: 16 buckets, 65,536 tokens a batch."""
    return pack_texts(read_table(spark, data_dir, "documents"))
