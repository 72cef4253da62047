"""Exact Jaccard join of texts by their sets of word n-grams.

Every pair of different sets that reaches the similarity is found, by way of
its group: texts are returned with the group that chains of links lead to.

1. Equal sets count once, whatever the number of their copies.
2. Each set lists its rarest shingles; two similar sets share one of them. The
   most frequent shingles of the corpus come last in that order, so that a
   passage found in many texts hardly ever makes a list.
3. Index lists tell which sets share a listed shingle. A set is compared with
   one pivot of each of its lists only: the set with the fewest rare shingles,
   which is the original where the others are its edited copies.
4. What the pivots' overlaps imply settles most other pairs: those already in
   one group, and those whose computed overlaps with the pivot leave too little room.
   Lists are cut into blocks by set size, and blocks too far apart are skipped.
   The pairs left over are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.components import components
from tillroll.llm.stored import stored
from tillroll.llm.words import UNSPACED, find_words, in_slices, mix, shingle_sets
from tillroll.sources.tables import read_table

#: Shingles held at most while counting frequent ones in a task.
COUNTED_AT_ONCE = 2_000_000
#: Frequent shingles whose order is kept; it steers the work, not the result.
FREQUENT_SHINGLES = 1_000_000
#: Texts from which on a shingle is hot, so that its list is too long for one task.
HOT_FROM = 1000
#: 64-bit words of the bit map that tells which texts are wanted.
WANTED_WORDS = 1 << 19


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(shingles)) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _measured(docs: DataFrame, size: int) -> DataFrame:
    """Set size and set id of each text; the id is null where it has no words."""
    def measure(batches):
        for batch in in_slices(batches, "text"):
            sets = list(shingle_sets(find_words(batch["text"], UNSPACED), size))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
            ], ["doc_id", "text_key", "n_shingles", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(measure, f"doc_id {kind}, text_key long, n_shingles long, set_id long")


def _frequent(docs: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """The most frequent shingles, rarest first, and how many of them are not hot: counts over all texts, of
    shingles that occur more than once among those a task holds at a time."""
    def count(batches):
        def repeated(held):
            every = np.concatenate(held)
            held.clear()
            every.sort()  # in place: there are many, and few of them repeat
            again = np.flatnonzero(every[1:] == every[:-1])
            token, n = np.unique(every[again], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n.astype(np.int64) + 1)], ["token", "n"])

        held, total = [], 0
        for batch in in_slices(batches, "text"):
            for shingles in shingle_sets(find_words(batch["text"], UNSPACED), size):
                held.append(shingles)
                total += len(shingles)
                if total >= COUNTED_AT_ONCE:
                    yield repeated(held)
                    total = 0
        if held:
            yield repeated(held)

    top = (docs.select("text").mapInArrow(count, "token long, n long")
           .groupBy("token").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "token").limit(FREQUENT_SHINGLES).toArrow())
    return top["token"].to_numpy().view(np.uint64)[::-1], int((top["n"].to_numpy() < HOT_FROM).sum())


def _postings(docs: DataFrame, size: int, percent: int, frequent: np.ndarray, mild: int) -> DataFrame:
    """Each set's rarest shingles, as many as a similar set can't all lack."""
    order = np.argsort(frequent)
    table = docs.sparkSession.sparkContext.broadcast((frequent[order], order.astype(np.int32)))

    def rarest(batches):
        known, rank = table.value
        maybe = np.zeros(1 << 23, bool)
        maybe[(known & np.uint64(len(maybe) - 1)).astype(np.int64)] = True
        seen = set()
        for batch in in_slices(batches, "text"):
            rows = []
            for shingles in shingle_sets(find_words(batch["text"], UNSPACED), size):
                n = len(shingles)
                if not n or (key := _set_id(shingles)) in seen:
                    continue
                seen.add(key)
                hot = 0
                common = maybe[(shingles & np.uint64(len(maybe) - 1)).astype(np.int64)]
                if common.any():
                    at = np.minimum(np.searchsorted(known, shingles[common]), len(known) - 1)
                    common[common] = known[at] == shingles[common]
                    ranks = rank[np.searchsorted(known, shingles[common])]
                    hot = int((ranks >= mild).sum())
                    shingles = np.concatenate((shingles[~common], shingles[common][np.argsort(ranks)]))
                kept = n - -(-percent * n // 100) + 1
                rows.append((key, n, n - hot, shingles[:kept].view(np.int64)))
            key, n, rare, tokens = zip(*rows, strict=True) if rows else ((), (), (), ())
            offsets = np.concatenate(([0], np.cumsum([len(t) for t in tokens]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(key, pa.int64()), pa.array(n, pa.int64()), pa.array(rare, pa.int64()),
                pa.ListArray.from_arrays(offsets, np.concatenate(tokens) if tokens else np.zeros(0, np.int64)),
            ], ["set_id", "n", "rare", "tokens"])

    return (docs.select("text").mapInArrow(rarest, "set_id long, n long, rare long, tokens array<long>")
            .select("set_id", F.col("n").cast("int"), "rare", F.posexplode("tokens").alias("pos", "token"))
            .select("token", "set_id", "n", "pos", (F.col("pos") >= F.col("rare")).alias("hot")))


def _shared(postings: DataFrame) -> DataFrame:
    """The postings of shingles that two sets or more have listed.

    A hot shingle is known to be shared, so its list is dealt out over many tasks.
    """
    part = F.when(F.col("hot"), F.pmod(F.hash("set_id"), F.lit(997))).otherwise(0)
    entries = Window.partitionBy("token", "part")
    return (postings.withColumn("part", part)
            .withColumn("low", F.min("set_id").over(entries)).withColumn("high", F.max("set_id").over(entries))
            .where("hot or low < high").select("token", "set_id", "n", "pos"))


def _needed(percent: int):
    """Overlap that two sets of sizes n and m need."""
    return F.ceil(percent * (F.col("n") + F.col("m")) / (100 + percent))


def _possible(percent: int):
    """Whether sizes, and places in the order of shingles, leave enough room."""
    return _needed(percent) <= F.least(F.col("n"), F.col("m"), 1 + F.least(F.expr("n - pos - 1"), F.expr("m - pos_m - 1")))


def maybe_among(docs: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Adds `maybe` to rows: false only if the column `key` (a hash) of `wanted` lacks theirs.

    A bit map of the keys, of 8 MB at most, tells: few other rows need to be shuffled for a join.
    """
    place = F.pmod(F.shiftright(key, 6), F.lit(WANTED_WORDS)).cast("int")
    bit = F.expr(f"shiftleft(1L, cast(pmod({key}, 64) as int))")
    bits = wanted.groupBy(place.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (docs.withColumn("_place", place).join(F.broadcast(bits), F.col("_place") == F.col("_word"), "left")
            .withColumn("maybe", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_place", "_word", "_bits"))


def _compared(pairs: DataFrame, measured: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The exact number of shingles that each pair (a, b) has in common."""
    def overlap(batches):
        for batch in in_slices(batches, "text_a"):
            sets = [shingle_sets(find_words(batch[c], UNSPACED), size) for c in ("text_a", "text_b")]
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("a", "b", "n", "m")] + [pa.array(common, pa.int64())], ["a", "b", "n", "m", "common"])

    pairs = stored(pairs, "pairs")
    row_key = F.xxhash64("doc_id", "text_key").alias("row_key")
    sets = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    rows = stored(measured.join(sets, "set_id").groupBy("set_id").agg(F.min(row_key).alias("row_key")), "rows")
    texts = stored(maybe_among(docs.select(row_key, "text"), rows, "row_key").where("maybe").select("row_key", "text"), "texts")
    return stored(pairs.join(rows.toDF("a", "key_a"), "a").join(rows.toDF("b", "key_b"), "b")
                  .join(texts.toDF("key_a", "text_a"), "key_a").join(texts.toDF("key_b", "text_b"), "key_b")
                  .select("a", "b", "n", "m", "text_a", "text_b")
                  .mapInArrow(overlap, "a long, b long, n int, m int, common long"), "compared")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 75,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups texts whose sets of `size`-word shingles have a Jaccard similarity
    of `percent` / 100 or more, directly or by a chain of such links.

    Words are runs of characters other than white space, A-Z read as a-z. A text
    with fewer words is one shingle; one without words (null or blank) has none
    and is alone in its group. Rows may repeat; a null id is never the smallest
    of a group that has others. Other columns are not looked at.

    Returns, per row of `docs`: doc_id, text_key (hash of the text, to tell rows
    of one id apart), n_shingles, set_id (null without words), group_id and
    component_id, the smallest id in the group.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_key"))
    measured = stored(_measured(docs, size), "measured")
    shared = stored(_shared(_postings(docs, size, percent, *_frequent(docs, size))), "shared")

    pivots = shared.groupBy("token").agg(F.min(F.struct("pos", "set_id", "n")).alias("p")).select(
        "token", F.col("p.set_id").alias("pivot"), F.col("p.n").alias("m"), F.col("p.pos").alias("pos_m"))
    with_pivot = shared.join(pivots, "token")
    first = (with_pivot.where("set_id <> pivot").where(_possible(percent))
             .select(F.col("set_id").alias("a"), F.col("pivot").alias("b"), "n", "m").distinct())
    known = _compared(first, measured, docs, size)
    linked = F.col("common") >= _needed(percent)
    links = known.where(linked).select("a", "b")
    groups = components(links)

    room = with_pivot.join(groups.toDF("set_id", "label"), "set_id", "left").select(
        "token", "set_id", "n", "pos", "pivot", F.coalesce("label", "set_id").alias("label"))
    mixed = room.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("length")).where("low < high and length > 2")
    room = (room.join(mixed.select("token"), "token").where("set_id <> pivot")
            .join(known.select(F.col("a").alias("set_id"), F.col("b").alias("pivot"), "common"), ["set_id", "pivot"], "left")
            .select("token", "set_id", "n", "pos", "label", "common",
                    F.floor(F.log(F.col("n")) / math.log(100 / percent) + 1e-9).alias("block")))
    room = stored(room, "room")
    larger = room.select("token", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("pos").alias("pos_m"),
                         F.col("label").alias("label_m"), F.col("common").alias("common_m"),
                         F.explode(F.array(F.col("block"), F.col("block") - 1)).alias("block"))
    # what two sets can share within their pivot and beyond it; an overlap that was not computed bounds neither
    within, beyond = F.least("common", "common_m"), F.least(F.expr("n - common"), F.expr("m - common_m"))
    rest = (room.withColumnRenamed("set_id", "a").join(larger, ["token", "block"])
            .where("label <> label_m and (n < m or n = m and a < b)").where(_possible(percent))
            .where(F.col("common").isNull() | F.col("common_m").isNull() | (within + beyond >= _needed(percent)))
            .select("a", "b", "n", "m").distinct())
    more = _compared(rest, measured, docs, size).where(linked).select("a", "b")
    groups = components(links.union(more))

    grouped = (measured.where("set_id is not null").join(groups.toDF("set_id", "label"), "set_id", "left")
               .withColumn("group_id", F.coalesce("label", "set_id")))
    smallest = grouped.groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    columns = ["doc_id", "text_key", "n_shingles", "set_id", "group_id", "component_id"]
    alone = measured.where("set_id is null").withColumns({"group_id": F.lit(None).cast("long"), "component_id": F.col("doc_id")})
    return grouped.join(smallest, "group_id").select(columns).union(alone.select(columns))


def without_copies(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Keeps one document of each group of similar ones: that of the smallest id, and of its repeated rows one.

    Texts without words have no copies and stay. Columns stay as they are.
    """
    groups = stored(similar_groups(docs, size, percent).where("group_id is not null"), "groups")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    crowded = groups.groupBy("group_id").agg(F.count("*").alias("n"), F.min(row).alias("first")).where("n > 1")
    decided = stored(groups.join(crowded, "group_id").select("doc_id", "text_key", (row == F.col("first")).alias("stays")).distinct(), "decided")
    columns = docs.columns
    marked = maybe_among(docs.select(F.struct(*columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key")), decided, "text_key")
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    same = Window.partitionBy("name", "text_key").orderBy("text_key")
    checked = (marked.where("maybe").withColumn("name", name)
               .join(decided.select(name.alias("name"), "text_key", "stays"), ["name", "text_key"], "left")
               .withColumn("copy", F.row_number().over(same)).where("stays is null or stays and copy = 1"))
    return marked.where("not maybe").select("row.*").union(checked.select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.75."""
    return similar_groups(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
