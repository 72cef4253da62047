"""Finds passages of benchmark items in documents.

The windows of all items (runs of 13 words) form a hash set that every task
holds; each document's words are hashed once, all its windows are looked up,
and a hit counts once its words equal the item's. Items are dealt into slices
of bounded size with one look-up each, so any number of items can be held.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.llm.words import ALPHANUMERIC, find_words, in_slices, text_bytes, windows
from tillroll.sources.tables import read_table

#: Bytes of item texts in one slice; a slice is sent to every executor.
SLICE_BYTES = 16_000_000

_HITS = "struct<n_words: long, spans: array<struct<first: long, last: long>>, item_ids: array<string>>"


class WindowSet:
    """The windows of some items: hashes first, words to confirm a hit."""

    def __init__(self, ids: list, texts: pa.Array, size: int):
        words = find_words(texts, ALPHANUMERIC)
        self.data = text_bytes(texts)[0]
        self.places = defaultdict(lambda: defaultdict(list))
        for item, begin, end in zip(ids, words.bounds[:-1], words.bounds[1:], strict=True):
            length = min(size, end - begin)
            for i, key in enumerate(windows(words.hashes[begin:end], length) if length else (), begin):
                self.places[int(length)][int(key)].append((item, self.spelled(self.data, words, i, length)))
        self.places = {length: dict(found) for length, found in self.places.items()}
        self.keys = {length: np.array(sorted(found), np.uint64) for length, found in self.places.items()}
        self.maybe = {length: self._bits(keys) for length, keys in self.keys.items()}

    @staticmethod
    def _bits(keys: np.ndarray) -> np.ndarray:
        bits = np.zeros(1 << 22, bool)
        bits[(keys & np.uint64(len(bits) - 1)).astype(np.int64)] = True
        return bits

    @staticmethod
    def spelled(data, words, first: int, length: int) -> tuple:
        return tuple(data[words.starts[i] : words.ends[i]].tobytes().lower() for i in range(first, first + length))

    def find(self, texts: pa.Array) -> pa.Array:
        """Per text: its number of words, the spans of its hits, the items hit."""
        words, (data, _) = find_words(texts, ALPHANUMERIC), text_bytes(texts)
        spans, items = defaultdict(list), defaultdict(set)
        for length, keys in self.keys.items():
            found = windows(words.hashes, length)
            at = np.flatnonzero(self.maybe[length][(found & np.uint64((1 << 22) - 1)).astype(np.int64)])
            at = at[keys[np.minimum(np.searchsorted(keys, found[at]), len(keys) - 1)] == found[at]]
            texts_at = np.searchsorted(words.bounds, at, "right") - 1
            inside = at + length <= words.bounds[texts_at + 1]
            for i, text in zip(at[inside].tolist(), texts_at[inside].tolist(), strict=True):
                spelled = self.spelled(data, words, i, length)
                hit = {item for item, own in self.places[length][int(found[i])] if own == spelled}
                if hit:
                    first = i - int(words.bounds[text])
                    spans[text].append((first, first + length))
                    items[text] |= hit
        rows = [{"n_words": int(n), "spans": _merged(spans.get(i, ())),
                 "item_ids": [x for x in items.get(i, ()) if x is not None]} for i, n in enumerate(words.counts())]
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("item_ids", pa.list_(pa.string()))]))


def _merged(spans) -> list[dict]:
    """Spans without overlaps, in order."""
    out = []
    for first, last in sorted(spans):
        if out and out[-1]["last"] >= first:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def _finder(windows_of):
    @F.arrow_udf(_HITS)
    def hits(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [windows_of.value.find(part["text"]) for part in in_slices([batch], "text")]
        return pa.concat_arrays(found) if found else windows_of.value.find(texts)

    return hits


def _joined(spans: Column) -> Column:
    """Spans without overlaps, in order."""
    span = "struct<first: long, last: long>"
    return F.aggregate(
        F.array_sort(spans), F.array().cast(f"array<{span}>"),
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["last"] >= x["first"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last")))))
        .otherwise(F.concat(done, F.array(x))))


def find_passages(docs: DataFrame, items: DataFrame, size: int = 13, text_column: str = "text",
                  item_id: str = "item_id", item_text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Adds to each row of `docs` what it shares with the texts of `items`.

    Words are runs of digits, letters and non-ASCII characters, A-Z read as a-z.
    A hit is a run of `size` words of an item, or all words of a shorter item.
    Texts without words (null or empty) have no hits, items without words give none.

    New columns, replacing any of the same names: n_words, hit_spans (runs of hit
    words from first up to before last, without overlaps), n_hit (words in them)
    and item_ids (text, sorted, each once; null ids are left out).
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + total // slice_bytes
    names = [f"_hits_{k}" for k in range(slices)]
    for k, name in enumerate(names):
        held = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == k).toArrow()
        windows_of = WindowSet(held["id"].to_pylist(), held["text"].combine_chunks() if held.num_rows else pa.array([], pa.string()), size)
        sent = docs.sparkSession.sparkContext.broadcast(windows_of)
        docs = docs.withColumn(name, _finder(sent)(F.col(text_column)))
        if slices > 1:  # one slice is done with before the next is sent
            docs = stored(docs, "passages")
            sent.destroy()
    spans = F.flatten(F.array(*(F.col(n)["spans"] for n in names)))
    return (docs.withColumns({"n_words": F.col(names[0])["n_words"],
                              "hit_spans": spans if slices == 1 else F.when(F.size(spans) > 0, _joined(spans)).otherwise(spans),
                              "item_ids": F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(n)["item_ids"] for n in names)))))})
            .withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"]))
            .drop(*names))


def is_contaminated() -> Column:
    """Whether hits make up a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_passages(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Cuts the hit spans out of the texts that `find_passages` has marked."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, (data, offsets) = find_words(texts, ALPHANUMERIC), text_bytes(texts)
        out = []
        for i, runs in enumerate(spans.to_pylist()):
            parts, at = [], offsets[i]
            for run in runs or ():
                parts.append(data[at : words.starts[words.bounds[i] + run["first"]]].tobytes())
                at = words.ends[words.bounds[i] + run["last"] - 1]
            out.append(b"".join([*parts, data[at : offsets[i + 1]].tobytes()]).decode() if texts[i].is_valid else None)
        return pa.array(out, pa.string())

    return found.withColumn(text_column, F.when(F.size("hit_spans") > 0, cut(text_column, "hit_spans")).otherwise(F.col(text_column)))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, and which."""
    found = find_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
