"""Groups words with their spelling variants.

Letters are hashed to a few symbols, which makes words short strings over a small alphabet.
All strings one edit away from such a reduced word are few enough to list; those that occur
in the reduced vocabulary lead to candidates, which are then compared letter by letter. Two
words one edit apart are also one edit apart, or equal, when reduced, so none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.llm.words import mix

SYMBOLS = 8
#: Words that occur are looked up in a bit map of so many 64-bit words (8 MB) before any shuffle.
MAP_WORDS = 1 << 20
#: Words whose neighbourhoods are listed at once.
WORDS_AT_ONCE = 20_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(text: Column) -> Column:
    """All runs of Latin letters in a text, in order, A-Z as a-z; a null text has none."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"[a-zÀ-ÿ]+"), 0)


def count_words(words: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """The vocabulary (word, n) of a column `word`, without short and rare words."""
    return (words.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count).select("word", "n"))


def _by_length(words: pa.Array):
    """For each length of words: which they are, and their symbols (1 to SYMBOLS), a row each."""
    words = [w or "" for w in words.to_pylist()]
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        letters = np.frombuffer("".join(words[i] for i in own).encode("utf-32-le"), np.uint32).reshape(len(own), size)
        yield own, mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1] + [_BASE] * n, np.uint64))


def reduced_codes(words: pa.Array) -> np.ndarray:
    """A hash of each reduced word: its symbols times powers of a base."""
    out = np.zeros(len(words), np.uint64)
    for own, symbols in _by_length(words):
        out[own] = (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
    return out


def neighbourhoods(words: pa.Array):
    """Yields, for words of one length at a time, which they are and the hashes of all reduced words up to one edit away."""
    for own, symbols in _by_length(words):
        n, size = symbols.shape
        power, every = _powers(size + 1), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
        before = np.concatenate((np.zeros((n, 1), np.uint64), np.cumsum(symbols * power[:size], axis=1, dtype=np.uint64)), axis=1)
        after = before[:, -1:] - before
        deleted = before[:, :-1] + after[:, 1:] * _INVERSE
        replaced = (before[:, :-1] + after[:, 1:])[:, :, None] + every * power[:size, None]
        inserted = (before + after * np.uint64(_BASE))[:, :, None] + every * power[: size + 1, None]
        yield own, np.concatenate((deleted, replaced.reshape(n, -1), inserted.reshape(n, -1)), axis=1)


def _coded(vocabulary: DataFrame) -> DataFrame:
    def code(batches):
        for batch in batches:
            yield batch.append_column("code", pa.array(reduced_codes(batch["word"]).view(np.int64)))

    coded = vocabulary.select("word", F.col("n").cast("long")).mapInArrow(code, "word string, n long, code long")
    # a vocabulary takes little room in a file, but many times that as a broadcast table
    return stored(coded, "vocabulary").hint("merge")


def _occurring(coded: DataFrame) -> np.ndarray:
    """A bit map of the reduced words that occur."""
    place, bit = F.pmod(F.shiftright("code", 6), F.lit(MAP_WORDS)), F.expr("shiftleft(1L, cast(pmod(code, 64) as int))")
    found = coded.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(MAP_WORDS, np.uint64)
    out[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def near_words(coded: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, both ways round: word, n, near, near_n."""
    occurring = coded.sparkSession.sparkContext.broadcast(_occurring(coded))

    def reduced_neighbours(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, WORDS_AT_ONCE):
                part = batch.slice(at, WORDS_AT_ONCE)
                for own, codes in neighbourhoods(part["word"]):
                    word = np.repeat(own, codes.shape[1])
                    codes = codes.ravel()
                    bits = occurring.value[((codes.view(np.int64) >> 6) % MAP_WORDS)]
                    found = bits >> (codes & np.uint64(63)) & np.uint64(1) == 1
                    pairs = np.unique(np.rec.fromarrays([word[found], codes[found].view(np.int64)], names="word,code"))
                    yield pa.RecordBatch.from_arrays(
                        [part["word"].take(pa.array(pairs["word"])), part["n"].take(pa.array(pairs["word"])), pa.array(pairs["code"])], ["word", "n", "code"])

    candidates = coded.select("word", "n").mapInArrow(reduced_neighbours, "word string, n long, code long")
    other = coded.select("code", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return candidates.join(other, "code").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follows forms (word, form) to the last one: word, root. Each round doubles the length of the paths."""
    paths = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not paths.where("moved").isEmpty():
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        paths = stored(paths.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
    return paths.select("word", "root").hint("merge")


def spelling_variants(vocabulary: DataFrame, dominance: int = 2) -> DataFrame:
    """Finds each word's usual form among the words one letter apart.

    `vocabulary` has a row per word: word and n, its number in the corpus. The form of a word is
    its near word of largest n (of equal ones, the first by its characters), if that is `dominance`
    (more than 1) times the word's own n or more. Null words are left out; other columns are not looked at.

    Returns word, form (null if none), root (the last word that forms lead to; without a form, the
    word itself), n, n_near (near words) and form_n.
    """
    coded = _coded(vocabulary.where("word is not null"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    found = near_words(coded).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.less") >= dominance * F.col("n")
    words = stored(coded.join(found, "word", "left").select(
        "word", F.when(strong, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
