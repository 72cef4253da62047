"""Scores texts by masked pseudo-likelihood.

A network sees the tokens on either side of a gap and predicts the token in it.
A text's score is the sum, over all its tokens, of the log-probability that the
network gives the token from both sides.

Tokens are pieces of words, up to six bytes long, with their case; digits and
punctuation marks stand alone, and so does each character of scripts that need
three bytes for one. White space only separates. The vocabulary holds the pieces
found most often in all texts; other pieces share a few tokens.

The network is written in numpy and learns from every token of every text: it
starts on some texts in one task, then all tasks go on from there, each over its
own texts, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import mix, text_bytes
from tillroll.sources.tables import read_table

#: A token's number has two digits to this base; the network predicts one after the other.
BASE = 64
#: Pieces in the vocabulary. The remaining numbers are shared by all other pieces.
KNOWN = BASE * (BASE - 1)
#: Bytes of a piece of a word, at most.
PIECE = 6
#: Tokens seen on either side of the gap.
SIDE = 2
#: Texts longer than this are worked off in parts, each like a text of its own.
PART_BYTES = 1 << 20
#: Tokens, about, that the first task starts the network on.
FIRST_TOKENS = 1_000_000
#: Its steps, and how often it sees each row of few texts, which it would learn by heart otherwise.
FIRST_STEPS, FIRST_PASSES = 800, 30

_EDGE = BASE * BASE
_ROW, _ROWS = 128, 32
_SPACE, _MARK, _LETTER, _WIDE = range(4)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _MARK, np.int8)
    kinds[[b for b in range(128) if chr(b).isspace()]] = _SPACE
    kinds[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
    kinds[0x80:0xE0], kinds[0xE0:] = _LETTER, _WIDE
    return kinds


_KIND = _byte_kinds()


def _pieces(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of some texts starts, and its bytes as one number. `begins`: where the texts do."""
    kind = _KIND[data]
    word = kind >= _LETTER
    word[1:] &= kind[:-1] < _LETTER
    word[begins] = kind[begins] >= _LETTER
    at = np.arange(len(data), dtype=np.int32)
    run = np.maximum.accumulate(np.where(word | (kind == _WIDE) | (kind <= _MARK), at, 0))
    starts = np.flatnonzero((kind != _SPACE) & ((at - run) % PIECE == 0))
    data, run = np.append(data, np.zeros(PIECE, np.uint8)), np.append(run, np.full(PIECE, -1, np.int32))
    piece = ((kind[starts] >= _LETTER) & ~word[starts]).astype(np.int64)  # 1: goes on with a word
    for i in range(PIECE):
        piece = piece * 256 + np.where(run[starts + i] == run[starts], data[starts + i], 0)
    return starts, piece


def _slices(texts: pa.Array):
    """The pieces of some texts at a time: the number of pieces of each part of a text, the text it belongs to, all pieces."""
    data, offsets = text_bytes(texts)
    parts = np.maximum(1, -(-np.diff(offsets) // PART_BYTES))
    text = np.repeat(np.arange(len(texts)), parts)
    begins = offsets[text] + PART_BYTES * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
    ends, first = np.append(begins[1:], len(data)), 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + PART_BYTES, "right")))
        own = begins[first:last] - begins[first]
        part = data[begins[first] : ends[last - 1]]
        starts, piece = _pieces(part, own[own < len(part)])
        yield np.diff(np.searchsorted(starts, np.append(own, len(part)))), text[first:last], piece
        first = last


def _count(batches):
    """Each piece's number in some texts."""
    for batch in batches:
        for _, _, pieces in _slices(batch["text"]):
            piece, n = np.unique(pieces, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(n.astype(np.int64))], ["piece", "n"])


def _line(counts: np.ndarray, pieces: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of some texts in one line with edges around each text, and the place of each token in it."""
    place = np.minimum(np.searchsorted(vocabulary, pieces), len(vocabulary) - 1)
    shared = KNOWN + (mix(pieces.astype(np.uint64)) % np.uint64(BASE)).astype(np.int64)
    tokens = np.where(vocabulary[place] == pieces, place, shared)
    at = np.arange(len(tokens)) + SIDE * np.repeat(np.arange(1, len(counts) + 1), counts)
    line = np.full(len(tokens) + SIDE * (len(counts) + 1), _EDGE, np.int32)
    line[at] = tokens
    return line, at


def _rows(line: np.ndarray) -> np.ndarray:
    """Cuts a line into rows whose inner tokens follow one another; each row also has the tokens around them."""
    n = max(1, -(-(len(line) - 2 * SIDE) // _ROW))
    line = np.append(line, np.full(n * _ROW + 2 * SIDE - len(line), _EDGE, np.int32))
    return np.lib.stride_tricks.sliding_window_view(line, _ROW + 2 * SIDE)[::_ROW]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.clip(x, -40, 40, out=x), out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


@dataclass
class GapNetwork:
    """Embeddings of the tokens around a gap, a hidden layer and a softmax for the first digit of the token in it;
    the first digit weighs the hidden layer for another softmax, for the second digit."""

    embedding: np.ndarray
    hidden: np.ndarray
    first: np.ndarray
    digit: np.ndarray
    second: np.ndarray

    @staticmethod
    def new(width: int = 16, inner: int = 40) -> GapNetwork:
        rng = np.random.default_rng(11)
        start = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        return GapNetwork(start(_EDGE + 1, width) * 20, start(2 * SIDE * width + 1, inner), start(inner + 1, BASE),
                          start(BASE, inner) + 1, start(inner + 1, BASE))

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def forward(self, rows: np.ndarray):
        vectors = self.embedding[rows]
        seen = np.concatenate([vectors[:, i : i + _ROW] for i in range(2 * SIDE + 1) if i != SIDE], axis=2)
        seen = seen.reshape(-1, seen.shape[2])
        gap = rows[:, SIDE : SIDE + _ROW].ravel()
        high, low = np.minimum(gap, _EDGE - 1) // BASE, gap % BASE
        inner = np.tanh(seen @ self.hidden[:-1] + self.hidden[-1])
        weighed = inner * self.digit[high]
        return (gap, high, low, seen, inner, weighed, _softmax(inner @ self.first[:-1] + self.first[-1]),
                _softmax(weighed @ self.second[:-1] + self.second[-1]))

    def log_probability(self, line: np.ndarray) -> np.ndarray:
        """For each token of a line but the outer ones: its log-probability given those around it."""
        rows, found = _rows(line), []
        for i in range(0, len(rows), _ROWS):
            _, high, low, *_, firsts, seconds = self.forward(rows[i : i + _ROWS])
            at = np.arange(len(high))
            found.append(np.log(firsts[at, high]) + np.log(seconds[at, low]))
        return np.concatenate(found)[: len(line) - 2 * SIDE]

    def gradients(self, rows: np.ndarray) -> list[np.ndarray]:
        gap, high, low, seen, inner, weighed, *errors = self.forward(rows)
        at, real = np.arange(len(gap)), gap != _EDGE
        for error, digit in zip(errors, (high, low), strict=True):
            error[at, digit] -= 1
            error[~real] = 0
            error *= np.float32(1 / max(1, real.sum()))
        deep = errors[1] @ self.second[:-1].T
        back = (errors[0] @ self.first[:-1].T + deep * self.digit[high]) * (1 - inner**2)
        digit = np.eye(BASE, dtype=np.float32)[high].T @ (deep * inner)
        around = (back @ self.hidden[:-1].T).reshape(len(rows), _ROW, 2 * SIDE, -1)
        vectors = np.zeros((*rows.shape, around.shape[3]), np.float32)
        for i, j in enumerate(j for j in range(2 * SIDE + 1) if j != SIDE):
            vectors[:, j : j + _ROW] += around[:, :, i]
        width = vectors.shape[2]
        places = (rows.reshape(-1, 1) * width + np.arange(width)).ravel()
        embedding = np.bincount(places, vectors.ravel(), self.embedding.size).reshape(self.embedding.shape)
        layer = lambda below, error: np.vstack((below.T @ error, np.ones(len(error), np.float32) @ error))
        return [embedding.astype(np.float32), layer(seen, back), layer(inner, errors[0]), digit, layer(weighed, errors[1])]


class Learner:
    """Changes a network's weights step by step (Adam)."""

    def __init__(self, net: GapNetwork):
        self.net = GapNetwork(*(w.copy() for w in net.weights()))
        self.mean, self.square = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
        self.steps, self.rng = 0, np.random.default_rng(5)

    def step(self, rows: np.ndarray, rate: float) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.net.weights(), self.net.gradients(rows), self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= np.float32(rate / (1 - 0.9**self.steps)) * m / (np.sqrt(s / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8))

    def start(self, line: np.ndarray, rate: float = 0.01) -> None:
        """Learns from rows drawn at random, with smaller and smaller steps."""
        rows = _rows(line)
        steps = min(FIRST_STEPS, max(50, FIRST_PASSES * len(rows) // _ROWS))
        for i in range(steps):
            self.step(rows[self.rng.integers(0, len(rows), _ROWS)], rate * (1 - i / steps) + 0.0005)

    def go_on(self, line: np.ndarray, rate: float = 0.001) -> None:
        """Learns from every row once."""
        rows = _rows(line)
        order = self.rng.permutation(len(rows))
        for i in range(0, len(rows), _ROWS):
            self.step(rows[order[i : i + _ROWS]], rate)


@dataclass
class TextModel:
    """A vocabulary of pieces, sorted, and the network that predicts them."""

    vocabulary: np.ndarray
    net: GapNetwork


def _learnt(texts: DataFrame, model: TextModel, starting: bool) -> TextModel:
    """The model after each task has learnt from its own texts: the mean of their weights, by tokens."""
    held = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches):
        learner, n, lines = Learner(held.value.net), 0, []
        for batch in batches:
            for counts, _, pieces in _slices(batch["text"]):
                if len(pieces):
                    n += len(pieces)
                    lines.append(_line(counts, pieces, held.value.vocabulary)[0])
                    if not starting:
                        learner.go_on(lines.pop())
        if starting and lines:
            learner.start(np.concatenate(lines))
        if n:
            flat = np.concatenate([w.ravel() for w in learner.net.weights()]).astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * n), pa.array(np.full(len(flat), n))], ["place", "total", "n"])

    means = (texts.mapInArrow(learn, "place int, total double, n long").groupBy("place")
             .agg((F.sum("total") / F.sum("n")).alias("weight")).toPandas().sort_values("place")["weight"].to_numpy(np.float32))
    if not len(means):
        return model
    old = model.net.weights()
    cuts = np.cumsum([w.size for w in old])[:-1]
    return TextModel(model.vocabulary, GapNetwork(*(m.reshape(w.shape) for m, w in zip(np.split(means, cuts), old, strict=True))))


def learn_tokens(docs: DataFrame, text_column: str = "text") -> TextModel | None:
    """Counts the pieces of all texts and trains the network on all of them. Without any text: None."""
    texts = docs.select(F.col(text_column).alias("text"))
    counts = texts.mapInArrow(_count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    known = counts.orderBy(F.desc("n"), "piece").limit(KNOWN).toPandas()
    if known.empty:
        return None
    model = TextModel(np.sort(known["piece"].to_numpy(np.int64)), GapNetwork.new())
    share = FIRST_TOKENS / float(known["n"].sum())
    some = texts if share >= 1 else texts.where(F.rand(11) < share)
    return _learnt(texts, _learnt(some.repartition(1), model, starting=True), starting=False)


def score_texts(docs: DataFrame, model: TextModel | None, text_column: str = "text") -> DataFrame:
    """Adds n_tokens, log_likelihood (their summed log-probabilities) and perplexity, in place of columns of these names.

    A null text, or one without anything but white space, has no tokens, log-likelihood 0 and no perplexity.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n: long, total: double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for counts, text, pieces in _slices(texts):
                if len(pieces):
                    line, at = _line(counts, pieces, held.value.vocabulary)
                    logs = held.value.net.log_probability(line)[at - SIDE]
                    np.add.at(n, text, counts)
                    total += np.bincount(np.repeat(text, counts), logs, len(texts))
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(total)], ["n", "total"])

    return docs.withColumn("_score", score(text_column)).withColumns({
        "n_tokens": F.col("_score")["n"], "log_likelihood": F.col("_score")["total"],
        "perplexity": F.when(F.col("_score")["n"] > 0, F.exp(-F.col("_score")["total"] / F.col("_score")["n"]))}).drop("_score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network learnt from all of them."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text"), learn_tokens(docs)).drop("text")
