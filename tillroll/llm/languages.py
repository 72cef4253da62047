"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One classifier per bit, a logistic
regression over hashed letter n-grams, predicts that bit for a text; the text
gets the language whose codeword costs the least loss over all bits, each bit
weighted by how well its classifier separates the training texts. A text whose
two nearest codewords cost almost the same is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import PIECE_BYTES, text_bytes
from tillroll.sources.tables import read_table

FEATURES = 4096
#: Texts that the classifiers learn from, over all languages.
TRAINING_TEXTS = 4000
#: Texts whose n-grams are counted at once.
TEXTS_AT_ONCE = 256
#: Least lead, as a share of certainty, of the nearest codeword over the second.
LEAST_LEAD = 0.05
UNDETERMINED = "und"

_LETTERS = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint32)


def ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Unit vectors of damped counts of hashed 1- to 3-byte grams of letters."""
    data, offsets = text_bytes(pc.utf8_lower(texts.fill_null("")))
    counts = np.zeros(len(texts) * FEATURES)
    for at in range(0, len(data), PIECE_BYTES):
        # n-grams that begin in a piece may end in the next
        end = min(at + PIECE_BYTES + 2, len(data))
        letters, owner = _LETTERS[data[at:end]], np.repeat(np.arange(len(texts)), np.diff(np.clip(offsets, at, end)))
        for n in (1, 2, 3):
            size = min(PIECE_BYTES, len(letters) - n + 1)
            if size <= 0:
                continue
            code = letters[:size] * np.uint32(0x9E3779B1)
            for i in range(1, n):
                code = (code ^ letters[i : size + i]) * np.uint32(0x85EBCA6B + 2 * n)
            whole = owner[:size] == owner[n - 1 : size + n - 1]
            counts += np.bincount(owner[:size][whole] * FEATURES + (code[whole] >> np.uint32(20)), minlength=len(counts))
    out = np.sqrt(counts.reshape(len(texts), FEATURES))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language, of the random tables that with the largest least distance."""
    rng, best, apart = np.random.default_rng(7), None, -1
    bits = max(1, 5 * int(np.ceil(np.log2(max(languages, 2)))) - 3)
    for _ in range(300):
        table = rng.choice([-1.0, 1.0], (languages, bits))
        if languages > 1:
            table[0, np.abs(table.sum(axis=0)) == languages] *= -1  # a bit must tell some languages apart
        far = min(((a != b).sum() for i, a in enumerate(table) for b in table[:i]), default=0)
        if far > apart:
            best, apart = table, far
    return best


@dataclass
class LanguageModel:
    languages: list
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def certainty(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, how near its codeword is; a row sums to 1."""
        out = [np.zeros((0, len(self.languages)))]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            said = ngram_profiles(texts.slice(at, TEXTS_AT_ONCE)) @ self.weights + self.bias
            loss = np.logaddexp(0, -said[:, None, :] * self.codes[None]) @ self.trust
            near = np.exp(loss.min(axis=1, keepdims=True) - loss)
            out.append(near / near.sum(axis=1, keepdims=True))
        return np.concatenate(out)


def fit(profiles: np.ndarray, labels: list, steps: int = 150, rate: float = 8.0) -> LanguageModel:
    """Fits one logistic regression per bit of the languages' codewords."""
    languages = sorted(set(labels))
    codes = codewords(len(languages)).astype(profiles.dtype)
    own = np.array([languages.index(x) for x in labels])
    share = ((1 / np.bincount(own))[own, None] / len(languages)).astype(profiles.dtype)
    wanted = codes[own]
    weights, bias = np.zeros((profiles.shape[1], codes.shape[1]), profiles.dtype), np.zeros(codes.shape[1], profiles.dtype)
    for _ in range(steps):
        pull = share * wanted / (1 + np.exp(np.clip(wanted * (profiles @ weights + bias), -30, 30)))
        weights += np.float32(rate) * (profiles.T @ pull - np.float32(1e-5) * weights)
        bias += pull.sum(axis=0)
    right = (share * ((profiles @ weights + bias) * wanted > 0)).sum(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, codes, weights, bias, trust * len(trust) / trust.sum())


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    training_texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fits a model to about `training_texts` of the labelled texts, the same number
    per language, chosen by a hash of the text; copies count once. Without labelled texts: None."""
    labelled = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().toPandas()
    if sizes.empty:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.itertuples(index=False)
                           for x in (lang, min(1.0, training_texts / len(sizes) / n))))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def profile(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = [p.astype(np.float32).tobytes() for p in ngram_profiles(part["text"])]
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array(rows, pa.binary())], ["lang", "profile"])

    chosen = labelled.where(place < share[F.col("lang")]).select("text", "lang").distinct().mapInArrow(profile, "lang string, profile binary").toArrow()
    chosen = chosen.sort_by([("lang", "ascending"), ("profile", "ascending")])
    profiles = np.frombuffer(b"".join(chosen["profile"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(profiles, chosen["lang"].to_pylist()) if len(profiles) else None


def identify(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Adds the language of each text: lang_pred, score (0 to 1) and ambiguous.

    A text that is null or has no letter is `und` with score 0, as are all texts if
    there is no model. Columns of the same names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, lead: double>")
    def predict(texts: pa.Array) -> pa.Array:
        sure = held.value.certainty(texts)
        best = sure.argmax(axis=1)
        ranked = np.sort(np.pad(sure, ((0, 0), (1, 0))), axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([held.value.languages[i] for i in best], pa.string()), pa.array(ranked[:, -1]), pa.array(ranked[:, -1] - ranked[:, -2])],
            ["lang", "score", "lead"])

    none = F.lit(None).cast("struct<lang: string, score: double, lead: double>")
    worded = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    out = docs.withColumn("_said", predict(text_column) if model else none).withColumn("_said", F.when(worded, F.col("_said")))
    return out.withColumns({
        "lang_pred": F.coalesce(F.col("_said")["lang"], F.lit(UNDETERMINED)),
        "score": F.coalesce(F.col("_said")["score"], F.lit(0.0)),
        "ambiguous": F.coalesce(F.col("_said")["lead"] < LEAST_LEAD, F.lit(True)),
    }).drop("_said")


def held_out(id_column: str = "doc_id"):
    """Whether a row is kept from training: a quarter of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
