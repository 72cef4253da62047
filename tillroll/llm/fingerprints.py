"""Document fingerprints by consistent weighted sampling.

Each text is a bag of words weighted by their counts. For each place of a
fingerprint, every word draws gamma-distributed numbers from its own hash and the
word with the smallest draw, given its weight, is the sample. Two texts draw the same
sample as often as their bags are alike by generalised Jaccard similarity (the sum of
the smaller weights over the sum of the larger). Every place samples from all words of a
text. Places are worked off in blocks, which keeps the compiled code of a task small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of places, and samples in each.
BLOCKS, SAMPLES = 8, 8
#: Hexadecimal digits of one sample in a fingerprint.
DIGITS = 4


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1, from some bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1) + 0.5) / (1 << width)


def _draw(k: int, log_weight: str) -> Column:
    """The k-th draw of a word for the places of `block`, from its hash `term` and the logarithm of its weight.

    r and c follow the gamma distribution of shape 2. The weight counts by its step on a grid of
    width r and offset beta only, so that a slightly different weight mostly draws the same number.
    """
    x, y = (F.xxhash64("term", F.col("block") * (2 * SAMPLES) + i) for i in (2 * k, 2 * k + 1))
    r = -F.log(_uniform(x, 0, 24) * _uniform(x, 24, 24))
    c = -F.log(_uniform(y, 0, 24) * _uniform(y, 24, 24))
    beta = _uniform(x, 48, 16)
    step = F.floor(F.col(log_weight) / r + beta)
    return F.log(c) - r * (step - beta + 1)


def fingerprints(texts: DataFrame, keys: list[str], text_columns: dict[str, str] | None = None, dealt_by_key: bool = False) -> DataFrame:
    """The fingerprint of each text: `keys`, which tell the rows apart, and fingerprint.

    Words are runs of characters other than white space and ASCII punctuation, without
    case. Equal texts have equal fingerprints. A text without words (null, empty, or
    punctuation only) has the fingerprint of no samples. Rows with equal keys count as one text;
    an empty table gives an empty one. Columns not named are not looked at.

    `text_columns` names several fingerprints and the columns of their texts. The texts of a row,
    such as versions of one document, share the random numbers of their common words, which are
    then drawn once. Texts are dealt out by their keys first, and their words then stay where
    they are; `dealt_by_key` says that this has been done, be it by some of the keys.
    """
    text_columns = text_columns or {"fingerprint": "text"}
    said = F.array(*(F.struct(F.lit(i).alias("which"), F.coalesce(column, F.lit("")).alias("text")) for i, column in enumerate(text_columns.values())))
    texts = texts.select(*keys, said.alias("said"))
    texts = texts if dealt_by_key else texts.repartition(*keys)
    words = (texts.select(*keys, F.explode("said").alias("s"))
             .select(*keys, "s.which", F.explode(F.split(F.lower("s.text"), r"[\s\p{Punct}]+")).alias("word")))
    versions = range(len(text_columns))
    weighted = (words.groupBy(*keys, F.xxhash64("word").alias("term"), (F.col("word") == "").alias("blank"))
                .agg(*(F.log(F.count(F.when(F.col("which") == i, 1))).alias(f"log_weight_{i}") for i in versions)))
    blocks = F.when(~F.col("blank"), F.array(*map(F.lit, range(BLOCKS))))
    drawn = weighted.withColumn("block", F.explode_outer(blocks)).groupBy(*keys, "block").agg(
        *(F.min(_draw(k, f"log_weight_{i}")).alias(f"s{k}_{i}") for k in range(SAMPLES) for i in versions))
    none = "f" * DIGITS
    sample = lambda k, i: F.coalesce(F.lpad(F.lower(F.hex(F.pmod(F.when(F.col(f"s{k}_{i}").isNotNull(), F.xxhash64(f"s{k}_{i}")), F.lit(16**DIGITS - 1)))), DIGITS, "0"), F.lit(none))
    part = lambda i: F.concat(*(sample(k, i) for k in range(SAMPLES)))
    held = lambda i, block: F.coalesce(F.max(F.when(F.col("block") == block, part(i))), F.lit(none * SAMPLES))
    return drawn.groupBy(*keys).agg(*(F.concat(*(held(i, block) for block in range(BLOCKS))).alias(name) for i, name in enumerate(text_columns)))


def likeness(a: str, b: str) -> Column:
    """Share of samples that two fingerprints have in common, of those that either has; 1 if neither has any."""
    places = F.sequence(F.lit(0), F.lit(BLOCKS * SAMPLES - 1))
    at = lambda column, i: F.substring(F.col(column), i * DIGITS + 1, F.lit(DIGITS))
    none = "f" * DIGITS
    same = F.size(F.filter(places, lambda i: (at(a, i) == at(b, i)) & (at(a, i) != none)))
    either = F.size(F.filter(places, lambda i: (at(a, i) != none) | (at(b, i) != none)))
    return F.when(either == 0, 1.0).otherwise(same / either)
