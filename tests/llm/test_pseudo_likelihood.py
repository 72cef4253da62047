import random

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import pseudo_likelihood as likelihood
from tillroll.llm.pseudo_likelihood import GapNetwork, learn_tokens, score_texts

# made-up sentences with a fixed order of words
LATIN = (["The", "A"], ["small", "old", "red"], ["bird", "fox", "boat"], ["sees", "finds"], ["some", "many"], ["trees.", "stones."])
GREEK = (["Το", "Ένα"], ["μικρό", "παλιό"], ["πουλί", "σπίτι"], ["βλέπει", "έχει"], ["πολλά", "λίγα"], ["δέντρα.", "φύλλα."])


def _text(rng, order, sentences=12):
    return " ".join(rng.choice(words) for _ in range(sentences) for words in order)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    return learn_tokens(spark.createDataFrame([(_text(rng, order),) for order in (LATIN, GREEK) for _ in range(60)], "text string").repartition(3))


def test_shuffled_words_score_worse(spark, model):
    rng, rows = random.Random(9), []
    for i in range(40):
        words = _text(rng, (LATIN, GREEK)[i % 2]).split()
        rows += [(i, "own", " ".join(words)), (i, "shuffled", " ".join(rng.sample(words, len(words))))]
    found = {(r.i, r.kind): r for r in score_texts(spark.createDataFrame(rows, "i int, kind string, text string"), model).collect()}
    assert all(found[i, "own"].n_tokens == found[i, "shuffled"].n_tokens for i in range(40))
    assert sum(found[i, "own"].log_likelihood > found[i, "shuffled"].log_likelihood for i in range(40)) == 40


def test_odd_texts(spark, model):
    long = "The old fox sees many trees. " * 80_000
    texts = [None, "", " \n\t", "x", "漢字 🙂", "The old fox sees many trees.", "The old fox sees many trees.", long]
    asked = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i int, text string, n_tokens string").repartition(2)
    rows = sorted(score_texts(asked, model).collect())
    assert [r.n_tokens for r in rows] == [0, 0, 0, 1, 3, 7, 7, 7 * 80_000 + rows[7].n_tokens - 7 * 80_000]
    assert 0 <= rows[7].n_tokens - 7 * 80_000 <= 2  # a part may end inside a word
    assert all(r.log_likelihood == 0 and r.perplexity is None for r in rows[:3])
    assert all(r.log_likelihood < 0 < r.perplexity for r in rows[3:])
    assert rows[5].log_likelihood == pytest.approx(rows[6].log_likelihood, rel=1e-4)
    assert learn_tokens(asked.limit(0)) is None and score_texts(asked.limit(0), None).count() == 0


def test_pieces_equal_a_plain_split():
    texts = ["Ab cdefghijk,l  12", "", "éé\nx-yz", "漢字a b"]
    whole = "".join(texts).encode()
    begins = np.cumsum([0] + [len(t.encode()) for t in texts[:-1]])
    starts, pieces = likelihood._pieces(np.frombuffer(whole, np.uint8), begins)
    found = [((int(p) & (1 << 48) - 1).to_bytes(6, "big").strip(b"\0").decode(), int(p) >> 48) for p in pieces]
    assert found == [("Ab", 0), ("cdefgh", 0), ("ijk", 1), (",", 0), ("l", 0), ("1", 0), ("2", 0), ("éé", 0), ("x", 0), ("-", 0), ("yz", 0),
                     ("漢", 0), ("字a", 1), ("b", 0)]
    counts = [c for part, *_ in likelihood._slices(pa.array(texts)) for c in part]
    assert counts == [7, 0, 4, 3]


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    net = GapNetwork(*(w.astype(float) for w in GapNetwork.new(4, 5).weights()))
    line = rng.integers(0, 4096, 60).astype(np.int32)
    line[:2] = line[30:32] = line[-2:] = 4096
    rows = likelihood._rows(line)

    def loss():
        real = line[2:-2] != 4096
        return -net.log_probability(line)[real].mean()

    for weights, gradient in zip(net.weights(), net.gradients(rows), strict=True):
        for at in np.argsort(-np.abs(gradient).ravel())[:5]:
            place, h = np.unravel_index(at, weights.shape), 1e-5
            old = weights[place]
            weights[place] = old + h
            above = loss()
            weights[place] = old - h
            below = loss()
            weights[place] = old
            assert (above - below) / (2 * h) == pytest.approx(gradient[place], rel=1e-3)


def test_chances_of_all_tokens_add_up_to_one():
    net, line = GapNetwork.new(), np.tile(np.arange(5, dtype=np.int32), (4096, 1))
    line[:, 2] = np.arange(4096)
    assert np.exp([net.log_probability(own)[0] for own in line]).sum() == pytest.approx(1, rel=1e-4)
