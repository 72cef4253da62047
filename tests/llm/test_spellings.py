"""Spelling variants against all pairs of words, made up for the test."""

import random

from tillroll.llm import spellings
from tillroll.llm.spellings import count_words, spelling_variants, words_in


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcéßz", k=rng.randrange(1, 9))) for _ in range(150)] + ["x" * 70, "x" * 71]
    words = {w: rng.randrange(1, 60) for w in base}
    for w in base:
        at = rng.randrange(len(w))
        words.setdefault(w[:at] + rng.choice(["", "q", w[at] + "a"]) + w[at + 1 :], rng.randrange(1, 30))
    got = spelling_variants(spark.createDataFrame([*words.items(), (None, 3)], "word string, n int").repartition(5)).collect()
    near = {w: sorted((-words[v], v) for v in words if _near(w, v)) for w in words}
    form = {w: found[0][1] if found and -found[0][0] >= 2 * words[w] else None for w, found in near.items()}
    def root(w):
        return root(form[w]) if form[w] else w
    assert any(form[f] for f in form.values() if f)
    assert sorted(map(tuple, got)) == sorted((w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words)


def test_words_are_counted(spark):
    docs = spark.createDataFrame([("Straße, STRASSE strasse2strasse",), (None,), ("Ärger ärger don't",)], "text string")
    words = docs.select(words_in(docs["text"]).alias("w")).selectExpr("explode(w) as word")
    assert {tuple(r) for r in count_words(words, least_count=1).collect()} == {("straße", 1), ("strasse", 3), ("Ärger", 1), ("ärger", 1)}
    assert spelling_variants(count_words(words.limit(0))).count() == 0


def test_a_vocabulary_is_never_broadcast(spark):
    words = spark.createDataFrame([("colour", 9), ("color", 3), ("colours", 2)], "word string, n long")
    for joined in (spelling_variants(words), spellings.near_words(spellings._coded(words))):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Broadcast" not in plan
