"""Repeated lines against a plain count, on small texts made up for the test."""

import random
from collections import defaultdict

import pytest

from tillroll.llm import repeated_lines as lines

SPACE = " \t\n\x0b\x0c\r"


def _expected(rows, least, keep_first):
    places = defaultdict(list)
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        for i, line in enumerate((text or "").split("\n")):
            if key := "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE)):
                places[key].append((doc_id, text, i))
    gone = {p for found in places.values() if len({p[:2] for p in found}) >= least for p in found[keep_first:]}
    out = []
    for doc_id, text in rows:
        parts = (text or "").split("\n")
        kept = [line for i, line in enumerate(parts) if (doc_id, text, i) not in gone]
        out.append((doc_id, None if text is None else "\n".join(kept), len(parts) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("held", [1, 1_000_000])
def test_repeated_lines_match_a_plain_count(spark, monkeypatch, keep_first, held):
    monkeypatch.setattr(lines, "HELD_LINES", held)
    rng = random.Random(5)
    pool = ["Home | About", " home | about\r", "ÀÉ", "àé", "", "  ", "rare", *(f"line {i}" for i in range(40))]
    rows = [(i, "\n".join(rng.choices(pool, [30, 9, 5, 5, 5, 5, 1, *[1] * 40], k=rng.randrange(1, 9)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "home | about\n" * 5000), rows[0], rows[0], (None, "line 1\nHOME | ABOUT")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, high string").repartition(5)
    found = lines.repeated_lines(docs, least_documents=7, keep_first=keep_first)
    got = lines.without_lines(docs, found)
    assert got.columns == ["doc_id", "text", "high", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_dropped) for r in got.collect()), key=str) == _expected(rows, 7, keep_first)


def test_repeated_lines_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.without_lines(docs, lines.repeated_lines(docs)).count() == 0
