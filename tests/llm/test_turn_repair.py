"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from tillroll.llm.turn_repair import find_repairs, repaired_digests, repaired_turns


def _cheapest(turns):
    """Cost, edits and turns of the cheapest repair: shortest path over (turns done, roles so far)."""
    queue, best, seen = [(0, "", 0, "", ())], None, set()
    while queue:
        cost, audit, i, roles, out = heappop(queue)
        if best and cost > best[0]:
            break
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit, out), (cost, audit, out))
        state = (i, roles[-1:], len(roles) > 1)
        if (cost, audit, *state) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((cost, audit, *state))
        for role in ("user", "assistant"):
            if len(audit) < 2 * len(turns) + 3:
                heappush(queue, (cost + 2, audit + "I", i, roles + role[0], (*out, (role, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heappush(queue, (cost + 3, audit + "D", i + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heappush(queue, (cost + extra, audit + "K", i + 1, roles + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heappush(queue, (cost + 2 + extra, audit + "R", i + 1, roles + new[0], (*out, (new, text))))
    return best


def _faulty(turns):
    out, seen = [], set()
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No. ", "Why", "", " \n", "So?", "Go!", "é."]
    out = {c: [(t // 2 if c % 3 else 2 * t, rng.choices(roles, [5, 5, 2, 1, 1])[0], rng.choice(texts)) for t in range(rng.randrange(1, 7))] for c in range(60)}
    out[60] = [(None, "assistant", "Hm."), (None, "user", "Oh."), (5, "user", "Well.")]
    out[None] = [(0, "user", "Hi."), (1, "assistant", "Hi.")]
    return {c: sorted(turns, key=lambda t: (t[0] is not None, t)) for c, turns in out.items()}


def test_repairs_match_a_search_over_all_edits(spark, conversations):
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    repairs = find_repairs(turns)
    got = {r.conv_id: r for r in repairs.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(turns, repairs).collect()}
    assert got.keys() == digests.keys() == conversations.keys()
    said = {}
    for r in repaired_turns(turns, repairs).orderBy("conv_id", "position").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    for c, own in conversations.items():
        faulty = _faulty(own)
        cost, audit, out = _cheapest(faulty)
        assert (got[c].cost, got[c].audit) == (cost, audit), own
        assert said.get(c, []) == list(out)
        assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [sum(t[2] == f for t in faulty) for f in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for r, _, _ in faulty]
        assert got[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, _, _ in own if t is not None}
        assert got[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_a_long_conversation_is_parsed_in_parts(spark):
    turn = F.col("id")
    role = F.when(turn % 10 == 7, "tool").when(turn % 2 == 0, "user").otherwise("assistant")
    turns = spark.range(6000).select(F.lit(1).alias("conv_id"), turn.alias("turn"), role.alias("role"), F.concat("id", F.lit(".")).alias("text"))
    found = find_repairs(turns).first()
    assert (found.cost, found.audit, found.illegal, found.gaps) == (1200, "KKKKKKKRKK" * 600, 1200, 0)


def test_repairs_of_an_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = find_repairs(turns)
    assert repairs.count() == repaired_turns(turns, repairs).count() == repaired_digests(turns, repairs).count() == 0
