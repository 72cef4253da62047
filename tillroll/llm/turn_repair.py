"""Finds the cheapest edits that make damaged conversations well formed.

A well-formed conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Keeping, renaming, deleting and inserting turns have costs;
the cheapest edits are found by weighted interval parsing. The grammar is in Chomsky normal
form: a symbol stands for the turns that lead from one state of a conversation to another
and is made of two others that meet in a state between, or of one turn. A cell holds, per
symbol, the least cost of a span of turns and its edits; insertions before and after a turn
are closed over in its own cell. As each symbol can be cut at any turn, one cut per span
finds the minimum, so spans are joined in pairs of equal length, bottom-up.

Turns are dealt out in ranges by conversation and order, so one very long conversation is
parsed by many tasks; their cells are joined last.
"""

from __future__ import annotations

import hashlib
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: States of a conversation, and what a turn's role, by its first letter, makes of them.
START, INSTRUCTED, ASKED, ANSWERED = range(4)
_NEXT = {(START, "s"): INSTRUCTED, (START, "u"): ASKED, (INSTRUCTED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
_WHOLE = [(START, START), (START, ANSWERED)]
_LEGAL = {"su", "ua", "au"}

_CELL = "array<struct<first: int, last: int, cost: long, audit: string>>"
_PIECE = f"""n_blank: long, n_duplicate: long, n_truncated: long, n_illegal: long, first_initial: string, last_initial: string,
 first_turn: long, last_turn: long, n_turns: long, cell: {_CELL}"""
_REPORT = "gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string"


def join_cells(left: dict, right: dict) -> dict:
    """The cheapest edits of two adjoining spans, per pair of states; of equal cost, the first in ASCII order."""
    out = {}
    for (first, middle), (cost, audit) in left.items():
        for (begin, last), (more, rest) in right.items():
            if begin == middle:
                new = (cost + more, audit + rest)
                if (first, last) not in out or new < out[first, last]:
                    out[first, last] = new
    return out


def _either(*cells: dict) -> dict:
    return {key: min(c[key] for c in cells if key in c) for key in set().union(*cells)}


def _inserted() -> dict:
    """Cell of no turn at all: what insertions alone lead to."""
    cell = {(s, s): (0, "") for s in range(4)}
    step = {(a, b): (INSERT_COST, INSERT) for (a, initial), b in _NEXT.items() if initial != "s"}
    for _ in range(4):
        cell = _either(cell, join_cells(cell, step))
    return cell


@cache
def turn_cell(initial: str, fault: str | None) -> tuple:
    """Cell of one turn, with the insertions around it, as items."""
    row = {(s, s): (DELETE_COST, DELETE) for s in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        kept = {(a, b): (extra, KEEP) for (a, role), b in _NEXT.items() if role == initial}
        renamed = {(a, b): (extra + RENAME_COST, RENAME) for (a, role), b in _NEXT.items() if role != "s"}
        row = _either(row, kept, renamed)
    return tuple(join_cells(join_cells(_inserted(), row), _inserted()).items())


class Spans:
    """Cells of the spans of some turns, joined bottom-up by their length."""

    def __init__(self):
        self.cells = []

    def add(self, cell: dict):
        length = 1
        while self.cells and self.cells[-1][0] == length:
            cell = join_cells(self.cells.pop()[1], cell)
            length *= 2
        self.cells.append((length, cell))

    def whole(self) -> dict:
        out = None
        for _, cell in reversed(self.cells):
            out = cell if out is None else join_cells(cell, out)
        return out


def _order(text: str) -> list[Column]:
    """Order of turns of equal number; also that of a text that is known by its beginning and hash only."""
    return [F.left(F.col(text), F.lit(64)).alias("head"), F.xxhash64(text).alias("text_key")]


def _facts(turns: DataFrame) -> DataFrame:
    """Each turn without its text: order, first letter of its role, and first fault."""
    white = r"[\x20\x09-\x0D]"
    facts = turns.select("conv_id", "turn", "role", *_order("text"), F.left("role", F.lit(1)).alias("initial"),
                         (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~F.col("text").rlike(rf"[.!?]{white}*\z")).alias("cut"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn"))
    return facts.withColumn("copy", copy).select(
        "conv_id", "turn", "role", "head", "text_key", "copy", "initial",
        F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("cut"), "truncated").alias("fault"))


def _parse(batches):
    """One row per conversation in a sorted range of turns: its counts and its cell."""
    part, piece, spans = TaskContext.get().partitionId(), None, None
    schema = pa.schema([(name, pa.int64() if name.startswith("n_") or name.endswith("_turn") else pa.string()) for name in (
        "n_blank", "n_duplicate", "n_truncated", "n_illegal", "first_initial", "last_initial", "first_turn", "last_turn", "n_turns")] + [
        ("cell", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))])

    def done(conv_ids, rows, kind):
        return pa.RecordBatch.from_arrays(
            [pa.array(conv_ids, kind), pa.array([part] * len(rows), pa.int32()), pa.array(rows, pa.struct(schema))], ["conv_id", "part", "piece"])

    def ended():
        return piece | {"cell": [{"first": a, "last": b, "cost": c, "audit": t} for (a, b), (c, t) in spans.whole().items()]}

    for batch in batches:
        conv_ids, rows, kind = [], [], batch.schema.field("conv_id").type
        for conv_id, turn, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault")), strict=True):
            if piece is None or conv_id != current:
                if piece is not None:
                    conv_ids.append(current)
                    rows.append(ended())
                current, spans = conv_id, Spans()
                piece = dict.fromkeys(("n_blank", "n_duplicate", "n_truncated", "n_illegal", "n_turns"), 0) | {
                    "first_initial": initial, "last_initial": None, "first_turn": None, "last_turn": None}
            if fault:
                piece[f"n_{fault}"] += 1
            if piece["last_initial"] is not None:
                piece["n_illegal"] += piece["last_initial"] + initial not in _LEGAL
            piece["last_initial"] = initial
            if turn is not None and turn != piece["last_turn"]:
                piece["n_turns"] += 1
                piece["last_turn"] = turn
                if piece["first_turn"] is None:
                    piece["first_turn"] = turn
            spans.add(dict(turn_cell(initial, fault)))
        if rows:
            yield done(conv_ids, rows, kind)
    if piece is not None:
        yield done([current], [ended()], kind)


def _reported(pieces: list[dict]) -> dict:
    """Joins a conversation's pieces, in order, to its report."""
    out = {fault: sum(p[f"n_{fault}"] for p in pieces) for fault in ("blank", "duplicate", "truncated", "illegal")}
    out["illegal"] += sum(a["last_initial"] + b["first_initial"] not in _LEGAL for a, b in zip(pieces, pieces[1:]))
    numbered = [p for p in pieces if p["n_turns"]]
    if numbered:
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
        out["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - sum(p["n_turns"] for p in numbered) + shared
    else:
        out["gaps"] = 0
    spans = Spans()
    for p in pieces:
        spans.add({(c["first"], c["last"]): (c["cost"], c["audit"]) for c in p["cell"]})
    whole = spans.whole()
    out["cost"], out["audit"] = min(whole[s] for s in _WHOLE if s in whole)
    return out


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation (conv_id, turn, role, text) and its cheapest edits.

    Turns come in the order of turn, nulls first; of equal ones, in that of role and text. Null
    roles and texts are empty. A turn has one fault at most: blank (only white space), duplicate
    (role and text occurred before) or truncated (does not end in . ! or ?). Blank and duplicate
    turns must go; a truncated one that stays costs 1. Keeping costs 0, renaming to user or
    assistant 2, deleting 3, inserting an empty turn 2.

    Returns conv_id, gaps (numbers missing between the first and last turn), blank, duplicate,
    truncated, illegal (neighbours whose roles don't follow each other), cost, and audit, the
    letters K, R, D and I of the edits in order; of equally cheap ones, the first in ASCII order.
    """
    order = ["conv_id", "turn", "role", "head", "text_key", "copy"]
    ranges = _facts(_clean(turns)).repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "initial", "fault")
    kind = turns.schema["conv_id"].dataType.simpleString()
    pieces = ranges.mapInArrow(_parse, f"conv_id {kind}, part int, piece struct<{_PIECE}>")

    @F.arrow_udf(f"struct<{_REPORT}>")
    def report(found: pa.Array) -> pa.Array:
        names = [part.split(":")[0] for part in _REPORT.split(", ")]
        kinds = [(n, pa.string() if n == "audit" else pa.int64()) for n in names]
        return pa.array([_reported([p["piece"] for p in pieces]) for pieces in found.to_pylist()], pa.struct(kinds))

    parts = F.array_sort(F.collect_list(F.struct("part", "piece")), lambda a, b: a["part"] - b["part"])
    return pieces.groupBy("conv_id").agg(parts.alias("pieces")).select("conv_id", report("pieces").alias("r")).select("conv_id", "r.*")


def _edited(batches):
    """Applies each conversation's edits to its turns, which follow them; yields lists of (conv_id, position, edit, role, text).

    One turn is held at a time. A conversation whose turns all go gives one row without a position.
    """
    edits, at, state, position, current = "", 0, START, 0, None

    def inserted():
        nonlocal at, state, position
        while edits[at : at + 1] == INSERT:
            state, role = (ANSWERED, "assistant") if state == ASKED else (ASKED, "user")
            at, position = at + 1, position + 1
            yield (current, position, INSERT, role, "")

    for batch in batches:
        out = []
        for conv_id, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is not None:
                edits, at, state, position, current = audit, 0, START, 0, conv_id
                if not edits.strip(DELETE):
                    out.append((conv_id, None, None, None, None))
                out.extend(inserted())
                continue
            edit, at = edits[at], at + 1
            if edit != DELETE:
                if edit == RENAME:
                    role = "assistant" if state == ASKED else "user"
                state, position = _NEXT[state, role[0]], position + 1
                out.append((conv_id, position, edit, role, text))
            out.extend(inserted())
        yield out


def _with_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation's edits, followed by its turns in order."""
    none = F.lit(None).cast("string")
    first = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"), "audit")
    rows = first.unionByName(_clean(turns).withColumn("audit", none))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", *_order("text"))
            .select("conv_id", "audit", "role", "text"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns (conv_id, position, edit, role, text) that the edits of `find_repairs` leave or insert."""
    conv = turns.schema["conv_id"].dataType
    kinds = [to_arrow_type(conv), pa.int64(), pa.string(), pa.string(), pa.string()]

    def edit(batches):
        for rows in _edited(batches):
            if columns := list(zip(*(r for r in rows if r[1] is not None), strict=True)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 ["conv_id", "position", "edit", "role", "text"])

    return _with_edits(turns, repairs).mapInArrow(edit, f"conv_id {conv.simpleString()}, position long, edit string, role string, text string")


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written as role:text and joined by line ends.

    Turns stream through the digest in order, so a conversation of any length takes no more memory than one turn.
    """
    conv = turns.schema["conv_id"].dataType
    kind = to_arrow_type(conv)

    def digest(batches):
        def out():
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], ["conv_id", "repaired_sha256"])

        ids, sums, running = [], [], None
        for rows in _edited(batches):
            for conv_id, position, _, role, text in rows:
                if position is None or position == 1:
                    if running:
                        sums.append(running.hexdigest())
                    running = hashlib.sha256()
                    ids.append(conv_id)
                if position is not None:
                    running.update(("\n" if position > 1 else "").encode() + f"{role}:{text}".encode())
            if sums:
                last, ids = ids[-1:], ids[:-1]
                yield out()
                ids, sums = last, []
        if running:
            sums.append(running.hexdigest())
            yield out()

    return _with_edits(turns, repairs).mapInArrow(digest, f"conv_id {conv.simpleString()}, repaired_sha256 string")
