"""Rebuilds conversations from an event log and renders them for training.

A log holds what a chat service recorded: pieces of streamed answers, edits and
regenerations. Folding a conversation's events in order gives its final messages.
They are rendered with control strings around each turn; control strings inside
the texts are escaped, and the rendering can be read back exactly.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What common chat templates use as control strings, with any backslashes after the first character.
_CONTROL = r"(\|\w+\|>|/?s>|</?SYS>>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """Breaks up each control string by one backslash after its first character."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log (conv_id, seq, message, kind, role, text).

    In the order of seq, a `delta` appends its text to its message, an `edit` or
    `regenerate` replaces what the message held, and a `delete` removes the message
    unless a later event refills it. Unknown kinds append; null texts are empty. A
    message has the last role that its events name. Events of equal seq are taken in the
    order of kind, role and text; a repeated event counts each time.

    Returns conv_id and messages, an array of (role, text) by rising `message`.
    """
    starts_anew = F.array(F.lit("edit"), F.lit("regenerate"), F.lit("delete"))
    ordered = F.sort_array(F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    since = F.greatest(F.lit(1), F.array_max(F.transform("events", lambda e, i: F.when(F.array_contains(starts_anew, e["kind"]), i + 1).otherwise(1))))
    messages = (events.groupBy("conv_id", "message").agg(ordered.alias("events"))
                .withColumn("rest", F.slice("events", since, F.size("events")))
                .where(~((F.size("rest") == 1) & F.coalesce(F.element_at("rest", 1)["kind"] == "delete", F.lit(False))))
                .select("conv_id", "message",
                        F.try_element_at(F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(-1)).alias("role"),
                        F.array_join(F.transform("rest", lambda e: e["text"]), "").alias("text")))
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("m"))
            .select("conv_id", F.transform("m", lambda m: F.struct(m["role"], m["text"])).alias("messages")))


def render(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Adds `formatted`, the conversation as one text, and `loss_spans`, where in it
    (code points, first and after the last) the texts of the role `learn_from` stand. Null roles are empty."""
    @F.arrow_udf("struct<formatted: string, loss_spans: array<struct<first: long, last: long>>>")
    def write(conversations: pa.Array) -> pa.Array:
        out = []
        for messages in conversations.to_pylist():
            parts, spans, at = [], [], 0
            for m in messages or ():
                head, text = f"{START}{escape(m['role'] or '')}{MIDDLE}", escape(m["text"] or "")
                if m["role"] == learn_from:
                    spans.append({"first": at + len(head), "last": at + len(head) + len(text)})
                parts += [head, text, f"{END}\n"]
                at += len(head) + len(text) + len(END) + 1
            out.append({"formatted": "".join(parts), "loss_spans": spans})
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.array(out, pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(span))]))

    return conversations.withColumn("_out", write("messages")).select("*", "_out.*").drop("_out")


def read_back(rendered: DataFrame) -> DataFrame:
    """Adds what `formatted` and `loss_spans` say: `turns`, an array of (role, text), and
    `learned`, the texts under the loss spans in order; both without escapes."""
    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, learned: array<string>>")
    def read(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for said, own in zip(formatted.to_pylist(), spans.to_pylist(), strict=True):
            turns = [turn.split(MIDDLE) for turn in said.split(START)[1:]]
            out.append({"turns": [{"role": unescape(role), "text": unescape(text.removesuffix(f"{END}\n"))} for role, text in turns],
                        "learned": [unescape(said[s["first"] : s["last"]]) for s in own]})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(out, pa.struct([("turns", pa.list_(turn)), ("learned", pa.list_(pa.string()))]))

    return rendered.withColumn("_out", read("formatted", "loss_spans")).select("*", "_out.*").drop("_out")
