"""Finds license statements in documents by an exact set-similarity join.

Each license has templates, sentences that grant it. A text block (a sentence, or a
run of lines up to a full stop or an empty line) states the license if it holds enough of a
template's words. Words are ordered by how few documents use them: a block that
qualifies must hold one of a template's first words in that order, so only those
are joined, and the places of the joined words rule out most pairs that fall short.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

#: Share of a template's different words that a block must hold.
CONTAINMENT = 0.9

#: Sentences that grant a license, by label.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met", "Released under the BSD License"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC"],
    "cc-by-sa": ["Licensed under CC BY-SA"],
    "gpl": ["This work is licensed under the GNU General Public License",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
            " as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
}

#: Phrases that name a license wherever they stand.
PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}

#: Digits, letters of either case and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A block ends at a full stop before white space, or at an empty line.
_BLOCK_END = r"(?<=[.!?])\s+|\n\s*\n"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _texts(values) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast("array<string>")


def _templates(spark: SparkSession, templates: dict) -> DataFrame:
    rows = [(label, text) for label, texts in templates.items() for text in texts]
    return spark.createDataFrame(rows, "label string, template string").withColumn("words", F.array_distinct(words_of(F.col("template"))))


def license_blocks(docs: DataFrame, keys: list[str], templates: dict | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """All pairs of a text block and a template of which it holds the share `containment`.

    Returns `keys`, block (counted from 0), label and share. Null and empty texts have no blocks with words.
    """
    spark = docs.sparkSession
    templates = _templates(spark, TEMPLATES if templates is None else templates)
    known = sorted({w for r in templates.select("words").collect() for w in r.words})
    used = (docs.select(F.explode(F.array_intersect(_texts(known), F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))).alias("word"))
            .groupBy("word").count().collect())
    often = {r.word: r["count"] for r in used}
    by_rarity = sorted(known, key=lambda w: (often.get(w, 0), w))

    ordered = templates.withColumns({"words": F.array_intersect(_texts(by_rarity), "words"), "size": F.size("words")})
    ordered = ordered.withColumn("least", F.ceil(F.round(F.col("size") * containment, 6)).cast("int"))
    first = ordered.select("label", "template", "words", "size", "least", F.posexplode("words").alias("place", "word")).where("place <= size - least")
    rare = [r.word for r in first.select("word").distinct().collect()]

    blocks = (docs.where(F.arrays_overlap(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), _texts(rare)))
              .select(*keys, F.posexplode(F.split("text", _BLOCK_END)).alias("block", "said"))
              .select(*keys, "block", F.array_intersect(_texts(by_rarity), words_of(F.col("said"))).alias("held"))
              .where(F.size("held") > 0))
    left = 1 + F.least(F.expr("size - place - 1"), F.size("held") - F.col("at") - 1)
    return (blocks.select("*", F.posexplode("held").alias("at", "word")).join(F.broadcast(first), "word")
            .where((F.size("held") >= F.col("least")) & (left >= F.col("least")))
            .withColumn("common", F.size(F.array_intersect("words", "held"))).where("common >= least")
            .select(*keys, "block", "label", (F.col("common") / F.col("size")).alias("share")).distinct())


def named_licenses(docs: DataFrame, phrases: dict | None = None) -> DataFrame:
    """Adds `named`, an array of (word, label) for each place where a phrase's words stand in a row; word counts from 0."""
    phrases = PHRASES if phrases is None else phrases

    def label(word, i):
        found = F.lit(None).cast("string")
        for name, (start, *rest) in phrases.items():
            same = word == start
            for k, then in enumerate(rest, 1):
                same = same & (F.get("_words", i + k) == then)
            found = F.when(same, name).otherwise(found)
        return F.struct(i.cast("long").alias("word"), found.alias("label"))

    last = "|".join(sorted({p[-1] for p in phrases.values()}))
    none = F.array().cast("array<struct<word: bigint, label: string>>")
    return (docs.withColumn("_words", F.when(F.col("text").rlike(f"(?i){last}"), words_of(F.col("text"))))
            .withColumn("named", F.when(F.col("_words").isNotNull(), F.filter(F.transform("_words", label), lambda p: p["label"].isNotNull())).otherwise(none))
            .drop("_words"))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licenses that each text names or states.

    Returns per row of `docs`: doc_id, n_words, n_base (places of license names), first_word
    and last_word (the first and last of these places; null without any), base_labels
    (named licenses), labels (named or stated) and score, the largest share of a template
    that a block holds (0 if below the threshold). Null and empty texts have no words and
    no labels. Rows may repeat; other columns are not looked at.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    keys = ["doc_id", "text_key"]
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    stated = (license_blocks(keyed, keys).groupBy(*keys).agg(F.collect_set("label").alias("stated"), F.max("share").alias("score"))
              .withColumnsRenamed({"doc_id": "id", "text_key": "key"}))
    named = named_licenses(keyed).select(*keys, F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"), "named")
    labels = F.array_distinct(F.transform("named", lambda p: p["label"]))
    listed = lambda values: F.array_join(F.array_sort(values), ",")
    return named.join(stated, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named")["word"].alias("first_word"), F.array_max("named")["word"].alias("last_word"),
        listed(labels).alias("base_labels"),
        listed(F.array_union(labels, F.coalesce("stated", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or states."""
    return find_licenses(read_table(spark, data_dir, "documents"))
