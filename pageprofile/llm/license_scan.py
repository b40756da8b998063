"""Licence notices in texts, found by an exact set-similarity join with known templates.

A text block matches a template if it holds at least a given share of the
template's distinct words.  Blocks are runs of consecutive words, also across
line breaks, as notices are often wrapped.  Words are ordered by how many
documents hold them, rarest first.  A matching block must then hold one of the
template's first few words, so only blocks around these are compared, and no
match is missed.

Three short phrases are also looked for word by word in the whole text.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored

# Words that must stand in a row, and the label that they give.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Customary lines of public licence notices, and the label that they give.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl", "Licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "Dedicated to the public domain under CC0 1.0 Universal"),
]

CONTAINMENT = 0.9
ROOM = 2  # a block has so many times the words of its template, as notices name works and owners in between


def words_of(text: Column) -> Column:
    """Lower-case words of digits, a-z and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def rare_first(docs: DataFrame, text_col: str, vocabulary: set[str]) -> list[str]:
    """The templates' words by the number of documents that hold them, over all documents."""
    held = docs.select(F.explode(F.array_intersect(words_of(F.col(text_col)), strings(sorted(vocabulary)))).alias("word"))
    count = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (count.get(w, 0), w))


def phrase_starts(words: Column, phrase: str) -> Column:
    """Places (from 0) where the phrase's words stand one after another."""
    parts = phrase.split()
    here = lambda w, i: reduce(and_, [w == parts[0], *(F.get(words, i + k) == part for k, part in enumerate(parts[1:], 1))])
    starts = F.filter(F.transform(words, lambda w, i: F.when(here(w, i), i)), lambda i: i.isNotNull())
    return F.when(F.array_contains(words, parts[-1]), starts).otherwise(F.array().cast("array<int>"))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: word count, phrase places, and the labels of phrases and matching templates.

    ``score`` is 1 for a phrase, else the largest share of a template that one block
    holds, or 0 if no block reaches ``containment``.  A null text counts as empty;
    repeated rows each get their own result; other columns are ignored.
    """
    parts = [re.findall(r"[a-z0-9]+", text.lower()) for _, text in templates]
    sets, spans = [set(p) for p in parts], [ROOM * len(p) for p in parts]
    order = rare_first(docs, text_col, set().union(*sets))
    ranks = [sorted(order.index(w) + 1 for w in s) for s in sets]
    need = [math.ceil(containment * len(s) - 1e-9) for s in sets]
    opening = sorted({r for rank, n in zip(ranks, need, strict=True) for r in rank[: len(rank) - n + 1]})
    probes = strings([order[r - 1] for r in opening])

    read = docs.select(F.col(id_col), words_of(F.col(text_col)).alias("_words"))
    words = F.col("_words")
    starts = F.array_compact(F.transform(words, lambda w, i: F.when(F.array_contains(probes, w), i)))
    around = F.transform(starts, lambda i: block_around(words, i, max(spans, default=1), order))
    places = {label: phrase_starts(words, phrase) for phrase, label in PHRASES.items()}
    scanned = read.select(
        F.monotonically_increasing_id().alias("_row"),
        id_col,
        F.size(words).cast("long").alias("n_words"),
        F.struct(*[p.alias(label) for label, p in places.items()]).alias("_places"),
        F.when(F.arrays_overlap(words, probes), around).alias("_blocks"),
    )
    at = F.flatten(F.array(*[F.col("_places")[label] for label in places]))
    base = F.array_compact(F.array(*[F.when(F.size(F.col("_places")[label]) > 0, label) for label in places]))
    scanned = stored(
        scanned.select(
            "_row", id_col, "n_words", "_blocks", F.size(at).cast("long").alias("n_base"),
            F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"), base.alias("_base"),
        ),
        "license-scan",
    )

    found = matches(scanned.select("_row", F.inline("_blocks")), templates, ranks, need, spans)
    by_row = found.groupBy("_row").agg(F.collect_set("label").alias("_more"), F.max("share").alias("_share"))
    labels = F.array_union("_base", F.coalesce("_more", F.array().cast("array<string>")))
    return scanned.join(by_row, "_row", "left").select(
        id_col, "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.sort_array("_base"), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"),
    )


def block_around(words: Column, i: Column, reach: int, order: list[str]) -> Column:
    """The ranks of the words less than ``reach`` places from word i (0 for words of no template), and the place of word i there."""
    before = F.least(i, F.lit(reach - 1))
    near = F.slice(words, i - before + 1, before + reach)
    return F.struct(before.alias("_at"), F.transform(near, lambda w: F.array_position(strings(order), w).cast("int")).alias("_near"))


def matches(blocks: DataFrame, templates: list[tuple[str, str]], ranks: list[list[int]], need: list[int], spans: list[int]) -> DataFrame:
    """Every template that some words in a row hold to the needed share, around an opening word (_row, _at, _near)."""
    index = F.array(*[
        F.struct(F.lit(r).alias("rank"), F.lit(label).alias("label"), F.lit(least).alias("need"), F.lit(span).alias("span"), F.array(*map(F.lit, rank)).alias("template"))
        for (label, _), rank, least, span in zip(templates, ranks, need, spans, strict=True)
        for r in rank[: len(rank) - least + 1]
    ])
    opening = blocks.sparkSession.range(1).select(F.inline(index))  # as many rows as the templates have opening words

    # a block begins with a word of the template and reaches the opening word
    begins = F.filter(F.sequence(F.greatest(F.col("_at") - F.col("span") + 1, F.lit(0)), "_at"), lambda i: F.array_contains("template", F.get("_near", i)))
    shared = F.array_max(F.transform(begins, lambda i: F.size(F.array_intersect(F.slice("_near", i + 1, F.col("span")), "template"))))
    return (
        blocks.withColumn("rank", F.get("_near", F.col("_at")))
        .join(F.broadcast(opening), "rank")
        .filter(F.size(F.array_intersect("_near", "template")) >= F.col("need"))
        .withColumn("_shared", shared)
        .filter(F.col("_shared") >= F.col("need"))
        .select("_row", "label", (F.col("_shared") / F.size("template")).alias("share"))
        .distinct()
    )
