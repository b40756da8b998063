"""Quality rules kept as a ledger: measure once, decide as often as needed.

Every rule is evaluated once per document.  The ledger stores the measurements
and one number whose bits say which rules failed.  A policy is a named set of
rules, so applying another version, or asking what a single rule costs, is bit
arithmetic on the stored numbers and never reads a text again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.columns import bind, spaced_words

WINDOW = 5


class Policy(NamedTuple):
    """A version of the rules that a document must pass."""

    version: str
    rules: tuple[str, ...]


def rules() -> dict[str, Column]:
    """Per rule, the condition under which a measured document fails it.

    A rule's place is its bit, so new rules go to the end: stored ledgers stay valid.
    """
    words, chars, lines = F.col("n_words"), F.col("word_chars"), F.col("n_lines")
    return {
        "few_words": words < 10,
        "repeated_words": 100 * F.col("n_repeat_words") > 20 * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 2 * F.col("n_dup_lines") > lines,
        "word_length": (chars < 2 * words) | (chars > 15 * words),
        "capitals": 10 * F.col("n_capitals") > 4 * chars,
    }


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", (*BASE.rules, "symbols", "repeated_lines", "word_length", "capitals"))


def _repeated(words: Column) -> Column:
    """How many words stand in a window of five words that the text holds more than once."""
    window = lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
    hashes = F.slice(bind(F.transform(words, lambda w: F.xxhash64(w)), window), 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = bind(
            ordered,
            lambda s: F.filter(s, lambda x, j: (x["h"] == F.get(s, j + 1)["h"]) | (x["h"] == F.get(s, F.greatest(j - 1, F.lit(0)))["h"]) & (j > 0)),
        )
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        steps = bind(places, lambda p: F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the counts that the rules look at; a null text counts as empty, repeated rows stay.

    Other columns of ``docs`` are ignored.  A window is compared by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col), text.alias("_text"), spaced_words(text).alias("_words"))
    text, words = F.col("_text"), F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    counted = read.select(
        id_col,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("_lines"),
        _repeated(words).cast("long").alias("n_repeat_words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
    )
    return counted.select(
        id_col, "n_words", "word_chars", "n_symbols", F.col("_lines")["again"].alias("n_dup_lines"), "n_repeat_words",
        F.col("_lines")["n"].alias("n_lines"), "n_capitals",
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document and ``failures``, whose bit i is set if rule i failed."""
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(rules().values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failures", total.cast("long"))


def mask(policy: Policy) -> int:
    """The bits of a policy's rules."""
    order = list(rules())
    return sum(1 << order.index(name) for name in policy.rules)


def passes(policy: Policy) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policies: list[Policy]) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that only this rule rejects.

    Documents are first counted per combination of failed rules, of which there are few.
    """
    order = list(rules())
    cases = F.array(*[
        F.struct(F.lit(p.version).alias("version"), F.lit(name).alias("rule"), F.lit(1 << order.index(name)).cast("long").alias("bit"), F.lit(mask(p)).cast("long").alias("mask"))
        for p in policies for name in p.rules
    ])
    combined = entries.groupBy("failures").agg(F.count("*").alias("n")).select("failures", "n", F.explode(cases).alias("c"))
    failed = F.col("failures").bitwiseAND(F.col("c.mask"))
    return combined.groupBy("c.version", "c.rule").agg(
        F.sum(F.when(failed.bitwiseAND(F.col("c.bit")) != 0, F.col("n")).otherwise(0)).alias("fail"),
        F.sum(F.when(failed == F.col("c.bit"), F.col("n")).otherwise(0)).alias("fail_only_this"),
    )
