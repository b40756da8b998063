"""Spelling variants: words of a corpus that are one letter away from each other.

Letters are hashed to a few symbols, so that words become reduced words over a small
alphabet.  All reduced words that one edit can make of a word are few enough to write
down, and every word one edit away has its own reduced word among them.  One join of
these neighbourhoods with the reduced vocabulary thus brings together all near words,
which are then compared in their original spelling.  As nearness goes both ways, each
word writes down only the half that comes before it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored

LETTERS = "A-Za-zÀ-ÿ"
SYMBOLS = "abcdefgh"
LEAST_LETTERS = 5
LEAST_COUNT = 3
FORM_FACTOR = 2  # a form is at least so many times as frequent as its variant
LONG = 40  # the neighbourhood of longer words would take too much room; they meet by their first or last letters
END = LONG // 2  # one edit never changes both the first and the last so many letters of a long word
HELD_WORDS = 300_000


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word of the whole texts and how often it occurs, as ``word`` and ``n``; A-Z count as a-z."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")  # matches are the longest, so none is part of a word

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in pc.cast(batch.column("text"), pa.binary()):
                if text.is_valid:
                    # the case of bytes is that of ASCII letters only
                    held.update(map(itemgetter(0), run.finditer(text.as_py().lower().decode())))
                if len(held) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def reduced(word: Column) -> Column:
    """The word with every letter replaced by one of a few symbols."""
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    return F.translate(word, "".join(letters), "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in letters))


def lower_half(code: Column) -> Column:
    """The reduced word, and what one edit makes of it that is shorter or comes before it.

    The other half of the neighbourhood is left to the words there, whose own lower half has this one.
    """
    symbols, size = F.array(*map(F.lit, SYMBOLS)), F.length(code)
    before, after = (lambda i: F.substring(code, F.lit(1), i - 1)), (lambda i: F.substring(code, i + 1, size))
    lesser = lambda i: F.filter(symbols, lambda s: s < F.substring(code, i, F.lit(1)))
    return F.array_distinct(F.concat(
        F.array(code),
        F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(before(i), after(i))),
        F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(lesser(i), lambda s: F.concat(before(i), s, after(i))))),
    ))


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words (word, n) that are exactly one edit apart, as ``word``, ``near`` and ``near_n``."""
    size = F.length("word")
    short = words.filter(size <= LONG + 1).withColumn("_code", reduced(F.col("word")))
    asked = short.select("word", "n", F.explode(F.transform(lower_half(F.col("_code")), lambda c: F.xxhash64(c))).alias("_key"))
    known = short.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64("_code").alias("_key"))
    # words of the same reduced word find each other from both sides
    once = (F.col("near") < F.col("word")) | (reduced(F.col("near")) != reduced(F.col("word")))
    one_apart = F.levenshtein("word", "near", 1) == 1
    met = asked.join(known, "_key").filter(one_apart & once).select("word", "n", "near", "near_n")

    # two long words share their first letters, or else their last ones; only pairs that are not met above are looked for
    long = words.filter(size >= LONG)
    first, last = (lambda w: F.substring(w, 1, END)), (lambda w: F.substring(w, -END, END))
    for end, fresh in ((first, F.lit(True)), (last, first(F.col("word")) != first(F.col("near")))):
        ends = long.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.xxhash64(end(F.col("word"))).alias("_key"))
        pairs = long.select("word", "n", F.xxhash64(end(F.col("word"))).alias("_key")).join(ends, "_key").filter(F.col("near") < F.col("word"))
        met = met.union(pairs.filter(fresh & (F.greatest(F.length("word"), F.length("near")) > LONG + 1) & one_apart).select("word", "n", "near", "near_n"))
    both = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return met.select(both.alias("_pair")).select("_pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """For each word (word, form) where following the forms ends, as ``word`` and ``root``.

    Every round doubles the steps that a word has gone; as forms get more frequent from step to step, few are needed.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(ways.join(on, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        ways = further.select("word", "root")
        if further.filter("_moved").isEmpty():
            return ways


def variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every frequent word of the corpus with the form that it is probably a variant of.

    Returns ``word`` and its count ``n``; ``n_near``, the words one edit away; ``form``, the most
    frequent of these (the first in code-point order, if several are) if it is at least twice as frequent
    as the word, and its count ``form_n``, else null; and ``root``, the end of the chain of forms.
    Words are runs of Latin letters of any length; null and empty texts and an empty table have none.
    Repeated rows count as often as they occur; other columns are ignored.
    """
    words = stored(word_counts(docs, text_col, least_letters, least_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    rated = words.join(best, "word", "left").withColumn("_formed", -F.col("best.n") >= FORM_FACTOR * F.col("n"))
    known = stored(rated.select(
        "word", F.when(F.col("_formed"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("_formed"), -F.col("best.n")).alias("form_n"),
    ), "forms")
    ends = roots(known.filter("form is not null"))
    return known.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
