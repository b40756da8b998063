"""Exact token counts for every prefix of a text.

A byte-pair tokenizer that drops white space never joins text across a space or
line break.  The count of a prefix is therefore the count of the prefix one word
shorter, plus that of its last word: one pass over a text gives the counts at all
its word ends.  They are stored, and questions about totals, budgets and where to
cut are answered from them without encoding the text again.

Words repeat a lot, so each worker keeps the counts of the words it has met.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.text_arrays import pieces

KNOWN_WORDS = 1_000_000  # counts that a worker remembers at most; more are worked out again


def split_words(text: str | None) -> list[str]:
    """What stands between single spaces or line breaks."""
    return (text or "").replace("\n", " ").split(" ")


class WordCounter:
    """Token counts of words by the given tokenizer (the text of its .json file)."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {"": 0}

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {"": 0}
            new = list(words)
        for i in range(0, len(new), 2000):  # many words in one text, as each call has its price
            words = new[i : i + 2000]
            starts = np.cumsum([0, *map(len, words)])[:-1] + np.arange(len(words))
            tokens = self.tokenizer.encode(" ".join(words), add_special_tokens=False).offsets
            owner = np.searchsorted(starts, [first for first, _ in tokens], side="right") - 1
            self.known.update(zip(words, np.bincount(owner, minlength=len(words)).tolist(), strict=True))

    def prefixes(self, words: list[str]) -> np.ndarray:
        """Token count of the text up to the end of each word."""
        return np.cumsum(np.fromiter(map(self.known.__getitem__, words), np.int32, len(words)), dtype=np.int32)

    def at(self, text: str, position: int) -> int:
        """Token count of ``text[:position]``, also in the middle of a word."""
        words = split_words(text[:position])
        self.learn(set(words))
        return int(self.prefixes(words)[-1])


@lru_cache(maxsize=1)
def word_counter(definition: str) -> WordCounter:
    """The counter of this worker process, which its next tasks use on."""
    return WordCounter(definition)


def prefix_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``n_bytes`` (UTF-8) and, for each word end of the text, its place and the token count up to it.

    ``ends`` holds character positions and ``tokens`` exact counts, without added special
    tokens.  Words are what stands between single spaces or line breaks, so an empty or
    null text has one empty word.  Repeated rows stay; other columns are ignored.  The
    driver reads the tokenizer's file (a few MB) and sends it along.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(definition)
        for batch in batches:
            for part in pieces(batch, "text"):
                split = [split_words(t) for t in part.column("text").to_pylist()]
                counter.learn(set().union(*split))
                tokens = [counter.prefixes(words) for words in split]
                ends = [np.cumsum(np.fromiter(map(len, words), np.int32, len(words)) + 1, dtype=np.int32) - 1 for words in split]
                first = pa.array(np.concatenate(([0], np.cumsum([len(t) for t in tokens]))), pa.int32())
                lists = [pa.ListArray.from_arrays(first, pa.array(np.concatenate(values))) for values in (ends, tokens)]
                size = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), size, *lists], ["id", "n_bytes", "ends", "tokens"])

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(count, f"id {read.schema['id'].dataType.simpleString()}, n_bytes long, ends array<int>, tokens array<int>").withColumnRenamed("id", id_col)


def total(tokens: Column | str = "tokens") -> Column:
    """Tokens of the whole text."""
    return F.element_at(tokens, -1).cast("long")


def chars_within(budget: int, ends: Column | str = "ends", tokens: Column | str = "tokens") -> Column:
    """Characters of the longest run of whole words, from the start, that ``budget`` tokens can hold."""
    inside = F.size(F.filter(tokens, lambda n: n <= budget))
    return F.when(total(tokens) <= budget, F.element_at(ends, -1)).otherwise(F.coalesce(F.get(ends, inside - 1), F.lit(0))).cast("long")
