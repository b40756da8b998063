"""Benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Passages are TF-IDF vectors over the benchmark's telling terms, weighted by how rare a
term is in all documents.  A randomised singular value decomposition, whose products Spark sums over
the benchmark's rows, gives a small latent space.  Every window of every document is placed
in it, and windows near a benchmark item are candidates.  As that space gets crowded with many
items, places that hold enough of an item's own rarest words are candidates too, however many items
there are.  For all candidates the longest common subsequence of words decides; if a good part
of an item is there but not most of it, its answer (the last sentence) must be there as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.text_arrays import Words, pieces, prefix_hashes, span_hashes, split_spans, text_bytes

RANK = 64
STRIDE = 24  # terms; a window is two strides long
NEAR = 0.5  # least cosine of a candidate in the latent space
TELLING = 8  # the rarest terms of an item, or half of them if that is more, are looked for
WHOLE, PART = 0.8, 0.5  # share of an item's words, in order, that is a leak alone, or with the answer
SURE = 4  # rare words of an item that a place must hold at least, where the item has enough
SHORT = 5  # words that an answer has at least, as one or two prove nothing
ITEMS_AT_ONCE = 1024
BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())


class Item(NamedTuple):
    """A benchmark passage: its id, the hashes of its terms, and those of its last sentence."""

    id: int
    terms: list[int]
    answer: list[int]


class Index(NamedTuple):
    """The latent space: telling terms (ascending), their weighted place in it, and the items' directions."""

    terms: np.ndarray
    places: np.ndarray
    items: np.ndarray


class Signs(NamedTuple):
    """Rare words by which items are recognised: entries ``first[t]`` to ``first[t + 1]`` belong to term t (ascending).

    An entry names a set of words; ``least`` words of set s within ``reach`` words make a place a candidate for ``item``.
    """

    terms: np.ndarray
    first: np.ndarray
    sets: np.ndarray
    item: np.ndarray
    least: np.ndarray
    reach: np.ndarray


class Lookup:
    """Finds the places of known terms in long arrays; a small table of bits sorts out most of the others."""

    def __init__(self, terms: np.ndarray):
        self.terms, self.maybe = terms, np.zeros(1 << 20, bool)
        self.maybe[terms & np.uint64((1 << 20) - 1)] = True

    def __call__(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``key`` that hold a known term, and which one."""
        place = np.flatnonzero(self.maybe[key & np.uint64((1 << 20) - 1)])
        term = np.minimum(np.searchsorted(self.terms, key[place]), len(self.terms) - 1)
        known = self.terms[term] == key[place]
        return place[known], term[known]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def terms_of(texts: pa.Array) -> Words:
    """Lower-case words without punctuation."""
    flat, at = text_bytes(texts)
    start, end = split_spans(flat, at, BREAKS)
    run, down = prefix_hashes(flat, lower=True)
    return Words(span_hashes(run, down, start, end), np.searchsorted(start, at), start, end)


def read_items(rows: list) -> list[Item]:
    """Items with at least one term; the answer is the last line or sentence, or the last few words of a single sentence."""
    last = [re.split(r"\n|(?<=[.?!])\s", (r["text"] or "").strip())[-1] for r in rows]
    whole, answer = terms_of(pa.array([r["text"] for r in rows], pa.string())), terms_of(pa.array(last, pa.string()))
    items = []
    for i, r in enumerate(rows):
        terms = whole.key[whole.first[i] : whole.first[i + 1]].tolist()
        if terms:
            size = int(answer.first[i + 1] - answer.first[i])
            items.append(Item(r["id"], terms, terms[-max(SHORT, size if size < len(terms) else 0) :]))
    return items


def term_counts(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each of the terms occurs in all texts, and how many terms these have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(len(terms) + 1, np.int64), Lookup(terms)
        for batch in batches:
            for part in pieces(batch, "text"):
                key = terms_of(part.column("text")).key
                total[:-1] += np.bincount(known(key)[1], minlength=len(terms))
                total[-1] += len(key)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    found = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    counts = np.array([found.get(i, 0) for i in range(len(terms) + 1)])
    return counts[:-1], int(counts[-1])


def latent_space(passages: DataFrame, terms: np.ndarray, weight: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Directions (terms x rank) that hold most of the passages' TF-IDF matrix A.

    Randomised range finding: A'A is applied to random directions twice.  Each task adds up
    the products of its own rows of A, and Spark sums them per term.
    """

    def apply(directions: np.ndarray) -> np.ndarray:
        def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, known = np.zeros_like(directions), Lookup(terms)
            for batch in batches:
                found = terms_of(batch.column("text"))
                place, at = known(found.key)
                row = np.searchsorted(found.first, place, side="right") - 1
                left = np.zeros((batch.num_rows, directions.shape[1]))
                np.add.at(left, row, weight[at, None] * directions[at])
                np.add.at(total, at, weight[at, None] * left[row])
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["term", "x"])

        summed = passages.select("text").mapInArrow(product, "term long, x array<double>").select("term", F.posexplode("x").alias("i", "x")).groupBy("term", "i").agg(F.sum("x").alias("x"))
        result = np.zeros_like(directions)
        for r in summed.collect():
            result[r["term"], r["i"]] = r["x"]
        return np.linalg.qr(result)[0]

    start = np.random.default_rng(7).standard_normal((len(terms), min(rank, len(terms))))
    return apply(apply(start)).astype(np.float32)


def common_subsequence(item: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence; the bits of one number hold a whole row of the table."""
    places: dict[int, int] = {}
    for i, term in enumerate(item):
        places[term] = places.get(term, 0) | (1 << i)
    row = full = (1 << len(item)) - 1
    for term in passage:
        if same := row & places.get(term, 0):
            row = ((row + same) | (row - same)) & full
    return len(item) - row.bit_count()


def is_leak(item: Item, passage: list[int]) -> float:
    """Share of the item's words that the passage has in order, if that makes it a leak; else 0."""
    share = common_subsequence(item.terms, passage) / len(item.terms)
    answered = share >= PART and common_subsequence(item.answer, passage) == len(item.answer)
    return share if share >= WHOLE or answered else 0.0


def signs_of(items: list[Item], telling: list[list[int]], count: dict[int, int]) -> Signs:
    """Two sets of rare words per item, one for each way to be a leak.

    A passage with most of the item's words lacks only a few, so of a few more of the rarest
    words some must be there, and none is missed.  One with half of the words and the answer must
    hold a quarter of the telling terms, as common words alone stand in order in many texts.
    """
    entries, sets = [], []
    for i, (item, chosen) in enumerate(zip(items, telling, strict=True)):
        missing, rarest = len(item.terms) - math.ceil(WHOLE * len(item.terms)), sorted(set(item.terms), key=count.__getitem__)
        most = max(1, min(SURE, len(rarest) - missing))
        for terms, least in ((rarest[: missing + most], most), (chosen, min(len(chosen), max(2, len(chosen) // 4)))):
            entries += [(t, len(sets)) for t in terms]
            sets.append((i, least, len(item.terms) + STRIDE))
    term, number = (np.array(x, kind) for x, kind in zip(zip(*sorted(entries), strict=True), (np.uint64, np.int64), strict=True))
    terms, first = np.unique(term, return_index=True)
    return Signs(terms, np.append(first, len(term)), number, *np.array(sets, np.int64).T)


def sure_places(signs: Signs, known: Lookup, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places in the texts from which on enough rare words of an item stand close together, and the item."""
    place, term = known(found.key)
    each = np.diff(signs.first)[term]
    entry = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(signs.first[term], each)
    size = np.int64(len(found.key) + 1)
    both = np.sort(signs.sets[entry] * size + np.repeat(place, each))
    number, place = both // size, both % size
    last = np.arange(len(both)) + signs.least[number] - 1
    inside = np.flatnonzero(last < len(both))
    number, start, end = number[inside], place[inside], both[last[inside]] - number[inside] * size
    text_end = found.first[np.searchsorted(found.first, start, side="right")]
    full = end < np.minimum(start + signs.reach[number], text_end)
    return start[full], signs.item[number[full]]


def near_windows(index: Index, known: Lookup, found: Words, fewest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start that lie near an item in the latent space, and the item."""
    place, term = known(found.key)
    if not len(place):
        return place, place
    text = np.searchsorted(found.first, place, side="right") - 1
    # number the strides of all texts, with a free number between two texts
    stride = (found.first[text] // STRIDE + 2 * text) + (place - found.first[text]) // STRIDE
    number, first = np.unique(stride, return_index=True)
    single, hits = np.add.reduceat(index.places[term], first), np.diff(np.append(first, len(place)))
    follows = np.flatnonzero(np.diff(number) == 1)
    vector, held = single.copy(), hits.copy()
    vector[follows] += single[follows + 1]
    held[follows] += hits[follows + 1]
    full = held >= fewest
    start = (place[first] - (place[first] - found.first[text[first]]) % STRIDE)[full]
    window, item = np.nonzero(unit(vector[full]) @ index.items.T >= NEAR)
    return start[window], item


def search(texts: DataFrame, items: list[Item], index: Index, signs: Signs) -> DataFrame:
    """Pairs of a text (id, text) and an item of which it holds a passage, with the share of the item that is there."""

    fewest = min(3, *(len(set(item.terms)) for item in items))  # telling terms of a window that can hold half an item
    size = np.array([len(item.terms) for item in items])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rare = Lookup(index.terms), Lookup(signs.terms)
        for batch in batches:
            for part in pieces(batch, "text"):
                found, ids, best = terms_of(part.column("text")), part.column("id").to_numpy(), {}
                near, near_item = near_windows(index, known, found, fewest)
                sure, sure_item = sure_places(signs, rare, found)
                start = np.concatenate((near - size[near_item], sure - size[sure_item] - STRIDE))
                end = np.concatenate((near + size[near_item] + 2 * STRIDE, sure + size[sure_item] + STRIDE))
                text = np.searchsorted(found.first, np.concatenate((near, sure)), side="right") - 1
                start, end = np.maximum(start, found.first[text]), np.minimum(end, found.first[text + 1])
                for t, i, a, b in zip(*(x.tolist() for x in (text, np.concatenate((near_item, sure_item)), start, end)), strict=True):
                    if best.get((t, i), 0) < 1:
                        best[t, i] = max(best.get((t, i), 0), is_leak(items[i], found.key[a:b].tolist()))
                leaked = [(int(ids[t]), items[i].id, share) for (t, i), share in best.items() if share]
                if leaked:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*leaked, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["id", "item_id", "share"])

    return texts.mapInArrow(look, "id long, item_id long, share double")


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every pair of a document and a benchmark item (item_id, text) that it holds, verbatim or reworded.

    Returns ``id_col``, ``item_id`` and ``share``, the part of the item's words found in order.
    Items without words and empty or null texts give no pair.  Ids are integers; other columns are
    ignored.  Items are searched for in blocks, so that a block's index fits into each task.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    passages = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").filter("id is not null and text is not null").dropDuplicates()
    blocks = -(-passages.count() // ITEMS_AT_ONCE)
    result = None
    for block in range(blocks):
        own = passages.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        items = read_items(own.collect())
        if not items:
            continue
        terms = np.unique(np.array([t for item in items for t in item.terms], np.uint64))
        counts, total = term_counts(texts, terms)
        count = dict(zip(terms.tolist(), counts.tolist(), strict=True))
        telling = [sorted(set(item.terms), key=count.__getitem__)[: max(TELLING, len(set(item.terms)) // 2)] for item in items]
        terms = np.unique(np.array([t for chosen in telling for t in chosen], np.uint64))
        weight = np.log((total + 1) / (np.array([count[t] for t in terms.tolist()]) + 1)).astype(np.float32)
        places = weight[:, None] * latent_space(own, terms, weight)
        known = Lookup(terms)
        directions = unit(np.array([places[known(np.array(item.terms, np.uint64))[1]].sum(0) for item in items], np.float32))
        found = search(texts, items, Index(terms, places, directions), signs_of(items, telling, count))
        result = found if result is None else result.union(found)
    if result is None:
        result = docs.sparkSession.createDataFrame([], "id long, item_id long, share double")
    return result.groupBy(F.col("id").alias(id_col), "item_id").agg(F.max("share").alias("share"))
