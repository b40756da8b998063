"""Ranked search of all documents for many queries at once.

The queries are known before the search, and many of them share words.  Sets of terms that
several queries share are mined first: pairs of neighbours (each query has its terms in
the same order, the most shared first) become a node, pairs of nodes a larger one, until no
pair is left that two queries share.  The result is a graph in which a query is the sum of a few
nodes.  For each document the scores of single terms are added up along this graph, so a
shared set of terms is evaluated once, however many queries hold it.

Texts are read once.  What is kept of a document are its length and how often it holds each
query term; collection statistics and scores are worked out from that.  All scores are integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored
from pageprofile.llm.text_arrays import pieces, prefix_hashes, span_hashes, split_spans, text_bytes

BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
BEST = 20
QUERY_BYTES = 1 << 25  # query text that is searched for at once, as its graph goes to every task
CELLS = 1 << 22  # partial scores that a task holds at once
GROUPS = 256


class Plan(NamedTuple):
    """Nodes of the sharing graph: first one per term, then level by level the sums of two earlier nodes."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray  # nodes that make up each query, one query after the other
    first: np.ndarray  # where each query's nodes begin
    nodes: int


def share(queries: list[list[int]], terms: int) -> Plan:
    """The sharing graph of queries that are lists of terms, repeats included; none may be empty."""
    popular = Counter(t for query in queries for t in set(query))
    left, levels, nodes = [sorted(query, key=lambda t: (-popular[t], t)) for query in queries], [], terms
    while True:
        seen = Counter(pair for query in left for pair in set(pairwise(query)))
        made: dict[tuple[int, int], int] = {}
        for q, query in enumerate(left):
            merged, i = [], 0
            while i < len(query):
                pair = tuple(query[i : i + 2])
                if seen[pair] > 1:
                    merged.append(made.setdefault(pair, nodes + len(made)))
                    i += 2
                else:
                    merged.append(query[i])
                    i += 1
            left[q] = merged
        if not made:
            size = [len(query) for query in left]
            return Plan(levels, np.array([n for query in left for n in query], np.int64), np.cumsum([0, *size[:-1]]), nodes)
        levels.append(tuple(np.array(list(made), np.int64).T))
        nodes += len(made)


def query_scores(plan: Plan, term: np.ndarray, doc: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
    """Scores (queries x documents) from what each term adds to each document that holds it."""
    total = np.zeros((plan.nodes, docs), np.int64)
    total[term, doc] = value
    node = plan.nodes - sum(len(a) for a, _ in plan.levels)
    for a, b in plan.levels:
        total[node : node + len(a)] = total[a] + total[b]
        node += len(a)
    return np.add.reduceat(total[plan.parts], plan.first, axis=0)


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms (letters and digits, A-Z as a-z) of all texts, and where each text's begin."""
    flat, at = text_bytes(texts)
    start, end = split_spans(flat, at, BREAKS)
    run, down = prefix_hashes(flat, lower=True)
    return span_hashes(run, down, start, end), np.searchsorted(start, at)


def occurrences(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per text (id, text) with a term: its number of terms, which of ``terms`` (ascending) it holds, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 20, bool)
        maybe[terms & np.uint64(len(maybe) - 1)] = True
        for batch in batches:
            for part in pieces(batch, "text"):
                key, first = terms_of(part.column("text"))
                place = np.flatnonzero(maybe[key & np.uint64(len(maybe) - 1)])
                number = np.minimum(np.searchsorted(terms, key[place]), len(terms) - 1)
                known = terms[number] == key[place]
                text = np.searchsorted(first, place[known], side="right") - 1
                pair, times = np.unique(text * len(terms) + number[known], return_counts=True)
                ends = np.searchsorted(pair // len(terms), np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pair % len(terms), times)]
                rows = pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(first).astype(np.int64)), *lists], ["id", "n", "terms", "times"])
                yield rows.filter(pa.array(np.diff(first) > 0))

    return texts.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def best_documents(found: DataFrame, plan: Plan, weight: np.ndarray, docs: int, length: int, most: int) -> DataFrame:
    """At least the ``most`` best documents of every query, as ``query``, ``id`` and ``score``, some from each task."""
    queries = len(plan.first)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, floor = np.zeros((3, 0), np.int64), np.ones(queries, np.int64)  # query, score, id
        at_once = max(1, CELLS // (plan.nodes + len(plan.parts)))
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                lists, ids = part.column("terms"), part.column("id").to_numpy()
                term, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
                size = 75 + 25 * part.column("n").to_numpy() * docs // length
                score = query_scores(plan, term, doc, weight[term] * (1_000_000_000 * times // (1000 * times + 12 * size[doc])), len(ids))
                query, column = np.nonzero(score >= floor[:, None])
                best = np.concatenate((best, (query, score[query, column], ids[column])), axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                begin = np.searchsorted(best[0], np.arange(queries))
                place = np.arange(best.shape[1]) - begin[best[0]]
                full = place == most - 1
                floor[best[0, full]] = best[1, full]
                best = best[:, place < most]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "score", "id"])

    return found.select("id", "n", "terms", "times").mapInArrow(rate, "query long, score long, id long")


def search(docs: DataFrame, queries: DataFrame, most: int = BEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``most`` documents that match each query (item_id, text) best.

    Returns ``item_id``, ``rank`` from 1, ``id_col`` and ``score``.  A rare term weighs more, its
    repeats add less and less, and long documents count for less; a term that a query repeats
    counts as often.  Documents of equal score follow by id, and those without a term of the query
    are left out.  Texts that are null or empty match nothing.  Repeated queries count once; of those with
    one id but different texts, all texts together are the query.  A repeated document takes a rank
    for each row.  Ids are integers; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col("item_id").cast("long").alias("item"), "text").filter("item is not null and text is not null").distinct()
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    ranked = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").toArrow()
        key, first = terms_of(rows.column("text").combine_chunks())
        terms, number = np.unique(key, return_inverse=True)
        by_item: dict[int, list[int]] = {}
        for item, a, b in zip(rows.column("item").to_pylist(), first[:-1], first[1:], strict=True):
            by_item.setdefault(item, []).extend(number[a:b].tolist())
        items = {item: held for item, held in by_item.items() if held}
        if not items:
            continue
        found = stored(occurrences(texts, terms), "query-terms")
        count, length = found.agg(F.count("*"), F.sum("n")).first()
        if not count:
            continue
        holding = np.zeros(len(terms), np.int64)
        held = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")).toArrow()
        holding[held.column("term").to_numpy()] = held.column("docs").to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        best = best_documents(found, share(list(items.values()), len(terms)), weight, count, length, most)
        names = spark.createDataFrame(list(enumerate(items)), "query long, item_id long")
        best = best.join(names, "query").select("item_id", "id", "score")
        ranked = best if ranked is None else ranked.union(best)
    if ranked is None:
        ranked = spark.createDataFrame([], "item_id long, id long, score long")
    order = [F.desc("score"), F.asc("id")]
    # many tasks send their best, so these are thinned out in groups first
    thinned = ranked.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(GROUPS))).withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "_group").orderBy(*order))).filter(F.col("rank") <= most)
    top = thinned.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= most)
    return top.select("item_id", "rank", F.col("id").alias(id_col), "score")
