"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from pageprofile.llm import ranked_search

DOCS = "text string, doc_id long, score double, rank int"


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def scored(docs, queries, most=20):
    """Every query's best documents."""
    held = [(i, Counter(terms(text))) for text, i, *_ in docs]
    count, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding, rows = Counter(t for _, c in held for t in c), []
    for item, text in queries:
        scores = []
        for i, c in held:
            score = 0
            for t in terms(text):
                if c[t]:
                    size = 75 + 25 * c.total() * count // length
                    score += math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * size))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return rows


def found(spark, docs, queries):
    got = ranked_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id long, text string"))
    return sorted(tuple(r) for r in got.collect())


def test_ranks_and_scores_are_those_of_plain_scoring(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["été", "Éa", "x1y"]
    text = lambda n: draw.choice(" -.\n").join(draw.choices(words, weights=range(1, 64), k=n))
    docs = [(text(draw.randint(1, 60)).upper() if i % 9 == 0 else text(draw.randint(1, 60)), i, 0.5, 1) for i in range(300)]
    docs += [(docs[3][0], 1000 + i, None, None) for i in range(30)]  # equal texts: ties go by id
    docs += [(None, 2000, None, None), ("", 2001, None, None), ("... ", 2002, None, None), ("w1 " * 100_000, 2003, None, None)]
    shared = " ".join(words[5:12])
    queries = [(i, f"{shared} {text(5)} {shared if i % 2 else ''}") for i in range(12)] + [(50, docs[3][0]), (51, "unheard of"), (52, "w1 w1 w1")]
    assert found(spark, docs, queries) == sorted(scored(docs, queries))


def test_odd_queries_and_tables(spark):
    docs = [("one two", 1, None, None), ("two three", 2, None, None)]
    assert found(spark, docs, [(1, None), (2, ""), (None, "two"), (3, "--")]) == []
    assert found(spark, docs, [(1, "three"), (1, "three")]) == scored(docs, [(1, "three")])
    assert found(spark, docs, [(1, "one"), (1, "three")]) == scored(docs, [(1, "one three")])
    assert found(spark, [], [(1, "one")]) == []
    assert found(spark, docs, []) == []


def test_shared_terms_are_added_up_once():
    queries = [[0, 1, 2, 3, 9], [0, 1, 2, 3, 8], [0, 1, 2, 3, 3]]
    plan = ranked_search.share(queries, 10)
    assert plan.nodes == 13  # two pairs and their sum
    value = np.arange(1, 11)
    got = ranked_search.query_scores(plan, np.arange(10), np.zeros(10, int), value, 1)
    assert got[:, 0].tolist() == [sum(value[t] for t in query) for query in queries]
