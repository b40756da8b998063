"""Near vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from pageprofile.llm import vector_dedup

SCHEMA = "label int, embedding array<float>, vec_id long, copies string, cell int"


def all_pairs(rows, least=0.98):
    """Links and smallest reachable id of each row, from the cosine of every two rows."""
    held = [(i, label, np.array(v, float)) for label, v, i, *_ in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    near = {i: set() for _, _, i, *_ in rows}
    for i, label, v in held:
        for j, other, w in held:
            if i != j and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                near[i].add(j)
    low = {i: i for i in near}
    for _ in near:
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in near}
    return {i: (len(near[i]), low[i], low[i] == i) for i in near}


def found(spark, rows):
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA))
    return {r[0]: tuple(r)[1:] for r in got.collect()}


def test_groups_of_near_vectors_are_found_as_by_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)  # so that the large group is cut
    rng, rows = np.random.default_rng(3), []
    for size in [1] * 60 + [5] * 20 + [150]:
        centre = rng.standard_normal(16)
        for _ in range(size):
            row = centre + rng.standard_normal(16) * 0.11 * (size > 1)
            rows.append((int(size == 150 or rng.integers(3)), [float(np.float32(x)) for x in row], 7 * len(rows) % 311 + 1000 * len(rows), "x", 1))
    want, got = all_pairs(rows), found(spark, rows)
    assert got.keys() == want.keys()
    links = sum(n for n, _, _ in want.values())
    assert links > 1000
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.99 * links


def test_odd_vectors_are_linked_with_nothing(spark):
    up = [1.0, 2.0, 3.0]
    rows = [
        (1, up, 5, None, None), (1, up, 3, None, None), (1, [2.0, 4.0, 6.0], 9, None, None), (2, up, 1, None, None), (None, up, 2, None, None),
        (1, None, 10, None, None), (1, [], 11, None, None), (1, [0.0, 0.0, 0.0], 12, None, None), (1, [1.0, None, 3.0], 13, None, None),
        (1, [1.0, float("nan"), 3.0], 14, None, None), (1, [float("inf"), 2.0, 3.0], 15, None, None), (1, [1.0, 2.0, 3.0, 0.0], 16, None, None), (1, [1e-30, 2e-30, 3e-30], 17, None, None),
    ]
    got = found(spark, rows)
    assert {i: n for i, (n, _, _) in got.items() if n} == {3: 3, 5: 3, 9: 3, 17: 3}
    assert {got[i][1] for i in (3, 5, 9, 17)} == {3}
    assert sum(kept for _, _, kept in got.values()) == len(rows) - 3


def test_repeated_rows_stay_and_an_empty_table_gives_none(spark):
    got = vector_dedup.near_vectors(spark.createDataFrame([(1, [1.0, 2.0], 4, "", 0)] * 3, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(4, 2, 4, True)] * 3
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
