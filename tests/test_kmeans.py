"""Deterministic k-means, silhouette and profiles against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageprofile.operators import kmeans as km
from pageprofile.operators import profiles
from pageprofile.operators.cleaning import clean_features
from pageprofile.plans import clustering as cl
from pageprofile.schemas import FEATURE_COLUMNS
from pageprofile.sources.tables import read_table


def brute_kmeans(keys, x, k, steps=10):
    order = np.argsort(np.array(keys, dtype=object))
    centres = []
    for i in order:
        v = tuple(x[i])
        if v not in centres:
            centres.append(v)
        if len(centres) == k:
            break
    c = np.array(centres, dtype=float)

    def nearest(c):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        return d.argmin(axis=1), d.min(axis=1)

    for _ in range(steps):
        lab, _ = nearest(c)
        for j in range(len(c)):
            members = x[lab == j]
            if len(members):
                c[j] = members.mean(axis=0)
    lab, dist = nearest(c)
    return c, lab, dist


def brute_silhouette(x, lab):
    ids = sorted(set(lab))
    if len(ids) < 2:
        return None
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        n = own.sum()
        if n == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (n - 1)
        b = min(d[i, lab == j].mean() for j in ids if j != lab[i])
        s.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(s))


def points_of(spark, tables_dir):
    store = read_table(spark, tables_dir, "feature_store")
    points, _ = cl.scaled_points(store)
    rows = points.select("url_hash", *km.VEC).collect()
    keys = [r["url_hash"] for r in rows]
    x = np.array([[r[v] for v in km.VEC] for r in rows], dtype=float)
    return points, keys, x


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_canonical_clustering_matches_brute_force(spark, request, which):
    points, keys, x = points_of(spark, request.getfixturevalue(which))
    result = km.deterministic_kmeans(points, 4)
    centres, lab, dist = brute_kmeans(keys, x, 4)
    assert np.allclose(np.array(result.centres), centres, rtol=1e-9, atol=1e-9)
    got = {r["url_hash"]: (r["cluster"], r["sq_distance"]) for r in result.assigned.collect()}
    for key, j, d in zip(keys, lab, dist):
        assert got[key][0] == j
        assert got[key][1] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_silhouette_and_wssse_match_brute_force(spark, sf001):
    points, keys, x = points_of(spark, sf001)
    ev = km.evaluate(km.deterministic_kmeans(points, 3))
    _, lab, dist = brute_kmeans(keys, x, 3)
    assert ev.silhouette == pytest.approx(brute_silhouette(x, lab), rel=1e-7)
    assert ev.wssse == pytest.approx(dist.sum(), rel=1e-9)
    assert sum(ev.sizes.values()) == len(keys)


def test_sweep_equals_one_clustering_per_k(spark, sf001):
    points, _, _ = points_of(spark, sf001)
    together = km.evaluate_many(points, km.lloyd_many(points, [2, 3, 5]))
    for ev in together:
        alone = km.evaluate(km.deterministic_kmeans(points, ev.k))
        assert ev.sizes == alone.sizes
        assert ev.silhouette == pytest.approx(alone.silhouette, rel=1e-9)
        assert ev.wssse == pytest.approx(alone.wssse, rel=1e-9)


def test_duplicates_single_point_cluster_and_one_cluster(spark):
    # made-up points: a duplicated vector, a far single point, and a constant slot
    rows = [
        ("a", 0.0, 1.0), ("b", 0.0, 1.0), ("c", 0.1, 1.0), ("d", 0.2, 1.0), ("e", 50.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "url_hash STRING, v0 DOUBLE, v1 DOUBLE")
    for j in range(2, km.DIM):
        df = df.withColumn(f"v{j}", df["v1"] * 0.0)
    res = km.deterministic_kmeans(df, 3)
    # starts skip the duplicate of a: a, c, d
    ev = km.evaluate(res)
    assert sum(ev.sizes.values()) == 5
    x = np.array([[r[v] for v in km.VEC] for r in df.orderBy("url_hash").collect()])
    _, lab, _ = brute_kmeans(["a", "b", "c", "d", "e"], x, 3)
    assert ev.silhouette == pytest.approx(brute_silhouette(x, lab), rel=1e-9)
    same = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0)], "url_hash STRING, v0 DOUBLE, v1 DOUBLE")
    for j in range(2, km.DIM):
        same = same.withColumn(f"v{j}", same["v1"])
    one = km.evaluate(km.deterministic_kmeans(same, 2))
    assert one.silhouette is None
    assert one.sizes == {0: 2}


def test_standardize_constant_column_gives_zero(spark):
    rows = [(f"h{i}", "u", "t", 1000.0 + i, 3.0, float(i), 1.0, 0.0, 0.0) for i in range(5)]
    clean = spark.createDataFrame(rows, "url_hash STRING, url STRING, title STRING, " + ", ".join(
        f"{c} DOUBLE" for c in FEATURE_COLUMNS))
    scaled = km.standardize_features(clean).collect()
    for r in scaled:
        assert r["scaled"][1] == 0.0 and r["scaled"][5] == 0.0
    col0 = np.array([r["scaled"][0] for r in scaled])
    assert col0.mean() == pytest.approx(0.0, abs=1e-12)
    assert col0.std(ddof=1) == pytest.approx(1.0)


def test_label_rules_are_strict_and_ordered(spark):
    means = [(0, 10000.0, 31.0, 0.0), (1, 3000.0, 9.0, 0.0), (2, 2999.0, 9.0, 11.0), (3, 10001.0, 31.0, 0.0),
             (4, 5000.0, 15.0, 11.0), (5, 5000.0, 21.0, 0.0), (6, 5000.0, 20.0, 10.0)]
    df = spark.createDataFrame(means, "cluster INT, page_length_chars DOUBLE, num_references DOUBLE, "
                               "num_infobox_rows DOUBLE")
    got = {r["cluster"]: r["label"] for r in profiles.label_clusters(df).collect()}
    assert got == {
        0: "medium_well_referenced", 1: "general", 2: "short_low_structure", 3: "long_well_referenced",
        4: "infobox_heavy", 5: "medium_well_referenced", 6: "general",
    }


def test_best_k_tie_goes_to_smaller_k(spark):
    sweep = spark.createDataFrame(
        [(2, 0.5, 1.0, {0: 1}), (3, 0.7, 1.0, {0: 1}), (4, 0.7, 1.0, {0: 1}), (5, None, 1.0, {0: 1})],
        cl.SWEEP_SCHEMA,
    )
    assert cl.best_k(sweep).first().asDict() == {"best_k": 3, "silhouette": 0.7}
    nulls = spark.createDataFrame([(2, None, 1.0, {0: 1})], cl.SWEEP_SCHEMA)
    assert cl.best_k(nulls).first().asDict() == {"best_k": None, "silhouette": None}


def test_cluster_report_and_exemplars(spark, sf001):
    store = read_table(spark, sf001, "feature_store")
    assigned = cl.canonical_clustering(store, 4).assigned
    rep = {r["cluster"]: r for r in profiles.cluster_report(assigned).collect()}
    ex = profiles.cluster_exemplars(assigned).collect()
    members = {}
    for r in assigned.select("cluster", "url", "url_hash", "title").collect():
        members.setdefault(r["cluster"], []).append(r)
    assert sum(r["size"] for r in rep.values()) == clean_features(store).count()
    for c, rows in members.items():
        first = sorted(rows, key=lambda r: (r["url"].encode(), r["url_hash"]))[:3]
        assert [r["title"] for r in first] == rep[c]["examples"]
        assert [e["url"] for e in sorted((e for e in ex if e["cluster"] == c), key=lambda e: e["rank"])] == [
            r["url"] for r in first
        ]


def test_mllib_fit_laws(spark, sf001):
    store = read_table(spark, sf001, "feature_store")
    centres, model = cl.kmeans_fit(store, 2)
    rows = centres.collect()
    n = clean_features(store).count()
    assert sum(r["size"] for r in rows) == n
    assert len(rows) <= 2
    points, _ = cl.scaled_points(store)
    lo = points.agg(*[F.min(v) for v in km.VEC]).first()
    hi = points.agg(*[F.max(v) for v in km.VEC]).first()
    for r in rows:
        for j, v in enumerate(r["centre"]):
            assert lo[j] - 1e-9 <= v <= hi[j] + 1e-9


def test_page_type_shares_cover_every_page(spark, sf001):
    store = read_table(spark, sf001, "feature_store")
    assigned = cl.canonical_clustering(store, 4).assigned
    shares = profiles.page_type_shares(assigned).collect()
    report = profiles.cluster_report(assigned).collect()
    assert sum(r["pages"] for r in shares) == clean_features(store).count()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    by_label = {}
    for r in report:
        by_label.setdefault(r["label"], []).append(r["size"])
    assert {r["label"]: (r["clusters"], r["pages"]) for r in shares} == {
        k: (len(v), sum(v)) for k, v in by_label.items()
    }
