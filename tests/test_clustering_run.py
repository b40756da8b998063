"""Laws of the analysis jobs whose fits are not fixed: what must hold for any clustering they choose."""

from __future__ import annotations

import numpy as np
import pytest

from pageprofile import jobs
from pageprofile.operators import kmeans as km
from pageprofile.operators import profiles
from pageprofile.operators.cleaning import clean_features, clean_records
from pageprofile.plans import clustering as cl
from pageprofile.schemas import FEATURE_COLUMNS
from pageprofile.sources.tables import read_table
from tests.test_kmeans import brute_kmeans, brute_silhouette


def test_analysis_of_a_single_page(spark, sf001, scratch):
    run = cl.clustering_run(clean_features(read_table(spark, sf001, "feature_store")).limit(1), f"{scratch}/one", range(2, 4))
    assert run.best_k is None and run.profiles.count() == 0


def test_both_arms_of_the_scaling_comparison(spark, sf001):
    pages = clean_features(read_table(spark, sf001, "feature_store")).collect()
    raw, keys = np.array([[p[c] for c in FEATURE_COLUMNS] for p in pages]), [p["url_hash"] for p in pages]
    arms = {"unscaled": raw, "scaled": (raw - raw.mean(0)) / raw.std(0, ddof=1)}
    got = {(r["arm"], r["k"]): r for r in jobs.compare_scaling(spark, sf001).collect()}
    assert got.keys() == {(arm, k) for arm in arms for k in range(2, 6)}
    for arm, x in arms.items():
        scores = {}
        for k in range(2, 6):
            _, near, distance = brute_kmeans(keys, x, k)
            r, scores[k] = got[arm, k], brute_silhouette(x, near)
            assert r["silhouette"] == pytest.approx(scores[k]) and r["wssse"] == pytest.approx(distance.sum())
            assert r["sizes"] == [n for n in np.bincount(near) if n]
        assert [k for k in scores if got[arm, k]["is_best"]] == [min(scores, key=lambda k: (-scores[k], k))]


def test_fitted_sweep_and_new_pages(spark, sf001):
    store = read_table(spark, sf001, "feature_store")
    total = clean_features(store).count()
    for r in cl.sweep_k_fitted(store, range(2, 5)).collect():
        assert sum(r["cluster_sizes"].values()) == total and -1 <= r["silhouette"] <= 1 and r["wssse"] > 0
    again = {r["url_hash"]: r["cluster"] for r in cl.cluster_new_pages(store, store).collect()}
    assert again == {r["url_hash"]: r["cluster"] for r in cl.assignments(cl.canonical_clustering(store)).collect()}
    result, scaler = cl.canonical_clustering(store), km.fit_scaler(clean_features(store))
    fresh = jobs.cluster_new_pages(spark, sf001).collect()
    pages = {r["url_hash"]: r for r in clean_features(jobs.extract_page_features(spark, sf001)).collect()}
    assert len(fresh) == len(pages)
    for r in fresh:
        x = [(pages[r["url_hash"]][c] - m) / s for c, m, s in zip(FEATURE_COLUMNS, scaler.means, scaler.sds, strict=True)]
        assert r["cluster"] == ((np.array(result.centres) - x) ** 2).sum(1).argmin()
