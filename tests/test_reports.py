"""Approximate metrics within their stated error, and the experiment reports against the per-run metrics."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from pageprofile import jobs
from pageprofile.operators import cleaning, fetch_log
from pageprofile.schemas import FEATURE_COLUMNS
from pageprofile.sources.tables import read_table


def rank_ok(values: list, q: float, got: float) -> bool:
    """``got`` is an observed value whose 1-based rank range overlaps [(q-0.01)n, (q+0.01)n]."""
    xs = sorted(values)
    n = len(xs)
    if got not in xs:
        return False
    lo = xs.index(got) + 1
    hi = n - xs[::-1].index(got)
    return hi >= (q - 0.01) * n and lo <= (q + 0.01) * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_urls_within_five_percent(spark, request, which):
    log = read_table(spark, request.getfixturevalue(which), "fetch_attempts")
    got = {r["run_id"]: r for r in fetch_log.approx_distinct_urls(log).collect()}
    rows = log.select("run_id", "url").collect()
    for run in got:
        urls = [r["url"] for r in rows if r["run_id"] == run]
        exact = len(set(urls))
        assert abs(got[run]["approx_urls"] - exact) <= 0.05 * exact
        assert got[run]["attempts"] == len(urls)


def test_elapsed_percentiles_rank_rule(spark, sf001):
    log = read_table(spark, sf001, "fetch_attempts")
    unique = {r["attempt_id"]: r for r in log.collect()}
    got = fetch_log.approx_elapsed_percentiles(log).collect()
    for r in got:
        vals = [a["elapsed_s"] for a in unique.values() if a["run_id"] == r["run_id"] and a["elapsed_s"] is not None]
        assert r["n"] == len(vals)
        assert rank_ok(vals, 0.5, r["p50"]) and rank_ok(vals, 0.95, r["p95"])


def test_feature_quantiles_rank_rule(spark, sf001):
    clean = cleaning.clean_features(read_table(spark, sf001, "feature_store"))
    rows = clean.collect()
    for r in cleaning.approx_feature_quantiles(clean).collect():
        vals = [x[r["feature"]] for x in rows]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vals, q, r[col])


def test_describe_uses_sample_deviation(spark, sf001):
    clean = cleaning.clean_features(read_table(spark, sf001, "feature_store"))
    rows = clean.collect()
    got = {r["feature"]: r for r in cleaning.describe_features(clean).collect()}
    for c in FEATURE_COLUMNS:
        x = np.array([r[c] for r in rows])
        assert got[c]["n"] == len(x)
        assert got[c]["stddev"] == pytest.approx(x.std(ddof=1))
        assert (got[c]["min"], got[c]["max"]) == (x.min(), x.max())


def test_experiment_report_agrees_with_run_metrics(spark, sf001):
    report = {r["run_id"]: r for r in jobs.experiment_report(spark, sf001).collect()}
    stats = {r["run_id"]: r for r in jobs.extraction_stats(spark, sf001).collect()}
    timing = {r["run_id"]: r for r in jobs.throughput_stats(spark, sf001).collect()}
    cmp = {r["run_id"]: r for r in jobs.compare_variants(spark, sf001).collect()}
    runs = read_table(spark, sf001, "crawl_runs").collect()
    assert set(report) == {r["run_id"] for r in runs}
    for run_id, r in report.items():
        assert r["total"] == stats[run_id]["total"]
        assert r["failure_rate"] == pytest.approx(stats[run_id]["failure_rate"])
        assert r["total_time"] == pytest.approx(timing[run_id]["total_time"])
        if run_id == r["baseline_run_id"]:
            assert r["failure_rate_diff"] is None and r["throughput_ratio"] is None
        else:
            assert r["failure_rate_diff"] == pytest.approx(cmp[run_id]["failure_rate_diff"])


def test_metrics_report_json_keyed_by_arm(spark, sf001):
    runs = read_table(spark, sf001, "crawl_runs").collect()
    stats = {r["run_id"]: r for r in jobs.extraction_stats(spark, sf001).collect()}
    for r in jobs.write_metrics_report(spark, sf001).collect():
        doc = json.loads(r["report_json"])
        arms = {x["arm"] for x in runs if x["experiment"] == r["experiment"]}
        assert set(doc) == arms and r["n_arms"] == len(arms)
        for arm, values in doc.items():
            run_ids = sorted(x["run_id"] for x in runs if x["experiment"] == r["experiment"] and x["arm"] == arm)
            assert [v["run_id"] for v in values] == run_ids
            assert [v["total"] for v in values] == [stats[run_id]["total"] for run_id in run_ids]
            assert all("pages_per_minute" in v for v in values)


def test_late_rows_and_topk(spark, odd):
    top = jobs.url_fetch_topk(spark, odd).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["attempts"] >= b["attempts"] for a, b in zip(top, top[1:]))
    late = jobs.late_log_rows(spark, odd).collect()
    assert all(0 <= r["late"] <= r["attempts"] for r in late)
    assert all(r["max_delay_s"] is None or not math.isnan(r["max_delay_s"]) for r in late)
