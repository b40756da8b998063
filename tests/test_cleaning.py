"""Cleaning steps and run counters on small made-up rows with the awkward values."""

from __future__ import annotations

import datetime as dt
import math

from pageprofile.operators import cleaning, fetch_log
from pageprofile.sources import feature_lines as fl


def test_cast_fill_filter_edge_values(spark):
    # made-up export lines: lengths 100, 101, null, 'n/a', NaN text and absent
    lines = [
        (1, 1, '{"url_hash": "a", "page_length_chars": 100}'),
        (1, 2, '{"url_hash": "b", "page_length_chars": 101}'),
        (1, 3, '{"url_hash": "c", "page_length_chars": null}'),
        (1, 4, '{"url_hash": "d", "page_length_chars": "n/a"}'),
        (1, 5, '{"url_hash": "e", "page_length_chars": "NaN"}'),
        (1, 6, '{"url_hash": "f"}'),
    ]
    df = spark.createDataFrame(lines, "batch_id BIGINT, line_no BIGINT, line STRING")
    casts = {r["line_no"]: r for r in fl.cast_features(df).collect()}
    assert casts[4]["malformed"] == 1 and casts[3]["malformed"] == 0 and casts[6]["malformed"] == 0
    filled = cleaning.fill_null_features(fl.cast_features(df).drop("malformed"))
    values = {r["line_no"]: r["page_length_chars"] for r in filled.collect()}
    assert values[3] == 0.0 and values[4] == 0.0 and values[6] == 0.0 and math.isnan(values[5])
    kept = sorted(r["line_no"] for r in cleaning.filter_short_pages(filled).collect())
    assert kept == [2, 5]  # 101, and NaN which sorts above every number


def test_clean_features_drops_short_and_null_lengths(spark):
    cols = ("url_hash STRING, url STRING, title STRING, page_length_chars BIGINT, num_sections BIGINT, "
            "num_references BIGINT, num_categories BIGINT, num_images BIGINT, num_infobox_rows BIGINT")
    rows = [("a", "u", "t", 100, 1, 1, 1, 1, 1), ("b", "u", "t", 101, None, 2, 3, 4, 5), ("c", "u", "t", None, 1, 1, 1, 1, 1)]
    clean = cleaning.clean_features(spark.createDataFrame(rows, cols)).collect()
    assert [r["url_hash"] for r in clean] == ["b"]
    assert clean[0]["num_sections"] == 0.0


def test_run_without_attempts_has_zero_rates(spark):
    runs = spark.createDataFrame(
        [(1, "e", "a"), (2, "e", "b")], "run_id BIGINT, experiment STRING, arm STRING"
    )
    t = dt.datetime(2026, 1, 1)
    attempts = spark.createDataFrame(
        [(10, 1, "u", t, t, "timeout", None, 2.0), (10, 1, "u", t, t, "timeout", None, 2.0), (11, 1, "v", t, t, None, None, None)],
        "attempt_id BIGINT, run_id BIGINT, url STRING, started_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, "
        "status STRING, empty_field BOOLEAN, elapsed_s DOUBLE",
    )
    stats = {r["run_id"]: r for r in fetch_log.extraction_stats(attempts, runs).collect()}
    assert stats[2]["total"] == 0 and stats[2]["failure_rate"] == 0.0 and stats[2]["success_rate"] == 0.0
    # a copy counts once, a timeout is also a failure, a null status counts in the total only
    assert (stats[1]["total"], stats[1]["failures"], stats[1]["timeouts"]) == (2, 1, 1)
    timing = {r["run_id"]: r for r in fetch_log.throughput_stats(attempts, runs).collect()}
    assert timing[2]["avg_time_per_page"] is None and timing[2]["pages_per_minute"] is None
    assert timing[1]["timed"] == 1 and timing[1]["pages_per_minute"] == 30.0
