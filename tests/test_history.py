"""The history of records against a plain fold of the batches, and its growth over several starts."""

from __future__ import annotations

import json

import pytest

from pageprofile.operators import history
from pageprofile.schemas import STORE_COLUMNS
from pageprofile.sources import feature_lines as fl
from pageprofile.sources.tables import read_table
from tests.test_store import fold

LINES = "batch_id BIGINT, line_no BIGINT, line STRING"


def plain_versions(store_rows, lines):
    """Versions of every key, from the store as it is after each whole batch."""
    found = {r["url_hash"]: [[None, r.asDict()]] for r in store_rows}
    for batch in sorted({b for (b, _), _ in lines}):
        now = fold(store_rows, [x for x in lines if x[0][0] <= batch])
        for key, row in now.items():
            held = found.setdefault(key, [])
            if not held or any(row[c] != held[-1][1][c] for c in STORE_COLUMNS if c != "scraped_at"):
                held.append([batch, dict(row)])
    out = set()
    for key, held in found.items():
        start = 0 if held[0][0] is None else 1
        for i, (batch, row) in enumerate(held):
            until = held[i + 1][0] if i + 1 < len(held) else None
            out.add((key, start + i, batch, until, *(row[c] for c in history.VALUE_FIELDS)))
    return out


def rows_of(df):
    return {tuple(r) for r in df.select(*history.HISTORY_COLUMNS).collect()}


def test_history_grows_with_new_and_late_batches(spark, sf001, scratch):
    lines, base = (read_table(spark, sf001, t) for t in ("feature_lines", "feature_store"))
    want = rows_of(history.extend_history(lines, base, f"{scratch}/whole").history)
    ids = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    late = ids[len(ids) // 3]
    for part in (lines.filter(f"batch_id < {ids[-3]} and batch_id <> {late}"), lines.filter(f"batch_id <> {late}"), lines):
        got = history.extend_history(part, base, f"{scratch}/steps")
        assert got.applied_batches > 0
    assert rows_of(got.history) == want
    again = history.extend_history(lines, base, f"{scratch}/steps")
    assert again.applied_batches == 0 and rows_of(again.history) == want


def test_an_object_that_repeats_a_key_gives_a_record(spark):
    lines = spark.createDataFrame([(1, 1, '{"url_hash": "k", "title": "first", "title": "last"}')], LINES)
    assert [r.title for r in fl.read_features_jsonl(lines).collect()] == ["last"]
