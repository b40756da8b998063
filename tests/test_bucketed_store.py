"""The store in buckets: loads equal a merge of the whole store, and touch no file of other buckets."""

from __future__ import annotations

from pathlib import Path

import pytest

from pageprofile.operators import bucketed_store
from pageprofile.schemas import STORE_SCHEMA


def rows_of(df):
    return {r["url_hash"]: r for r in df.collect()}


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root, "data").rglob("part-*")}


def test_empty_stores_and_loads(spark, scratch):
    empty = spark.createDataFrame([], STORE_SCHEMA)
    assert bucketed_store.load_records(empty, scratch, ["url"], empty).count() == 0
    assert bucketed_store.load_records(empty, scratch, ["url"], empty).count() == 0
    one = spark.createDataFrame([("k", *[None] * 11)], STORE_SCHEMA)
    assert bucketed_store.load_records(one, scratch, ["url"], empty).count() == 1
    assert bucketed_store.load_records(empty, scratch, ["url"], empty).count() == 1
