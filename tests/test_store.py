"""Feature-line parsing and the keyed store merge against a plain fold of the lines in order."""

from __future__ import annotations

import json
import math
import re

import pytest
from pageprofile.schemas import COUNT_FIELDS, STORE_COLUMNS
from pageprofile.sources import feature_lines as fl

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _reject(_):
    raise ValueError("not JSON")


def parse_line(line: str):
    body = line[1:] if line.startswith("﻿") else line
    try:
        obj = json.loads(body.strip(), parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("url_hash"), str) or not obj["url_hash"]:
        return None
    return obj


def count_value(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip()
        if DECIMAL.match(t):
            return float(t)
        if t.lower() == "nan":
            return math.nan
    return None


def store_value(name, v):
    if name in COUNT_FIELDS:
        x = count_value(v)
        return None if x is None or math.isnan(x) else int(x)
    if name == "has_infobox":
        return v if isinstance(v, bool) else None
    return v if isinstance(v, str) else None


def fold(store_rows, lines):
    """Apply records in (batch_id, line_no) order: supplied fields overwrite, others stay."""
    result = {r["url_hash"]: r.asDict() for r in store_rows}
    for (_b, _n), line in sorted(lines):
        obj = parse_line(line)
        if obj is None:
            continue
        key = obj["url_hash"]
        row = result.setdefault(key, {c: None for c in STORE_COLUMNS} | {"url_hash": key})
        for c in STORE_COLUMNS:
            if c != "url_hash" and c in obj:
                row[c] = store_value(c, obj[c])
    return result


def as_dicts(df):
    return {r["url_hash"]: r.asDict() for r in df.collect()}


def test_read_features_jsonl_odd_lines(spark):
    # made-up export lines covering the malformed forms
    h = "5d41402abc4b2a76b9719d911017c592"
    lines = [
        (1, 1, '﻿{"url_hash": "%s", "url": "hello", "page_length_chars": " 45 "}' % h),
        (1, 2, ""),
        (1, 3, '{"url_hash": "%s", "page_length_chars": "n/a", "num_sections": "NaN"}' % h),
        (1, 4, '{"url_hash": "%s", "page_length_chars": "1.2e+03", "num_images": 2.5, "title": 7}' % h),
        (1, 5, '{"url_hash": "%s", "page_length_chars": null, "has_infobox": "true"' % h),
        (1, 6, "error: upstream timeout"),
        (1, 7, '{"url_hash": "", "url": "x"}'),
        (1, 8, '{"url_hash": "%s", "has_infobox": true, "title": "\\u00c9cole"}' % h),
    ]
    df = spark.createDataFrame(lines, "batch_id BIGINT, line_no BIGINT, line STRING")
    got = {r["line_no"]: r for r in fl.read_features_jsonl(df).collect()}
    assert sorted(got) == [1, 3, 4, 8]
    assert got[1]["page_length_chars"] == 45.0 and got[1]["url"] == "hello"
    assert got[3]["page_length_chars"] is None and math.isnan(got[3]["num_sections"])
    assert got[4]["page_length_chars"] == 1200.0 and got[4]["num_images"] == 2.5 and got[4]["title"] is None
    assert got[8]["has_infobox"] is True and got[8]["title"] == "École"
    casts = {r["line_no"]: r["malformed"] for r in fl.cast_features(df).collect()}
    assert casts == {1: 0, 3: 1, 4: 0, 8: 0}


def test_validation_reasons(spark):
    # made-up export lines, one per failed check
    import hashlib

    url = "https://en.example.test/wiki/A"
    h = hashlib.md5(url.encode()).hexdigest()
    ok = '"scraped_at": "2026-01-05T22:53:28.582277"'
    lines = [
        (1, 1, "   "),
        (1, 2, '{"url_hash": "%s", "url": "%s"' % (h, url)),
        (1, 3, '{"url": "%s", %s}' % (url, ok)),
        (1, 4, '{"url_hash": "%s", "url": "%s", %s}' % (h.upper(), url, ok)),
        (1, 5, '{"url_hash": "%s", "url": "%s", "scraped_at": "2026-01-05 22:53"}' % (h, url)),
        (1, 6, '{"url_hash": "%s", "url": "%s", %s, "num_images": "-3"}' % (h, url, ok)),
        (1, 7, '{"url_hash": "%s", "url": "%s", %s, "num_images": " 12 ", "num_sections": null}' % (h, url, ok)),
        (1, 8, '{"url_hash": "%s", "url": "%s", "scraped_at": "2026-01-05T22:53:28", "num_images": 1.5}' % (h, url)),
    ]
    df = spark.createDataFrame(lines, "batch_id BIGINT, line_no BIGINT, line STRING")
    quarantined, passing = fl.validate_feature_records(df)
    got = {r["line_no"]: r["reason"] for r in quarantined.collect()}
    assert got == {1: "blank", 2: "not_json", 3: "no_key", 4: "hash_mismatch", 5: "bad_time",
                   6: "bad_count", 8: "bad_count"}
    assert [r["line_no"] for r in passing.collect()] == [7]
