"""Whole jobs: page extraction, audits and the ingest of one crawl run."""

from __future__ import annotations

import duckdb
import pytest

from pageprofile import jobs
from pageprofile.sources.tables import read_table
from tests.plain_pages import scan_article


def test_page_status_matches_plain_scan(spark, sf001):
    con = duckdb.connect()
    pages = con.execute(
        f"SELECT url, load_ms, html FROM read_parquet('{sf001}/article_pages.parquet') "
        "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1"
    ).fetchall()
    current = {u: (ms, scan_article(h)) for u, ms, h in pages}
    urls = {r[0] for r in con.execute(
        f"SELECT DISTINCT url FROM read_parquet('{sf001}/url_manifests.parquet') WHERE url IS NOT NULL"
    ).fetchall()}
    want = {}
    for u in urls:
        if u not in current:
            want[u] = "error"
        else:
            ms, f = current[u]
            want[u] = "timeout" if (ms is not None and ms > 30000) or not f["has_content"] else "success"
    got = {r["url"]: r["status"] for r in jobs.page_status(spark, sf001).collect()}
    assert got == want
    records = jobs.extract_page_features(spark, sf001).collect()
    assert {r["url"] for r in records} == {u for u, s in want.items() if s == "success" and u != ""}
    cov = jobs.manifest_coverage(spark, sf001).collect()
    assert all(r["success"] + r["timeouts"] + r["errors"] == r["entries"] for r in cov)


def ingest_tables(spark, folder):
    return {arg: read_table(spark, folder, name) for arg, name in (
        ("runs", "crawl_runs"), ("requests", "harvest_requests"), ("listings", "listing_pages"),
        ("article_pages", "article_pages"), ("feature_store", "feature_store"), ("raw_urls", "url_manifests"))}


def by_key(df):
    return {r["url_hash"]: r.asDict() for r in df.collect()}


def test_page_feature_jobs_match_plain_scan_of_current_pages(spark, odd):
    con = duckdb.connect()
    pages_now = con.execute(
        f"SELECT url, html FROM read_parquet('{odd}/article_pages.parquet') "
        "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1"
    ).fetchall()
    want = {u: scan_article(h) for u, h in pages_now}
    for job, cols in (
        (jobs.first_paragraph, ["first_paragraph", "empty_field"]),
        (jobs.page_length_chars, ["page_length_chars"]),
        (jobs.num_sections, ["num_sections"]),
        (jobs.num_references, ["num_references"]),
        (jobs.infobox_features, ["has_infobox", "num_infobox_rows"]),
        (jobs.num_categories, ["num_categories"]),
        (jobs.num_images, ["num_images"]),
    ):
        got = {r["url"]: [r[c] for c in cols] for r in job(spark, odd).collect()}
        assert got == {u: [f[c] for c in cols] for u, f in want.items()}
