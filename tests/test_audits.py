"""Audits of the crawl's records, compared with plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pageprofile import jobs
from pageprofile.operators import audits, pages
from pageprofile.schemas import FEATURE_COLUMNS
from pageprofile.sources.tables import read_table
from tests.helpers import norm, spark_rows


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_feature_drift_by_batch(spark, tables_dir):
    records = jobs.read_features_jsonl(spark, tables_dir).collect()
    stored = read_table(spark, tables_dir, "feature_store").collect()
    batches = {r[0] for r in read_table(spark, tables_dir, "feature_lines").select("batch_id").collect()}

    def mean(rows, feature):
        values = [float(r[feature]) for r in rows if r[feature] is not None and not math.isnan(r[feature])]
        return len(values), sum(values) / len(values) if values else None

    want, of_batch = [], defaultdict(list)
    for r in records:
        of_batch[r["batch_id"]].append(r)
    for feature in FEATURE_COLUMNS:
        whole = mean(stored, feature)[1]
        for b in batches:
            n, own = mean(of_batch[b], feature)
            want.append((b, feature, len(of_batch[b]), n, own, whole, None if None in (own, whole) else own - whole))
    got = jobs.feature_drift_by_batch(spark, tables_dir)
    close = lambda rows: sorted((tuple(round(v, 4) + 0.0 if isinstance(v, float) else v for v in r) for r in rows), key=repr)
    assert close(got.collect()) == close(want)


def test_manifest_retry_audit(spark, tables_dir):
    rows = Counter()
    for name in ("url_manifests", "manifest_reruns"):
        rows.update(tuple(r) for r in read_table(spark, tables_dir, name).select("run_id", "request_id", "written_at", "seq", "title", "url").collect())
    writes = defaultdict(set)
    for (_, request, at, seq, title, url), copies in rows.items():
        for copy in range(1, copies + 1):
            writes[request, at, copy].add((seq, title, url))
    of_request = defaultdict(list)
    for request, at, copy in sorted(writes):
        of_request[request].append((at, writes[request, at, copy]))
    want = []
    for request, each in of_request.items():
        for no, ((_, old), (at, new)) in enumerate(zip(each[:-1], each[1:], strict=True), start=2):
            titles = [defaultdict(set), defaultdict(set)]
            for held, write in zip(titles, (old, new), strict=True):
                for _, title, url in write:
                    held[url].add(title)
            before, now = titles
            want.append((request, no, at, "identical" if old == new else "changed", len(now.keys() - before), len(before.keys() - now), sum(before[u] != now[u] for u in before.keys() & now)))
    assert want
    assert spark_rows(jobs.manifest_retry_audit(spark, tables_dir)) == sorted((tuple(norm(v) for v in r) for r in want), key=repr)


def test_recrawl_queue(spark, tables_dir):
    status = {r["url"]: r["status"] for r in jobs.page_status(spark, tables_dir).collect()}
    asked, tried = defaultdict(set), defaultdict(dict)
    for r in read_table(spark, tables_dir, "url_manifests").collect():
        asked[r["url"]].add(r["request_id"])
    for r in read_table(spark, tables_dir, "fetch_attempts").collect():
        tried[r["url"]][r["attempt_id"]] = r
    want = []
    for url, reason in status.items():
        if url and reason != "success":
            each = sorted(tried[url].values(), key=lambda r: (r["started_at"], r["attempt_id"]))
            last = (each[-1]["started_at"], each[-1]["status"]) if each else (None, None)
            want.append((url, reason, len(asked[url]), len(each), sum(r["status"] in ("timeout", "error") for r in each), *last))
    assert want
    assert spark_rows(jobs.recrawl_queue(spark, tables_dir)) == sorted((tuple(norm(v) for v in r) for r in want), key=repr)


def test_second_start_takes_up_the_first(spark, sf001, scratch):
    from pageprofile.streaming import jobs as stream_jobs

    first = spark_rows(stream_jobs.stream_run_counters(spark, sf001, f"{scratch}/work"))
    assert spark_rows(stream_jobs.stream_run_counters(spark, sf001, f"{scratch}/work")) == first
    batches = spark.read.parquet(f"{scratch}/work/changes").select("batch", "attempt").distinct().count()
    assert batches == 1


def test_extraction_diff_is_empty_once_stored(spark, odd):
    stored, articles = read_table(spark, odd, "feature_store"), read_table(spark, odd, "article_pages")
    features = pages.current_page_features(articles, stored).checkpoint()
    fresh = {r["url"]: r.asDict() for r in features.filter("status = 'success'").collect()}
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    want = {
        (r["url_hash"], c, text(r[c]), text(fresh[r["url"]][c]))
        for r in stored.collect() if r["url"] in fresh for c in audits.EXTRACTED_FIELDS if r[c] is None or r[c] != fresh[r["url"]][c]
    }
    assert {tuple(r) for r in audits.extraction_diff(stored, features).collect()} == want and want
    success = features.filter("status = 'success'").select("url", *[F.col(c).alias(f"new_{c}") for c in audits.EXTRACTED_FIELDS])
    updated = stored.join(success, "url", "left").withColumns({c: F.coalesce(f"new_{c}", c) for c in audits.EXTRACTED_FIELDS})
    assert audits.extraction_diff(updated, features).isEmpty()


def test_funnel_counts_what_passed_every_stage(spark, sf001):
    links = {}
    for r in jobs.dedupe_links(spark, sf001).collect():
        links.setdefault(r["request_id"], set()).add(r["url"])
    harvested = {}
    for r in jobs.harvest_manifests(spark, sf001).collect():
        harvested.setdefault(r["request_id"], set()).add(r["url"])
    features = {r["url"]: r["status"] for r in pages.current_page_features(read_table(spark, sf001, "article_pages")).collect()}
    stored, clean = ({r["url_hash"] for r in t.collect()} for t in (read_table(spark, sf001, "feature_store"), jobs.clean_features(spark, sf001)))
    key = lambda url: hashlib.md5(url.encode()).hexdigest()
    for r in jobs.crawl_funnel(spark, sf001).collect():
        left = [links.get(r["request_id"], set()), harvested.get(r["request_id"], set())]
        for test in (lambda u: u in features, lambda u: features[u] == "success", lambda u: key(u) in stored, lambda u: key(u) in clean):
            left.append({u for u in left[-1] if test(u)})
        assert [r[c] for c in audits.FUNNEL_STAGES] == [len(x) for x in left]
