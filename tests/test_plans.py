"""Physical plans: one HTML pass, pruned and pushed-down scans, hash de-duplication, group limits."""

from __future__ import annotations

from pageprofile import jobs
from pageprofile.operators import pages
from pageprofile.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_python_pass_per_page_table(spark, sf001):
    records = pages.extract_page_features(
        read_table(spark, sf001, "url_manifests"), read_table(spark, sf001, "article_pages")
    )
    assert plan_of(records).count("MapInArrow") == 1
    listing = plan_of(jobs.extract_links(spark, sf001))
    assert "MapInArrow" not in listing  # the scanned listings are read back from a checkpoint


def test_fetch_log_copies_removed_by_pruned_hash_distinct(spark, sf001):
    plan = plan_of(jobs.extraction_stats(spark, sf001))
    assert "SortAggregate" not in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "attempt_id" in line)
    assert "url" not in scan.split("ReadSchema")[1] and "html" not in scan


def test_cleaning_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.clean_features(spark, sf001))
    assert "GreaterThan(page_length_chars,100)" in plan


def test_per_group_limits_run_before_the_shuffle(spark, sf001):
    for job in (jobs.first_n_urls, jobs.cluster_exemplars):
        plan = plan_of(job(spark, sf001))
        assert "WindowGroupLimit" in plan and "Partial" in plan
