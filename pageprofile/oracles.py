"""Expected-result SQL of every query whose answer SQL can state exactly.

The statements use the DuckDB dialect over the crawl tables registered as
views under their table names; tests compare each query with its statement.
"""

from pageprofile.operators import audits, cleaning, fetch_log, pages

ORACLE_SQL: dict[str, str] = {
    "dedupe_fetch_log": fetch_log.DEDUPE_FETCH_LOG_SQL,
    "extraction_stats": fetch_log.EXTRACTION_STATS_SQL,
    "throughput_stats": fetch_log.THROUGHPUT_STATS_SQL,
    "compare_variants": fetch_log.COMPARE_VARIANTS_SQL,
    "experiment_report": fetch_log.EXPERIMENT_REPORT_SQL,
    "url_fetch_topk": fetch_log.URL_FETCH_TOPK_SQL,
    "late_log_rows": fetch_log.LATE_LOG_ROWS_SQL,
    "clean_features": cleaning.CLEAN_FEATURES_SQL,
    "describe_features": cleaning.DESCRIBE_FEATURES_SQL,
    "feature_scaler_stats": cleaning.FEATURE_SCALER_STATS_SQL,
    "assemble_features": cleaning.ASSEMBLE_FEATURES_SQL,
    "standardize_features": cleaning.STANDARDIZE_FEATURES_SQL,
    "table_counts": cleaning.TABLE_COUNTS_SQL,
    "latest_page_fetch": pages.LATEST_PAGE_FETCH_SQL,
    "scraped_at": pages.SCRAPED_AT_SQL,
    "url_hash": pages.URL_HASH_SQL,
    "read_url_manifest": pages.READ_URL_MANIFEST_SQL,
    "first_n_urls": pages.FIRST_N_URLS_SQL,
    "url_first_seen": pages.URL_FIRST_SEEN_SQL,
    "attach_pages": pages.ATTACH_PAGES_SQL,
    "politeness_audit": audits.POLITENESS_AUDIT_SQL,
    "stale_store_records": pages.STALE_STORE_RECORDS_SQL,
}
