"""Stored article pages: current fetch, fetch status and per-page features.

A URL may be fetched many times (one portal page holds about a tenth of all
fetches).  The current fetch is the latest ``fetched_at``, ties to the larger
``fetch_id``, found with a ``max(struct(...))`` aggregate that combines
map-side, so the hot URL is reduced in every task before the shuffle.

Page features come from one HTML pass over the current fetches only: they are
chosen from the narrow columns first, and dealt evenly by ``fetch_id``, as parsing
a page costs far more than moving it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pageprofile.functions.page_udfs import ARTICLE_FEATURE_COLUMNS, dealt_evenly, scan_article_pages
from pageprofile.schemas import STORE_COLUMNS, TIMEOUT_MS


def _current_key() -> Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """Per URL: fetch_id, fetched_at and load_ms of the current fetch, and the number of fetches."""
    per_url = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "fetch_id", "load_ms")).alias("cur"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    return per_url.select(
        "url", "cur.fetch_id", "cur.fetched_at", "cur.load_ms", "n_fetches"
    )


def iso_local_time(ts: Column) -> Column:
    """ISO-8601 text without zone: six fraction digits, or none when the fraction is zero."""
    text = F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))  # the cast applies no time zone
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def scraped_at(pages: DataFrame) -> DataFrame:
    cur = latest_page_fetch(pages)
    return cur.select("url", iso_local_time(F.col("fetched_at")).alias("scraped_at"))


def page_status_expr(has_page: Column, load_ms: Column, has_content: Column) -> Column:
    """'error' without a page; 'timeout' when slow or without #content; else 'success'."""
    return (
        F.when(~has_page, "error")
        .when(F.coalesce(load_ms > TIMEOUT_MS, F.lit(False)) | ~has_content, "timeout")
        .otherwise("success")
    )


def current_page_features(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Per URL, the features of its current fetch; with ``urls`` only for the URLs that it lists.

    ``fetch_id`` is the key of ``pages``.  No other fetch is parsed.
    """
    current = latest_page_fetch(pages)
    if urls is not None:
        current = current.join(urls.select("url"), "url", "left_semi")
    needed = dealt_evenly(pages.select("fetch_id", "html").join(current, "fetch_id"), "fetch_id", current.count())
    scanned = scan_article_pages(needed, ["url", "fetch_id", "fetched_at", "load_ms", "n_fetches"])
    return scanned.withColumn(
        "status", page_status_expr(F.lit(True), F.col("load_ms"), F.col("has_content"))
    )


# -- manifests -------------------------------------------------------------------


def read_url_manifest(manifests: DataFrame) -> DataFrame:
    """Stored manifest entries with wholly identical rows counted once."""
    return manifests.select("run_id", "request_id", "written_at", "seq", "title", "url").distinct()


def first_n_urls(manifests: DataFrame, runs: DataFrame) -> DataFrame:
    """The first N entries by seq of every manifest, N being the target count of its run.

    The largest cap over all runs (one number from the small runs table) is
    also applied as a literal rank limit, which Spark pushes below the shuffle
    as a per-task group limit, so a very large manifest never reaches one task
    whole.
    """
    entries = read_url_manifest(manifests).join(
        runs.select("run_id", F.col("target_count").alias("n")), "run_id"
    )
    largest = runs.agg(F.max("target_count")).first()[0] or 0
    w = Window.partitionBy("request_id", "written_at").orderBy("seq", "url", "title")
    return (
        entries.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= F.lit(int(largest)))
        .filter(F.col("_rank") <= F.col("n"))
        .select("run_id", "request_id", "written_at", "seq", "title", "url")
    )


def url_first_seen(manifests: DataFrame) -> DataFrame:
    """Per harvested URL: first time written, the run that wrote it then, and how often."""
    named = manifests.filter(F.col("url").isNotNull() & (F.col("url") != ""))
    return named.groupBy("url").agg(
        F.min(F.struct("written_at", "run_id")).alias("first"),
        F.count(F.lit(1)).alias("times_written"),
    ).select(
        "url",
        F.col("first.written_at").alias("first_seen_at"),
        F.col("first.run_id").alias("first_run_id"),
        "times_written",
    )


def url_hashes(manifests: DataFrame, pages: DataFrame) -> DataFrame:
    """Every distinct known URL keyed by the lower-case hex MD5 of its UTF-8 bytes."""
    urls = manifests.select("url").unionByName(pages.select("url")).filter(F.col("url").isNotNull())
    return urls.distinct().select("url", F.md5("url").alias("url_hash"))


def attach_pages(manifests: DataFrame, pages: DataFrame) -> DataFrame:
    """Every manifest entry with the fetch_id of the current page for its exact URL."""
    current = latest_page_fetch(pages).select("url", "fetch_id")
    entries = read_url_manifest(manifests)
    return entries.join(current, "url", "left").select(
        "request_id", "written_at", "seq", "title", "url", "fetch_id"
    )


def page_status(manifests: DataFrame, features: DataFrame) -> DataFrame:
    """Status of every distinct non-null manifest URL against its current page."""
    urls = manifests.select("url").filter(F.col("url").isNotNull()).distinct()
    joined = urls.join(features.select("url", "fetch_id", "load_ms", "has_content"), "url", "left")
    return joined.select(
        "url",
        page_status_expr(F.col("fetch_id").isNotNull(), F.col("load_ms"), F.col("has_content")).alias(
            "status"
        ),
    )


def manifest_coverage(manifests: DataFrame, features: DataFrame) -> DataFrame:
    """Per manifest: entries, entries with a stored page, and would-be success/timeout/error."""
    entries = read_url_manifest(manifests)
    joined = entries.join(
        features.select("url", "fetch_id", "load_ms", "has_content"), "url", "left"
    )
    status = page_status_expr(F.col("fetch_id").isNotNull(), F.col("load_ms"), F.col("has_content"))
    return joined.withColumn("status", status).groupBy("request_id", "written_at").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("fetch_id").alias("with_page"),
        F.count_if(F.col("status") == "success").alias("success"),
        F.count_if(F.col("status") == "timeout").alias("timeouts"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )


def manifest_urls(manifests: DataFrame) -> DataFrame:
    """Distinct non-empty manifest URLs with the title of their first manifest row."""
    named = manifests.filter(F.col("url").isNotNull() & (F.col("url") != ""))
    return named.groupBy("url").agg(
        F.min_by("title", F.struct("written_at", "request_id", "seq")).alias("title")
    )


def feature_records(urls: DataFrame, features: DataFrame) -> DataFrame:
    """Twelve-field records for URLs whose current page loads successfully.

    ``urls`` has ``url`` and ``title``; ``features`` is ``current_page_features``.
    Also returns nothing for timeouts and errors; use :func:`fetch_outcomes`
    for the per-URL status.
    """
    return successful_records(urls.join(features, "url", "inner"))


def successful_records(fetched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The twelve-field records, with the ``keep`` columns, of titled URLs joined with their page features."""
    return fetched.filter(F.col("status") == "success").select(
        F.md5("url").alias("url_hash"),
        "title",
        "url",
        iso_local_time(F.col("fetched_at")).alias("scraped_at"),
        "first_paragraph",
        "page_length_chars",
        "num_sections",
        "num_references",
        "has_infobox",
        "num_infobox_rows",
        "num_categories",
        "num_images",
        *keep,
    ).select(*STORE_COLUMNS, *keep)


def fetch_outcomes(urls: DataFrame, features: DataFrame) -> DataFrame:
    """Per URL: status (success, timeout, error) and whether the lead paragraph was missing."""
    joined = urls.join(features.select("url", "status", "empty_field"), "url", "left")
    return joined.select(
        "url",
        F.coalesce("status", F.lit("error")).alias("status"),
        F.when(F.col("status") == "success", F.col("empty_field")).otherwise(F.lit(False)).alias(
            "empty_field"
        ),
    )


def extract_page_features(manifests: DataFrame, pages: DataFrame) -> DataFrame:
    """Feature records of every manifest URL whose current stored page loads successfully."""
    urls = manifest_urls(manifests)
    return feature_records(urls, current_page_features(pages, urls))


# -- expected-result SQL (DuckDB dialect, tables registered as views by name) ---------------

LATEST_PAGE_FETCH_SQL = """
WITH r AS (
  SELECT url, fetch_id, fetched_at, load_ms,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rk,
         count(*) OVER (PARTITION BY url) AS n_fetches
  FROM article_pages)
SELECT url, fetch_id, fetched_at, load_ms, n_fetches FROM r WHERE rk = 1
"""

SCRAPED_AT_SQL = """
WITH cur AS (SELECT url, max(fetched_at) AS t FROM article_pages GROUP BY url)
SELECT url, CASE WHEN microsecond(t) % 1000000 = 0 THEN strftime(t, '%Y-%m-%dT%H:%M:%S')
                 ELSE strftime(t, '%Y-%m-%dT%H:%M:%S.%f') END AS scraped_at
FROM cur
"""

URL_HASH_SQL = """
SELECT url, md5(url) AS url_hash FROM (
  SELECT url FROM url_manifests UNION SELECT url FROM article_pages) WHERE url IS NOT NULL
"""

READ_URL_MANIFEST_SQL = """
SELECT DISTINCT run_id, request_id, written_at, seq, title, url FROM url_manifests
"""

FIRST_N_URLS_SQL = """
WITH m AS (SELECT DISTINCT run_id, request_id, written_at, seq, title, url FROM url_manifests),
r AS (SELECT m.*, row_number() OVER (PARTITION BY request_id, written_at ORDER BY seq, url, title) AS rk,
             c.target_count
      FROM m JOIN crawl_runs c USING (run_id))
SELECT run_id, request_id, written_at, seq, title, url FROM r WHERE rk <= target_count
"""

URL_FIRST_SEEN_SQL = """
SELECT url, min(written_at) AS first_seen_at,
       arg_min(run_id, (written_at, run_id)) AS first_run_id, count(*) AS times_written
FROM url_manifests WHERE url IS NOT NULL AND url <> '' GROUP BY url
"""

ATTACH_PAGES_SQL = """
WITH m AS (SELECT DISTINCT run_id, request_id, written_at, seq, title, url FROM url_manifests),
cur AS (SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM article_pages GROUP BY url)
SELECT m.request_id, m.written_at, m.seq, m.title, m.url, cur.fetch_id
FROM m LEFT JOIN cur ON cur.url = m.url
"""


def stale_store_records(store: DataFrame, pages: DataFrame) -> DataFrame:
    """Store records older than the current stored fetch of their URL.

    These are the records a re-extraction would refresh: the store's
    ``scraped_at`` (ISO text, read as local time) is earlier than the
    ``fetched_at`` of the URL's latest stored page.  Records whose URL has no
    stored page, or whose time cannot be read, are not listed.
    """
    current = latest_page_fetch(pages).select("url", "fetch_id", "fetched_at")
    stamped = store.select(
        "url_hash", "url", "scraped_at", F.col("scraped_at").try_cast("timestamp_ntz").alias("_t")
    )
    return (
        stamped.join(current, "url")
        .filter(F.col("_t") < F.col("fetched_at"))
        .select(
            "url_hash",
            "url",
            "scraped_at",
            "fetch_id",
            "fetched_at",
            (F.timestamp_diff("MICROSECOND", F.col("_t"), F.col("fetched_at")) / F.lit(86_400_000_000.0)).alias(
                "days_behind"
            ),
        )
    )

STALE_STORE_RECORDS_SQL = """
WITH cur AS (
  SELECT url, fetch_id, fetched_at FROM (
    SELECT url, fetch_id, fetched_at,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rk
    FROM article_pages) WHERE rk = 1),
s AS (SELECT url_hash, url, scraped_at, try_cast(scraped_at AS TIMESTAMP) AS t FROM feature_store)
SELECT s.url_hash, s.url, s.scraped_at, cur.fetch_id, cur.fetched_at,
       date_diff('microsecond', s.t, cur.fetched_at) / 86400000000.0 AS days_behind
FROM s JOIN cur ON cur.url = s.url
WHERE s.t < cur.fetched_at
"""
