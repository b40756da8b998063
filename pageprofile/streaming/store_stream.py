"""Streaming loads: feature lines into the keyed store, and page extraction.

The store merge is order-independent (latest supplier per key and field by
position), so it runs as Spark's own streaming aggregation: the state store
keeps one merge row per key, and each micro-batch emits only the keys it
changed.  Those keys are finalised against the stored rows and written to a
changelog that is compacted periodically; the current store is the latest
row per changed key plus the untouched stored rows.  Invalid lines go to a
quarantine folder through a second, stateless query.  Restarting from the
checkpoints neither loses nor double-applies lines, and late batches with
lower ids still end up ordered correctly.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageprofile.functions.page_udfs import ARTICLE_FEATURE_COLUMNS, scan_article_pages
from pageprofile.operators import store
from pageprofile.operators.pages import page_status_expr
from pageprofile.streaming import fetch_stream


def merge_state_stream(lines: DataFrame) -> DataFrame:
    """Per url_hash, the merge state of every line seen so far (streaming aggregate, update mode).

    The aggregate is the order-independent reduction of the batch load, so
    Spark's state store holds one row per key and late or replayed lines
    change nothing that a later line already decided.
    """
    return store.reduce_state(store.record_state_rows(lines))


def store_changes_writer(base_store: DataFrame, path: str):
    """foreachBatch body: write the store rows of the keys a micro-batch changed.

    Each micro-batch's changed keys are finalised against the stored rows and
    written under ``batch=<id>``; with periodic compaction, the latest row per
    key over the changelog plus untouched stored rows is the current store.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        rows = store.finalize(changed, base_store.join(changed.select("url_hash"), "url_hash", "left_semi"))
        fetch_stream.changelog_writer(path, ["url_hash"])(rows, batch_id)

    return write


def quarantine_writer(path: str):
    """foreachBatch body: write a micro-batch's invalid lines with their reasons."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.quarantine_invalid(batch).write.mode("errorifexists").parquet(
            f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex[:10]}"
        )

    return write


def current_store(spark: SparkSession, changes: str, base_store: DataFrame) -> DataFrame:
    """The store now: the latest changelog row of every changed key, stored rows for the rest."""
    try:
        latest = fetch_stream.latest_per_key(spark, changes, ["url_hash"])
    except AnalysisException:
        return store.conform(base_store)
    untouched = store.conform(base_store).join(latest.select("url_hash"), "url_hash", "left_anti")
    return store.conform(latest).unionByName(untouched)


PAGE_RESULT_COLUMNS = [
    "url",
    "fetch_id",
    "status",
    "first_paragraph",
    "empty_field",
    "page_length_chars",
    "num_sections",
    "num_references",
    "has_infobox",
    "num_infobox_rows",
    "num_categories",
    "num_images",
]


def page_extraction_stream(stream: DataFrame) -> DataFrame:
    """Scan every arriving fetch once and keep per URL the features of its latest fetch."""
    scanned = scan_article_pages(stream, ["fetch_id", "url", "fetched_at", "load_ms"])
    return scanned.groupBy("url").agg(
        F.max(F.struct("fetched_at", "fetch_id", "load_ms", *ARTICLE_FEATURE_COLUMNS)).alias("cur")
    )


def page_results(changes: DataFrame) -> DataFrame:
    """The keyed per-URL table from the latest changelog rows of every URL."""
    latest = changes.groupBy("url").agg(F.max("cur").alias("cur"))
    return latest.select(
        "url",
        F.col("cur.fetch_id").alias("fetch_id"),
        page_status_expr(F.lit(True), F.col("cur.load_ms"), F.col("cur.has_content")).alias("status"),
        *[F.col(f"cur.{c}").alias(c) for c in ARTICLE_FEATURE_COLUMNS if c != "has_content"],
    ).select(*PAGE_RESULT_COLUMNS)
