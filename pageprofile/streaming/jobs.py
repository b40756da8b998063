"""Streaming jobs over the crawl tables read as file streams.

Each job starts a Structured Streaming query with a checkpoint under the
shared checkpoint folder, processes everything available
(``Trigger.AvailableNow``) and returns the resulting keyed table.  Run with
a processing-time trigger instead and the same query keeps the results
current as files arrive.  Give a job a lasting ``work`` folder, and its next start
takes up where the last one stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pageprofile.schemas import STORE_SCHEMA
from pageprofile.session import new_work_dir
from pageprofile.sources.tables import read_table, stream_table
from pageprofile.streaming import fetch_stream, store_stream

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
PAGES_PER_BATCH = 256


def _changes(stream: DataFrame, work: str, keys: list[str]) -> None:
    """Run an update-mode aggregate stream into the changelog folder under ``work``."""
    _run(stream, fetch_stream.changelog_writer(f"{work}/changes", keys), f"{work}/checkpoint")


def _run(stream: DataFrame, body, checkpoint: str, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(body)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_counters(spark: SparkSession, source_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    stream = stream_table(spark, source_dir, "fetch_attempts", max_files)
    _changes(fetch_stream.run_counters_stream(stream), work, ["run_id"])
    return fetch_stream.counters_result(spark, f"{work}/changes")


def fetch_windows(spark: SparkSession, source_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    stream = stream_table(spark, source_dir, "fetch_attempts", max_files)
    _changes(fetch_stream.fetch_windows_stream(stream), work, ["run_id", "window_start"])
    return fetch_stream.windows_result(spark, f"{work}/changes")


def url_first_seen(spark: SparkSession, source_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    stream = stream_table(spark, source_dir, "url_manifests", max_files)
    _changes(fetch_stream.url_first_seen_stream(stream), work, ["url"])
    return fetch_stream.first_seen_result(spark, f"{work}/changes")


def feature_upsert(
    spark: SparkSession, source_dir: str, base_store: DataFrame, work: str, max_files: int | None = None
) -> DataFrame:
    lines = stream_table(spark, source_dir, "feature_lines", max_files)
    _run(lines, store_stream.quarantine_writer(f"{work}/quarantine"), f"{work}/checkpoint-quarantine", "append")
    merged = store_stream.merge_state_stream(stream_table(spark, source_dir, "feature_lines", max_files))
    _run(merged, store_stream.store_changes_writer(base_store, f"{work}/store_changes"), f"{work}/checkpoint")
    snapshot = store_stream.current_store(spark, f"{work}/store_changes", base_store)
    path = f"{work}/snapshots/{uuid.uuid4().hex[:10]}"
    snapshot.write.mode("errorifexists").parquet(path)
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def page_extraction(spark: SparkSession, source_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    stream = stream_table(spark, source_dir, "article_pages", max_files)
    usual = spark.conf.get(ARROW_ROWS)
    # a stream's parts can't be counted before they are read, so the batches that its Python workers get are kept small
    spark.conf.set(ARROW_ROWS, str(min(int(usual), PAGES_PER_BATCH) if int(usual) > 0 else PAGES_PER_BATCH))
    try:
        _changes(store_stream.page_extraction_stream(stream), work, ["url"])
    finally:
        spark.conf.set(ARROW_ROWS, usual)
    results = store_stream.page_results(fetch_stream.latest_per_key(spark, f"{work}/changes", ["url"]))
    path = f"{work}/results/{uuid.uuid4().hex[:10]}"
    results.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- jobs over a table folder ---------------------------------------------------------


def stream_run_counters(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per-run fetch counters and rates kept current from the fetch log read as a stream."""
    return run_counters(spark, tables_dir, work or new_work_dir(spark, "stream-counters"))


def stream_fetch_windows(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Fetch activity per run in 10-minute windows of start time, from the streamed fetch log."""
    return fetch_windows(spark, tables_dir, work or new_work_dir(spark, "stream-windows"))


def stream_url_first_seen(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """First write of every URL, from the raw URL store read as a stream."""
    return url_first_seen(spark, tables_dir, work or new_work_dir(spark, "stream-first-seen"))


def stream_feature_upsert(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The keyed store after merging the streamed feature lines."""
    base = read_table(spark, tables_dir, "feature_store")
    return feature_upsert(spark, tables_dir, base, work or new_work_dir(spark, "stream-upsert"))


def stream_page_extraction(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Per URL, status and features of the latest fetch, from stored pages read as a stream."""
    return page_extraction(spark, tables_dir, work or new_work_dir(spark, "stream-pages"))
