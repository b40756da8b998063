"""Streaming jobs over a table split into several files, with a restart, against the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pageprofile.operators import fetch_log, pages
from pageprofile.sources.tables import read_table
from pageprofile.streaming import fetch_stream
from pageprofile.streaming import jobs as sj
from tests.helpers import spark_rows


def split_into_files(df, folder: str, name: str, order_col: str, parts: int, start: int = 0, stop=None):
    """Write ``df`` as ``parts`` files in ``order_col`` order under ``folder/name.parquet``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(start + 1, (stop or parts) + 1):
        ranked.filter(F.col("_part") == p).drop("_part", "_o").coalesce(1).write.mode("append").parquet(
            f"{folder}/{name}.parquet"
        )


def test_run_counters_survive_restart(spark, sf001, scratch):
    log = read_table(spark, sf001, "fetch_attempts")
    src = f"{scratch}/src"
    split_into_files(log, src, "fetch_attempts", "logged_at", 4, 0, 2)
    sj.run_counters(spark, src, f"{scratch}/work", max_files=1)
    split_into_files(log, src, "fetch_attempts", "logged_at", 4, 2, 4)
    got = sj.run_counters(spark, src, f"{scratch}/work", max_files=1)
    runs = read_table(spark, sf001, "crawl_runs")
    want = fetch_log.extraction_stats(log, runs).filter("total > 0")
    assert spark_rows(got) == spark_rows(want)


def test_fetch_windows_match_batch(spark, sf001, scratch):
    log = read_table(spark, sf001, "fetch_attempts")
    src = f"{scratch}/src"
    split_into_files(log, src, "fetch_attempts", "logged_at", 3)
    got = sj.fetch_windows(spark, src, f"{scratch}/work", max_files=1)
    u = fetch_log.unique_attempts(log)
    want = (
        u.withColumn("w", F.window(F.col("started_at"), "10 minutes").start)
        .groupBy("run_id", "w")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("status") == "success").alias("successes"),
            F.avg("elapsed_s").alias("mean_elapsed_s"),
        )
        .select("run_id", F.col("w").alias("window_start"), "attempts", "successes", "mean_elapsed_s")
    )
    assert spark_rows(got) == spark_rows(want)


def test_url_first_seen_in_any_order(spark, sf001, scratch):
    urls = read_table(spark, sf001, "url_manifests")
    src = f"{scratch}/src"
    # later writes arrive first
    split_into_files(urls.withColumn("_o", -F.unix_micros(F.col("written_at").cast("timestamp"))), src,
                     "url_manifests", "_o", 3)
    got = sj.url_first_seen(spark, src, f"{scratch}/work", max_files=1)
    assert spark_rows(got) == spark_rows(pages.url_first_seen(urls))


def test_page_extraction_keeps_latest_fetch(spark, sf001, scratch):
    arts = read_table(spark, sf001, "article_pages")
    src = f"{scratch}/src"
    # newest fetches first, so older fetches of a URL arrive after the current one
    split_into_files(arts.withColumn("_o", -F.unix_micros(F.col("fetched_at").cast("timestamp"))), src,
                     "article_pages", "_o", 3)
    got = sj.page_extraction(spark, src, f"{scratch}/work", max_files=1)
    want = pages.current_page_features(arts).select(*[c for c in got.columns])
    assert spark_rows(got) == spark_rows(want)


def test_compacted_changelog_gives_the_same_counters(spark, sf001, scratch, monkeypatch):
    from pageprofile.streaming import fetch_stream

    monkeypatch.setattr(fetch_stream, "COMPACT_EVERY", 2)
    log = read_table(spark, sf001, "fetch_attempts")
    src = f"{scratch}/src"
    split_into_files(log, src, "fetch_attempts", "logged_at", 5)
    got = sj.run_counters(spark, src, f"{scratch}/work", max_files=1)
    compactions = spark.read.parquet(f"{scratch}/work/changes_compacted").select("upto").distinct().count()
    assert compactions == 2
    runs = read_table(spark, sf001, "crawl_runs")
    assert spark_rows(got) == spark_rows(fetch_log.extraction_stats(log, runs).filter("total > 0"))


def test_url_first_seen_survives_restart(spark, sf001, scratch):
    urls = read_table(spark, sf001, "url_manifests")
    src = f"{scratch}/src"
    ordered = urls.withColumn("_o", -F.unix_micros(F.col("written_at").cast("timestamp")))
    split_into_files(ordered, src, "url_manifests", "_o", 4, 0, 2)
    sj.url_first_seen(spark, src, f"{scratch}/work", max_files=1)
    split_into_files(ordered, src, "url_manifests", "_o", 4, 2, 4)
    got = sj.url_first_seen(spark, src, f"{scratch}/work", max_files=1)
    assert spark_rows(got) == spark_rows(pages.url_first_seen(urls))


def test_streamed_pages_reach_workers_in_small_batches(spark, sf001, scratch, monkeypatch):
    usual, seen = spark.conf.get(sj.ARROW_ROWS), []
    monkeypatch.setattr(fetch_stream, "changelog_writer", lambda path, keys: lambda batch, batch_id: (
        seen.append(batch.sparkSession.conf.get(sj.ARROW_ROWS)), batch.write.parquet(f"{path}/batch={batch_id}/attempt=0")))
    spark.conf.set(sj.ARROW_ROWS, "10000")
    try:
        assert sj.page_extraction(spark, sf001, scratch).count() > 0
        assert set(seen) == {"256"} and spark.conf.get(sj.ARROW_ROWS) == "10000"
    finally:
        spark.conf.set(sj.ARROW_ROWS, usual)
