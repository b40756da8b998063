"""Malformed links, markup and lines, rows in any order, and sessions with summer time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pageprofile import jobs
from pageprofile.functions.html_scan import resolve_href, tokenize
from pageprofile.operators import fetch_log
from pageprofile.operators.pages import iso_local_time
from pageprofile.sources.feature_lines import parse_line
from pageprofile.streaming import fetch_stream
from tests.plain_pages import scan_article


def test_a_malformed_link_has_no_url():
    assert resolve_href("http://a.test/x", "http://[bad") is None
    assert resolve_href("http://a.test/x", "y") == "http://a.test/y"


@pytest.mark.parametrize(
    ("href", "value"),
    [("?title=X&section=2", "?title=X&section=2"), ("?a=1&amp;b=2", "?a=1&b=2"), ("?a&copy=1", "?a&copy=1"), ("&eacute;&#233;&lt", "éé<")],
)
def test_references_in_attributes(href, value):
    assert next(tokenize(f'<a href="{href}">'))[2] == [("href", value)]


def test_the_body_can_be_the_content():
    assert scan_article('<html><body id="content"><p>x</body></html>')["has_content"] is True


def test_empty_comments_and_text_only_elements():
    assert [t[1] for t in tokenize("<!-->a<!--->b") if t[0] == "text"] == ["a", "b"]
    tokens = list(tokenize("<textarea><h2>&amp;</h2></textarea><iframe><img></iframe>"))
    assert [t[1] for t in tokens if t[0] == "start"] == ["textarea", "iframe"]
    assert [t[1] for t in tokens if t[0] == "text"] == ["<h2>&</h2>"]


def test_text_after_a_json_object_is_no_record(spark):
    lines = ['{"a":1}', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},"end"', '{"a":1},2', "", " {} "]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    rows = df.select("i", parse_line(F.col("line")).isNotNull().alias("ok")).orderBy("i").collect()
    assert [r["ok"] for r in rows] == [True, False, False, False, False, False, True]


def test_local_times_in_a_zone_with_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2026-03-08 01:30:00' a, timestamp_ntz'2026-03-08 02:30:00.5' b")
        row = df.select(
            iso_local_time(F.col("a")).alias("a"), iso_local_time(F.col("b")).alias("b"), fetch_log.delay_seconds("a", "b").alias("s"),
            fetch_stream.back_to_local(fetch_stream.wall_clock(F.col("b"))).cast("string").alias("w"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["a"], row["b"], float(row["s"]), row["w"]) == ("2026-03-08T01:30:00", "2026-03-08T02:30:00.500000", 3600.5, "2026-03-08 02:30:00.5")


def test_streams_count_attempts_that_arrive_newest_first(spark, sf001, scratch):
    """The log in three files, newest first, one file per micro-batch."""
    log = spark.read.parquet(f"{sf001}/fetch_attempts.parquet")
    cuts = [str(x) for x in log.select(F.percentile_approx(F.unix_micros(F.col("logged_at").cast("timestamp")), [0.33, 0.66]).alias("p")).first()["p"]]
    age = F.unix_micros(F.col("logged_at").cast("timestamp"))
    for part in (age > F.lit(int(cuts[1])), (age > F.lit(int(cuts[0]))) & (age <= F.lit(int(cuts[1]))), age <= F.lit(int(cuts[0]))):
        log.filter(part).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/log")
    query = (
        fetch_stream.run_counters_stream(stream).writeStream.outputMode("update").option("checkpointLocation", f"{scratch}/state")
        .foreachBatch(fetch_stream.changelog_writer(f"{scratch}/out", ["run_id"])).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    counted = fetch_stream.counters_result(spark, f"{scratch}/out").agg(F.sum("total")).first()[0]
    assert counted == log.select("attempt_id").distinct().count()
    assert jobs.extraction_stats(spark, sf001).agg(F.sum("total")).first()[0] == counted
