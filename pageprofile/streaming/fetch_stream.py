"""Streaming metrics over the fetch log and the raw URL store.

Copies of an attempt are dropped by ``attempt_id``, whenever they arrive: the log
may come in any order, and no row is ever too late.  The state holds one id per
attempt, so a large log needs a state store on disk (RocksDB).

Aggregates run in update mode; each micro-batch's changed rows are written
to a changelog folder keyed by batch id (a replayed batch writes the same
rows again, so a restart never double counts), and the current result is the
latest row per key in the changelog.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageprofile.operators.fetch_log import COUNTER_COLUMNS, with_rates

EPOCH = dt.datetime(1970, 1, 1)


def _epoch() -> Column:
    """1970-01-01 00:00 as a zone-less timestamp, built from text so no time zone applies."""
    return F.lit(EPOCH.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_clock(ts_ntz: Column) -> Column:
    """A local (zone-less) time as an event-time TIMESTAMP on the same wall clock.

    Watermarks need TIMESTAMP; reading the wall clock as UTC keeps window
    boundaries on local hours whatever the session time zone is.
    """
    return F.concat(ts_ntz.cast("string"), F.lit("Z")).cast("timestamp")


def back_to_local(ts: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def deduped_attempts(stream: DataFrame) -> DataFrame:
    """One row per attempt."""
    return stream.dropDuplicates(["attempt_id"])


COMPACT_EVERY = 50  # micro-batches between compactions of a changelog


def changelog_writer(path: str, keys: list[str], compact_every: int | None = None):
    """A foreachBatch sink that writes each micro-batch's rows under ``batch=<id>``.

    Each attempt writes a new ``attempt=`` folder; a replayed batch writes the
    same rows again, which the latest-per-key read treats as one.  Every
    ``compact_every`` batches the latest row per key so far is written to a
    compaction folder, so reading the current table never scans the whole
    history.
    """

    every = compact_every or COMPACT_EVERY

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex[:10]}")
        if batch_id > 0 and batch_id % every == 0:
            spark = batch.sparkSession
            latest = latest_per_key(spark, path, keys, upto=batch_id)
            latest.write.mode("errorifexists").parquet(
                f"{path}_compacted/upto={batch_id}/attempt={uuid.uuid4().hex[:10]}"
            )

    return write


def _newest_compaction(spark: SparkSession, path: str, upto: int | None) -> int | None:
    try:
        done = spark.read.parquet(f"{path}_compacted").select("upto").distinct()
    except AnalysisException:
        return None
    if upto is not None:
        done = done.filter(F.col("upto") < upto)
    return done.agg(F.max("upto")).first()[0]


def latest_per_key(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The newest changelog row of every key (rows of later batches replace earlier ones).

    Reads the newest compaction (if any) and only the batches after it, up to
    and including ``upto`` when given.
    """
    log = spark.read.parquet(path).drop("attempt")
    base = _newest_compaction(spark, path, upto)
    if upto is not None:
        log = log.filter(F.col("batch") <= upto)
    if base is not None:
        compacted = (
            spark.read.parquet(f"{path}_compacted")
            .filter(F.col("upto") == base)
            .drop("attempt")
            .withColumnRenamed("upto", "batch")
        )
        log = log.filter(F.col("batch") > base).unionByName(compacted.select(*log.columns))
    cols = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def run_counters_stream(stream: DataFrame) -> DataFrame:
    """Per-run counters over a fetch-log stream (update mode)."""
    status = F.col("status")
    return deduped_attempts(stream).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "success").alias("success"),
        F.count_if(status.isin("timeout", "error")).alias("failures"),
        F.count_if(status == "timeout").alias("timeouts"),
        F.count_if((status == "success") & F.col("empty_field")).alias("empty_fields"),
    )


def counters_result(spark: SparkSession, changelog: str) -> DataFrame:
    counters = latest_per_key(spark, changelog, ["run_id"])
    return with_rates(counters).select(
        "run_id", *COUNTER_COLUMNS, "success_rate", "failure_rate", "timeout_rate", "empty_fields_rate"
    )


def fetch_windows_stream(stream: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Per run and tumbling window of attempt start time: attempts, successes, elapsed sum and count.

    Copies are removed by ``attempt_id``, and the windows are plain grouping keys with no lateness cut-off, so a row
    logged days after its attempt started still reaches its window.  The
    window state is one row per run and ten minutes of start time, small
    next to the log itself.
    """
    windowed = deduped_attempts(stream).groupBy(
        "run_id", F.window(wall_clock(F.col("started_at")), width).alias("w")
    )
    return windowed.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.sum("elapsed_s").alias("elapsed_sum"),
        F.count("elapsed_s").alias("elapsed_n"),
    ).select(
        "run_id",
        back_to_local(F.col("w.start")).alias("window_start"),
        "attempts",
        "successes",
        "elapsed_sum",
        "elapsed_n",
    )


def windows_result(spark: SparkSession, changelog: str) -> DataFrame:
    latest = latest_per_key(spark, changelog, ["run_id", "window_start"])
    return latest.select(
        "run_id",
        "window_start",
        "attempts",
        "successes",
        F.try_divide(F.col("elapsed_sum"), F.col("elapsed_n").cast("double")).alias("mean_elapsed_s"),
    )


def url_first_seen_stream(stream: DataFrame) -> DataFrame:
    """Per URL: earliest write (and its smallest run) and the number of writes (update mode)."""
    named = stream.filter(F.col("url").isNotNull() & (F.col("url") != ""))
    return named.groupBy("url").agg(
        F.min(F.struct("written_at", "run_id")).alias("first"),
        F.count(F.lit(1)).alias("times_written"),
    ).select(
        "url",
        F.col("first.written_at").alias("first_seen_at"),
        F.col("first.run_id").alias("first_run_id"),
        "times_written",
    )


def first_seen_result(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_per_key(spark, changelog, ["url"])
