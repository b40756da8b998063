"""Run metrics over the fetch log: counters, rates, timing and comparisons.

The fetch log holds one row per page-load attempt and is the largest table;
about one row in a hundred was delivered twice.  Every metric first removes
those copies with a hash ``distinct`` over ``attempt_id`` and the columns it
needs (one shuffle on a key led by the uniformly distributed attempt id),
then aggregates per run with map-side partial aggregation, so the hot URL
that holds a tenth of all rows never lands in one task.  Per-run results are
tiny and are joined to the fixed ``crawl_runs`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LOG_COLUMNS = [
    "attempt_id",
    "run_id",
    "url",
    "started_at",
    "logged_at",
    "status",
    "empty_field",
    "elapsed_s",
]


def dedupe_fetch_log(attempts: DataFrame) -> DataFrame:
    """One row per attempt with all its columns, and how many extra copies were dropped.

    Copies of an attempt are identical, so grouping by every column is
    grouping by attempt: a hash aggregate with a count, no sort.
    """
    return attempts.groupBy(*LOG_COLUMNS).agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("dup_copies")
    )


def unique_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """The fetch log with copies of an attempt counted once, keeping ``columns``.

    Copies share every column, so the distinct (attempt_id, columns) rows are
    the distinct attempts.  ``distinct`` runs as a hash aggregate on exactly
    the columns a metric needs, and the scan reads only those.
    """
    return attempts.select("attempt_id", *(columns or LOG_COLUMNS[1:])).distinct()


def _rate(n: Column, total: Column) -> Column:
    return (F.lit(100.0) * n / F.greatest(F.lit(1), total)).cast("double")


def run_counters(attempts: DataFrame) -> DataFrame:
    """Per run: total, success, failures, timeouts and empty fields (copies already removed)."""
    status = F.col("status")
    return attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "success").alias("success"),
        F.count_if(status.isin("timeout", "error")).alias("failures"),
        F.count_if(status == "timeout").alias("timeouts"),
        F.count_if((status == "success") & F.col("empty_field")).alias("empty_fields"),
    )


def with_rates(counters: DataFrame) -> DataFrame:
    total = F.col("total")
    return counters.select(
        "*",
        _rate(F.col("success"), total).alias("success_rate"),
        _rate(F.col("failures"), total).alias("failure_rate"),
        _rate(F.col("timeouts"), total).alias("timeout_rate"),
        _rate(F.col("empty_fields"), total).alias("empty_fields_rate"),
    )


COUNTER_COLUMNS = ["total", "success", "failures", "timeouts", "empty_fields"]


def extraction_stats(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Counters and rates for every crawl run, zero for runs without attempts."""
    counters = run_counters(unique_attempts(attempts, "run_id", "status", "empty_field"))
    joined = runs.select("run_id").join(counters, "run_id", "left").fillna(0, COUNTER_COLUMNS)
    return with_rates(joined).select(
        "run_id",
        *COUNTER_COLUMNS,
        "success_rate",
        "failure_rate",
        "timeout_rate",
        "empty_fields_rate",
    )


def run_timing(attempts: DataFrame) -> DataFrame:
    """Per run: timed attempts and the sum of their elapsed seconds (copies already removed)."""
    return attempts.groupBy("run_id").agg(
        F.count("elapsed_s").alias("timed"),
        F.sum("elapsed_s").alias("total_time"),
    )


def with_throughput(timing: DataFrame) -> DataFrame:
    timed, total = F.col("timed"), F.col("total_time")
    return timing.select(
        "*",
        F.try_divide(total, timed.cast("double")).alias("avg_time_per_page"),
        F.try_divide(F.lit(60.0) * timed, total).alias("pages_per_minute"),
    )


def throughput_stats(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Total fetch seconds, seconds per page and pages per minute for every crawl run."""
    timing = run_timing(unique_attempts(attempts, "run_id", "elapsed_s"))
    joined = (
        runs.select("run_id")
        .join(timing, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("timed", F.lit(0)).cast("bigint").alias("timed"),
            F.coalesce("total_time", F.lit(0.0)).cast("double").alias("total_time"),
        )
    )
    return with_throughput(joined)


def run_metrics(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Counters, rates and timing of every crawl run in one pass over the log."""
    unique = unique_attempts(attempts, "run_id", "status", "empty_field", "elapsed_s")
    status = F.col("status")
    per_run = unique.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "success").alias("success"),
        F.count_if(status.isin("timeout", "error")).alias("failures"),
        F.count_if(status == "timeout").alias("timeouts"),
        F.count_if((status == "success") & F.col("empty_field")).alias("empty_fields"),
        F.count("elapsed_s").alias("timed"),
        F.sum("elapsed_s").alias("total_time"),
    )
    joined = runs.join(per_run, "run_id", "left").fillna(0, [*COUNTER_COLUMNS, "timed"])
    joined = joined.withColumn("total_time", F.coalesce("total_time", F.lit(0.0)).cast("double"))
    return with_throughput(with_rates(joined))


def _versus_baseline(metrics: DataFrame) -> DataFrame:
    """Attach the experiment's baseline arm (smallest run_id) and the comparison fields."""
    base = metrics.groupBy("experiment").agg(F.min("run_id").alias("baseline_run_id"))
    a = metrics.select(
        F.col("run_id").alias("baseline_run_id"),
        F.col("failure_rate").alias("fr_a"),
        F.col("avg_time_per_page").alias("avg_a"),
        F.col("pages_per_minute").alias("ppm_a"),
    )
    m = metrics.join(base, "experiment").join(a, "baseline_run_id")
    fr_b, avg_b, ppm_b = F.col("failure_rate"), F.col("avg_time_per_page"), F.col("pages_per_minute")
    fr_a, avg_a, ppm_a = F.col("fr_a"), F.col("avg_a"), F.col("ppm_a")
    is_base = F.col("run_id") == F.col("baseline_run_id")

    def unless_base(c: Column) -> Column:
        return F.when(~is_base, c)

    return m.select(
        "*",
        unless_base(fr_a - fr_b).alias("failure_rate_diff"),
        unless_base(avg_b - avg_a).alias("time_overhead_s"),
        unless_base(F.try_divide(F.lit(100.0) * (avg_b - avg_a), avg_a)).alias("time_overhead_pct"),
        unless_base(F.lit(100.0) * (F.lit(1.0) - F.try_divide(avg_a, avg_b))).alias("speedup_pct"),
        unless_base(F.try_divide(ppm_a, ppm_b)).alias("throughput_ratio"),
    )


def compare_variants(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Every non-baseline arm of an experiment compared with its baseline arm."""
    cmp = _versus_baseline(run_metrics(attempts, runs))
    return cmp.filter(F.col("run_id") != F.col("baseline_run_id")).select(
        "experiment",
        "baseline_run_id",
        "run_id",
        "failure_rate_diff",
        "time_overhead_s",
        "time_overhead_pct",
        "speedup_pct",
        "throughput_ratio",
    )


EXPERIMENT_REPORT_COLUMNS = [
    "run_id",
    "experiment",
    "arm",
    *COUNTER_COLUMNS,
    "failure_rate",
    "timeout_rate",
    "empty_fields_rate",
    "total_time",
    "avg_time_per_page",
    "pages_per_minute",
    "baseline_run_id",
    "failure_rate_diff",
    "time_overhead_s",
    "time_overhead_pct",
    "throughput_ratio",
]


def experiment_report(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per arm: counters, rates, timing, and the comparison with the first arm.

    The ``report`` column nests the same values as ``{arm, stats{...}, timing{...}}``
    for JSON export.
    """
    cmp = _versus_baseline(run_metrics(attempts, runs))
    report = F.struct(
        F.col("arm"),
        F.struct(
            *COUNTER_COLUMNS,
            "success_rate",
            "failure_rate",
            "timeout_rate",
            "empty_fields_rate",
        ).alias("stats"),
        F.struct("timed", "total_time", "avg_time_per_page", "pages_per_minute").alias("timing"),
        F.struct(
            "baseline_run_id",
            "failure_rate_diff",
            "time_overhead_s",
            "time_overhead_pct",
            "speedup_pct",
            "throughput_ratio",
        ).alias("vs_baseline"),
    )
    return cmp.select(*EXPERIMENT_REPORT_COLUMNS, report.alias("report"))


def arm_reports(metrics: DataFrame) -> DataFrame:
    """Per experiment, a JSON object keyed by arm name with the counters and timing of each run of the arm.

    Every arm has an array of its runs in ``run_id`` order, also when there is only one.
    """
    arm_value = F.struct(
        "run_id",
        *COUNTER_COLUMNS,
        "success_rate",
        "failure_rate",
        "timeout_rate",
        "empty_fields_rate",
        "timed",
        "total_time",
        "avg_time_per_page",
        "pages_per_minute",
    )
    per_arm = metrics.groupBy("experiment", "arm").agg(
        F.array_sort(F.collect_list(arm_value)).alias("value")
    )
    per_exp = per_arm.groupBy("experiment").agg(
        F.count(F.lit(1)).cast("int").alias("n_arms"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("arm", "value")))).alias("arms"),
    )
    return per_exp.select(
        "experiment",
        "n_arms",
        F.to_json("arms", {"ignoreNullFields": "false"}).alias("report_json"),
    )


def url_fetch_topk(attempts: DataFrame, k: int = 20) -> DataFrame:
    """The k most often fetched URLs with attempts and failures; ties by URL in binary order."""
    per_url = unique_attempts(attempts, "url", "status").groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status").isin("timeout", "error")).alias("failures"),
    )
    top = per_url.orderBy(F.desc("attempts"), F.asc("url")).limit(k)
    w = Window.orderBy(F.desc("attempts"), F.asc("url"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "url", "attempts", "failures"
    )


def delay_seconds(start: str, end: str) -> Column:
    """Seconds between two zone-less times, whatever the session's time zone."""
    micros = lambda c: F.unix_micros(F.concat(F.col(c).cast("string"), F.lit("Z")).cast("timestamp"))
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def late_log_rows(attempts: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per run and start day: attempts, rows logged late, and the largest logging delay."""
    delay = delay_seconds("started_at", "logged_at")
    return (
        unique_attempts(attempts, "run_id", "started_at", "logged_at")
        .select("run_id", F.to_date("started_at").alias("day"), delay.alias("delay_s"))
        .groupBy("run_id", "day")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("delay_s") > late_after_s).alias("late"),
            F.max("delay_s").cast("double").alias("max_delay_s"),
        )
    )


def approx_distinct_urls(attempts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run, a HyperLogLog++ estimate of distinct URLs and the exact row count."""
    return attempts.groupBy("run_id").agg(
        F.approx_count_distinct("url", rsd).cast("bigint").alias("approx_urls"),
        F.count(F.lit(1)).alias("attempts"),
    )


def approx_elapsed_percentiles(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run, approximate median and 95th percentile of elapsed seconds (rank error 1/accuracy)."""
    timed = unique_attempts(attempts, "run_id", "elapsed_s").filter(F.col("elapsed_s").isNotNull())
    q = F.percentile_approx("elapsed_s", [0.5, 0.95], accuracy)
    return (
        timed.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("run_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


# -- expected-result SQL (DuckDB dialect, tables registered as views by name) ---------------

DEDUPE_FETCH_LOG_SQL = """
SELECT attempt_id, any_value(run_id) AS run_id, any_value(url) AS url,
       any_value(started_at) AS started_at, any_value(logged_at) AS logged_at,
       any_value(status) AS status, any_value(empty_field) AS empty_field,
       any_value(elapsed_s) AS elapsed_s, CAST(count(*) - 1 AS INTEGER) AS dup_copies
FROM fetch_attempts GROUP BY attempt_id
"""

EXTRACTION_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
c AS (
  SELECT r.run_id,
         count(a.attempt_id) AS total,
         count(*) FILTER (WHERE a.status = 'success') AS success,
         count(*) FILTER (WHERE a.status IN ('timeout', 'error')) AS failures,
         count(*) FILTER (WHERE a.status = 'timeout') AS timeouts,
         count(*) FILTER (WHERE a.status = 'success' AND a.empty_field) AS empty_fields
  FROM crawl_runs r LEFT JOIN a ON a.run_id = r.run_id GROUP BY r.run_id)
SELECT run_id, total, success, failures, timeouts, empty_fields,
       100.0 * success / greatest(1, total) AS success_rate,
       100.0 * failures / greatest(1, total) AS failure_rate,
       100.0 * timeouts / greatest(1, total) AS timeout_rate,
       100.0 * empty_fields / greatest(1, total) AS empty_fields_rate
FROM c
"""

THROUGHPUT_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
t AS (
  SELECT r.run_id, count(a.elapsed_s) AS timed, coalesce(sum(a.elapsed_s), 0.0) AS total_time
  FROM crawl_runs r LEFT JOIN a ON a.run_id = r.run_id GROUP BY r.run_id)
SELECT run_id, timed, total_time,
       CASE WHEN timed = 0 THEN NULL ELSE total_time / timed END AS avg_time_per_page,
       CASE WHEN total_time = 0 THEN NULL ELSE 60.0 * timed / total_time END AS pages_per_minute
FROM t
"""

COMPARE_VARIANTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
m AS (
  SELECT r.run_id, r.experiment,
         count(a.attempt_id) AS total,
         count(*) FILTER (WHERE a.status IN ('timeout', 'error')) AS failures,
         count(a.elapsed_s) AS timed, coalesce(sum(a.elapsed_s), 0.0) AS total_time
  FROM crawl_runs r LEFT JOIN a ON a.run_id = r.run_id GROUP BY r.run_id, r.experiment),
s AS (
  SELECT run_id, experiment, 100.0 * failures / greatest(1, total) AS fr,
         CASE WHEN timed = 0 THEN NULL ELSE total_time / timed END AS avg,
         CASE WHEN total_time = 0 THEN NULL ELSE 60.0 * timed / total_time END AS ppm
  FROM m),
b AS (SELECT experiment, min(run_id) AS baseline_run_id FROM crawl_runs GROUP BY experiment)
SELECT s.experiment, b.baseline_run_id, s.run_id,
       base.fr - s.fr AS failure_rate_diff,
       s.avg - base.avg AS time_overhead_s,
       CASE WHEN base.avg = 0 THEN NULL ELSE 100.0 * (s.avg - base.avg) / base.avg END AS time_overhead_pct,
       CASE WHEN s.avg = 0 THEN NULL ELSE 100.0 * (1 - base.avg / s.avg) END AS speedup_pct,
       CASE WHEN s.ppm = 0 THEN NULL ELSE base.ppm / s.ppm END AS throughput_ratio
FROM s JOIN b ON s.experiment = b.experiment
JOIN s AS base ON base.run_id = b.baseline_run_id
WHERE s.run_id <> b.baseline_run_id
"""

URL_FETCH_TOPK_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
u AS (SELECT url, count(*) AS attempts,
             count(*) FILTER (WHERE status IN ('timeout', 'error')) AS failures
      FROM a GROUP BY url),
r AS (SELECT CAST(row_number() OVER (ORDER BY attempts DESC, url ASC) AS INTEGER) AS rank,
             url, attempts, failures FROM u)
SELECT * FROM r WHERE rank <= 20
"""

LATE_LOG_ROWS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
d AS (SELECT run_id, CAST(started_at AS DATE) AS day,
             date_diff('microsecond', started_at, logged_at) / 1000000.0 AS delay_s FROM a)
SELECT run_id, day, count(*) AS attempts, count(*) FILTER (WHERE delay_s > 3600) AS late,
       CAST(max(delay_s) AS DOUBLE) AS max_delay_s
FROM d GROUP BY run_id, day
"""

EXPERIMENT_REPORT_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
m AS (
  SELECT r.run_id, r.experiment, r.arm,
         count(a.attempt_id) AS total,
         count(*) FILTER (WHERE a.status = 'success') AS success,
         count(*) FILTER (WHERE a.status IN ('timeout', 'error')) AS failures,
         count(*) FILTER (WHERE a.status = 'timeout') AS timeouts,
         count(*) FILTER (WHERE a.status = 'success' AND a.empty_field) AS empty_fields,
         count(a.elapsed_s) AS timed, coalesce(sum(a.elapsed_s), 0.0) AS total_time
  FROM crawl_runs r LEFT JOIN a ON a.run_id = r.run_id GROUP BY r.run_id, r.experiment, r.arm),
s AS (
  SELECT *, 100.0 * failures / greatest(1, total) AS failure_rate,
         100.0 * timeouts / greatest(1, total) AS timeout_rate,
         100.0 * empty_fields / greatest(1, total) AS empty_fields_rate,
         CASE WHEN timed = 0 THEN NULL ELSE total_time / timed END AS avg_time_per_page,
         CASE WHEN total_time = 0 THEN NULL ELSE 60.0 * timed / total_time END AS pages_per_minute
  FROM m),
b AS (SELECT experiment, min(run_id) AS baseline_run_id FROM crawl_runs GROUP BY experiment)
SELECT s.run_id, s.experiment, s.arm, s.total, s.success, s.failures, s.timeouts, s.empty_fields,
       s.failure_rate, s.timeout_rate, s.empty_fields_rate, s.total_time, s.avg_time_per_page,
       s.pages_per_minute, b.baseline_run_id,
       CASE WHEN s.run_id = b.baseline_run_id THEN NULL ELSE base.failure_rate - s.failure_rate END
         AS failure_rate_diff,
       CASE WHEN s.run_id = b.baseline_run_id THEN NULL ELSE s.avg_time_per_page - base.avg_time_per_page END
         AS time_overhead_s,
       CASE WHEN s.run_id = b.baseline_run_id OR base.avg_time_per_page = 0 THEN NULL
            ELSE 100.0 * (s.avg_time_per_page - base.avg_time_per_page) / base.avg_time_per_page END
         AS time_overhead_pct,
       CASE WHEN s.run_id = b.baseline_run_id OR s.pages_per_minute = 0 THEN NULL
            ELSE base.pages_per_minute / s.pages_per_minute END AS throughput_ratio
FROM s JOIN b ON s.experiment = b.experiment
JOIN s AS base ON base.run_id = b.baseline_run_id
"""
