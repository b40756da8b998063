"""Checks on the crawl's own records: batches, manifest writes, pauses and missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pageprofile.schemas import FEATURE_COLUMNS
from pageprofile.sources.feature_lines import read_features_jsonl

MICROS = 1_000_000


def _by_feature(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Columns ``<feature>_<name>`` turned into one row per feature with the columns ``names``."""
    each = [F.struct(F.lit(c).alias("feature"), *[F.col(f"{c}_{n}").alias(n) for n in names]) for c in FEATURE_COLUMNS]
    return rows.select(*keys, F.explode(F.array(*each)).alias("f")).select(*keys, "f.*")


def feature_drift_by_batch(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Per exported batch and feature, the mean of its valid records beside the store's mean.

    Null and NaN values are left out of a mean.  A batch without valid lines is listed, with null means.
    """
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in FEATURE_COLUMNS}
    means = [F.avg(value[c]).alias(f"{c}_batch_mean") for c in FEATURE_COLUMNS]
    counts = [F.count(value[c]).alias(f"{c}_n") for c in FEATURE_COLUMNS]
    seen = read_features_jsonl(lines).groupBy("batch_id").agg(F.count("*").alias("records"), *means, *counts)
    per_batch = _by_feature(lines.select("batch_id").distinct().join(seen, "batch_id", "left"), ["batch_id", "records"], ["n", "batch_mean"])
    stored = _by_feature(store.agg(*[F.avg(value[c]).alias(f"{c}_store_mean") for c in FEATURE_COLUMNS]), [], ["store_mean"])
    return per_batch.join(stored, "feature").select(
        "batch_id", "feature", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("n", F.lit(0)).alias("n"),
        "batch_mean", "store_mean", (F.col("batch_mean") - F.col("store_mean")).alias("difference"),
    )


def manifest_retry_audit(raw_urls: DataFrame) -> DataFrame:
    """For every later write of a request's manifest, whether it repeated or changed the write before it.

    Rows with one (request_id, written_at) hold several writes if whole rows recur: the nth write
    holds the rows that occur at least n times.  Each entry is sent to its own write and to the one
    after it, so two writes are compared URL by URL and no task holds a whole manifest.
    """
    entries = raw_urls.groupBy("run_id", "request_id", "written_at", "seq", "title", "url").agg(F.count("*").alias("copies"))
    entries = entries.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    key, of_request = ["request_id", "written_at", "copy"], Window.partitionBy("request_id")
    writes = entries.select(*key).distinct().select(
        *key, F.row_number().over(of_request.orderBy("written_at", "copy")).alias("no"), F.count("*").over(of_request).alias("last")
    )
    sides = F.explode(F.array(F.struct(F.col("no").alias("write_no"), F.lit(True).alias("new")), F.struct((F.col("no") + 1).alias("write_no"), F.lit(False).alias("new"))))
    compared = entries.join(writes, key).select("*", sides.alias("side")).select("*", "side.*").filter("write_no between 2 and last")

    def held(new: bool, *cols: str):
        return F.array_sort(F.collect_set(F.when(F.col("new") == new, F.struct(*cols))))

    per_url = compared.groupBy("request_id", "write_no", "url").agg(
        F.max(F.when(F.col("new"), F.col("written_at"))).alias("written_at"),
        F.bool_or("new").alias("now"), F.bool_or(~F.col("new")).alias("before"),
        (held(True, "seq", "title") == held(False, "seq", "title")).alias("same"),
        (held(True, "title") != held(False, "title")).alias("other_titles"),
    )
    return per_url.groupBy("request_id", "write_no").agg(
        F.max("written_at").alias("written_at"),
        F.when(F.bool_and("same"), "identical").otherwise("changed").alias("kind"),
        F.count_if(~F.col("before")).alias("added"),
        F.count_if(~F.col("now")).alias("dropped"),
        F.count_if(F.col("now") & F.col("before") & F.col("other_titles")).alias("retitled"),
    )


def politeness_audit(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, how many pauses between two attempts were shorter than the run had promised.

    A pause runs from the end of one attempt to the start of the next; it is unknown where the
    earlier one has no duration.  Attempts are put in order within each hour, and the first of an
    hour looks back at the last of the run's hour before it, so no task sorts a whole run.
    """
    duration = F.nanvl(F.col("elapsed_s"), F.lit(None).cast("double"))
    start = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("started_at"))
    timed = (
        attempts.select("attempt_id", "run_id", "started_at", "elapsed_s").dropDuplicates(["attempt_id"])
        .select("run_id", "attempt_id", start.alias("start"), (start + F.round(duration * MICROS).cast("long")).alias("end"))
        .withColumn("hour", F.floor(F.col("start") / (3600 * MICROS)))
    )
    last = timed.groupBy("run_id", "hour").agg(F.max_by("end", F.struct("start", "attempt_id")).alias("end"))
    earlier = last.select("run_id", "hour", F.lag("end").over(Window.partitionBy("run_id").orderBy("hour")).alias("hour_before"))
    in_hour = Window.partitionBy("run_id", "hour").orderBy("start", "attempt_id")
    ordered = timed.select("*", F.row_number().over(in_hour).alias("place"), F.lag("end").over(in_hour).alias("before"))
    pause = F.col("start") - F.when(F.col("place") == 1, F.col("hour_before")).otherwise(F.col("before"))
    pauses = ordered.join(earlier, ["run_id", "hour"]).select("run_id", pause.alias("pause")).join(runs.select("run_id", "delay_min_s"), "run_id")
    per_run = pauses.groupBy("run_id").agg(
        F.count("pause").alias("pauses"),
        F.count_if(F.col("pause") < F.round(F.col("delay_min_s") * MICROS)).alias("too_short"),
        (F.min("pause") / MICROS).alias("shortest_s"),
    )
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id", F.coalesce("pauses", F.lit(0)).alias("pauses"), F.coalesce("too_short", F.lit(0)).alias("too_short"),
        F.try_divide(100.0 * F.col("too_short"), F.col("pauses")).alias("too_short_pct"), "shortest_s",
    )


EXTRACTED_FIELDS = [
    "first_paragraph", "page_length_chars", "num_sections", "num_references", "has_infobox", "num_infobox_rows", "num_categories", "num_images",
]


def extraction_diff(store: DataFrame, features: DataFrame) -> DataFrame:
    """Every value of the store that extracting its page again would change, with both values as text.

    Only pages that load successfully count.  A stored null differs from every value.
    """
    fresh = features.filter(F.col("status") == "success").select("url", F.struct(*EXTRACTED_FIELDS).alias("fresh"))
    both = store.select("url_hash", "url", *EXTRACTED_FIELDS).join(fresh, "url")
    values = [F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("stored"), F.col(f"fresh.{c}").cast("string").alias("extracted")) for c in EXTRACTED_FIELDS]
    return both.select("url_hash", F.inline(F.array(*values))).filter(~F.col("stored").eqNullSafe(F.col("extracted")))


FUNNEL_STAGES = ["listed", "harvested", "fetched", "extracted", "stored", "analysed"]


def crawl_funnel(requests: DataFrame, unique_links: DataFrame, features: DataFrame, store: DataFrame, clean: DataFrame) -> DataFrame:
    """Per request, how many of its pages are left after each stage; a page counts only if it passed all stages before.

    ``unique_links`` has every request's unique URLs in order of discovery (``seq``), ``features`` the current
    page of every URL that may have one.  How far a URL gets after harvesting is the same for all
    requests, so it is worked out once per URL.
    """
    caps = unique_links.join(requests.select("request_id", "target_count"), "request_id")
    listed = caps.select("request_id", "url", (F.col("seq") < F.col("target_count")).alias("harvested"))
    keys = store.select("url_hash", F.lit(True).alias("_stored")).join(clean.select("url_hash", F.lit(True).alias("_clean")), "url_hash", "left")
    reached = (
        features.select("url", "status", F.md5("url").alias("url_hash"))
        .join(keys, "url_hash", "left")
        .select("url", F.lit(True).alias("fetched"), (F.col("status") == "success").alias("extracted"), F.col("_stored").alias("stored"), F.col("_clean").alias("analysed"))
    )
    passed, counts = F.lit(True), [F.count("*").alias("listed")]
    for stage in FUNNEL_STAGES[1:]:
        passed = passed & F.coalesce(stage, F.lit(False))
        counts.append(F.count_if(passed).alias(stage))
    per_request = listed.join(reached, "url", "left").groupBy("request_id").agg(*counts)
    return requests.select("request_id", "category").join(per_request, "request_id", "left").select(
        "request_id", "category", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in FUNNEL_STAGES]
    )



POLITENESS_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT attempt_id, run_id, started_at, elapsed_s FROM fetch_attempts),
t AS (SELECT run_id, attempt_id, epoch_us(started_at) AS s,
             CASE WHEN isnan(elapsed_s) THEN NULL ELSE epoch_us(started_at) + round(elapsed_s * 1000000)::BIGINT END AS e FROM a),
p AS (SELECT run_id, s - lag(e) OVER (PARTITION BY run_id ORDER BY s, attempt_id) AS pause FROM t)
SELECT r.run_id, count(pause) AS pauses, count(*) FILTER (pause < round(delay_min_s * 1000000)) AS too_short,
       100.0 * count(*) FILTER (pause < round(delay_min_s * 1000000)) / nullif(count(pause), 0) AS too_short_pct,
       min(pause) / 1000000.0 AS shortest_s
FROM crawl_runs r LEFT JOIN p USING (run_id) GROUP BY r.run_id
"""


def recrawl_queue(manifests: DataFrame, status: DataFrame, attempts: DataFrame) -> DataFrame:
    """Harvested URLs without a usable stored page, why, who asked for them and how their fetches went.

    ``status`` has the ``url`` and ``status`` of every harvested URL.
    """
    missing = status.filter("url <> '' and status <> 'success'").select("url", F.col("status").alias("reason"))
    asked = manifests.groupBy("url").agg(F.count_distinct("request_id").alias("requests"))
    latest = F.max_by(F.struct("started_at", "status"), F.struct("started_at", "attempt_id"))
    tried = attempts.select("attempt_id", "url", "started_at", "status").dropDuplicates(["attempt_id"]).groupBy("url").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status").isin("timeout", "error")).alias("failed"), latest.alias("latest")
    )
    return missing.join(asked, "url").join(tried, "url", "left").select(
        "url", "reason", "requests", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("failed", F.lit(0)).alias("failed"),
        F.col("latest.started_at").alias("last_started_at"), F.col("latest.status").alias("last_status"),
    )
