"""Cleaning the stored features into the analysis table.

The analysis table keeps pages longer than 100 characters and turns the six
counts into doubles with gaps as 0.0.  All steps are column expressions in
one projection and one filter, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageprofile.schemas import FEATURE_COLUMNS, MIN_PAGE_LENGTH


def clean_features(store: DataFrame, min_length: int = MIN_PAGE_LENGTH) -> DataFrame:
    """url_hash, url, title and the six features as doubles, nulls as 0.0, short pages dropped.

    A null length counts as 0, which never exceeds a non-negative threshold,
    so the filter is written on the bare column and reaches the Parquet scan.
    """
    length = F.col("page_length_chars")
    keep = length > min_length if min_length >= 0 else F.coalesce(length, F.lit(0)) > min_length
    return store.filter(keep).select(
        "url_hash",
        "url",
        "title",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS],
    )


def clean_records(records: DataFrame, min_length: int = MIN_PAGE_LENGTH) -> DataFrame:
    """The analysis table straight from exported records, one row per record; NaN counts as a gap too."""
    filled = records.select("url_hash", "url", "title", *[F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])
    return filter_short_pages(filled, min_length)


def fill_null_features(records: DataFrame) -> DataFrame:
    """Replace null features with 0.0; NaN is kept as it is."""
    return records.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in FEATURE_COLUMNS})


def filter_short_pages(records: DataFrame, min_length: int = MIN_PAGE_LENGTH) -> DataFrame:
    """Keep records with page_length_chars > min_length; NaN sorts above every number and stays."""
    return records.filter(F.col("page_length_chars") > min_length)


def _stack_features(stats_row: DataFrame, measures: list[str]) -> DataFrame:
    """Turn a one-row wide aggregate ``<feature>__<measure>`` into one row per feature."""
    entries = [
        F.struct(
            F.lit(slot).alias("slot"),
            F.lit(c).alias("feature"),
            *[F.col(f"{c}__{m}").alias(m) for m in measures],
        )
        for slot, c in enumerate(FEATURE_COLUMNS)
    ]
    return stats_row.select(F.inline(F.array(*entries)))


def describe_features(clean: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each cleaned feature, as numbers.

    One aggregate over all six columns (a single pass with partial
    aggregation), then stacked into one row per feature.
    """
    aggs = []
    for c in FEATURE_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    return _stack_features(clean.agg(*aggs), ["n", "mean", "stddev", "min", "max"]).select(
        "feature", "n", "mean", "stddev", "min", "max"
    )


def feature_scaler_stats(clean: DataFrame) -> DataFrame:
    """Per slot, the mean and sample standard deviation used by standardization."""
    aggs = []
    for c in FEATURE_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    return _stack_features(clean.agg(*aggs), ["mean", "sd"]).select(
        F.col("slot").cast("int"), "feature", "mean", "sd"
    )


def approx_feature_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of each cleaned feature (rank error about 1/accuracy)."""
    aggs = [
        F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy).alias(f"{c}__q") for c in FEATURE_COLUMNS
    ]
    stacked = _stack_features(clean.agg(*aggs), ["q"])
    return stacked.select(
        "feature",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# -- expected-result SQL (DuckDB dialect, tables registered as views by name) ---------------

CLEAN_FEATURES_SQL = """
SELECT url_hash, url, title,
       coalesce(CAST(page_length_chars AS DOUBLE), 0.0) AS page_length_chars,
       coalesce(CAST(num_sections AS DOUBLE), 0.0) AS num_sections,
       coalesce(CAST(num_references AS DOUBLE), 0.0) AS num_references,
       coalesce(CAST(num_categories AS DOUBLE), 0.0) AS num_categories,
       coalesce(CAST(num_images AS DOUBLE), 0.0) AS num_images,
       coalesce(CAST(num_infobox_rows AS DOUBLE), 0.0) AS num_infobox_rows
FROM feature_store WHERE coalesce(page_length_chars, 0) > 100
"""

_UNPIVOTED_CLEAN = (
    "WITH c AS (" + CLEAN_FEATURES_SQL + "), u AS ("
    + " UNION ALL ".join(
        f"SELECT {slot} AS slot, '{name}' AS feature, {name} AS x FROM c"
        for slot, name in enumerate(FEATURE_COLUMNS)
    )
    + ")"
)

DESCRIBE_FEATURES_SQL = _UNPIVOTED_CLEAN + """
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM u GROUP BY feature
"""

FEATURE_SCALER_STATS_SQL = _UNPIVOTED_CLEAN + """
SELECT CAST(slot AS INTEGER) AS slot, feature, avg(x) AS mean, stddev_samp(x) AS sd
FROM u GROUP BY slot, feature
"""

ASSEMBLE_FEATURES_SQL = "WITH c AS (" + CLEAN_FEATURES_SQL + """)
SELECT url_hash, [page_length_chars, num_sections, num_references, num_categories, num_images,
                  num_infobox_rows] AS features
FROM c
"""

STANDARDIZE_FEATURES_SQL = "WITH c AS (" + CLEAN_FEATURES_SQL + "), s AS (SELECT " + ", ".join(
    f"avg({n}) AS m{j}, stddev_samp({n}) AS s{j}" for j, n in enumerate(FEATURE_COLUMNS)
) + " FROM c) SELECT url_hash, [" + ", ".join(
    f"CASE WHEN s{j} IS NULL OR s{j} = 0 THEN 0.0 ELSE ({n} - m{j}) / s{j} END"
    for j, n in enumerate(FEATURE_COLUMNS)
) + "] AS scaled FROM c, s"

TABLE_COUNTS_SQL = "WITH c AS (" + CLEAN_FEATURES_SQL + """)
SELECT 'raw_urls' AS name, count(*) AS row_count FROM url_manifests
UNION ALL SELECT 'features', count(*) FROM feature_store
UNION ALL SELECT 'cleaned', count(*) FROM c
"""
