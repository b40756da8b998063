"""Analysis jobs over the feature store: the canonical clustering, sweeps and the full run."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from pageprofile.operators import agreement
from pageprofile.operators import kmeans as km
from pageprofile.operators.cleaning import clean_features, describe_features
from pageprofile.operators.page_types import PageTypes, page_types
from pageprofile.operators.profiles import label_expr, profiles_with_size
from pageprofile.schemas import DEFAULT_K_RANGE, FEATURE_COLUMNS, KMEANS_SEED
from pageprofile.sources import exports

CANONICAL_K = 4
STABILITY_SEEDS = range(42, 47)
STABILITY_DDL = "k INT, seed_a INT, seed_b INT, ari DOUBLE, wssse_a DOUBLE, wssse_b DOUBLE"

SWEEP_SCHEMA = StructType(
    [
        StructField("k", IntegerType()),
        StructField("silhouette", DoubleType()),
        StructField("wssse", DoubleType()),
        StructField("cluster_sizes", MapType(IntegerType(), LongType())),
    ]
)


def scaled_points(store: DataFrame) -> tuple[DataFrame, km.Scaler]:
    clean = clean_features(store)
    scaler = km.fit_scaler(clean)
    return km.to_points(clean, scaler), scaler


def canonical_clustering(store: DataFrame, k: int = CANONICAL_K) -> km.KMeansResult:
    """Deterministic k-means of the standardized cleaned features."""
    points, _ = scaled_points(store)
    return km.deterministic_kmeans(points.checkpoint(), k)  # every step reads the points again


def assignments(result: km.KMeansResult) -> DataFrame:
    return result.assigned.select("url_hash", "cluster")


def centres_frame(spark: SparkSession, centres: list) -> DataFrame:
    rows = [
        (i, j, FEATURE_COLUMNS[j], float(v)) for i, c in enumerate(centres) for j, v in enumerate(c)
    ]
    return spark.createDataFrame(rows, "cluster INT, slot INT, feature STRING, value DOUBLE")


def sweep(points: DataFrame, k_range=DEFAULT_K_RANGE) -> list[km.Evaluation]:
    """Deterministic clustering and its scores for every k over one persisted set of vectors."""
    cached = km.persisted(points)
    try:
        centres = km.lloyd_many(cached, list(k_range))
        return km.evaluate_many(cached, centres)
    finally:
        cached.unpersist()


def sweep_frame(spark: SparkSession, evals: list[km.Evaluation]) -> DataFrame:
    rows = [(e.k, e.silhouette, float(e.wssse), dict(e.sizes)) for e in evals]
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def sweep_k(store: DataFrame, k_range=DEFAULT_K_RANGE) -> DataFrame:
    points, _ = scaled_points(store)
    return sweep_frame(store.sparkSession, sweep(points, k_range))


def best_k(sweep_df: DataFrame) -> DataFrame:
    """The k with the greatest silhouette (ties to the smaller k); nulls if every score is null."""
    scored = sweep_df.filter(F.col("silhouette").isNotNull())
    best = scored.agg(
        F.min_by(
            F.struct("k", "silhouette"),
            F.struct((-F.col("silhouette")).alias("neg"), F.col("k")),
        ).alias("b")
    )
    return best.select(F.col("b.k").cast("int").alias("best_k"), F.col("b.silhouette").alias("silhouette"))


def best_of(evals: list) -> int | None:
    scored = [e for e in evals if e.silhouette is not None]
    if not scored:
        return None
    return min(scored, key=lambda e: (-e.silhouette, e.k)).k


COMPARE_SCHEMA = StructType(
    [
        StructField("arm", StringType()),
        StructField("k", IntegerType()),
        StructField("silhouette", DoubleType()),
        StructField("wssse", DoubleType()),
        StructField("sizes", ArrayType(LongType())),
        StructField("is_best", BooleanType()),
    ]
)


def compare_scaling(store: DataFrame, k_range=range(2, 6)) -> DataFrame:
    """Deterministic clustering with standardization off and on; scores in each arm's own space."""
    clean = clean_features(store)
    arms = {"unscaled": km.to_points(clean, None), "scaled": km.to_points(clean, km.fit_scaler(clean))}
    # the two arms are independent sweeps; run them side by side
    with ThreadPoolExecutor(max_workers=2) as pool:
        swept = dict(zip(arms, pool.map(lambda pts: sweep(pts, k_range), arms.values())))
    rows = []
    for arm in arms:
        evals = swept[arm]
        best = best_of(evals)
        for e in evals:
            sizes = [e.sizes[c] for c in sorted(e.sizes)]
            rows.append((arm, e.k, e.silhouette, float(e.wssse), sizes, e.k == best))
    return store.sparkSession.createDataFrame(rows, COMPARE_SCHEMA)


# -- MLlib model selection --------------------------------------------------------


@dataclass
class FittedSweep:
    points: DataFrame
    models: dict  # k -> KMeansModel, kept for reuse
    rows: list  # (k, silhouette, wssse, sizes)


def _fit_range(points: DataFrame, k_range) -> list[int]:
    """The values of k for which there are enough different vectors; MLlib can't fit more clusters than that."""
    different = points.select(*km.VEC).distinct().limit(max(k_range)).count()
    return [k for k in k_range if k <= different]


def _vectors(points: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=km.VEC, outputCol="features").transform(points)


def fitted_sweep(
    clean: DataFrame, k_range=DEFAULT_K_RANGE, seed: int = KMEANS_SEED, parallelism: int = 4, use_scaling: bool = True
) -> FittedSweep:
    """Seeded MLlib k-means of cleaned pages for every k, scored with the squared-Euclidean silhouette.

    The fits are independent, so up to ``parallelism`` of them are submitted
    at once from a thread pool (as MLlib's own model selection does); each
    reads the same cached vectors with its fixed seed, so every model is the
    one a lone fit would give.
    """
    cached = km.persisted(km.to_points(clean, km.fit_scaler(clean) if use_scaling else None))
    vectors = _vectors(cached)

    def fit_and_score(k: int):
        model = km.fit_mllib_kmeans(cached, k, seed)
        summary = model.summary
        sizes = {i: int(n) for i, n in enumerate(summary.clusterSizes) if n > 0}
        evaluator = ClusteringEvaluator(
            predictionCol="prediction", featuresCol="features", metricName="silhouette",
            distanceMeasure="squaredEuclidean",
        )
        sil = evaluator.evaluate(model.transform(vectors)) if len(sizes) > 1 else None
        return k, model, (k, sil, float(summary.trainingCost), dict(sorted(sizes.items())))

    ks = _fit_range(cached, k_range)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
        results = list(pool.map(fit_and_score, ks))
    models = {k: model for k, model, _ in results}
    rows = [row for _, _, row in results]
    return FittedSweep(points=cached, models=models, rows=rows)


def sweep_k_fitted(store: DataFrame, k_range=DEFAULT_K_RANGE) -> DataFrame:
    fitted = fitted_sweep(clean_features(store), k_range)
    fitted.points.unpersist()
    return store.sparkSession.createDataFrame(fitted.rows, SWEEP_SCHEMA)


KMEANS_FIT_SCHEMA = StructType(
    [
        StructField("cluster", IntegerType()),
        StructField("centre", ArrayType(DoubleType())),
        StructField("size", LongType()),
    ]
)


def kmeans_fit(store: DataFrame, k: int = 2, seed: int = KMEANS_SEED) -> tuple[DataFrame, object]:
    """Fit seeded MLlib k-means once; the centres with their sizes, and the kept model."""
    points, _ = scaled_points(store)
    model = km.fit_mllib_kmeans(points, k, seed)
    centres = km.model_centres(model)
    sizes = {
        r["cluster"]: r["n"]
        for r in km.assign(points.select(*km.VEC), centres).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n")
        ).collect()
    }
    rows = [(i, c, int(sizes.get(i, 0))) for i, c in enumerate(centres)]
    return store.sparkSession.createDataFrame(rows, KMEANS_FIT_SCHEMA), model


CLUSTERING_RUN_COLUMNS = ["cluster", "k", "size", *FEATURE_COLUMNS, "label"]


@dataclass
class ClusteringRun:
    profiles: DataFrame  # one row per cluster of the chosen model
    evaluation: DataFrame
    best_k: int | None
    silhouette: float | None  # of the chosen model
    outputs: dict
    seconds: float


def clustering_run(clean: DataFrame, out_dir: str, k_range=DEFAULT_K_RANGE, use_scaling: bool = True) -> ClusteringRun:
    """Sweep seeded k-means over cleaned pages, keep the best silhouette, profile and save.

    The features are standardized first, unless ``use_scaling`` is off.
    Writes the per-k evaluation CSV, the profile CSV and the assignment CSV
    under ``out_dir`` and prints the summary statistics of the features.
    """
    started = time.perf_counter()
    spark = clean.sparkSession
    describe_features(clean).show(truncate=False)
    fitted = fitted_sweep(clean, k_range, use_scaling=use_scaling)
    evaluation = spark.createDataFrame(fitted.rows, SWEEP_SCHEMA)
    scored = [r for r in fitted.rows if r[1] is not None]
    best, silhouette = min(scored, key=lambda r: (-r[1], r[0]))[:2] if scored else (None, None)
    outputs = {"evaluation": exports.write_evaluation_csv(evaluation, f"{out_dir}/evaluation")}
    if best is None:
        empty = spark.createDataFrame([], _run_schema())
        fitted.points.unpersist()
        return ClusteringRun(empty, evaluation, None, None, outputs, time.perf_counter() - started)
    model = fitted.models[best]
    model.write().save(f"{out_dir}/model")
    outputs["model"] = f"{out_dir}/model"
    pred = model.transform(_vectors(fitted.points)).withColumn(
        "cluster", F.col("prediction").cast("int")
    )
    prof = profiles_with_size(pred)
    profiles = prof.select(
        "cluster",
        F.lit(best).cast("int").alias("k"),
        "size",
        *FEATURE_COLUMNS,
        label_expr(F.col("page_length_chars"), F.col("num_references"), F.col("num_infobox_rows")).alias(
            "label"
        ),
    ).orderBy("cluster")
    outputs["profiles"] = exports.write_profiles_csv(
        profiles.select("cluster", *FEATURE_COLUMNS), f"{out_dir}/profiles"
    )
    outputs["assignments"] = exports.write_assignments_csv(
        pred.select("url", "title", "cluster", *FEATURE_COLUMNS), f"{out_dir}/assignments"
    )
    fitted.points.unpersist()
    return ClusteringRun(profiles, evaluation, best, silhouette, outputs, time.perf_counter() - started)


def _run_schema() -> StructType:
    fields = [
        StructField("cluster", IntegerType()),
        StructField("k", IntegerType()),
        StructField("size", LongType()),
        *[StructField(c, DoubleType()) for c in FEATURE_COLUMNS],
        StructField("label", StringType()),
    ]
    return StructType(fields)


def cluster_stability(store: DataFrame, k_range=DEFAULT_K_RANGE, seeds=STABILITY_SEEDS, parallelism: int = 4) -> DataFrame:
    """Seeded MLlib k-means for every k and seed; per k and two seeds how far the fits agree, and their errors."""
    cached = km.persisted(scaled_points(store)[0].select(*km.VEC))
    try:
        ks = _fit_range(cached, k_range)
        fits = [(k, seed) for k in ks for seed in seeds]
        if not fits:
            return store.sparkSession.createDataFrame([], STABILITY_DDL)
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted = list(pool.map(lambda fit: km.model_centres(km.fit_mllib_kmeans(cached, *fit)), fits))
        centres: dict = {k: {} for k in ks}
        for (k, seed), found in zip(fits, fitted, strict=True):
            centres[k][seed] = found
        return agreement.seed_agreement(cached, centres).checkpoint()
    finally:
        cached.unpersist()


def canonical_page_types(store: DataFrame, k: int = CANONICAL_K) -> PageTypes:
    """What the canonical clustering of the store takes a page's type from."""
    points, scaler = scaled_points(store)
    return page_types(km.deterministic_kmeans(points.checkpoint(), k), scaler)


def cluster_new_pages(store: DataFrame, new_records: DataFrame, k: int = CANONICAL_K) -> DataFrame:
    """Assign new feature records to the store's canonical clusters without refitting.

    The new rows are scaled with the store's fitted means and deviations and
    go to the nearest final centre (ties to the lower id).
    """
    points, scaler = scaled_points(store)
    result = km.deterministic_kmeans(points.checkpoint(), k)
    fresh = clean_features(new_records)
    fresh_points = km.to_points(fresh, scaler)
    return km.assign(fresh_points, result.centres).select("url_hash", "cluster")
