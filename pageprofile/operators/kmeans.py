"""Vectorising, standardising and k-means clustering of the cleaned features.

Two fits are offered:

* ``deterministic_kmeans`` - the reproducible clustering every engine agrees
  on: start from the first k distinct vectors in ``url_hash`` order, run a
  fixed number of Lloyd steps (nearest centre, ties to the lower id; mean of
  members, an empty cluster keeps its centre).  Each step is one distributed
  aggregate of k rows; the centres travel back as one literal constant, so
  the plan never grows with the step count and compiles once.
* ``fit_mllib_kmeans`` - MLlib's k-means with the seeded settings (k-means||
  start), whose result depends on partitioning and is checked by its laws.

Silhouette uses the linear-time form: per cluster only the size, the vector
sum and the sum of squared norms are needed, so no pair of points is ever
formed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.schemas import DETERMINISTIC_STEPS, FEATURE_COLUMNS, KMEANS_SEED

DIM = len(FEATURE_COLUMNS)
VEC = [f"v{j}" for j in range(DIM)]


@dataclass(frozen=True)
class Scaler:
    """Per-slot mean and sample standard deviation of the cleaned features."""

    means: tuple
    sds: tuple

    def column(self, j: int) -> Column:
        x, mean, sd = F.col(FEATURE_COLUMNS[j]), self.means[j], self.sds[j]
        if sd is None or sd == 0 or mean is None:
            return F.lit(0.0)
        return (x - F.lit(mean)) / F.lit(sd)


def fit_scaler(clean: DataFrame) -> Scaler:
    """Fit the standardization parameters (one aggregate row reaches the driver)."""
    aggs = []
    for c in FEATURE_COLUMNS:
        aggs += [F.avg(c), F.stddev_samp(c)]
    row = clean.agg(*aggs).first()
    return Scaler(tuple(row[2 * j] for j in range(DIM)), tuple(row[2 * j + 1] for j in range(DIM)))


def to_points(clean: DataFrame, scaler: Scaler | None) -> DataFrame:
    """The cleaned rows with their clustering vector in columns v0..v5.

    With a scaler the vector is the z-scored features (a constant slot gives
    0.0); without one it is the raw features.
    """
    if scaler is None:
        vec = [F.col(c).alias(v) for c, v in zip(FEATURE_COLUMNS, VEC)]
    else:
        vec = [scaler.column(j).alias(VEC[j]) for j in range(DIM)]
    return clean.select("*", *vec)


def vector_array(prefix_cols: list[str] = VEC) -> Column:
    return F.array(*[F.col(c) for c in prefix_cols])


def assemble_features(clean: DataFrame) -> DataFrame:
    """url_hash and the six cleaned features packed into an array in slot order."""
    return clean.select("url_hash", F.array(*FEATURE_COLUMNS).alias("features"))


def standardize_features(clean: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    """url_hash and the z-scored six-slot vector."""
    scaler = scaler or fit_scaler(clean)
    return to_points(clean, scaler).select("url_hash", vector_array().alias("scaled"))


# -- assignment -----------------------------------------------------------------




def nearest_centre(centres: Column) -> Column:
    """struct(sq_distance, cluster) of the nearest of these centres; ties to the lower id."""
    x = F.array(*[F.col(v) for v in VEC])
    return F.array_min(
        F.transform(
            centres,
            lambda c, i: F.struct(
                F.aggregate(
                    F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, y: acc + y
                ).alias("sq_distance"),
                i.alias("cluster"),
            ),
        )
    )


def per_k_literal(values_by_k: dict, value_type: str) -> Column:
    """A constant map from k to a per-k value, looked up with the row's ``k``.

    The map travels as one JSON text literal that Catalyst folds into a
    constant, so building it costs one call, the plan and the compiled code
    are the same whatever the values are, and its size is bounded by the k
    range, not by the data.  JSON keeps doubles exact (shortest round-trip
    text).
    """
    text = json.dumps({str(int(k)): v for k, v in values_by_k.items()})
    return F.element_at(F.from_json(F.lit(text), f"map<string, {value_type}>"), F.col("k").cast("string"))


def _assign_many(points: DataFrame, centres_by_k: dict) -> DataFrame:
    """One row per (point, k) with the point's nearest centre for that k."""
    centres = {k: [[float(x) for x in c] for c in cs] for k, cs in centres_by_k.items()}
    ks = F.explode(F.array(*[F.lit(int(k)) for k in sorted(centres)])).alias("k")
    return (
        points.select("*", ks)
        .select("*", per_k_literal(centres, "array<array<double>>").alias("centres"))
        .select("*", nearest_centre(F.col("centres")).alias("_best"))
        .select(
            *points.columns,
            "k",
            F.col("_best.cluster").cast("int").alias("cluster"),
            F.col("_best.sq_distance").alias("sq_distance"),
        )
    )


def assign(points: DataFrame, centres: list) -> DataFrame:
    """Add ``cluster`` (int) and ``sq_distance`` to every point."""
    return _assign_many(points, {len(centres): centres}).drop("k")


@dataclass
class ClusterStats:
    """Per-cluster size, vector sum and sum of squared norms of an assignment."""

    sizes: dict
    sums: dict
    sq_norms: dict
    wssse: float


def cluster_stats(assigned: DataFrame) -> ClusterStats:
    norm = sum((F.col(v) * F.col(v) for v in VEC[1:]), F.col(VEC[0]) * F.col(VEC[0]))
    rows = (
        assigned.groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(v).alias(v) for v in VEC],
            F.sum(norm).alias("q"),
            F.sum("sq_distance").alias("e"),
        )
        .collect()
    )
    return ClusterStats(
        sizes={r["cluster"]: r["n"] for r in rows},
        sums={r["cluster"]: [r[v] for v in VEC] for r in rows},
        sq_norms={r["cluster"]: r["q"] for r in rows},
        wssse=float(sum(r["e"] for r in rows)) if rows else 0.0,
    )


def initial_centres(points: DataFrame, k: int) -> list:
    """The first k distinct vectors in ascending url_hash order, from one grouped pass."""
    firsts = (
        points.groupBy(*VEC)
        .agg(F.min("url_hash").alias("first_hash"))
        .orderBy("first_hash")
        .limit(k)
        .collect()
    )
    return [tuple(float(r[v]) for v in VEC) for r in firsts]


@dataclass
class KMeansResult:
    k: int
    centres: list
    assigned: DataFrame  # points with cluster and sq_distance to the final centres


def lloyd_many(points: DataFrame, ks: list, steps: int = DETERMINISTIC_STEPS) -> dict:
    """Final centres of the deterministic clustering for every k in ``ks``.

    All k advance together: each step is one job that assigns every point
    for every k and aggregates per (k, cluster) map-side, so a sweep costs
    ``steps`` jobs rather than ``steps`` per k.  The starts of all k are
    prefixes of the first max(ks) distinct vectors, read once.
    """
    starts = initial_centres(points, max(ks))
    centres = {k: [list(c) for c in starts[:k]] for k in ks}
    live = {k: c for k, c in centres.items() if c}
    slim = points.select(*VEC)
    for _ in range(steps):
        if not live:
            break
        rows = (
            _assign_many(slim, live)
            .groupBy("k", "cluster")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(v) for v in VEC])
            .collect()
        )
        for r in rows:
            live[r["k"]][r["cluster"]] = [r[v] / r["n"] for v in VEC]
    return centres


def deterministic_kmeans(points: DataFrame, k: int, steps: int = DETERMINISTIC_STEPS) -> KMeansResult:
    """Reproducible Lloyd iterations from the first k distinct vectors by url_hash."""
    centres = lloyd_many(points, [k], steps)[k]
    assigned = assign(points, centres) if centres else points.select(
        "*", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("sq_distance")
    )
    return KMeansResult(k=k, centres=centres, assigned=assigned)


def silhouette(assigned: DataFrame, stats: ClusterStats) -> float | None:
    """Mean silhouette with squared Euclidean distance, from per-cluster sums only.

    For a point x and cluster C (size n, vector sum Y, squared-norm sum Q) the
    mean squared distance from x to C's members is x.x - 2 x.Y / n + Q / n.
    """
    clusters = sorted(c for c, n in stats.sizes.items() if n > 0)
    if len(clusters) < 2:
        return None
    xx = sum((F.col(v) * F.col(v) for v in VEC[1:]), F.col(VEC[0]) * F.col(VEC[0]))
    mean_d = {}
    for c in clusters:
        n = float(stats.sizes[c])
        dot = sum(
            (F.col(v) * F.lit(float(y)) for v, y in zip(VEC[1:], stats.sums[c][1:])),
            F.col(VEC[0]) * F.lit(float(stats.sums[c][0])),
        )
        mean_d[c] = xx - F.lit(2.0 / n) * dot + F.lit(float(stats.sq_norms[c]) / n)
    cl = F.col("cluster")
    a = F.coalesce(
        *[
            F.when(cl == c, mean_d[c] * F.lit(stats.sizes[c] / (stats.sizes[c] - 1.0)))
            for c in clusters
            if stats.sizes[c] > 1
        ],
        F.lit(None).cast("double"),
    )
    b = F.least(*[F.when(cl != c, mean_d[c]) for c in clusters])
    own_size = F.coalesce(
        *[F.when(cl == c, F.lit(stats.sizes[c])) for c in clusters], F.lit(0)
    )
    s = (
        F.when(own_size <= 1, F.lit(0.0))
        .when(a == b, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return assigned.select(F.avg(s)).first()[0]


@dataclass
class Evaluation:
    k: int
    silhouette: float | None
    wssse: float
    sizes: dict


def evaluate(result: KMeansResult) -> Evaluation:
    stats = cluster_stats(result.assigned)
    return Evaluation(
        k=result.k,
        silhouette=silhouette(result.assigned, stats),
        wssse=stats.wssse,
        sizes={c: n for c, n in sorted(stats.sizes.items()) if n > 0},
    )


def _sq_norm() -> Column:
    return sum((F.col(v) * F.col(v) for v in VEC[1:]), F.col(VEC[0]) * F.col(VEC[0]))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, w: u * w), F.lit(0.0), lambda acc, y: acc + y)


def silhouette_expr() -> Column:
    """Per-point silhouette from the per-cluster arrays ``ns``, ``ys``, ``qs`` of its clustering.

    For cluster c the mean squared distance from x to its members is
    x.x - (2 / n_c) x.Y_c + Q_c / n_c; ``a`` rescales the own cluster's value
    to exclude the point itself, ``b`` is the least value over the other
    non-empty clusters.
    """
    x = F.array(*[F.col(v) for v in VEC])
    ns, ys, qs, own = F.col("ns"), F.col("ys"), F.col("qs"), F.col("cluster")
    xx = _dot(x, x)
    ids = F.sequence(F.lit(0), F.size(ns) - 1)
    mean_d = F.transform(
        ids,
        lambda i: F.when(
            ns[i] > 0,
            xx - (F.lit(2.0) / ns[i]) * _dot(x, ys[i]) + qs[i] / ns[i],
        ),
    )
    n_own = ns[own]
    a = mean_d[own] * (n_own / (n_own - F.lit(1.0)))
    b = F.array_min(F.filter(F.transform(ids, lambda i: F.when(i != own, mean_d[i])), lambda d: d.isNotNull()))
    return (
        F.when(n_own <= 1, F.lit(0.0))
        .when(a == b, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )


def evaluate_many(points: DataFrame, centres_by_k: dict) -> list:
    """Silhouette, WSSSE and sizes of several clusterings in two passes over the points."""
    live = {k: c for k, c in centres_by_k.items() if c}
    if not live:
        return [Evaluation(k, None, 0.0, {}) for k in sorted(centres_by_k)]
    assigned = _assign_many(points.select(*VEC), live)
    rows = (
        assigned.groupBy("k", "cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(v).alias(v) for v in VEC],
            F.sum(_sq_norm()).alias("q"),
            F.sum("sq_distance").alias("e"),
        )
        .collect()
    )
    stats = {k: ClusterStats({}, {}, {}, 0.0) for k in live}
    for r in rows:
        st = stats[r["k"]]
        st.sizes[r["cluster"]] = r["n"]
        st.sums[r["cluster"]] = [r[v] for v in VEC]
        st.sq_norms[r["cluster"]] = r["q"]
        st.wssse += float(r["e"])
    scored = [k for k, st in stats.items() if sum(1 for n in st.sizes.values() if n > 0) >= 2]
    sil = {}
    if scored:
        table_rows = [
            (
                int(k),
                [int(stats[k].sizes.get(c, 0)) for c in range(len(live[k]))],
                [[float(y) for y in stats[k].sums.get(c, [0.0] * DIM)] for c in range(len(live[k]))],
                [float(stats[k].sq_norms.get(c, 0.0)) for c in range(len(live[k]))],
            )
            for k in scored
        ]
        per_k = (
            assigned.filter(F.col("k").isin(*scored))
            .select(
                "*",
                *[
                    per_k_literal({r[0]: r[j] for r in table_rows}, t).alias(name)
                    for j, name, t in ((1, "ns", "array<bigint>"), (2, "ys", "array<array<double>>"),
                                       (3, "qs", "array<double>"))
                ],
            )
            .groupBy("k")
            .agg(F.avg(silhouette_expr()).alias("s"))
            .collect()
        )
        sil = {r["k"]: r["s"] for r in per_k}
    out = []
    for k in sorted(centres_by_k):
        st = stats.get(k)
        if st is None:
            out.append(Evaluation(k, None, 0.0, {}))
            continue
        out.append(
            Evaluation(k, sil.get(k), st.wssse, {c: n for c, n in sorted(st.sizes.items()) if n > 0})
        )
    return out


def persisted(points: DataFrame) -> DataFrame:
    """Keep the vectors for the many passes of a sweep; lost blocks are recomputed from the scan."""
    return points.persist(StorageLevel.MEMORY_AND_DISK)


# -- MLlib ----------------------------------------------------------------------


def fit_mllib_kmeans(points: DataFrame, k: int, seed: int = KMEANS_SEED) -> KMeansModel:
    """MLlib k-means with the usual seeded settings: 20 iterations, tol 1e-4, k-means|| in 2 steps."""
    vectors = VectorAssembler(inputCols=VEC, outputCol="features").transform(points)
    km = KMeans(k=k, seed=seed, maxIter=20, tol=1e-4, initMode="k-means||", initSteps=2)
    return km.fit(vectors.select("features"))


def model_centres(model: KMeansModel) -> list:
    return [[float(x) for x in c] for c in model.clusterCenters()]
