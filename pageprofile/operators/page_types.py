"""Reading a clustering of pages: a flat map, pages that stand apart, and page types of other pages.

A clustering is summed up by its scaler, its centres and its labels.  These few numbers are all that
is needed to give any page a type, so they are kept as a model that can be saved and used on later stores.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageprofile.operators import kmeans as km
from pageprofile.operators import profiles
from pageprofile.schemas import FEATURE_COLUMNS

OUTLIER_DEVIATIONS = 3.0
NO_TYPE = "none"


# -- page types of any store ----------------------------------------------------------


@dataclass(frozen=True)
class PageTypes:
    """What gives a page its type: how to scale its features, the centres of all clusters with members, and their labels."""

    means: list
    deviations: list
    centres: list
    labels: list

    def of(self, clean: DataFrame) -> DataFrame:
        """url_hash and type of cleaned pages: the label of the nearest centre, ties to the first."""
        if not self.centres:
            return clean.select("url_hash", F.lit(NO_TYPE).alias("type"))
        points = km.to_points(clean, km.Scaler(tuple(self.means), tuple(self.deviations)))
        label = F.element_at(F.array(*map(F.lit, self.labels)), F.col("cluster") + 1)
        return km.assign(points, self.centres).select("url_hash", label.alias("type"))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model STRING").coalesce(1).write.mode("errorifexists").text(path)


def load_page_types(spark: SparkSession, path: str) -> PageTypes:
    return PageTypes(**json.loads(spark.read.text(path).first()[0]))


def page_types(result: km.KMeansResult, scaler: km.Scaler) -> PageTypes:
    """The model of a clustering; one row per cluster reaches the driver."""
    labels = {r["cluster"]: r["label"] for r in profiles.label_clusters(profiles.cluster_profiles(result.assigned)).collect()}
    used = [i for i in range(len(result.centres)) if i in labels]
    return PageTypes(list(scaler.means), list(scaler.sds), [list(result.centres[i]) for i in used], [labels[i] for i in used])


def type_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many pages went from each type to each other; a page that is missing on one side has the type 'none' there."""
    sides = before.select("url_hash", F.col("type").alias("from_type")).join(after.select("url_hash", F.col("type").alias("to_type")), "url_hash", "full")
    named = sides.select(*[F.coalesce(c, F.lit(NO_TYPE)).alias(c) for c in ("from_type", "to_type")])
    return named.filter((F.col("from_type") != NO_TYPE) | (F.col("to_type") != NO_TYPE)).groupBy("from_type", "to_type").agg(F.count("*").alias("pages"))


# -- pages that stand apart -------------------------------------------------------------


def page_outliers(result: km.KMeansResult, deviations: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """Pages much farther from their cluster's centre than its other members, and the feature that sets each apart.

    Much farther means more than the mean distance and so many standard deviations.  Equal pages have
    equal distances, so all of them are outliers or none.
    """
    measured = result.assigned.withColumn("distance", F.sqrt("sq_distance"))
    spread = measured.groupBy("cluster").agg(F.avg("distance").alias("_mean"), F.stddev_samp("distance").alias("_sd"))
    # where all members are equally far, rounding of the mean must not make outliers of them
    limit = F.col("_mean") * (1 + 1e-12) + deviations * F.col("_sd")
    centre = F.from_json(F.lit(json.dumps([list(map(float, c)) for c in result.centres])), "array<array<double>>")[F.col("cluster")]
    apart = [F.struct(F.abs(F.col(v) - centre[j]).alias("by"), F.lit(-j).alias("slot"), F.lit(name).alias("feature")) for j, (v, name) in enumerate(zip(km.VEC, FEATURE_COLUMNS, strict=True))]
    return (
        measured.join(spread, "cluster")
        .filter(F.col("distance") > limit)
        .select("url_hash", "url", "title", "cluster", "distance", F.array_max(F.array(*apart))["feature"].alias("feature"))
    )


# -- a flat map ---------------------------------------------------------------------------


def principal_directions(points: DataFrame, count: int = 2) -> tuple[list, list]:
    """The mean of the vectors, and the directions in which they vary most, from one pass over them.

    Each direction has length 1, and its entry of greatest size is positive.
    """
    pairs = [(i, j) for i in range(km.DIM) for j in range(i, km.DIM)]
    row = points.agg(*[F.avg(v) for v in km.VEC], *[F.covar_pop(km.VEC[i], km.VEC[j]) for i, j in pairs]).first()
    if row[0] is None:
        return [0.0] * km.DIM, [[0.0] * km.DIM] * count
    spread = np.zeros((km.DIM, km.DIM))
    for (i, j), value in zip(pairs, row[km.DIM :], strict=True):
        spread[i, j] = spread[j, i] = value
    directions = np.linalg.eigh(spread)[1].T[::-1][:count]
    for d in directions:
        largest = np.flatnonzero(np.abs(d) >= np.abs(d).max() - 1e-9)[0]  # entries that differ by rounding alone are tied
        d *= np.sign(d[largest])
    return list(row[: km.DIM]), directions.tolist()


def cluster_map(result: km.KMeansResult) -> DataFrame:
    """Two coordinates per clustered page that keep as much of the spread of all pages as two can, and its cluster."""
    mean, directions = principal_directions(result.assigned)

    def along(direction: list) -> Column:
        return sum(((F.col(v) - m) * d for v, m, d in zip(km.VEC, mean, direction, strict=True)), F.lit(0.0))

    return result.assigned.select("url_hash", along(directions[0]).alias("x"), along(directions[1]).alias("y"), "cluster")
