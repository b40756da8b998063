"""How far several clusterings of the same points agree."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageprofile.operators import kmeans as km


def rand_index(counts: DataFrame, by: list[str]) -> DataFrame:
    """Adjusted Rand index of two clusterings, for each value of the columns ``by``.

    ``counts`` has, for every pair of clusters ``a`` and ``b``, the number ``n`` of points that are in both; a
    pair may have several rows.  The index counts pairs of points that both clusterings put together,
    from the sizes alone: no pair is ever formed.  It is 1 if both put all points in one cluster.
    """
    together = lambda n: n * (n - 1.0) / 2.0
    both = counts.groupBy(*by, "a", "b").agg(F.sum("n").alias("n"))
    same = {}
    for name, keys in (("both", ["a", "b"]), ("a", ["a"]), ("b", ["b"])):
        same[name] = both.groupBy(*by, *keys).agg(F.sum("n").alias("n")).groupBy(*by).agg(F.sum(together(F.col("n"))).alias(f"_{name}"), F.sum("n").alias(f"_n_{name}"))
    joined = same["both"].join(same["a"], by).join(same["b"], by)
    chance = F.when(F.col("_n_both") > 1, F.col("_a") * F.col("_b") / together(F.col("_n_both"))).otherwise(0.0)
    most = (F.col("_a") + F.col("_b")) / 2
    return joined.select(*by, F.when(most == chance, 1.0).otherwise((F.col("_both") - chance) / (most - chance)).alias("ari"))


def seed_agreement(points: DataFrame, centres: dict[int, dict[int, list]]) -> DataFrame:
    """Agreement of every two of the clusterings that ``centres`` holds per k and seed, with the squared error of both.

    The points are read once.  Points that all clusterings of a k treat alike are counted together in
    each task, so what is left is small, however many points there are.
    """
    ks, seeds = sorted(centres), sorted(next(iter(centres.values())))
    nearest = F.array(*[_nearest({k: centres[k][s] for k in ks}) for s in seeds])
    each = points.select(*km.VEC, F.explode(F.array(*map(F.lit, ks))).alias("k")).select("k", nearest.alias("_near"))
    alike = each.groupBy("k", F.transform("_near", lambda x: x["cluster"]).alias("_clusters")).agg(
        F.count("*").alias("n"), *[F.sum(F.col("_near")[i]["sq_distance"]).alias(f"_error{i}") for i in range(len(seeds))]
    ).checkpoint()
    errors = alike.groupBy("k").agg(F.array(*[F.sum(f"_error{i}") for i in range(len(seeds))]).alias("_errors"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(seeds[i]).alias("seed_a"), F.lit(seeds[j]).alias("seed_b"), F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("_clusters")[i].alias("a"), F.col("_clusters")[j].alias("b"))
        for i, j in combinations(range(len(seeds)), 2)
    ]))
    scores = rand_index(alike.select("k", "n", pairs.alias("_pair")).select("k", "n", "_pair.*"), ["k", "seed_a", "seed_b", "i", "j"])
    return scores.join(errors, "k").select("k", "seed_a", "seed_b", "ari", F.col("_errors")[F.col("i")].alias("wssse_a"), F.col("_errors")[F.col("j")].alias("wssse_b"))


def _nearest(centres: dict[int, list]) -> Column:
    return km.nearest_centre(km.per_k_literal(centres, "array<array<double>>"))
