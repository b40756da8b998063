"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageprofile.llm.columns import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links ``a``-``b`` can reach, as ``node`` and ``component``.

    Every round links the larger neighbours of each node to its smallest neighbour, then does
    the same for the smaller ones, until only stars around the smallest nodes are left.  The
    number of rounds grows with the logarithm of a component's size, and each round keeps at
    most as many links as there were.  Nodes without a link to another node are left out.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        mark = now
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b <> low").select("b", "low")
        links = stored(small.union(low).toDF("a", "b").distinct(), "links")
