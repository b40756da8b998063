"""Cluster profiles: per-cluster means, exemplars, labels and the report line.

Everything here is one grouped aggregate (k groups, partial aggregation) or a
ranked window whose ``row_number() <= 3`` filter Spark turns into a partial
per-task group limit before the shuffle, so a cluster holding most of the
rows never sends them all to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pageprofile.schemas import FEATURE_COLUMNS

# Cluster labels from the cluster's mean length, references and infobox rows.
# Rules are tried in this order and every comparison is strict:
#   long_well_referenced    length > 10000 and references > 30
#   short_low_structure     length < 3000 and references < 10
#   infobox_heavy           infobox rows > 10
#   medium_well_referenced  references > 20
#   general                 otherwise
LONG_LENGTH = 10000
LONG_REFERENCES = 30
SHORT_LENGTH = 3000
SHORT_REFERENCES = 10
INFOBOX_ROWS = 10
MEDIUM_REFERENCES = 20


def label_expr(length: Column, references: Column, infobox_rows: Column) -> Column:
    return (
        F.when((length > LONG_LENGTH) & (references > LONG_REFERENCES), "long_well_referenced")
        .when((length < SHORT_LENGTH) & (references < SHORT_REFERENCES), "short_low_structure")
        .when(infobox_rows > INFOBOX_ROWS, "infobox_heavy")
        .when(references > MEDIUM_REFERENCES, "medium_well_referenced")
        .otherwise("general")
    )


def cluster_profiles(assigned: DataFrame) -> DataFrame:
    """Mean of each unscaled cleaned feature per non-empty cluster."""
    return assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in FEATURE_COLUMNS])


def profiles_with_size(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in FEATURE_COLUMNS]
    )


def label_clusters(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "cluster",
        label_expr(F.col("page_length_chars"), F.col("num_references"), F.col("num_infobox_rows")).alias(
            "label"
        ),
    )


def cluster_exemplars(assigned: DataFrame, per_cluster: int = 3) -> DataFrame:
    """The first members of each cluster by url (binary order), then url_hash."""
    w = Window.partitionBy("cluster").orderBy("url", "url_hash")
    return (
        assigned.select(
            "cluster", "title", "url", "url_hash", "page_length_chars", "num_sections",
            F.row_number().over(w).alias("rank"),
        )
        .filter(F.col("rank") <= per_cluster)
        .select(
            "cluster",
            F.col("rank").cast("int").alias("rank"),
            "title",
            "url",
            "page_length_chars",
            "num_sections",
        )
    )


def cluster_report(assigned: DataFrame) -> DataFrame:
    """Size, two-decimal means, exemplar titles and label for each cluster, in id order."""
    prof = profiles_with_size(assigned)
    examples = cluster_exemplars(assigned).groupBy("cluster").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "title"))), lambda e: e["title"]
        ).alias("examples")
    )
    labelled = prof.select(
        "cluster",
        "size",
        *[F.round(c, 2).alias(c) for c in FEATURE_COLUMNS],
        label_expr(F.col("page_length_chars"), F.col("num_references"), F.col("num_infobox_rows")).alias(
            "label"
        ),
    )
    return (
        labelled.join(examples, "cluster", "left")
        .select("cluster", "size", *FEATURE_COLUMNS, "examples", "label")
        .orderBy("cluster")
    )


def page_type_shares(assigned: DataFrame) -> DataFrame:
    """Per page-type label: how many clusters carry it, their pages, and the share of all pages.

    Labels come from each cluster's unrounded means; at most five labels
    exist, so the final window over them is tiny.
    """
    prof = profiles_with_size(assigned)
    labelled = prof.select(
        "size",
        label_expr(F.col("page_length_chars"), F.col("num_references"), F.col("num_infobox_rows")).alias(
            "label"
        ),
    )
    per_label = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("size").alias("pages")
    )
    total = Window.partitionBy()
    return per_label.select(
        "label",
        "clusters",
        "pages",
        (F.col("pages") / F.sum("pages").over(total)).alias("share"),
    )
