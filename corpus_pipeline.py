"""Makes a training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before kept, and what it returns is written as
Parquet for the next.  The last stage returns training batches with the text that they hold.

Null and empty texts pass all stages but the last, where they give a sequence without content;
repeated rows pass as copies of each other, and an empty table gives no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageprofile.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from pageprofile.llm.columns import stored
from pageprofile.sources.tables import read_table

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that a classifier, trained on all labels, takes for toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(toxicity.score(docs, model).filter(F.col("score") >= TOXIC_FROM), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out of the texts that repeat a line which stays."""
    return line_dedup.without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return docs.join(near_dedup.near_duplicates(docs).filter("not kept"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a benchmark passage."""
    return docs.join(decontamination.leaks(docs, read_table(spark, sf_dir, "benchmark")), "doc_id", "left_anti")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into training batches; every sequence carries its part of the text."""
    return packing.pack(docs, text_col="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of the folder and returns the training batches."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
