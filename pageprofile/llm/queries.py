"""Corpus jobs: each applies one operator to whole tables of a corpus folder.

Every job takes a ``SparkSession`` and the folder that holds ``<table>.parquet``,
and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageprofile.llm import decontamination, license_scan, near_dedup, packing, quality_rules, ranked_search, sharding, token_counts, toxicity, vector_dedup
from pageprofile.sources.tables import read_table

SHARDS = 24
TOXIC_FROM = 0.3
TOKEN_LIMIT = 2048


def fold(folds: int) -> Column:
    """A fixed part of the documents, from 0, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements and failed rules of every document, and whether it passes the standard policy."""
    entries = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"),
        "n_lines", "n_capitals", "failures",
    )


def metadata_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes that hold documents of like source, language and size."""
    dealt = sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return license_scan.scan(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.filter(fold(4) != 2))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token count of every document, and how much of it fits into 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counts = token_counts.prefix_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.select(
        "doc_id", "n_bytes", token_counts.total().alias("n_tokens"), (token_counts.total() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.chars_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the smallest id of a group is kept."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), n=4)


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of byte tokens from all documents, with the least padding that 16 length buckets allow."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, one row per document and benchmark item."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label that point nearly the same way (cosine of 0.98 or more), one row per vector."""
    return vector_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
