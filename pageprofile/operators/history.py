"""The history of every page's record: versions with the batches between which they held.

A line of an exported batch supplies some fields of a record.  Per key and batch only the last value of
each field counts, so a batch leaves one small change per key.  The record after a batch is the last
supplied value of each field up to then, which a running window over a key's changes gives.
A version begins where that record differs from the one before.

The history is kept in a folder and grows with the batches.  A new start works only on batches that were not
applied yet, and writes the versions of the keys they touch anew, so batches may also come late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageprofile.operators.store import VALUE_FIELDS, attempt_tag, committed, conform, quarantine_invalid, record_state_rows
from pageprofile.schemas import STORE_COLUMNS
from pageprofile.sources import feature_lines as fl

COMPARED_FIELDS = [c for c in VALUE_FIELDS if c != "scraped_at"]  # a page that was only fetched again has not changed
HISTORY_COLUMNS = ["url_hash", "version", "from_batch", "to_batch", *VALUE_FIELDS]


def batch_changes(lines: DataFrame) -> DataFrame:
    """Per key and batch, each field as a struct of its last value, or null if no line of the batch supplies it."""
    rows = record_state_rows(lines).withColumn("from_batch", F.col("first_at.batch_id"))
    last = [F.max_by(F.when(F.col(f"{c}__at").isNotNull(), F.struct(F.col(c).alias("value"))), f"{c}__at").alias(c) for c in VALUE_FIELDS]
    return rows.groupBy("url_hash", "from_batch").agg(*last)


def versions(changes: DataFrame, store: DataFrame) -> DataFrame:
    """All versions of the records that ``store`` and the changes of batches give.

    The stored record is version 0 and was made by no batch; other keys begin with version 1.
    """
    stored = conform(store).select("url_hash", F.lit(None).cast("bigint").alias("from_batch"), *[F.struct(F.col(c).alias("value")).alias(c) for c in VALUE_FIELDS])
    by_batch = Window.partitionBy("url_hash").orderBy(F.asc_nulls_first("from_batch"))
    upto = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    record = stored.unionByName(changes).select("url_hash", "from_batch", *[F.last(c, ignorenulls=True).over(upto)["value"].alias(c) for c in VALUE_FIELDS])
    compared = F.struct(*COMPARED_FIELDS)
    fresh = record.withColumn("_same", F.lag(compared).over(by_batch).eqNullSafe(compared)).filter(~F.col("_same"))
    is_stored = F.max(F.col("from_batch").isNull().cast("int")).over(Window.partitionBy("url_hash"))
    return fresh.withColumns({"version": F.row_number().over(by_batch) - is_stored, "to_batch": F.lead("from_batch").over(by_batch)}).select(*HISTORY_COLUMNS)


@dataclass
class HistoryLoad:
    history: DataFrame
    quarantine: DataFrame  # invalid lines of the batches applied last
    applied_batches: int


def extend_history(lines: DataFrame, store: DataFrame, state_dir: str) -> HistoryLoad:
    """Apply every batch that is not in the history of ``state_dir`` yet; ``store`` is what was there before any batch.

    Each attempt writes new folders, and the log row that makes them count comes last.  A stop
    before it leaves the earlier history in force.
    """
    spark = lines.sparkSession
    last = committed(spark, state_dir)
    new_lines = lines
    if last is not None:
        log = spark.read.parquet(f"{state_dir}/log")
        new_lines = lines.join(log.select("batch_id").distinct(), "batch_id", "left_anti")
    new_lines = fl.parsed(new_lines).persist(StorageLevel.MEMORY_AND_DISK)
    batches = new_lines.select("batch_id").distinct().checkpoint()
    applied = batches.count()
    if last is not None and not applied:
        new_lines.unpersist()
        return HistoryLoad(*(spark.read.parquet(f"{state_dir}/{part}/tag={last[1]}") for part in ("history", "quarantine")), 0)

    version = 0 if last is None else last[0] + 1
    tag = attempt_tag(version).replace("=", "")
    write = lambda rows, part: rows.write.mode("errorifexists").parquet(f"{state_dir}/{part}/tag={tag}")
    write(quarantine_invalid(new_lines), "quarantine")
    write(batch_changes(new_lines), "changes")
    new_lines.unpersist()
    changes = spark.read.parquet(f"{state_dir}/changes/tag={tag}")
    if last is None:
        history = versions(changes, store)
    else:
        touched = changes.select("url_hash").distinct()
        earlier = spark.read.parquet(f"{state_dir}/changes").join(log.select("tag").distinct(), "tag", "left_semi").drop("tag")
        again = versions(earlier.unionByName(changes).join(touched, "url_hash", "left_semi"), store.join(touched, "url_hash", "left_semi"))
        history = spark.read.parquet(f"{state_dir}/history/tag={last[1]}").join(touched, "url_hash", "left_anti").unionByName(again)
    write(history, "history")
    batches.select(F.lit(version).alias("version"), "batch_id", F.lit(tag).alias("tag")).write.mode("append").parquet(f"{state_dir}/log")
    return HistoryLoad(*(spark.read.parquet(f"{state_dir}/{part}/tag={tag}") for part in ("history", "quarantine")), applied)


def store_after(history: DataFrame, batch_id: int) -> DataFrame:
    """The store as it was after a batch; ``scraped_at`` is that of the batch in which a version began."""
    held = (F.coalesce(F.col("from_batch") <= batch_id, F.lit(True))) & (F.coalesce(F.col("to_batch") > batch_id, F.lit(True)))
    return history.filter(held).select(*STORE_COLUMNS)
