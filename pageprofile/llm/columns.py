"""Small helpers for expressions over texts, all built from Spark's own functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageprofile.session import new_work_dir


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, also where a lambda uses it again and again."""
    return F.element_at(F.transform(F.array(value), body), 1)


def spaced_words(text: Column) -> Column:
    """The words of a text, cut at ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to the shared folder and read back: lost executors don't cost a recomputation."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_slots(rows: DataFrame, part: str, group: str, order: list[str]) -> DataFrame:
    """Numbers the rows of each part from 0 without gaps, as ``slot``.

    Rows are ranked within small groups, and a group starts where the earlier groups of
    its part end, so no task ranks a whole part.  ``group`` is dropped.
    """
    before = Window.partitionBy(part).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(part, group).agg(F.count("*").alias("_n")).select(part, group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(part, group).orderBy(*order)))
    return ranked.join(offsets, [part, group]).withColumn("slot", (F.col("_before") + F.col("_rank") - 1).cast("long")).drop(group, "_before", "_rank")
