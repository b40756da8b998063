"""A feature store in buckets of keys, of which a load writes only those that it touches.

Every snapshot is a list of folders, one per bucket.  A load reads the buckets that its records
fall into, writes them anew into a folder of its own and lists these beside the old folders
of all others.  No file is ever changed, so earlier snapshots stay readable, and a load that stops before
its snapshot is listed has no effect.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageprofile.operators.store import attempt_tag, upsert_features
from pageprofile.schemas import STORE_SCHEMA

BUCKETS = 16  # of a new store; a bucket should hold some hundred megabytes
SNAPSHOT_DDL = "version INT, buckets INT, bucket INT, folder STRING"


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("url_hash"), F.lit(buckets)).cast("int")


def snapshot_folders(spark: SparkSession, root: str, version: int | None = None) -> list:
    """The listed folders of a snapshot, by default the latest; none if there is no store yet."""
    try:
        listed = spark.read.schema(SNAPSHOT_DDL).parquet(f"{root}/snapshots")
    except AnalysisException:
        return []
    if version is None:
        version = listed.agg(F.max("version")).first()[0]
    return listed.filter(F.col("version") == version).collect()


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The store as a snapshot lists it."""
    return _read(spark, root, snapshot_folders(spark, root, version))


def _read(spark: SparkSession, root: str, folders: list) -> DataFrame:
    paths = [f"{root}/{r['folder']}" for r in folders if r["folder"]]
    return spark.read.schema(STORE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STORE_SCHEMA)


def load_records(records: DataFrame, root: str, order_cols: list[str], initial: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge records that supply every field into the store under ``root``, and return its new snapshot.

    If there is no store yet, it begins with the rows of ``initial``.  The last record of a key, by ``order_cols``, wins.
    """
    spark = records.sparkSession
    listed = snapshot_folders(spark, root)
    if listed:
        version, buckets = listed[0]["version"] + 1, listed[0]["buckets"]
        records = records.checkpoint()
        touched = {r[0] for r in records.select(bucket_of(buckets)).distinct().collect()}
        current = _read(spark, root, [r for r in listed if r["bucket"] in touched])
    else:
        version, touched, current = 0, set(range(buckets)), initial
    folder = f"data/{attempt_tag(version).replace('=', '')}"
    merged = upsert_features(current, records, order_cols).withColumn("bucket", bucket_of(buckets))
    merged.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{root}/{folder}")
    written = spark.read.schema(merged.schema).parquet(f"{root}/{folder}").inputFiles()  # one file for each bucket that holds a row
    full = {int(name.rpartition("/bucket=")[2].partition("/")[0]) for name in written}
    rows = [tuple(r)[1:] for r in listed if r["bucket"] not in touched]
    rows += [(buckets, b, f"{folder}/bucket={b}" if b in full else None) for b in sorted(touched)]
    spark.createDataFrame([(version, *r) for r in rows], SNAPSHOT_DDL).coalesce(1).write.mode("append").parquet(f"{root}/snapshots")
    return read_snapshot(spark, root, version)
