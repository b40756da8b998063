"""Reading the crawl's stored tables.

Every table is a Parquet dataset named ``<table>.parquet`` inside one folder.
Column selection and filters applied later are pushed into the scan by
Catalyst, so readers return the full relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_TABLES = (
    "crawl_runs",
    "harvest_requests",
    "listing_pages",
    "url_manifests",
    "manifest_reruns",
    "article_pages",
    "feature_lines",
    "feature_store",
    "fetch_attempts",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None):
    """Read a stored table as a file stream.

    The path is given as a glob so the same call reads a single Parquet file
    or a folder of files that keeps receiving new ones.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
