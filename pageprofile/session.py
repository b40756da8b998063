"""Session-level helpers: shared work folders and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should give the session for these jobs: adaptive
# execution for skewed keys and small shuffles, small Arrow batches so a
# Python worker never holds thousands of megabyte-sized pages at once, and
# RocksDB for streaming state that outgrows executor memory (seen URLs,
# remembered attempt ids).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs."""
    return f"{shared_dir(spark)}/pageprofile/{purpose}-{uuid.uuid4().hex[:12]}"
