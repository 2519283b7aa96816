"""Session settings and the storage folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are designed for; a cluster sets its own partition counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # De-duplication state of the classification streams lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "mailsift", **conf: str) -> SparkSession:
    """A SparkSession with the recommended settings plus any given ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder), so that written tables and stream checkpoints live on storage
    every executor can reach. In local mode with neither set, a fresh
    temporary folder is made and set as the context's checkpoint folder; on a
    cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; written tables and "
            "stream checkpoints are kept under it"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mailsift-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of a job, under the storage root."""
    return f"{storage_root(spark)}/mailsift/{job}/{uuid.uuid4().hex}"
