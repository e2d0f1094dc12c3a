"""Session helpers: the shared scratch folder and the default session settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(app_name: str = "accesslens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on; extra ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Another session of the same application with the settings of ``spark``, except for the given ones."""
    other = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(name):
            other.conf.set(name, value)
    return other


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, a fresh local folder is created and set, as
    nothing else can read it anyway; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="accesslens-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, part_bytes: int | None = None) -> DataFrame:
    """The rows of ``df``, written once as Parquet in a new shared folder and read from there.

    Later jobs read the written rows, also after executors are lost, and Spark knows their size. With ``part_bytes``,
    a task that reads them gets about so many bytes of the files at most.
    """
    path = scratch_path(df.sparkSession, name)
    if part_bytes is None:
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    # Files can be cut between row groups only.
    df.write.option("parquet.block.size", part_bytes).parquet(path)
    return with_settings(df.sparkSession, {"spark.sql.files.maxPartitionBytes": str(part_bytes)}).read.schema(df.schema).parquet(path)
