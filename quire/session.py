"""Session settings the jobs rely on, and where they keep their working files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: strict casts fail on bad input, and naive
# times are read and written without a zone shift.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings for scale: adaptive execution re-plans joins from runtime sizes, coalesces small
# shuffle partitions and splits skewed ones (a single title can carry a tenth of all lines).
# Shuffles start with many partitions, which are joined up to a fixed size: a task's memory then
# follows that size, not the size of the export.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session supplied by the caller."""
    for key, value in {**SCALE_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs keep their state and scratch tables there, so that an executor or driver restart
    finds them again. A session without one is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame, purpose: str = "scratch") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return a scan of that copy.

    Cuts the lineage of a table that later steps read several times; the copy lives on the
    shared checkpoint storage, so losing an executor does not lose it.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quire/{purpose}-{uuid.uuid4().hex[:12]}"
