"""Shared folders for intermediate and result files.

Files written by one executor are read by others and by the driver, so they live
in the checkpoint folder that the cluster names (`spark.checkpoint.dir`) or, when
none is set, in the session's warehouse folder; never in a machine's own
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir

# Removes a query's shuffle files as soon as it ends; once its rows are written, nobody reads them.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors can read and write."""
    return (checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the shared folder that nobody else uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def result_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where results computed from the tables under `root` persist: in the session's warehouse folder."""
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/attriscope/{source}/{name}"


def _status(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(target) if store.exists(target) else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the store that it names."""
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder."""
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def keep(df: DataFrame, name: str = "step") -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Cuts the lineage: later steps and retries after a lost executor read the
    files instead of computing the rows again.
    """
    spark = df.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    kept = spark.read.schema(df.schema).parquet(path)
    kept.kept_in = path
    return kept


def discard(*kept: DataFrame) -> None:
    """Delete the files of tables that `keep` returned. Nothing that is still to run may read them."""
    for df in kept:
        target = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df.kept_in)
        target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
