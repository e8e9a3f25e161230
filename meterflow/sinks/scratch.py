"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from meterflow.sinks.filesystem import HadoopDirectory, publishing

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the Spark checkpoint directory. Only local mode falls back to a temporary one."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    scratch_dir = HadoopDirectory(spark, get_checkpoint_dir(spark)).new_subfolder(
        "meterflow-"
    )
    scratch_dir.keep_until_exit()
    return scratch_dir.path


def store(rows: DataFrame, path: str, split_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet, partitioned by ``split_by``, and read them back."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy(*split_by).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage, giving the planner size statistics too."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and the row order within partitions."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
