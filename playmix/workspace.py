"""Scratch paths and intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from playmix.sources.files import literal

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmix-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/playmix/{purpose}-{uuid.uuid4().hex}"
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``frame`` and read it back."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(literal(path))


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as a Parquet table in the shared directory, so that it is computed only once.

    Unlike a cache, the table survives executor loss, and downstream joins are planned using its actual size.
    """
    return write_table(frame, new_scratch_path(frame.sparkSession, purpose))
