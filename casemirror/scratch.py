"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from casemirror.files import Folder, escape_glob


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casemirror-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output that must outlive the call that writes it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary subfolder of the shared folder, deleted on exit."""
    return Folder(spark, get_shared_folder(spark)).temporary_folder()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under `folder` (the shared folder by default) and read it back.

    This truncates its lineage, tolerates executor loss and gives Spark accurate size statistics for
    choosing between broadcast and shuffle joins.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/rows-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
