"""Scratch space on shared storage, for intermediate tables that must survive executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskflow.storage.filesystem import Location, ManagedFolder
from riskflow.storage.outputs import create_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _create_local_temp_dir().name


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a scratch folder under the checkpoint directory."""
    return ManagedFolder(
        Location(spark, f"{get_checkpoint_dir(spark)}/riskflow"), purpose
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a new scratch folder, and delete the folder on exit."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to a scratch table that is retained for as long as it may be read."""
    return create_parquet(rows, create_scratch_folder(rows.sparkSession, purpose).path)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the table on exit."""
    with temporary_folder(rows.sparkSession, purpose) as path:
        yield create_parquet(rows, path)


@functools.cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Create a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="riskflow-", ignore_cleanup_errors=True)
