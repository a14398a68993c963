"""Materialize intermediate results in shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tantiem.storage.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Write rows to scratch space with the given writer ``options`` and read them back.

    This computes them once for multiple consumers, truncates lineage in a way that survives
    executor loss, and gives the optimizer accurate size statistics. The write fails if its
    directory already exists, and only that directory is deleted when the application exits.
    """
    return _write_scratch_parquet(rows, purpose, options)[0]


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, **options: object
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up after the ``with`` block, for long-running jobs."""
    materialized_df, path = _write_scratch_parquet(rows, purpose, options)
    try:
        yield materialized_df
    finally:
        HadoopFileSystem(rows.sparkSession, path).remove_early(path)


def _write_scratch_parquet(
    rows: DataFrame, purpose: str, options: dict[str, object]
) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    rows.write.mode("errorifexists").options(**options).parquet(path)
    HadoopFileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path), path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tantiem-"))
    return sc.getCheckpointDir()
