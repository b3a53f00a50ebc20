"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marginloom.sources import files
from marginloom.sources.parquet import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="marginloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return posixpath.join(get_shared_dir(spark), f"{label}-{uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory under the shared directory and delete it on exit."""
    scratch_dir = new_scratch_path(spark, label)
    fs, hadoop_path = files.locate(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory for reuse."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir is None or not files.is_within(spark, checkpoint_dir, shared_dir):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame as a temporary Parquet table in the shared directory.

    Prefer this to `checkpoint` for wide or large results: reads benefit from column pruning,
    and the storage is freed as soon as the context exits.
    """
    with scratch_folder(rows.sparkSession, "staged") as staging_dir:
        yield write_table(rows, staging_dir, "rows")
