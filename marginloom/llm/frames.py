"""Shared Spark helpers for the corpus operators: column expressions, worker setup and materialization."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from contextlib import closing
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from marginloom.sources import files
from marginloom.sources.parquet import write_table
from marginloom.sources.scratch import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and limit Arrow batches to 4 MB unless already configured."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


@cache
def _ship_package(spark: SparkSession) -> None:
    package_path = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it came from --py-files and the executors already have it.
    if not package_path.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_path.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_path.parent).as_posix(), module.read_bytes()
            )
    fs, zip_path = files.locate(
        spark, new_scratch_path(spark, package_path.name) + ".zip"
    )
    with closing(fs.create(zip_path)) as output:
        output.write(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.toString())


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap an array-to-array function as a scalar Arrow UDF."""
    configure_workers(SparkSession.active())

    def in_batches(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(in_batches, return_type)


def materialize(df: DataFrame, label: str, output_dir: str | None = None) -> DataFrame:
    """Eagerly write `df` to a new table in shared storage and clean up its shuffle files.

    Spark otherwise keeps shuffle files until the next garbage collection, so a job's peak disk usage would
    be the sum of all its steps rather than that of the largest step.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_table(df, output_dir or new_scratch_path(spark, label), label)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
