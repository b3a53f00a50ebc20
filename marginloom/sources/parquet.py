"""Read and write Parquet tables. Each table is a file or directory named `<table>.parquet`."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from marginloom.functions.columns import verbatim
from marginloom.sources import files
from marginloom.sources.schemas import SCHEMAS

_SUFFIX = ".parquet"


def table_path(base_dir: str, table: str) -> str:
    """Return the path of `table` under `base_dir`."""
    return posixpath.join(base_dir, table + _SUFFIX)


def list_tables(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the table names in `base_dir`, sorted alphabetically."""
    names = (
        posixpath.basename(entry.path) for entry in files.list_entries(spark, base_dir)
    )
    return sorted(
        name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)
    )


def fingerprint_tables(
    spark: SparkSession, base_dir: str, tables: Sequence[str], settings: str
) -> str:
    """Hash a job's settings and its input files' paths, sizes and modification times, but not their contents."""
    paths = [table_path(base_dir, table) for table in tables]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime", lit(settings))
    return str(files_df.agg(bit_xor(file_hash)).first()[0])


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, or any other table with its stored schema."""
    path = table_path(base_dir, table)
    # Even an empty table has a data file, so a directory without one indicates an interrupted write.
    if not any(files.list_entries(spark, path)):
        raise FileNotFoundError(f"{path} is missing or was not written to the end")
    if table not in SCHEMAS:
        return spark.read.parquet(path)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    # Spark puts partition columns last, so restore the declared order.
    return df if df.columns == SCHEMAS[table].names else df.select(SCHEMAS[table].names)


def stream_table(
    spark: SparkSession, base_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a stream, starting with existing files and then picking up new ones."""
    # By default Spark ignores new files that are over a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source accepts a single-file table only when the path is a glob pattern.
    return reader.schema(SCHEMAS[table]).parquet(table_path(base_dir, f"{{{table}}}"))


def write_table(
    df: DataFrame, base_dir: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with `df` as ZSTD-compressed Parquet and read it back."""
    path = table_path(base_dir, table)
    # Spark writes directories, so a single-file table is external input rather than previous job output.
    if files.is_file(df.sparkSession, path):
        raise FileExistsError(
            f"{path} was not written by a job and will not be replaced"
        )
    # Rebalance to avoid one small file per task per partition. Large partitions are still split across tasks.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.parquet(
        path, mode="overwrite", partitionBy=list(partition_by), compression="zstd"
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(verbatim, df.columns))
    )
