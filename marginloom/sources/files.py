"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FilePrefix(NamedTuple):
    """The first `size` bytes of a file."""

    path: str
    size: int


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical form of `path`, resolving symlinks for local paths."""
    _, hadoop_path = locate(spark, path)
    uri = hadoop_path.toUri()
    return (
        os.path.realpath(uri.getPath())
        if uri.getScheme() == "file"
        else hadoop_path.toString()
    )


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    return f"{canonicalize_path(spark, path)}/".startswith(
        posixpath.join(canonicalize_path(spark, folder), "")
    )


def validate_output_path(spark: SparkSession, source: str, output: str) -> None:
    """Raise ValueError if `output` resolves to `source`, since the job would overwrite its input tables."""
    if canonicalize_path(spark, source) == canonicalize_path(spark, output):
        raise ValueError(
            f"the output folder must differ from the input folder {source}"
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entries(spark: SparkSession, path: str) -> Iterator[FilePrefix]:
    """Yield directory entries, skipping Spark's marker and checksum files. A file path yields that file."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        entry_path = status.getPath().toString()
        if not posixpath.basename(entry_path).startswith(("_", ".")):
            yield FilePrefix(entry_path, status.getLen())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_file(
    spark: SparkSession, path: str, pieces: Iterable[str | FilePrefix]
) -> None:
    """Concatenate strings and file prefixes into a file at `path`, creating parent directories.

    Bytes are streamed, so the file may be larger than memory. An existing file is replaced only
    after the write completes.
    """
    fs, target = locate(spark, path)
    if fs.isDirectory(target):
        raise IsADirectoryError(path)
    _, temp_path = locate(
        spark, posixpath.join(posixpath.dirname(path), f".draft-{uuid4().hex}")
    )
    try:
        with closing(fs.create(temp_path)) as output:
            for fragment in pieces:
                if isinstance(fragment, str):
                    output.write(fragment.encode())
                    continue
                source_fs, source = locate(spark, fragment.path)
                with closing(source_fs.open(source)) as stream:
                    spark._jvm.org.apache.commons.io.IOUtils.copyLarge(
                        stream, output, 0, fragment.size
                    )
        if not fs.rename(temp_path, target):
            _replace(spark, temp_path, target)
    finally:
        fs.delete(temp_path, False)


def _replace(spark: SparkSession, draft: JavaObject, target: JavaObject) -> None:
    """Rename over an existing file. HDFS and object stores require an explicit overwrite option."""
    fs_package = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    options[0] = fs_package.Options.Rename.OVERWRITE
    context = fs_package.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(draft, target, options)
