"""Write a single compact JSON document containing small objects and arrays of rows.

Executors sort and serialize the rows, and the part files are then concatenated, so no process holds
a whole array in memory. Dates are ISO strings, decimals are numbers and nulls are preserved.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from marginloom.sources import files
from marginloom.sources.files import FilePrefix

JsonFragments = list[str | FilePrefix]


def _serialize_rows(df: DataFrame) -> DataFrame:
    return df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))


def render_value(value: object) -> JsonFragments:
    """Serialize a plain Python value as JSON."""
    return [json.dumps(value, separators=(",", ":"), ensure_ascii=False)]


def render_object(df: DataFrame) -> JsonFragments:
    """Serialize a single-row DataFrame as a JSON object."""
    return [_serialize_rows(df).first()[0]]


def render_array(df: DataFrame, staging_dir: str) -> JsonFragments:
    """Serialize `df` as a JSON array in row order, writing part files to the new directory `staging_dir`."""
    # Write one file per partition so that the partition number in each file name determines the order.
    _serialize_rows(df).write.option("maxRecordsPerFile", 0).text(
        staging_dir, "none", lineSep=","
    )
    parts = [
        part for part in files.list_entries(df.sparkSession, staging_dir) if part.size
    ]
    parts.sort(key=lambda part: (len(part.path), part.path))
    if parts:
        last_part = parts.pop()
        parts.append(FilePrefix(last_part.path, last_part.size - len(",")))
    return ["[", *parts, "]"]


def write_document(
    spark: SparkSession, path: str, members: Mapping[str, JsonFragments]
) -> None:
    """Write the serialized members to a single JSON file, overwriting any existing file."""

    def iter_fragments() -> Iterator[str | FilePrefix]:
        yield "{"
        for index, (name, fragments) in enumerate(members.items()):
            yield f"{',' if index else ''}{json.dumps(name)}:"
            yield from fragments
        yield "}"

    files.write_file(spark, path, iter_fragments())
