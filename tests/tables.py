"""Helpers for building small test tables from dictionary rows. Omitted columns default to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from marginloom.sources.schemas import SCHEMAS

Rows = Sequence[Mapping[str, object]]

day = date.fromisoformat


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Build dictionary records from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema and one tuple per row."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(struct_type, make_records(" ".join(struct_type.names), *rows))
    )


def create_raw_table_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the schema of the given raw table."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[table], rows))


def append_table_file(data_dir: Path | str, table: str, rows: Rows) -> None:
    """Atomically append the rows to a raw table as a new Parquet file."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), path / "_draft")
    (path / "_draft").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every raw table to `data_dir` and return its path. Tables not in `tables` are written empty."""
    for table in SCHEMAS:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each file under `directory`, for asserting that nothing changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table, accepting ISO strings for dates and any numeric type for decimals."""

    def coerce_value(value: object, data_type: DataType) -> object:
        if isinstance(data_type, DecimalType) and value is not None:
            return Decimal(str(value))
        return (
            day(value)
            if isinstance(data_type, DateType) and isinstance(value, str)
            else value
        )

    columns = {
        field.name: [coerce_value(row.get(field.name), field.dataType) for row in rows]
        for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))
