"""Headerless UTF-8 CSV with RFC 4180 quoting. Empty fields are null; all other values are preserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": False,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 1_000_000

# Unlike ZSTD, gzip needs no native Hadoop library. Higher levels save too little space to justify the time.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write `df` as CSV files to the new directory `path`, gzipped if `compressed` is true."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        **(_GZIP_OPTIONS if compressed else {}),
        maxRecordsPerFile=_ROWS_PER_FILE,
    )
    writer.csv(path, lineSep="\n", quoteAll=True)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_end: str = "\n"
) -> DataFrame:
    """Read CSV with an explicit schema, failing on malformed rows."""
    # Read decimals as strings because Spark's CSV parser strips commas, turning 1,50 into 150.
    decimal_fields = [
        field for field in schema if isinstance(field.dataType, DecimalType)
    ]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f in decimal_fields else f
            for f in schema
        ]
    )
    df = spark.read.options(**_CSV_OPTIONS, enableDateTimeParsingFallback=False).csv(
        path, schema=read_schema, mode="FAILFAST", multiLine=True, lineSep=line_end
    )
    return df.withColumns({field.name: _amount(field) for field in decimal_fields})


def _amount(field: StructField) -> Column:
    raw_value = col(field.name)
    parse_error = raise_error(
        concat(lit(f"Malformed amount in {field.name}: "), raw_value)
    )
    # A cast alone would silently round extra decimal places and accept scientific notation such as 1e2.
    is_valid_format = raw_value.rlike(
        rf"\A\s*[-+]?[0-9]*(\.[0-9]{{0,{field.dataType.scale}}}0*)?\s*\z"
    )
    return when(
        raw_value.isNotNull(),
        coalesce(
            when(is_valid_format, raw_value.try_cast(field.dataType)), parse_error
        ),
    )
