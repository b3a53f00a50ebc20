"""Late-arriving ad platform reports: CSV lines that are parsed into upserts for the ad table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    lit,
    max_by,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from marginloom.sources.schemas import COUNT, DATE, SCHEMAS, USD

AD_KEY = ("date_day", "campaign_id", "product_id")

_AD_SCHEMA = SCHEMAS["fact_ad_performance"]
_REQUIRED_FIELDS = ("date_day", "campaign_id", "ad_spend")

# Strict format for each type, since Spark's casts also accept padding, signs and exponents.
_FORMATS = {
    DATE: ("a date", r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    USD: ("an amount", r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z"),
    COUNT: ("a count", r"\A-?[0-9]{1,9}\z"),
}


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse each `csv_line` into nine typed fields, or set `reject_reason` to its first validation error.

    Fields may be double-quoted but cannot contain double quotes or commas. Whitespace is not trimmed,
    and empty fields become null. Malformed lines never raise an exception.
    """
    parts = col("_parts")
    errors = [
        when(parts.isNull(), "the line is missing"),
        when(
            size(parts) != len(_AD_SCHEMA),
            format_string(f"expected {len(_AD_SCHEMA)} fields, found %d", size(parts)),
        ),
    ]
    raw_cols = {}
    for position, field in enumerate(_AD_SCHEMA):
        unquoted = regexp_replace(get(parts, position), r'\A"([^"]*)"\z', "$1")
        raw_cols[field.name] = nullif(unquoted, lit(""))
        raw_value = col(field.name)
        errors.append(when(raw_value.contains('"'), f"{field.name} has a stray quote"))
        if field.name in _REQUIRED_FIELDS:
            errors.append(when(raw_value.isNull(), f"{field.name} is empty"))
        if field.dataType in _FORMATS:
            type_label, pattern = _FORMATS[field.dataType]
            is_valid = (
                raw_value.rlike(pattern)
                & raw_value.try_cast(field.dataType).isNotNull()
            )
            errors.append(
                when(
                    raw_value.isNotNull() & ~is_valid,
                    f"{field.name} is not {type_label}",
                )
            )

    is_accepted = col("reject_reason").isNull()
    typed_cols = [
        when(is_accepted, col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in _AD_SCHEMA
    ]
    return (
        lines.withColumn("_parts", split("csv_line", ","))
        .withColumns(raw_cols)
        .withColumn("reject_reason", coalesce(*errors))
        .select(
            *lines.columns, is_accepted.alias("accepted"), *typed_cols, "reject_reason"
        )
    )


def with_merge_metadata(ads: DataFrame) -> DataFrame:
    """Initialise the merge metadata columns on an ad table that has had no reports applied."""
    return ads.withColumns(
        {
            "source_line_id": lit(None).cast("long"),
            "action": lit("kept"),
            "received_at": lit(None).cast("timestamp"),
        }
    )


def compute_report_upserts(target: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Return the rows to upsert into `target`, which has the schema produced by `with_merge_metadata`.

    Keeps the latest line per key by `received_at`, breaking ties by highest `line_id`. Target rows
    record their source line, so stale or replayed lines are ignored regardless of arrival order.
    """
    source = accepted_lines.withColumnRenamed("line_id", "source_line_id")
    version = struct("received_at", "source_line_id")
    row = struct(*_AD_SCHEMA.names, "source_line_id", "received_at")
    latest = (
        source.groupBy(*AD_KEY).agg(max_by(row, version).alias("row")).select("row.*")
    )
    existing = target.select(
        *[col(key).alias(f"held_{key}") for key in AD_KEY],
        when(col("source_line_id").isNotNull(), version).alias("held_recency"),
        (col("action") != "inserted").alias("was_original"),
    )
    join_condition = [col(key).eqNullSafe(col(f"held_{key}")) for key in AD_KEY]
    return (
        latest.join(existing, join_condition, "left")
        .where(col("held_recency").isNull() | (version > col("held_recency")))
        .withColumn(
            "action", when(col("was_original"), "updated").otherwise("inserted")
        )
        .select(target.columns)
    )
