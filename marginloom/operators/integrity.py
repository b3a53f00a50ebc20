"""Data quality checks for the raw tables, and an audit that identifies the failing rows.

Each check returns `check_name`, `violations` and `passed`. Duplicate rows are counted individually.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from marginloom.functions.money import to_cents
from marginloom.operators.ledger import HEADER_TOTALS, sum_items_by_order
from marginloom.operators.relational import (
    deduplicate_with_counts,
    build_hash_bitmap,
    join_lookup,
    join_large_tables,
    union_by_name,
    join_orders,
)
from marginloom.settings import REPORTING_PERIOD, Period

# The order header totals that each reconciliation check compares with the item sums.
_RECONCILIATIONS = {
    "order_reconciliation": ("gross_revenue", "discounts", "coupons", "units"),
    "net_reconciliation": ("net_revenue_before_refunds",),
}


def check_date_coverage(
    df: DataFrame, date_col: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Check that the min and max dates match the period boundaries, with one violation per mismatch."""
    return _aggregate_check_results(
        df, {"date_coverage": _count_boundary_mismatches(date_col, period)}
    )


def check_unique(check_name: str, df: DataFrame, key: str) -> DataFrame:
    """Check key uniqueness, with one violation per extra occurrence of a key and per null key."""
    return _aggregate_check_results(
        df, {check_name: F.count("*") - count_distinct(key)}
    )


def check_referential_integrity(
    check_name: str, df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count one violation per row whose foreign key is null or missing from the parent table."""
    child_counts = df.groupBy(key).agg(F.count("*").alias("children"))
    parent_counts = parent_df.groupBy(key).agg(F.count("*").alias("parents"))
    orphan_count = when(col("parents").isNull(), col("children"))
    return _aggregate_check_results(
        join_large_tables(child_counts, parent_counts, [key], "left"),
        {check_name: F.sum(orphan_count)},
    )


def check_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count one violation per order row with a total that differs from the sum of its items.

    Null totals and orders without items pass because there is nothing to compare.
    """
    violation_counts = {
        name: count_if(_has_totals_mismatch(total_cols))
        for name, total_cols in _RECONCILIATIONS.items()
    }
    return _aggregate_check_results(
        join_orders(orders, sum_items_by_order(items)), violation_counts
    )


def check_order_tables(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Check date coverage, uniqueness, referential integrity and totals for orders and their items.

    Each table is scanned once. Its rows are exploded by primary and foreign key, so a single
    aggregation collects everything the checks need for each key.
    """
    header_values = {
        "order_date": col("order_date"),
        **{name: to_cents(name) for name in HEADER_TOTALS},
    }
    item_values = {
        f"summed_{name}": to_cents(source) for name, source in HEADER_TOTALS.items()
    }
    header_values["units"], item_values["summed_units"] = col("units"), col("quantity")
    key_references = [
        _explode_key_references(orders, "order_id", "customer_id", header_values),
        _explode_key_references(items, "order_item_id", "order_id", item_values),
        _explode_key_references(customers, "customer_id", None, {}),
    ]
    key_stats = (
        union_by_name(key_references)
        .groupBy("kind", "key")
        .agg(
            count_if("defines").alias("own_rows"),
            count_if(~col("defines")).alias("referring_rows"),
            *[F.max(name).alias(name) for name in header_values],
            *[F.sum(name).alias(name) for name in item_values],
        )
    )
    primary_key_count = col("own_rows")
    key_exists = col("key").isNotNull() & (primary_key_count > 0)
    duplicate_count = primary_key_count - key_exists.cast("long")
    orphan_count = when(~key_exists, col("referring_rows"))

    def sum_violations(key_name: str, violations: Column) -> Column:
        return F.sum(when(col("kind") == key_name, violations))

    violation_counts = {
        "date_coverage": _count_boundary_mismatches("order_date", period),
        "unique_order_ids": sum_violations("order_id", duplicate_count),
        "unique_item_ids": sum_violations("order_item_id", duplicate_count),
        "valid_item_orders": sum_violations("order_id", orphan_count),
        "valid_order_customers": sum_violations("customer_id", orphan_count),
    }
    for name, total_cols in _RECONCILIATIONS.items():
        violation_counts[name] = F.sum(
            when(_has_totals_mismatch(total_cols), primary_key_count)
        )
    return _aggregate_check_results(key_stats, violation_counts)


def check_product_codes(products: DataFrame) -> DataFrame:
    """Check that SKUs and ASINs (marketplace listing codes) are unique. Either may be null."""
    duplicate_counts = {
        f"unique_{code}s": F.count(code) - count_distinct(code)
        for code in ("sku", "asin")
    }
    return _aggregate_check_results(products, duplicate_counts)


def build_invalid_key_bitmap(
    df: DataFrame, key: str, parent_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Build a hash bitmap of duplicate `key` values and null or unmatched `foreign_key` values.

    Only these two columns are read. `audit_rows` leaves rows with neither violation unchanged.
    """
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    orphan_keys = join_large_tables(
        df.select(foreign_key).distinct(), parent_df, [foreign_key], "left_anti"
    )
    return build_hash_bitmap(
        union_by_name([duplicate_keys, orphan_keys.toDF(key)]), key
    )


def audit_rows(
    df: DataFrame, key: str, parent_df: DataFrame, foreign_key: str, orphan_reason: str
) -> DataFrame:
    """Deduplicate rows and add the audit columns `is_kept`, `reason` and `rows_removed`.

    All copies of an orphan row count as removed. For other rows, one copy is kept and the rest count
    as removed with reason `repeat`. `parent_df` must have one row per `foreign_key`.
    """
    parent_keys = parent_df.select(foreign_key, lit(True).alias("has_parent"))
    is_kept = col("has_parent").isNotNull()
    return join_lookup(
        deduplicate_with_counts(df, key), parent_keys, [foreign_key], "left"
    ).select(
        *df.columns,
        is_kept.alias("is_kept"),
        when(is_kept, "repeat").otherwise(orphan_reason).alias("reason"),
        (col("copies") - is_kept.cast("long")).alias("rows_removed"),
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count and (for strings) total length in one pass per table.

    If two copies of a table have matching profiles, data loss between them is very unlikely.
    """

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = []
        for field in df.schema:
            is_string = isinstance(field.dataType, StringType)
            total_length = (
                zeroifnull(F.sum(length(field.name))) if is_string else lit(None)
            )
            column_stats.append(
                struct(
                    lit(table_name).alias("table_name"),
                    lit(field.name).alias("column_name"),
                    F.count("*").alias("row_count"),
                    (F.count("*") - F.count(field.name)).alias("null_count"),
                    total_length.cast("long").alias("total_length"),
                )
            )
        return df.agg(array(column_stats).alias("columns"))

    return union_by_name(profile_table(name, df) for name, df in tables.items()).select(
        inline("columns")
    )


def _count_boundary_mismatches(date_col: str, period: Period) -> Column:
    boundary_matches = (
        F.min(date_col).eqNullSafe(period.start),
        F.max(date_col).eqNullSafe(period.end),
    )
    return sum((~is_match).cast("long") for is_match in boundary_matches)


def _has_totals_mismatch(total_cols: tuple[str, ...]) -> Column:
    return array_contains(
        array([col(name) != col(f"summed_{name}") for name in total_cols]), True
    )


def _explode_key_references(
    df: DataFrame,
    primary_key: str,
    foreign_key: str | None,
    order_values: Mapping[str, Column],
) -> DataFrame:
    """Explode each row into a primary key row (`defines` is true) and an optional foreign key row."""
    key_structs = [
        struct(
            lit(name).alias("kind"),
            col(name).alias("key"),
            lit(name == primary_key).alias("defines"),
        )
        for name in (primary_key, foreign_key)
        if name
    ]
    order_cols = [
        when(col("kind") == "order_id", value).alias(name)
        for name, value in order_values.items()
    ]
    return df.select("*", inline(array(key_structs))).select(
        "kind", "key", "defines", *order_cols
    )


def _aggregate_check_results(
    df: DataFrame, violation_counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the named violation counts and return one result row per check."""
    return (
        df.agg(
            *[zeroifnull(count).alias(name) for name, count in violation_counts.items()]
        )
        .unpivot([], list(violation_counts), "check_name", "violations")
        .withColumn("passed", col("violations") == 0)
    )
