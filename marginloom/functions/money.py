"""Exact arithmetic on monetary amounts.

Amounts are exposed as decimals but summed as integer cents: Spark stores a decimal sum in a byte
array that it decodes for every row, whereas a sum of cents fits in a single long.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from marginloom.functions.columns import ColumnOrName, column

MONEY_TYPE = "decimal(22,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_TYPE`, rounding to the nearest cent (half away from zero)."""
    return column(amount).cast(MONEY_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (column(amount) * 100).cast("long")


def from_cents(amount_in_cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return to_money(column(amount_in_cents) * Decimal("0.01"))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate: sum the non-null amounts; null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def sum_money_columns(*col_names: str) -> list[Column]:
    """Aggregates: sum each amount column, keeping its name."""
    return [sum_money(name).alias(name) for name in col_names]


def sum_cents_columns(*col_names: str) -> list[Column]:
    """Aggregates: sum each `<name>_cents` column into a decimal amount aliased `<name>`."""
    return [from_cents(F.sum(f"{name}_cents")).alias(name) for name in col_names]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two amounts or counts, returning a double; null if the denominator is zero.

    Both operands are scaled to integers first, so equal fractions produce the same double and
    ties are preserved in rankings.
    """
    return try_divide(
        (column(numerator) * 100).cast("double"),
        (column(denominator) * 100).cast("double"),
    )


def equal_share(amount: ColumnOrName, num_parts: ColumnOrName) -> Column:
    """Divide an amount by `num_parts`, rounding to the nearest cent (half away from zero)."""
    # Narrowing the operands gives the quotient a scale of 19, enough to avoid double-rounding errors.
    return to_money(
        column(amount).cast("decimal(21,2)") / column(num_parts).cast("decimal(16,0)")
    )
