"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

ColumnOrName = Column | str

_FLOAT_TOLERANCE = 1e-13


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def verbatim(name: str) -> Column:
    """Reference a column by its quoted name, so that dots are not parsed as nested field access."""
    return col(f"`{name.replace('`', '``')}`")


def is_true(condition: Column) -> Column:
    """Return the condition with nulls treated as false."""
    return coalesce(condition, lit(False))


def exceeds(value: ColumnOrName, base: ColumnOrName, factor: float = 1.0) -> Column:
    """Check whether `value` is strictly greater than `factor` times `base`; false if either is null.

    Values that differ only by floating-point error, such as 0.45 and 1.5 * 0.3, are treated as equal.
    """
    threshold = column(base) * factor
    return is_true(column(value) - threshold > F.abs(threshold) * _FLOAT_TOLERANCE)


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up `key` in `mapping`, falling back to `default` (a constant or a column)."""
    cases = [
        when(column(key) == map_key, lit(value)) for map_key, value in mapping.items()
    ]
    return coalesce(*cases, lit(default))


def score_desc_key(score: ColumnOrName, tiebreaker: ColumnOrName) -> Column:
    """Build a sort key that orders by `score` descending with nulls last, then by `tiebreaker` ascending."""
    score = column(score)
    return struct(score.isNull(), -score, tiebreaker)


def max_by_score(
    value: ColumnOrName, score: ColumnOrName, tiebreaker: ColumnOrName
) -> Column:
    """Aggregate: return `value` from the highest-scoring row, as ordered by `score_desc_key`."""
    return min_by(value, score_desc_key(score, tiebreaker))
