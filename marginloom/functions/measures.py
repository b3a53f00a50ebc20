"""Shared definitions of the business metrics.

Ratios are computed from columns already summed to the report's grain, never averaged from
finer-grained rows. A ratio is null when its denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from marginloom.functions.columns import ColumnOrName, column
from marginloom.functions.money import safe_divide, sum_money


def contribution_margin(prefix: str = "") -> Column:
    """Contribution profit per dollar of net revenue, using the columns prefixed with `prefix`."""
    return safe_divide(f"{prefix}contribution_profit", f"{prefix}net_revenue")


def average_order_value() -> Column:
    """Average order value (AOV): net revenue per order."""
    return safe_divide("net_revenue", "orders")


def refund_rate() -> Column:
    """Refunds per dollar of gross revenue."""
    return safe_divide("refunds", "gross_revenue")


def tacos() -> Column:
    """Total advertising cost of sales: ad spend per dollar of gross revenue."""
    return safe_divide("ad_spend", "gross_revenue")


def acos() -> Column:
    """Advertising cost of sales: ad spend per dollar of attributed sales."""
    return safe_divide("ad_spend", "attributed_sales")


def roas() -> Column:
    """Return on ad spend: attributed sales per dollar spent."""
    return safe_divide("attributed_sales", "ad_spend")


def new_customer_cac() -> Column:
    """Customer acquisition cost (CAC): ad spend per new customer reported by the ad platform."""
    return safe_divide("ad_spend", "new_customers")


def growth(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Relative change from `prior` to `current`; null if `prior` is null or zero."""
    return safe_divide(current, prior) - 1


def mean(amount: ColumnOrName) -> Column:
    """Aggregate: average the non-null amounts. The result does not depend on row order."""
    return safe_divide(sum_money(amount), count(amount))


def share(flag: ColumnOrName) -> Column:
    """Aggregate: return the fraction of non-null flags that are true."""
    return safe_divide(count_if(column(flag)), count(flag))


def year_over_year_sums(year: Column | int, *col_names: str) -> list[Column]:
    """Aggregates: sum each column for `year` and for the prior year, based on `date_day`.

    The sums are aliased `current_<name>` and `prior_<name>`, and are null for a year with no rows.
    """
    year_offset = year - F.year("date_day")
    return [
        F.sum(when(year_offset == offset, col(name))).alias(f"{prefix}_{name}")
        for offset, prefix in enumerate(("current", "prior"))
        for name in col_names
    ]
