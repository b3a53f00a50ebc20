"""Product reports built from `product_daily_metrics`.

Products are identified by ID, never by name or SKU, and ties are broken by the lowest ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, struct

from marginloom.functions import measures
from marginloom.functions.columns import max_by_score, is_true
from marginloom.functions.dates import in_year_range, month_start
from marginloom.functions.money import safe_divide, sum_money_columns
from marginloom.operators.ordering import with_global_row_number, get_top_n
from marginloom.settings import CURRENT_YEAR

_TOTAL_COLUMNS = (
    "gross_revenue",
    "net_revenue",
    "contribution_profit",
    "refunds",
    "ad_spend",
)
_YOY_COLUMNS = ("gross_revenue", "net_revenue", "contribution_profit")


def compute_product_totals(
    product_daily: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute each product's all-time totals, plus its revenue and profit for `year` and the prior year."""
    return product_daily.groupBy("product_id").agg(
        *sum_money_columns(*_TOTAL_COLUMNS),
        *measures.year_over_year_sums(year, *_YOY_COLUMNS),
    )


def product_scorecard(
    product_daily: DataFrame, products: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return all-time metrics per catalog product, with year-over-year revenue growth and margin change."""
    return (
        compute_product_totals(product_daily, year)
        .join(products, "product_id")
        .select(
            "product_id",
            "sku",
            "product_name",
            "category",
            "gross_revenue",
            "net_revenue",
            "contribution_profit",
            measures.contribution_margin().alias("contribution_margin"),
            "refunds",
            measures.refund_rate().alias("refund_rate"),
            "ad_spend",
            measures.growth("current_gross_revenue", "prior_gross_revenue").alias(
                "yoy_revenue_growth"
            ),
            (
                measures.contribution_margin("current_")
                - measures.contribution_margin("prior_")
            ).alias("margin_change"),
        )
    )


def revenue_leaders(scorecard: DataFrame, n: int = 7) -> DataFrame:
    """Return the top `n` products by revenue, flagging negative margin, falling revenue or no prior year."""
    growth = col("yoy_revenue_growth")
    return get_top_n(scorecard, "gross_revenue", "product_id", n).select(
        "product_id",
        "ranking",
        "product_name",
        "gross_revenue",
        "contribution_margin",
        growth,
        is_true(col("contribution_margin") < 0).alias("negative_margin"),
        is_true(growth < 0).alias("falling_revenue"),
        growth.isNull().alias("is_new"),
    )


def get_most_profitable_product(scorecard: DataFrame) -> DataFrame:
    """Return the product with the highest all-time contribution profit, which may not be the top seller."""
    return (
        scorecard.orderBy(desc("contribution_profit"), "product_id")
        .limit(1)
        .select(
            "product_id",
            "product_name",
            "contribution_profit",
            "contribution_margin",
            "refund_rate",
        )
    )


def top_sku_in_month(product_daily: DataFrame, products: DataFrame) -> DataFrame:
    """Return the catalog product with the highest contribution profit in each month, even if negative."""
    product_struct = struct("product_id", "sku", "product_name", "contribution_profit")
    return (
        product_daily.groupBy(month_start("date_day").alias("month"), "product_id")
        .agg(*sum_money_columns("contribution_profit"))
        .join(products, "product_id")
        .groupBy("month")
        .agg(
            max_by_score(product_struct, "contribution_profit", "product_id").alias(
                "best"
            )
        )
        .select("month", "best.*")
    )


def margin_diagnosis(product_daily: DataFrame) -> DataFrame:
    """Compute all-time revenue, margin, refund rate and TACoS (ad dependency) for each product with sales."""
    return compute_product_totals(product_daily).select(
        "product_id",
        "gross_revenue",
        measures.contribution_margin().alias("margin"),
        measures.refund_rate().alias("refund_rate"),
        measures.tacos().alias("tacos"),
    )


def product_risk(product_daily: DataFrame) -> DataFrame:
    """Rank `margin_diagnosis` rows by ascending margin and, separately, by descending revenue."""
    ranked_by_risk = with_global_row_number(
        margin_diagnosis(product_daily),
        [asc_nulls_last("margin"), "product_id"],
        "risk_rank",
    )
    return with_global_row_number(
        ranked_by_risk, [desc("gross_revenue"), "product_id"], "revenue_rank"
    )


def product_yearly_trend(product_daily: DataFrame) -> DataFrame:
    """Compute each product's revenue and margin for every year in which it had sales."""
    return (
        product_daily.groupBy("product_id", F.year("date_day").alias("year"))
        .agg(*sum_money_columns(*_YOY_COLUMNS))
        .select(
            "product_id",
            "year",
            "gross_revenue",
            measures.contribution_margin().alias("margin"),
        )
    )


def margin_bridge(product_daily: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Decompose each product's year-over-year margin change into COGS, fee and advertising effects.

    Each effect is the decrease in that cost's share of net revenue, so the three sum to the margin change.
    """
    cost_cols = {
        "cogs_effect": "cogs",
        "fee_effect": "amazon_fees",
        "ad_effect": "ad_spend",
    }

    def compute_effect(cost_col: str) -> Column:
        prior_share = safe_divide(f"prior_{cost_col}", "prior_net_revenue")
        return prior_share - safe_divide(f"current_{cost_col}", "current_net_revenue")

    return (
        product_daily.where(in_year_range("date_day", year - 1, year))
        .groupBy("product_id")
        .agg(
            *measures.year_over_year_sums(
                year, "net_revenue", "contribution_profit", *cost_cols.values()
            )
        )
        .where((col("prior_net_revenue") != 0) & (col("current_net_revenue") != 0))
        .select(
            "product_id",
            measures.contribution_margin("prior_").alias(f"margin_{year - 1}"),
            measures.contribution_margin("current_").alias(f"margin_{year}"),
            *[
                compute_effect(cost_col).alias(name)
                for name, cost_col in cost_cols.items()
            ],
        )
    )
