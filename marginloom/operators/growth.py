"""Period-over-period growth metrics.

Only calendar periods fully within the reporting period are included. Ratios are computed from period
totals. A period that follows a gap has a null prior value and is never compared with an older period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    date_sub,
    grouping,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from marginloom.functions import measures
from marginloom.functions.dates import GRAINS, period_start, add_periods
from marginloom.functions.money import safe_divide, sum_money, sum_money_columns
from marginloom.operators.relational import (
    aggregate_by_dimensions,
    join_lookup,
    union_by_name,
)
from marginloom.settings import REPORTING_PERIOD, Period

_PERIOD_COLUMNS = ("grain", "period_start", "prior_start")
_SERIES_KEYS = ("dimension", "dimension_value")


def period_over_period(
    series: DataFrame,
    amount: str = "net_revenue",
    group_col: str = "product_id",
    grains: Sequence[str] = GRAINS,
    period: Period = REPORTING_PERIOD,
    per: str | None = None,
) -> DataFrame:
    """Compute period-over-period growth of a daily amount or count, by `group_col` and overall.

    If `per` is set, growth is computed for the ratio `<amount>_per_<per>` instead.
    `is_overall` distinguishes the overall series from the group whose `group_col` is null.
    """
    dtypes = dict(series.dtypes)
    if "double" in (dtypes[amount], dtypes.get(per)):
        raise ValueError(
            "daily ratios do not add up: name the numerator as amount and the denominator as per"
        )

    def sum_column(name: str) -> Column:
        return sum_money(name) if dtypes[name].startswith("decimal") else F.sum(name)

    metric_name = f"{amount}_per_{per}" if per else amount
    value = (
        safe_divide(sum_column(amount), sum_column(per)) if per else sum_column(amount)
    )
    period_metrics = (
        _explode_by_grain(series, grains, period)
        .groupingSets(
            [[*_PERIOD_COLUMNS, group_col], _PERIOD_COLUMNS],
            *_PERIOD_COLUMNS,
            group_col,
        )
        .agg((grouping(group_col) == 1).alias("is_overall"), value.alias(metric_name))
    )
    prior_value = _prior_period_value(metric_name, [group_col, "is_overall"]).alias(
        f"prior_{metric_name}"
    )
    return period_metrics.select(
        "grain", "period_start", group_col, "is_overall", metric_name, prior_value
    ).withColumn("growth", measures.growth(metric_name, f"prior_{metric_name}"))


def metric_growth(
    daily: DataFrame,
    product_days: DataFrame,
    ads: DataFrame,
    campaigns: DataFrame,
    grains: Sequence[str] = GRAINS,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return `value`, `prior_value` and `growth` for each period, series and `metric`.

    Sales metrics (revenue, orders, profit, margin, AOV and TACOS) are computed overall and per product.
    Ad metrics (spend, ROAS, ACOS and CAC) are computed per campaign, channel and product.
    """
    sales = union_by_name(
        [
            daily.withColumns({"dimension": lit("all"), "dimension_value": lit("all")}),
            product_days.withColumns(
                {"dimension": lit("product"), "dimension_value": col("product_id")}
            ),
        ]
    )
    sales_aggs = [
        *sum_money_columns(
            "gross_revenue", "net_revenue", "contribution_profit", "ad_spend"
        ),
        F.sum("orders").alias("orders"),
    ]
    sales_metrics = {
        **{
            name: col(name)
            for name in ("gross_revenue", "orders", "contribution_profit")
        },
        "contribution_margin": measures.contribution_margin(),
        "aov": measures.average_order_value(),
        "tacos": measures.tacos(),
    }

    ad_aggs = [
        *sum_money_columns("ad_spend", "attributed_sales"),
        F.sum("new_customers").alias("new_customers"),
    ]
    advertising = aggregate_by_dimensions(
        join_lookup(
            ads, campaigns.select("campaign_id", "channel"), ["campaign_id"], "left"
        ),
        {
            "ad_campaign": "campaign_id",
            "ad_channel": "channel",
            "ad_product": "product_id",
        },
        ad_aggs,
        within=["date_day"],
    )
    ad_metrics = {
        "ad_spend": col("ad_spend"),
        "roas": measures.roas(),
        "acos": measures.acos(),
        "cac": measures.new_customer_cac(),
    }

    def compare_periods(
        series: DataFrame, aggs: Sequence[Column], metrics: Mapping[str, Column]
    ) -> DataFrame:
        return (
            _explode_by_grain(series, grains, period)
            .groupBy(*_PERIOD_COLUMNS, *_SERIES_KEYS)
            .agg(*aggs)
            .withColumn(
                "value", array([metric.cast("double") for metric in metrics.values()])
            )
            .withColumn(
                "prior_value",
                coalesce(_prior_period_value("value", _SERIES_KEYS), array()),
            )
            .withColumn("metric", lit(list(metrics)))
            .select(
                "grain",
                "period_start",
                *_SERIES_KEYS,
                inline(arrays_zip("metric", "value", "prior_value")),
            )
        )

    combined = union_by_name(
        [
            compare_periods(sales, sales_aggs, sales_metrics),
            compare_periods(advertising, ad_aggs, ad_metrics),
        ]
    )
    return combined.withColumn("growth", try_divide("value", "prior_value") - 1)


def _explode_by_grain(
    series: DataFrame, grains: Sequence[str], period: Period
) -> DataFrame:
    """Explode each daily row into one row per grain, with its period bounds and prior period start."""

    def build_period_bounds(grain: str) -> Column:
        start = period_start("date_day", grain)
        return struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            date_sub(add_periods(start, grain, 1), 1).alias("period_end"),
            add_periods(start, grain, -1).alias("prior_start"),
        )

    return series.select(
        "*", inline(array([build_period_bounds(grain) for grain in grains]))
    ).where((col("period_start") >= period.start) & (col("period_end") <= period.end))


def _prior_period_value(value_col: str, series_keys: Sequence[str]) -> Column:
    # Window partitions stay small: each series has at most one row per day.
    window = Window.partitionBy("grain", *series_keys).orderBy("period_start")
    is_consecutive = lag("period_start").over(window) == col("prior_start")
    return when(is_consecutive, lag(value_col).over(window))
