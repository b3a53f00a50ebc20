"""Weekly unit demand forecast per product: baseline level * event uplift * seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_replace,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from marginloom.functions.dates import month_start, span
from marginloom.operators.calendar import calendar_dimension
from marginloom.operators.relational import join_lookup, join_orders, deduplicate
from marginloom.settings import Period
from marginloom.sources.scratch import checkpoint

_WEEKS_PER_YEAR = 52

# Pseudocount added to a ratio's numerator and denominator to shrink low-volume estimates towards 1.
_PRIOR_UNITS = 100.0


def demand_forecast(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    events: DataFrame,
    first_week: date,
    horizon_weeks: int = 8,
    half_life_weeks: float = 4,
    prior_year_weight: float = 0.05,
) -> DataFrame:
    """Return weekly `forecast_units` and `actual_units` per product, from `first_week` (a Monday).

    The forecast uses all orders before `first_week` and none from then on. A product's baseline level
    is exponentially weighted with a half-life of `half_life_weeks`. The same weeks of the previous year
    get an extra `prior_year_weight`, halved for each earlier year, so seasonal products retain a
    baseline through the off-season.

    The point forecast is the median demand, which minimises absolute error, so a product that sells
    in fewer than half its weeks is forecast at zero.
    """
    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    last_day = first_week + timedelta(7 * horizon_weeks - 1)

    def week_offset(date_col: str) -> Column:
        return floor(datediff(date_col, lit(first_week)) / 7).cast("int")

    order_dates = (
        orders.where(col("order_date") <= last_day)
        .select("order_id", col("order_date").alias("date_day"))
        .distinct()
    )
    sales = checkpoint(
        join_orders(deduplicate(items, "order_item_id"), order_dates)
        .groupBy("product_id", "date_day")
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_id", _category()), "product_id")
        .withColumn("week", week_offset("date_day"))
    )
    history = sales.where((col("week") < 0) & (col("units") > 0))
    oldest_week = sales.agg(least(F.min("week"), lit(0))).first()[0]
    period = Period(first_week + timedelta(weeks=oldest_week), last_day)
    calendar = calendar_dimension(events, period).withColumn(
        "week", week_offset("date_day")
    )

    weekly_sales = sales.groupBy("product_id", "week").agg(
        F.sum("units").alias("units")
    )
    product_weeks = (
        products.select("product_id", "launch_date", _category())
        .withColumn("week", explode(span(lit(oldest_week), lit(horizon_weeks - 1))))
        .join(weekly_sales, ["product_id", "week"], "left")
    )
    product_weeks = join_lookup(
        product_weeks, _estimate_event_uplift(history, calendar), ["week"]
    )
    product_weeks = join_lookup(
        product_weeks, _estimate_seasonality(history), ["category", "week"], "left"
    )

    week, units = col("week"), zeroifnull("units")
    factor = col("uplift") * coalesce("season", lit(1.0))
    is_available = (week >= week_offset("launch_date")) | (units > 0)
    yearly_weight = prior_year_weight * F.pow(2.0, floor(week / _WEEKS_PER_YEAR) + 1)
    seasonal_weight = when(
        pmod(week, _WEEKS_PER_YEAR) < horizon_weeks, yearly_weight
    ).otherwise(0.0)
    weight = when(
        (week < 0) & is_available, F.pow(2.0, week / half_life_weeks) + seasonal_weight
    )
    window = Window.partitionBy("product_id")
    level = try_divide(
        F.sum(weight * units).over(window), F.sum(weight * factor).over(window)
    )
    return (
        product_weeks.withColumn("expected", level * factor)
        .where(week >= 0)
        .select(
            "product_id",
            date_add(lit(first_week), week * 7).alias("week_start"),
            units.alias("actual_units"),
            _poisson_median(col("expected")).alias("forecast_units"),
        )
    )


def _category() -> Column:
    return coalesce("category", lit("")).alias("category")


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + _PRIOR_UNITS) / (expected + _PRIOR_UNITS)


def _estimate_event_uplift(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate weekly `uplift` from past event-day sales relative to the same month's non-event days.

    Event names that differ only in digits, such as the year, are treated as the same event.
    """
    calendar = calendar.withColumn(
        "event", trim(regexp_replace("event_name", "[0-9]", ""))
    )
    baseline_units = avg(when(col("event").isNull(), col("units")))
    event_uplift = (
        history.groupBy("date_day")
        .agg(F.sum("units").alias("units"))
        .join(calendar, "date_day")
        .withColumn(
            "usual", baseline_units.over(Window.partitionBy(month_start("date_day")))
        )
        .where(col("usual").isNotNull())
        .groupBy("event")
        .agg(_smoothed_ratio(F.sum("units"), F.sum("usual")).alias("uplift"))
    )
    return (
        calendar.join(event_uplift, "event", "left")
        .groupBy("week")
        .agg(avg(coalesce("uplift", lit(1.0))).alias("uplift"))
    )


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate a weekly seasonal index (`season`): each category's unit share about a year earlier,
    relative to its long-run share. Using shares avoids mistaking business growth for seasonality.
    """
    week_next_year = col("week") + _WEEKS_PER_YEAR
    smoothed = (
        history.groupBy("category", "week")
        .agg(F.sum("units").alias("units"))
        .select(
            "category",
            "units",
            explode(span(week_next_year - 1, week_next_year + 1)).alias("week"),
        )
        .groupBy("category", "week")
        .agg(F.sum("units").alias("units"))
    )
    weekly_totals = smoothed.groupBy("week").agg(F.sum("units").alias("all_units"))
    window = Window.partitionBy("category")
    baseline_share = F.sum("units").over(window) / F.sum("all_units").over(window)
    seasonal_index = _smoothed_ratio(col("units"), baseline_share * col("all_units"))
    return smoothed.join(weekly_totals, "week").select(
        "category", "week", seasonal_index.alias("season")
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the median of a Poisson distribution. Return zero for a null or non-positive mean."""
    median = when(mean > 0, floor(mean + 1 / 3 - 0.02 / mean))
    return greatest(median, lit(0)).cast("double")
