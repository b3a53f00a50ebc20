"""Calendar dimension, business event tagging and daily campaign and product activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from marginloom.functions.columns import is_true
from marginloom.functions.dates import days_within, month_start, span, week_start
from marginloom.functions.measures import mean
from marginloom.operators.relational import join_lookup, union_by_name, deduplicate
from marginloom.settings import REPORTING_PERIOD, SUMMER_SALE, WINTER_SALE, Period

_BLOCK_DAYS = 1024


def with_event(df: DataFrame, date_col: str, events: DataFrame) -> DataFrame:
    """Add `event_name` and `event_type` for the date in `date_col`, or nulls if no event covers it.

    Event date ranges are inclusive. If events overlap, the lowest `event_id` takes precedence.
    """
    day_lookup, block_lookup = build_event_lookups(events)
    epoch_day = unix_date(date_col)
    tagged = df.withColumns(
        {"_day": epoch_day, "_block": floor(epoch_day / _BLOCK_DAYS)}
    )
    tagged = join_lookup(
        join_lookup(tagged, day_lookup, ["_day"], "left"),
        block_lookup,
        ["_block"],
        "left",
    )
    event = least("_day_event", "_block_event")
    return tagged.select(
        *df.columns, *[event[name].alias(name) for name in ("event_name", "event_type")]
    )


def build_event_lookups(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build equi-join lookups of the lowest-ID event per epoch day and per block of days.

    Each event is exploded into the full blocks it spans plus the remaining days at either end, so
    even an event with a far-future end date produces only a few thousand rows.
    """
    start_day = unix_date("start_date").cast("long")
    end_day = unix_date("end_date").cast("long")
    first_block = ceil(start_day / _BLOCK_DAYS)
    next_block = greatest(floor((end_day + 1) / _BLOCK_DAYS), first_block)
    partial_blocks = array(
        span(start_day, least(first_block * _BLOCK_DAYS - 1, end_day)),
        span(next_block * _BLOCK_DAYS, end_day),
    )

    def build_lookup(key_col: str, key_values: Column) -> DataFrame:
        event = F.min(struct("event_id", "event_name", "event_type")).alias(
            f"{key_col}_event"
        )
        dated_events = events.dropna(subset=["start_date", "end_date"])
        return (
            dated_events.withColumn(key_col, explode(key_values))
            .groupBy(key_col)
            .agg(event)
        )

    days = flatten(array_compact(partial_blocks)).cast("array<int>")
    return build_lookup("_day", days), build_lookup(
        "_block", span(first_block, next_block - 1)
    )


def calendar_dimension(
    events: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return one row per day of the period, with its month, week, weekday (Monday is 1) and event."""
    offsets = events.sparkSession.range((period.end - period.start).days + 1)
    day = date_add(lit(period.start), col("id").cast("int"))
    day_of_week = weekday(day) + 1
    days = offsets.select(
        day.alias("date_day"),
        year(day).alias("year"),
        month(day).alias("month"),
        month_start(day).alias("month_start"),
        week_start(day).alias("week_start"),
        day_of_week.alias("day_of_week"),
        (day_of_week > 5).alias("is_weekend"),
    )
    return with_event(days, "date_day", events)


def tag_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate orders and add the event on each order date, plus summer and winter sale flags."""
    order_dates = deduplicate(orders.select("order_id", "order_date"), "order_id")
    return with_event(order_dates, "order_date", events).withColumns(
        {
            "is_deal_days": is_true(col("event_name").contains(SUMMER_SALE)),
            "is_frost_sale": is_true(col("event_name").contains(WINTER_SALE)),
        }
    )


def explode_active_days(
    campaigns: DataFrame, products: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return one row per running campaign or launched product for each day of the period."""
    campaign_ranges = campaigns.select(
        lit("campaign").alias("entity_type"),
        col("campaign_id").alias("entity_id"),
        "start_date",
        "end_date",
    )
    product_ranges = products.select(
        lit("product").alias("entity_type"),
        col("product_id").alias("entity_id"),
        col("launch_date").alias("start_date"),
    )
    # Repartition before the explode, which expands one small file to hundreds of times as many rows.
    num_partitions = campaigns.sparkSession.sparkContext.defaultParallelism
    days = explode(days_within("start_date", "end_date", period))
    return (
        union_by_name([campaign_ranges, product_ranges])
        .repartition(num_partitions, "entity_id")
        .select("entity_type", "entity_id", days.alias("date_day"))
    )


def build_event_timeline(events: DataFrame) -> DataFrame:
    """Sort business events by start date, then by event ID."""
    return events.orderBy("start_date", "event_id")


def event_impact(
    daily: DataFrame,
    events: DataFrame,
    period: Period = REPORTING_PERIOD,
    baseline_days: int = 28,
) -> DataFrame:
    """Compare mean daily net revenue and contribution profit during each event with a baseline.

    The baseline uses the non-event days among the `baseline_days` before the event starts. Only days
    within the period are included, and days without sales count as zero.
    """
    window_start = date_sub("start_date", baseline_days)
    window_end = greatest("end_date", date_sub("start_date", 1))
    days = events.select(
        "event_id",
        "start_date",
        explode_outer(days_within(window_start, window_end, period)).alias("date_day"),
    )
    days = join_lookup(
        with_event(days, "date_day", events), daily, ["date_day"], "left"
    )
    is_event_day = col("date_day") >= col("start_date")
    is_baseline_day = ~is_event_day & col("event_name").isNull()
    net_revenue = zeroifnull("net_revenue")
    contribution = zeroifnull("contribution_profit")
    return (
        days.groupBy("event_id")
        .agg(
            count_if(is_event_day).alias("event_days"),
            count_if(is_baseline_day).alias("baseline_days"),
            mean(when(is_event_day, net_revenue)).alias("event_net"),
            mean(when(is_baseline_day, net_revenue)).alias("baseline_net"),
            mean(when(is_event_day, contribution)).alias("event_contribution"),
            mean(when(is_baseline_day, contribution)).alias("baseline_contribution"),
        )
        .withColumn("net_lift", try_divide("event_net", "baseline_net") - 1)
    )
