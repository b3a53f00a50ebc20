"""Status, renewals, churn and revenue for refill subscriptions.

A subscription is active from its start date (inclusive) to its cancellation date (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    product,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from marginloom.functions.columns import map_lookup, is_true
from marginloom.functions.dates import (
    days_within,
    month_start,
    period_start,
    period_starts,
    add_periods,
    span,
)
from marginloom.functions.money import from_cents, safe_divide, sum_money
from marginloom.operators.relational import (
    aggregate_by_dimensions,
    join_lookup,
    disable_broadcast,
    join_large_tables,
    join_orders,
)
from marginloom.settings import AS_OF, REPORTING_PERIOD, Period

DEFAULT_BILLING_DAYS = 30


def is_cancelled(as_of: date) -> Column:
    """Return whether the subscription was cancelled on or before `as_of`."""
    return is_true(col("cancellation_date") <= as_of)


def status_as_of(as_of: date) -> Column:
    """Return the end-of-day status on `as_of`: `cancelled` or `active`."""
    return when(is_cancelled(as_of), "cancelled").otherwise("active")


def subscription_status(subscriptions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each subscription's status on `as_of`. The cancellation reason is null for active subscriptions."""
    return subscriptions.select(
        "subscription_id",
        "customer_id",
        "product_id",
        "start_date",
        "cancellation_date",
        status_as_of(as_of).alias("status_at_end"),
        when(is_cancelled(as_of), col("cancellation_reason")).alias(
            "cancellation_reason"
        ),
    )


def build_renewal_schedule(
    subscriptions: DataFrame, end_date: date = AS_OF
) -> DataFrame:
    """Return one row per renewal due by `end_date`: one every billing interval after the start, while active."""
    renewals = subscriptions.withColumn(
        "renewal_number", explode(_renewal_numbers(end_date))
    )
    return renewals.select(
        "subscription_id",
        "renewal_number",
        _renewal_date(col("renewal_number")).alias("renewal_date"),
        "customer_id",
        "product_id",
    )


def missed_renewals(
    subscriptions: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date = AS_OF,
    days_early: int = 2,
    days_late: int = 3,
) -> DataFrame:
    """Summarize due renewals with no matching order per subscription, to detect lapsed billing.

    A renewal matches a subscription order for the same customer and product from `days_early` days before
    to `days_late` days after its due date. Renewals whose grace period ends after `as_of` are excluded.
    """
    join_keys = ["customer_id", "product_id"]
    renewal_orders = (
        orders.where("is_subscription_order")
        .select("order_id", "customer_id", "order_date")
        .distinct()
    )
    # The collected set is bounded by the number of calendar days, however many orders a customer places.
    billing_dates = (
        join_orders(items, renewal_orders)
        .groupBy(join_keys)
        .agg(collect_set("order_date").alias("billed_on"))
    )

    def is_missed(renewal_number: Column) -> Column:
        due_date = _renewal_date(renewal_number)
        grace_period = sequence(
            date_sub(due_date, days_early), date_add(due_date, days_late)
        )
        return ~is_true(arrays_overlap(grace_period, "billed_on"))

    due_renewals = subscriptions.withColumn(
        "due", _renewal_numbers(as_of - timedelta(days_late))
    )
    return (
        join_lookup(
            due_renewals.where(col("due").isNotNull()),
            disable_broadcast(billing_dates),
            join_keys,
            "left",
        )
        .withColumn("missed", F.filter("due", is_missed))
        .select(
            "subscription_id",
            size("due").cast("long").alias("renewals_due"),
            size("missed").cast("long").alias("renewals_missed"),
            _renewal_date(array_min("missed")).alias("first_missed_date"),
            _longest_consecutive_run(col("missed"))
            .cast("long")
            .alias("longest_missed_run"),
        )
    )


def active_subscriptions(
    subscriptions: DataFrame,
    period: Period = REPORTING_PERIOD,
    group_by: str = "product_id",
) -> DataFrame:
    """Count active subscriptions per `group_by` for every day of the period, including zero counts.

    The count is a running sum of deltas: +1 at the start and -1 at cancellation. Only the deltas are
    shuffled, not daily rows. A zero delta on the first day initializes each group's series.
    """

    def build_delta(day: Column, change: int) -> Column:
        return struct(
            greatest(day, lit(period.start)).alias("day"), lit(change).alias("change")
        )

    end_date = greatest("start_date", coalesce("cancellation_date", lit(date.max)))
    deltas = array(
        build_delta(lit(period.start), 0),
        build_delta(col("start_date"), 1),
        build_delta(end_date, -1),
    )
    window = Window.partitionBy(group_by).orderBy("day")
    running_counts = (
        subscriptions.select(group_by, inline(deltas))
        .where(col("day") <= period.end)
        .groupBy(group_by, "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("active_subscriptions", F.sum("change").over(window))
        .withColumn("until", date_sub(lead("day").over(window), 1))
    )
    days = explode(days_within("day", "until", period))
    return running_counts.select(
        days.alias("date_day"), group_by, "active_subscriptions"
    )


def subscription_churn(
    subscriptions: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly churn (cancellations / subscriptions active at month start) overall, by product and
    by start cohort.

    A subscription that starts and ends in the same month counts only as a cancellation, so churn may exceed 1.
    """
    month = col("month")
    start_month = col("started")
    end_month = col("ended")
    months = sequence(
        month_start(lit(period.start)), lit(period.end), expr("interval 1 month")
    )
    was_active = (start_month < month) & ~is_true(end_month < month)
    was_cancelled = is_true(end_month == month)
    monthly_counts = (
        subscriptions.groupBy(
            "product_id",
            month_start("start_date").alias("started"),
            month_start("cancellation_date").alias("ended"),
        )
        .agg(F.count("*").alias("plans"))
        .withColumn("month", explode(months))
        .where(was_active | was_cancelled)
    )
    return aggregate_by_dimensions(
        monthly_counts,
        {"all": lit("all"), "product": "product_id", "cohort": start_month},
        [
            F.sum(when(was_active, col("plans")).otherwise(0)).alias("active_at_start"),
            F.sum(when(was_cancelled, col("plans")).otherwise(0)).alias(
                "cancellations"
            ),
        ],
        within=["month"],
    ).withColumn("churn_rate", safe_divide("cancellations", "active_at_start"))


def subscription_movements(
    subscriptions: DataFrame,
    grains: Sequence[str] = ("week", "quarter", "year"),
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute the opening count, starts, cancellations, closing count and churn for each complete calendar
    period: overall, by product and by start cohort.

    Only periods with starts or cancellations are aggregated. Active counts are forward-filled for the rest.
    """

    def select_by_grain(build_expr: Callable[[str], Column]) -> Column:
        return map_lookup("grain", {grain: build_expr(grain) for grain in grains}, None)

    def build_delta(date_column: str, starts: int, change: int) -> Column:
        # A subscription cancelled before its start date is never active.
        delta = when(col("cancellation_date") < col("start_date"), 0).otherwise(change)
        return struct(
            col(date_column).alias("day"),
            lit(starts).alias("starts"),
            delta.alias("change"),
        )

    def periods_until_next_change(grain: str) -> Column:
        first_full_period = add_periods(
            period_start(date_sub(lit(period.start), 1), grain), grain, 1
        )
        end_exclusive = least(
            "next_change", period_start(date_add(lit(period.end), 1), grain)
        )
        return period_starts(
            greatest("changed_in", first_full_period), date_sub(end_exclusive, 1), grain
        )

    delta_structs = array(
        build_delta("start_date", 1, 1), build_delta("cancellation_date", 0, -1)
    )
    deltas = (
        subscriptions.select("*", inline(delta_structs))
        .where(col("day").isNotNull())
        .withColumn("grain", explode(lit(list(grains))))
        .withColumn(
            "changed_in", select_by_grain(lambda grain: period_start("day", grain))
        )
    )
    period_changes = aggregate_by_dimensions(
        deltas,
        {
            "all": lit("all"),
            "product": "product_id",
            "cohort": month_start("start_date"),
        },
        [
            F.sum("starts").alias("starts"),
            F.count("*").alias("steps"),
            F.sum("change").alias("change"),
        ],
        within=["grain", "changed_in"],
    )
    # Each window partition has at most one row per period.
    window = Window.partitionBy("grain", "dimension", "dimension_value").orderBy(
        "changed_in"
    )

    def zero_if_forward_filled(count: Column) -> Column:
        return when(col("period_start") == col("changed_in"), count).otherwise(0)

    return (
        period_changes.withColumn("active_at_end", F.sum("change").over(window))
        .withColumn("next_change", lead("changed_in").over(window))
        .withColumn("period_start", explode(select_by_grain(periods_until_next_change)))
        .select(
            "grain",
            "period_start",
            "dimension",
            "dimension_value",
            (col("active_at_end") - zero_if_forward_filled(col("change"))).alias(
                "active_at_start"
            ),
            zero_if_forward_filled(col("starts")).alias("starts"),
            zero_if_forward_filled(col("steps") - col("starts")).alias("cancellations"),
            "active_at_end",
        )
        .where(greatest("active_at_start", "starts", "cancellations") > 0)
        .withColumn("churn_rate", safe_divide("cancellations", "active_at_start"))
    )


def subscription_survival(
    subscriptions: DataFrame, as_of: date = AS_OF, group_by: str = "initial_coupon_code"
) -> DataFrame:
    """Estimate Kaplan-Meier survival per `group_by` at each subscription age with a cancellation.

    Subscriptions still active on `as_of` are right-censored at their age on that date.
    """
    age = datediff(least("cancellation_date", lit(as_of)), "start_date")
    # Each window partition has one row per age in days.
    window = Window.partitionBy(group_by)
    conditional_survival = 1 - col("cancellations") / col("at_risk")
    return (
        subscriptions.where(age >= 0)
        .groupBy(group_by, age.alias("age_days"))
        .agg(
            F.count("*").alias("plans"),
            count_if(is_cancelled(as_of)).alias("cancellations"),
        )
        .withColumn("at_risk", F.sum("plans").over(window.orderBy(desc("age_days"))))
        .where(col("cancellations") > 0)
        .withColumn(
            "survival", product(conditional_survival).over(window.orderBy("age_days"))
        )
        .select(group_by, "age_days", "at_risk", "cancellations", "survival")
    )


def subscription_rate(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute the share of all customers who ever subscribed, by cohort, channel and campaign."""
    return aggregate_by_dimensions(
        join_large_tables(
            customers, _count_plans_per_customer(subscriptions), ["customer_id"], "left"
        ),
        {
            "cohort": month_start("first_order_date"),
            "channel": "acquisition_channel",
            "campaign": "acquisition_campaign_id",
        },
        [F.count("*").alias("customers"), F.count("plans").alias("subscribers")],
    ).withColumn("subscription_rate", safe_divide("subscribers", "customers"))


def subscription_revenue(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute net revenue from subscription orders by date, product and customer cohort.

    Revenue is pre-aggregated by customer, so the cohort join has one row per customer.
    """
    join_keys = ["dimension", "dimension_value"]
    totals = aggregate_by_dimensions(
        lines.where("is_subscription_order"),
        {"date": "order_date", "product": "product_id", "cohort": "customer_id"},
        [F.sum("net_revenue_cents").alias("cents")],
    )
    customer_cohorts = customers.select(
        lit("cohort"), "customer_id", month_start("first_order_date").cast("string")
    )
    value = when(col("dimension") == "cohort", col("cohort")).otherwise(
        col("dimension_value")
    )
    return (
        join_large_tables(
            totals, customer_cohorts.toDF(*join_keys, "cohort"), join_keys, "left"
        )
        .groupBy("dimension", value.alias("dimension_value"))
        .agg(from_cents(F.sum("cents")).alias("subscription_revenue"))
    )


def subscription_summary(
    orders: DataFrame, customers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Summarize subscription rate, churn and customer economics by customer type and acquisition campaign.

    A customer with orders counts once per subscription, or once if they have none. `subscriber_churn_rate` is
    the share of those entries ever cancelled; see `subscription_churn` for the monthly rate.
    """
    customer_totals = orders.groupBy("customer_id").agg(
        from_cents(F.sum("net_revenue_cents")).alias("value"),
        from_cents(F.sum("profit_before_ads_cents")).alias("profit"),
        F.count("*").alias("orders"),
    )
    customers_with_orders = join_large_tables(
        customers, customer_totals, ["customer_id"]
    )
    weight = coalesce("plans", lit(1))
    total_weight = F.sum(weight)
    return (
        join_large_tables(
            customers_with_orders,
            _count_plans_per_customer(subscriptions),
            ["customer_id"],
            "left",
        )
        .groupBy("customer_type", "acquisition_campaign_id")
        .agg(
            total_weight.alias("customers"),
            safe_divide(F.sum(zeroifnull("plans")), total_weight).alias(
                "subscription_rate"
            ),
            safe_divide(F.sum(zeroifnull("cancelled_plans")), total_weight).alias(
                "subscriber_churn_rate"
            ),
            safe_divide(sum_money(col("value") * weight), total_weight).alias(
                "average_ltv"
            ),
            safe_divide(sum_money(col("profit") * weight), total_weight).alias(
                "average_ltp"
            ),
            safe_divide(F.sum(col("orders") * weight), total_weight).alias(
                "average_orders"
            ),
        )
    )


def _count_plans_per_customer(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.groupBy("customer_id").agg(
        F.count("*").alias("plans"),
        F.count("cancellation_date").alias("cancelled_plans"),
    )


def _billing_days() -> Column:
    return coalesce("billing_frequency_days", lit(DEFAULT_BILLING_DAYS))


def _renewal_date(renewal_number: Column) -> Column:
    return date_add("start_date", renewal_number * _billing_days())


def _renewal_numbers(end_date: date) -> Column:
    """Return an array of the renewal numbers (1, 2, ...) due by `end_date`, or null if there are none."""
    last_day = least(date_sub("cancellation_date", 1), lit(end_date))
    interval = when(_billing_days() > 0, _billing_days())
    return span(lit(1), floor(datediff(last_day, "start_date") / interval).cast("int"))


def _longest_consecutive_run(numbers: Column) -> Column:
    """Return the length of the longest run of consecutive values in an ascending integer array."""

    def build_state(previous: Column, run_length: Column, longest: Column) -> Column:
        return struct(
            previous.alias("previous"),
            run_length.alias("run"),
            longest.alias("longest"),
        )

    def update_state(acc: Column, number: Column) -> Column:
        run_length = when(number == acc["previous"] + 1, acc["run"] + 1).otherwise(1)
        return build_state(number, run_length, greatest(run_length, acc["longest"]))

    return aggregate(numbers, build_state(lit(0), lit(0), lit(0)), update_state)[
        "longest"
    ]
