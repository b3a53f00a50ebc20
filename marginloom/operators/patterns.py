"""Checks that detect known business patterns across products, campaigns and segments.

Each check returns the metrics it compared and `passed`, which is true if the pattern was found.
Comparisons are strict and evaluate to false if either metric is null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from marginloom.functions import measures
from marginloom.functions.columns import max_by_score, exceeds, is_true
from marginloom.functions.dates import in_year_range
from marginloom.functions.measures import mean, share
from marginloom.functions.money import (
    to_money,
    safe_divide,
    sum_money,
    sum_money_columns,
)
from marginloom.operators.calendar import with_event
from marginloom.operators.ordering import (
    with_global_row_number,
    with_running_aggregates,
)
from marginloom.operators.relational import join_lookup
from marginloom.settings import (
    COUPON_OBJECTIVE,
    CURRENT_YEAR,
    ONE_TIME,
    REPORTING_PERIOD,
    SEARCH_CHANNEL,
    SUBSCRIBER,
    SUMMER_SALE,
    WINTER_SALE,
    Period,
)
from marginloom.sources.scratch import checkpoint


def check_subscriber_value(lifetime_metrics: DataFrame) -> DataFrame:
    """Check whether subscribers outperform one-time buyers on 90-day LTV and on repeat rate."""

    def build_comparison(
        check_name: str, agg_func: Callable[[Column], Column], metric_col: str
    ) -> Column:
        subscriber_mean, one_time_mean = (
            agg_func(when(col("customer_type") == customer_type, col(metric_col)))
            for customer_type in (SUBSCRIBER, ONE_TIME)
        )
        return struct(
            lit(check_name).alias("check_name"),
            subscriber_mean.alias("subscriber_mean"),
            one_time_mean.alias("one_time_mean"),
            is_true(subscriber_mean > one_time_mean).alias("passed"),
        )

    checks = array(
        build_comparison("subscriber_ltv90", mean, "ltv_90d"),
        build_comparison("subscriber_repeat", share, "is_repeat_customer"),
    )
    return lifetime_metrics.agg(checks.alias("checks")).select(inline("checks"))


def check_event_cohort(
    buyers: DataFrame, events: DataFrame, event_prefix: str = SUMMER_SALE
) -> DataFrame:
    """Check whether customers acquired in matching events have a lower repeat rate than the non-event cohort."""
    event_name = col("event_name")
    is_repeat_customer = col("is_repeat_customer")
    in_event_cohort = event_name.startswith(event_prefix)
    in_baseline_cohort = event_name.isNull()
    return (
        with_event(buyers, "first_order_date", events)
        .agg(
            count_if(in_event_cohort).alias("event_customers"),
            count_if(in_baseline_cohort).alias("baseline_customers"),
            share(when(in_event_cohort, is_repeat_customer)).alias("event_repeat_rate"),
            share(when(in_baseline_cohort, is_repeat_customer)).alias(
                "baseline_repeat_rate"
            ),
        )
        .withColumn("passed", exceeds("baseline_repeat_rate", "event_repeat_rate"))
    )


def check_refund_outlier(
    product_daily: DataFrame,
    period: Period = REPORTING_PERIOD,
    months: int = 6,
    factor: float = 2.0,
) -> DataFrame:
    """Flag products whose refund rate over the last `months` months exceeds `factor` times the portfolio's."""
    product_totals = checkpoint(
        product_daily.where(col("date_day") >= period.last_months(months))
        .groupBy("product_id")
        .agg(*sum_money_columns("gross_revenue", "refunds"))
    )
    portfolio_rate = product_totals.agg(
        safe_divide(sum_money("refunds"), sum_money("gross_revenue"))
    ).scalar()
    return product_totals.withColumns(
        {"refund_rate": measures.refund_rate(), "portfolio_rate": portfolio_rate}
    ).withColumn("passed", exceeds("refund_rate", "portfolio_rate", factor))


def check_revenue_vs_margin(product_daily: DataFrame, max_rank: int = 2) -> DataFrame:
    """Flag top sellers whose margin is below the portfolio's. Products are dense ranked by revenue."""
    product_totals = checkpoint(
        product_daily.groupBy("product_id").agg(
            *sum_money_columns("gross_revenue", "net_revenue", "contribution_profit")
        )
    )
    distinct_revenues = product_totals.select("gross_revenue").distinct()
    revenue_ranks = with_global_row_number(
        distinct_revenues, [desc("gross_revenue")], "revenue_rank"
    )
    portfolio_margin = product_totals.agg(
        safe_divide(sum_money("contribution_profit"), sum_money("net_revenue"))
    ).scalar()
    is_below_portfolio = exceeds("portfolio_margin", "margin")
    return (
        join_lookup(product_totals, revenue_ranks, ["gross_revenue"])
        .select(
            "product_id",
            "gross_revenue",
            "revenue_rank",
            measures.contribution_margin().alias("margin"),
            portfolio_margin.alias("portfolio_margin"),
        )
        .withColumn("passed", (col("revenue_rank") <= max_rank) & is_below_portfolio)
    )


def check_growth_vs_margin(
    product_daily: DataFrame, year: int = CURRENT_YEAR
) -> DataFrame:
    """Flag products with higher gross revenue but a lower margin in `year` than in the prior year."""
    prior_gross = col("prior_gross_revenue")
    current_gross = col("current_gross_revenue")
    prior_margin = measures.contribution_margin("prior_")
    current_margin = measures.contribution_margin("current_")
    return (
        product_daily.where(in_year_range("date_day", year - 1, year))
        .groupBy("product_id")
        .agg(
            *measures.year_over_year_sums(
                year, "gross_revenue", "net_revenue", "contribution_profit"
            )
        )
        .select(
            "product_id",
            to_money(prior_gross).alias(f"gross_{year - 1}"),
            to_money(current_gross).alias(f"gross_{year}"),
            prior_margin.alias(f"margin_{year - 1}"),
            current_margin.alias(f"margin_{year}"),
            is_true(
                (current_gross > prior_gross) & (current_margin < prior_margin)
            ).alias("passed"),
        )
    )


def check_seasonality(
    product_daily: DataFrame,
    products: DataFrame,
    summer_months: Sequence[int] = (6, 7, 8),
    winter_months: Sequence[int] = (1, 2, 3),
    factor: float = 1.45,
) -> DataFrame:
    """Flag categories whose mean gross revenue per product-day in summer exceeds `factor` times winter's.

    Days on which a product had no sales are excluded.
    """

    def mean_daily_gross(months: Sequence[int]) -> Column:
        return mean(when(month("date_day").isin(*months), col("gross_revenue")))

    return (
        product_daily.join(products, "product_id")
        .groupBy("category")
        .agg(
            mean_daily_gross(summer_months).alias("summer_mean"),
            mean_daily_gross(winter_months).alias("winter_mean"),
        )
        .withColumn("passed", exceeds("summer_mean", "winter_mean", factor))
    )


def check_event_margin(
    daily_metrics: DataFrame,
    events: DataFrame,
    sale_name: str = WINTER_SALE,
    season_months: Sequence[int] = (10, 11, 12),
) -> DataFrame:
    """Check whether the mean daily margin is lower during the sale than on the season's other days."""
    sale_events = events.where(col("event_name").contains(sale_name))
    is_sale_day = col("event_name").isNotNull()
    margin = col("contribution_margin")
    is_baseline_day = ~is_sale_day & month("date_day").isin(*season_months)
    return (
        with_event(daily_metrics, "date_day", sale_events)
        .agg(
            avg(when(is_sale_day, margin)).alias("event_margin"),
            avg(when(is_baseline_day, margin)).alias("normal_margin"),
        )
        .withColumn("passed", exceeds("normal_margin", "event_margin"))
    )


def check_diminishing_returns(
    weekly_metrics: DataFrame,
    moderate_spend: tuple[int, int] = (4000, 6000),
    high_spend: int = 8500,
    factor: float = 1.3,
) -> DataFrame:
    """Flag campaigns whose mean weekly CAC at high spend exceeds `factor` times that at moderate spend."""
    spend = col("ad_spend")
    cac = col("new_customer_cac")
    return (
        weekly_metrics.groupBy("campaign_id")
        .agg(
            avg(when(spend.between(*moderate_spend), cac)).alias("moderate_cac"),
            avg(when(spend > high_spend, cac)).alias("high_cac"),
        )
        .withColumn("passed", exceeds("high_cac", "moderate_cac", factor))
    )


def check_cac_spike(
    weekly_metrics: DataFrame, radius_weeks: int = 3, factor: float = 1.7
) -> DataFrame:
    """Flag weeks whose CAC exceeds `factor` times the campaign's mean over the surrounding calendar weeks."""
    campaign_window = Window.partitionBy("campaign_id").orderBy(unix_date("week_start"))
    neighbor_windows = (
        campaign_window.rangeBetween(-7 * radius_weeks, -1),
        campaign_window.rangeBetween(1, 7 * radius_weeks),
    )
    cac = col("new_customer_cac")
    neighbor_mean_cac = try_divide(
        sum(zeroifnull(F.sum(cac).over(window)) for window in neighbor_windows),
        sum(count(cac).over(window) for window in neighbor_windows),
    )
    return weekly_metrics.select(
        "campaign_id", "week_start", cac, neighbor_mean_cac.alias("neighbour_cac")
    ).withColumn("passed", exceeds(cac, "neighbour_cac", factor))


def check_cheap_acquisition(campaign_metrics: DataFrame) -> DataFrame:
    """Flag campaigns outperformed by their rival, defined as the higher-CAC campaign with the best LTP:CAC.

    `cheap_acquisition` means the rival has a higher LTP:CAC, and `premium_ltp` that it has a higher
    LTP. Rivals are found with a running aggregate in descending CAC order to avoid comparing all pairs.
    Each campaign's lookup row sorts before its candidate row, so only strictly higher CACs can match.
    """
    campaign_cols = ("campaign_id", "cac", "ltp", "ltp_to_cac")
    candidate = when(
        col("is_offer") & col("ltp_to_cac").isNotNull(),
        struct(-col("ltp_to_cac"), *campaign_cols),
    )
    exploded_df = campaign_metrics.select(
        *campaign_cols, explode(lit([False, True])).alias("is_offer")
    )
    running_best_df = with_running_aggregates(
        exploded_df.withColumn("rival", candidate),
        [desc("cac"), "is_offer", "campaign_id"],
        {"rival": F.min},
    )
    return running_best_df.where(~col("is_offer")).select(
        *campaign_cols,
        col("rival.campaign_id").alias("rival_id"),
        *[col(f"rival.{name}").alias(f"rival_{name}") for name in campaign_cols[1:]],
        is_true(col("rival.ltp_to_cac") > col("ltp_to_cac")).alias("cheap_acquisition"),
        is_true(col("rival.ltp") > col("ltp")).alias("premium_ltp"),
    )


def check_coupon_economics(
    lifetime_metrics: DataFrame,
    campaigns: DataFrame,
    objective: str = COUPON_OBJECTIVE,
    rival_channel: str = SEARCH_CHANNEL,
    factor: float = 1.5,
    subject_id: str | None = None,
    rival_id: str | None = None,
) -> DataFrame:
    """Flag coupon campaigns with an unusually high subscriber share but lower lifetime profit than search.

    The subscriber share must exceed `factor` times that of all other campaigns combined, and the
    mean lifetime profit must be below that of the `rival_channel` campaign with the most customers.
    Pass `subject_id` or `rival_id` to select either campaign explicitly.
    """
    campaign_id = col("acquisition_campaign_id")
    acquisition_stats = checkpoint(
        lifetime_metrics.where(campaign_id.isNotNull())
        .groupBy(campaign_id.alias("campaign_id"))
        .agg(
            count("*").alias("customers"),
            count_if(col("customer_type") == SUBSCRIBER).alias("subscribers"),
            mean("lifetime_profit").alias("ltp"),
        )
        .join(
            campaigns.select("campaign_id", "channel", "objective"),
            "campaign_id",
            "left",
        )
    )
    is_subject = (
        col("objective") == objective
        if subject_id is None
        else col("campaign_id") == subject_id
    )
    is_rival = (
        col("channel") == rival_channel
        if rival_id is None
        else col("campaign_id") == rival_id
    )
    rival_ltp = acquisition_stats.where(is_rival).agg(
        max_by_score("ltp", "customers", "campaign_id")
    )

    def sum_other_campaigns(count_col: str) -> Column:
        return acquisition_stats.agg(F.sum(count_col)).scalar() - col(count_col)

    has_subscription_lift = exceeds("subscriber_share", "others_share", factor)
    return (
        acquisition_stats.where(is_subject)
        .select(
            "campaign_id",
            safe_divide("subscribers", "customers").alias("subscriber_share"),
            safe_divide(
                sum_other_campaigns("subscribers"), sum_other_campaigns("customers")
            ).alias("others_share"),
            "ltp",
            rival_ltp.scalar().alias("rival_ltp"),
        )
        .withColumn("passed", has_subscription_lift & exceeds("rival_ltp", "ltp"))
    )
