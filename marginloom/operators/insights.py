"""Key business insights and recommended actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    greatest,
    lit,
    when,
    zeroifnull,
)

from marginloom.functions import measures
from marginloom.functions.columns import ColumnOrName, max_by_score, column
from marginloom.functions.measures import mean
from marginloom.functions.money import to_money, safe_divide, sum_money
from marginloom.operators.ordering import with_global_row_number
from marginloom.operators.products import compute_product_totals
from marginloom.operators.relational import combine_single_rows, union_by_name
from marginloom.settings import CURRENT_YEAR, ONE_TIME, SUBSCRIBER, WEEKLY_SPEND_CAP
from marginloom.sources.scratch import checkpoint


def compute_key_signals(scorecard: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row with the top products by revenue and refund rate, and subscriber vs. one-time metrics."""
    return combine_single_rows(
        scorecard.agg(*_product_signal_aggs()), _pivot_segment_metrics(segments)
    )


def analyst_answers(
    scorecard: DataFrame, campaigns: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the `compute_key_signals` metrics, most profitable product and top campaign by `ltp_to_cac`."""
    best_product_aggs = _max_by_aggs(
        "contribution_profit",
        "product_id",
        best_product_id="product_id",
        best_profit="contribution_profit",
        best_margin="contribution_margin",
        best_refund_rate="refund_rate",
    )
    best_campaign_aggs = _max_by_aggs(
        "ltp_to_cac",
        "campaign_id",
        best_campaign_id="campaign_id",
        best_ltp_to_cac="ltp_to_cac",
    )
    return combine_single_rows(
        scorecard.agg(*_product_signal_aggs(), *best_product_aggs),
        campaigns.agg(*best_campaign_aggs),
        _pivot_segment_metrics(segments),
    )


def recommend_actions(
    product_days: DataFrame,
    products: DataFrame,
    campaign_weeks: DataFrame,
    campaigns: DataFrame,
    lifetimes: DataFrame,
    year: int = CURRENT_YEAR,
    spend_cap: int = WEEKLY_SPEND_CAP,
) -> DataFrame:
    """Return one recommended action per finding, with `priority` 1 for the largest profit impact.

    Each finding compares an `observed` metric for a product, campaign or channel with a `benchmark`.
    `profit_at_stake` is the additional profit that meeting the benchmark would have produced. It
    estimates past impact and is not a forecast. `campaigns` is the output of `enrich_campaign_metrics`.
    """
    product_totals = checkpoint(
        compute_product_totals(product_days, year).join(products, "product_id")
    )
    findings = union_by_name(
        [
            _refund_findings(product_totals),
            _margin_findings(product_totals),
            _overspend_findings(campaign_weeks, spend_cap),
            _payback_findings(campaigns),
            _subscription_findings(lifetimes),
        ]
    ).where(col("profit_at_stake") > 0)
    ranked = with_global_row_number(
        findings, [desc("profit_at_stake"), "action", "subject_id"], "priority"
    )
    return ranked.select("priority", *findings.columns).orderBy("priority")


def _max_by_aggs(score_col: str, key_col: str, **columns_by_alias: str) -> list[Column]:
    """Build aggregates that select and alias columns from the row with the highest score."""
    return [
        max_by_score(source, score_col, key_col).alias(name)
        for name, source in columns_by_alias.items()
    ]


def _product_signal_aggs() -> list[Column]:
    best_seller_aggs = _max_by_aggs(
        "gross_revenue",
        "product_id",
        lead_product_id="product_id",
        lead_margin="contribution_margin",
        lead_growth="yoy_revenue_growth",
        lead_margin_change="margin_change",
    )
    refund_risk_aggs = _max_by_aggs(
        "refund_rate",
        "product_id",
        risk_product_id="product_id",
        risk_refund_rate="refund_rate",
    )
    return best_seller_aggs + refund_risk_aggs


def _pivot_segment_metrics(segments: DataFrame) -> DataFrame:
    def pivot_metric(segment: str, metric: str) -> Column:
        return F.max(when(col("customer_type") == segment, col(metric))).alias(
            f"{segment}_{metric}"
        )

    return segments.where(col("customer_type").isin(SUBSCRIBER, ONE_TIME)).agg(
        pivot_metric(SUBSCRIBER, "ltv_90d"),
        pivot_metric(ONE_TIME, "ltv_90d"),
        pivot_metric(SUBSCRIBER, "repeat_rate"),
        pivot_metric(ONE_TIME, "repeat_rate"),
        pivot_metric(SUBSCRIBER, "ltp"),
        zeroifnull(F.sum("customers")).alias("customers"),
    )


def _finding_columns(
    action: str,
    subject_type: str,
    metric: str,
    observed: ColumnOrName,
    benchmark: ColumnOrName,
    volume: ColumnOrName,
    template: str,
) -> list[Column]:
    """Build a finding's columns, where `profit_at_stake` is `abs(observed - benchmark) * volume`."""
    gap = F.abs(column(observed) - column(benchmark))
    return [
        lit(action).alias("action"),
        lit(subject_type).alias("subject_type"),
        col(f"{subject_type}_id").alias("subject_id"),
        lit(metric).alias("metric"),
        column(observed).alias("observed"),
        column(benchmark).alias("benchmark"),
        to_money(gap * column(volume)).alias("profit_at_stake"),
        format_string(template, f"{subject_type}_name").alias("recommendation"),
    ]


def _refund_findings(products: DataFrame) -> DataFrame:
    """Find products whose refund rate is more than twice the portfolio rate."""
    portfolio_rate = products.agg(
        safe_divide(sum_money("refunds"), sum_money("gross_revenue"))
    ).scalar()
    refund_rates = products.withColumns(
        {"rate": measures.refund_rate(), "usual": portfolio_rate}
    )
    template = "Hold back promotion of %s and trace its refunds to their cause."
    return refund_rates.where(col("rate") > 2 * col("usual")).select(
        _finding_columns(
            "reduce_refunds",
            "product",
            "refund_rate",
            "rate",
            "usual",
            "gross_revenue",
            template,
        )
    )


def _margin_findings(products: DataFrame) -> DataFrame:
    """Find products that made a loss in the current year or grew revenue while their margin declined."""
    revenue_grew = col("current_gross_revenue") > col("prior_gross_revenue")
    prior_margin = when(
        revenue_grew & (col("prior_net_revenue") > 0),
        measures.contribution_margin("prior_"),
    )
    # Compare profits because margins are meaningless when net revenue is zero or negative.
    actual_profit = col("current_contribution_profit").cast("double")
    target_profit = greatest(prior_margin, lit(0.0)) * greatest(
        "current_net_revenue", lit(0)
    )
    template = (
        "Review the price, discounts and advertising of %s before selling more of it."
    )
    return products.where(actual_profit < target_profit).select(
        _finding_columns(
            "restore_margin",
            "product",
            "contribution_profit",
            actual_profit,
            target_profit,
            lit(1),
            template,
        )
    )


def _overspend_findings(campaign_weeks: DataFrame, spend_cap: int) -> DataFrame:
    """Find campaigns whose spend in weeks at or above the cap exceeded the expected acquisition cost.

    The expected cost is the new customer count for those weeks times a baseline CAC. The baseline comes
    from the campaign's weeks below the cap, falling back to the below-cap weeks of all campaigns.
    """
    spend = col("ad_spend")
    new_customers = col("new_customers")
    reached_cap = spend >= spend_cap
    reported_weeks = campaign_weeks.where(new_customers.isNotNull())
    below_cap_cac = safe_divide(
        sum_money(when(~reached_cap, spend)), F.sum(when(~reached_cap, new_customers))
    )
    campaigns = reported_weeks.groupBy("campaign_id", "campaign_name").agg(
        sum_money(when(reached_cap, spend)).cast("double").alias("spent"),
        F.sum(when(reached_cap, new_customers)).alias("won"),
        below_cap_cac.alias("usual"),
    )
    baseline_cac = coalesce("usual", reported_weeks.agg(below_cap_cac).scalar())
    expected_cost = when(col("won") > 0, col("won") * baseline_cac).otherwise(0.0)
    template = f"Keep the weekly spend of %s under {spend_cap:,}."
    return (
        campaigns.withColumn("worth", expected_cost)
        .where(col("spent") > col("worth"))
        .select(
            _finding_columns(
                "cap_spend", "campaign", "ad_spend", "spent", "worth", lit(1), template
            )
        )
    )


def _payback_findings(campaigns: DataFrame) -> DataFrame:
    """Find campaigns whose customer lifetime profit is below their acquisition cost."""
    template = (
        "Lower the bids of %s or stop it: its customers have not repaid their cost."
    )
    return campaigns.where(col("ltp_to_cac") < 1).select(
        _finding_columns(
            "rework_campaign", "campaign", "ltp", "ltp", "cac", "customers", template
        )
    )


def _subscription_findings(lifetimes: DataFrame) -> DataFrame:
    """Find channels where subscribers are more profitable but make up a below-average share of customers."""
    is_subscriber = col("customer_type") == SUBSCRIBER
    profit = col("lifetime_profit")
    channels = checkpoint(
        lifetimes.groupBy(col("acquisition_channel").alias("channel_id")).agg(
            count("*").alias("customers"),
            count_if(is_subscriber).alias("subscribers"),
            (
                mean(when(is_subscriber, profit)) - mean(when(~is_subscriber, profit))
            ).alias("premium"),
        )
    )
    subscriber_shares = channels.withColumns(
        {
            "channel_name": col("channel_id"),
            "share": safe_divide("subscribers", "customers"),
            "usual": channels.agg(
                safe_divide(F.sum("subscribers"), F.sum("customers"))
            ).scalar(),
        }
    )
    total_premium = col("customers") * col("premium")
    is_underperforming = (
        col("channel_id").isNotNull()
        & (col("share") < col("usual"))
        & (total_premium > 0)
    )
    template = "Lead with the subscription offer in %s."
    return subscriber_shares.where(is_underperforming).select(
        _finding_columns(
            "win_subscribers",
            "channel",
            "subscriber_share",
            "share",
            "usual",
            total_premium,
            template,
        )
    )
