"""Customer acquisition response curves and budget optimization for weekly ad spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marginloom.functions import measures
from marginloom.operators.ordering import with_running_aggregates
from marginloom.operators.relational import join_lookup
from marginloom.settings import WEEKLY_SPEND_CAP
from marginloom.sources.scratch import checkpoint


def fit_spend_inflection(
    campaign_weeks: DataFrame, min_weeks: int = 12, min_spend_levels: int = 3
) -> DataFrame:
    """Fit CAC = base_cac + slope * max(0, spend - knee) per campaign to `aggregate_campaign_weeks` output.

    The knee is the observed spend, excluding the maximum, that minimizes the squared error.
    Running sums over the weeks sorted by spend give the regression for every candidate at once,
    so all knees are evaluated without a self-join, keeping one row per campaign and week.
    """
    campaign_window = Window.partitionBy("campaign_id")
    spend_desc_window = campaign_window.orderBy(desc("ad_spend"))
    cac = col("cac")
    gap = col("gap")
    num_weeks = col("weeks")

    def running_sum(value: Column) -> Column:
        return F.sum(value).over(spend_desc_window)

    # Measure spend down from the campaign maximum and mean-center CAC to avoid precision loss in
    # the sums. For each candidate knee, x is the amount by which a week's spend exceeds it.
    deviation = cac - col("mean_cac")
    running_count = running_sum(lit(1))
    sum_x = running_count * gap - running_sum(gap)
    sum_xx = (
        running_count * gap * gap - 2 * gap * running_sum(gap) + running_sum(gap * gap)
    )
    sum_xy = gap * running_sum(deviation) - running_sum(gap * deviation)
    slope = try_divide("sum_xy", col("sum_xx") - col("sum_x") ** 2 / num_weeks)
    fit = struct(
        (slope * col("sum_xy")).alias("explained"),
        col("ad_spend").alias("knee"),
        (col("mean_cac") - slope * col("sum_x") / num_weeks).alias("base_cac"),
        slope.alias("slope"),
    )
    spend_above_knee = greatest(col("ad_spend") - col("knee"), lit(0))
    residual = cac - col("base_cac") - col("slope") * spend_above_knee
    return (
        campaign_weeks.where(col("new_customers") > 0)
        .select("campaign_id", "ad_spend", measures.new_customer_cac().alias("cac"))
        .withColumns(
            {
                "weeks": count("*").over(campaign_window),
                "mean_cac": avg(cac).over(campaign_window),
                "gap": (F.max("ad_spend").over(campaign_window) - col("ad_spend")).cast(
                    "double"
                ),
            }
        )
        .where(num_weeks >= min_weeks)
        .withColumns(
            {
                "sum_x": sum_x,
                "sum_xx": sum_xx,
                "sum_xy": sum_xy,
                "spend_rank": dense_rank().over(spend_desc_window),
            }
        )
        .withColumn("best", F.max(when(gap > 0, fit)).over(campaign_window))
        .select("*", "best.*")
        .groupBy("campaign_id", "weeks", "knee", "base_cac", "slope")
        .agg(
            sqrt(avg(residual * residual)).alias("rmse"),
            F.max("spend_rank").alias("spends"),
        )
        .where(col("spends") >= min_spend_levels)
        .drop("spends")
    )


def reallocate_ad_budget(
    campaign_weeks: DataFrame,
    saturation: float = WEEKLY_SPEND_CAP,
    floor: float = 0.5,
    ceiling: float = 2.0,
) -> DataFrame:
    """Reallocate each week's budget across its campaigns to maximize expected new customers.

    A spend of s is expected to acquire strength * ln(1 + s / saturation) customers, where a campaign's
    strength is estimated from all its `aggregate_campaign_weeks` rows. Each campaign gets between `floor`
    and `ceiling` times its actual spend. Campaigns that never acquired a customer are excluded.

    At the optimum, the marginal cost per customer (`price`) is equal across all campaigns that are not
    at a bound, and each of them spends strength * price - saturation.
    """
    if not 0 <= floor < 1 < ceiling:
        raise ValueError("the floor must be below 1 and the ceiling above 1")
    campaign_window = Window.partitionBy("campaign_id")
    actual_spend = col("actual_spend").cast("double")
    strength = col("strength")

    def response(spend: Column) -> Column:
        return log1p(spend / saturation)

    total_new_customers = F.sum(zeroifnull("new_customers")).over(campaign_window)
    eligible_weeks = checkpoint(
        campaign_weeks.withColumnRenamed("ad_spend", "actual_spend")
        .where(actual_spend > 0)
        .withColumn(
            "strength",
            total_new_customers / F.sum(response(actual_spend)).over(campaign_window),
        )
        .where(strength > 0)
        .select("week_start", "campaign_id", "actual_spend", "strength")
    )
    min_spend = floor * actual_spend
    max_spend = ceiling * actual_spend
    prices = _solve_clearing_prices(
        eligible_weeks, actual_spend, min_spend, max_spend, saturation
    )
    planned_spend = least(
        greatest(strength * col("price") - saturation, min_spend), max_spend
    )
    return join_lookup(eligible_weeks, prices, ["week_start"]).select(
        *eligible_weeks.columns,
        planned_spend.alias("planned_spend"),
        (strength * response(planned_spend)).alias("expected_customers"),
    )


def _solve_clearing_prices(
    campaign_weeks: DataFrame,
    actual_spend: Column,
    min_spend: Column,
    max_spend: Column,
    saturation: float,
) -> DataFrame:
    """Solve for each week's marginal cost per customer (`price`) at which total spend equals the budget.

    Excess spend is piecewise linear, rate * price - offset, with breakpoints where a campaign leaves
    its floor or reaches its ceiling. Running sums over the breakpoints give each segment's coefficients,
    and the root is interpolated between the last breakpoint within budget and the first one over it.
    """
    strength = col("strength")

    def make_breakpoint(price: Column, rate: Column, offset: Column) -> Column:
        return struct(price.alias("price"), rate.alias("rate"), offset.alias("offset"))

    breakpoints = array(
        make_breakpoint(lit(0.0), lit(0.0), actual_spend - min_spend),
        make_breakpoint(
            (min_spend + saturation) / strength, strength, min_spend + saturation
        ),
        make_breakpoint(
            (max_spend + saturation) / strength, -strength, -max_spend - saturation
        ),
    )
    excess_curve = with_running_aggregates(
        campaign_weeks.select("week_start", "campaign_id", inline(breakpoints)),
        ["price", "campaign_id"],
        {"rate": F.sum, "offset": F.sum},
        by=["week_start"],
    ).withColumn("excess", col("rate") * col("price") - col("offset"))
    point = struct("price", "excess")
    excess = col("excess")
    low = F.max(when(excess <= 0, point))
    high = F.min(when(excess > 0, point))
    fraction = low["excess"] / (low["excess"] - high["excess"])
    price = low["price"] + fraction * (high["price"] - low["price"])
    return excess_curve.groupBy("week_start").agg(price.alias("price"))
