"""Test sketches, model fits and solvers against brute-force reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from marginloom.models import ad_response, estimates
from marginloom.plans import models
from marginloom.plans.definitions import load_sql_definition
from tests.comparing import assert_same_rows, run_sql
from tests.tables import day, create_df

CAMPAIGN_WEEKLY_SQL = """
    SELECT campaign_id, date_trunc('week', date_day)::DATE,
        sum(ad_spend)::DOUBLE, coalesce(sum(new_customers), 0)
    FROM fact_ad_performance GROUP BY ALL
"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def group_by_first_column(rows):
    """Group rows by their first column, keeping the remaining columns as values."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def bootstrap_ratios(profits, costs):
    sample_indices = np.random.default_rng(0).integers(
        len(costs), size=(4000, len(costs))
    )
    return profits[sample_indices].sum(axis=1) / costs[sample_indices].sum(axis=1)


def assert_close_to_bootstrap(row, profits, costs):
    lower_min, lower_max, upper_min, upper_max = np.percentile(
        bootstrap_ratios(profits, costs), [0.5, 6, 94, 99.5]
    )
    assert lower_min <= row.lower_bound <= lower_max
    assert upper_min <= row.upper_bound <= upper_max


def test_approx_distinct_buyers_is_close_to_exact_count(spark, tables):
    _, rows = run_sql(tables, load_sql_definition("distinct_buyers"))
    exact = {row[:2]: row[2] for row in rows}
    estimated = {
        row[:2]: row.buyers
        for row in models.approx_distinct_buyers(spark, tables).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_ltv_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    customer_value_sql = load_sql_definition("customer_value")
    query = f"SELECT acquisition_channel, lifetime_value, lifetime_profit FROM ({customer_value_sql})"
    rows_by_channel = group_by_first_column(run_sql(tables, query)[1])
    result = models.approx_ltv_quantiles(spark, tables).collect()
    assert len(result) == len(rows_by_channel) * 2 * 6
    for channel, measure, percentile, count, estimate in result:
        values = [customer[measure == "ltp"] for customer in rows_by_channel[channel]]
        assert count == len(values)
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_confidence_intervals_match_reference_bootstrap(spark, tables):
    query = f"""
        SELECT acquisition_campaign_id, lifetime_profit::DOUBLE, acquisition_cost::DOUBLE
        FROM ({load_sql_definition("customer_value")}) WHERE acquisition_cost > 0 ORDER BY customer_id
    """
    rows_by_campaign = group_by_first_column(run_sql(tables, query)[1])
    result = models.ltp_to_cac_intervals(spark, tables).collect()
    assert len(result) == len(rows_by_campaign)
    for row in result:
        profits, costs = np.array(rows_by_campaign[row.campaign_id]).T
        assert (row.customers, row.ltp_to_cac) == (
            len(costs),
            pytest.approx(profits.sum() / costs.sum()),
        )
        if len(costs) < 30:
            assert (row.lower_bound, row.upper_bound) == (None, None)
        else:
            assert_close_to_bootstrap(row, profits, costs)


def test_large_skewed_campaign_interval_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(3)
    profits = rng.lognormal(3, 1.5, 6000).round(2)
    costs = rng.uniform(1, 80, 6000).round(2)
    customers = create_df(
        spark,
        "acquisition_campaign_id string, customer_id string, lifetime_profit decimal(22,2), "
        "acquisition_cost decimal(22,2)",
        *[
            ("K", f"C{i}", *amounts)
            for i, amounts in enumerate(zip(profits, costs, strict=True))
        ],
    )
    interval = estimates.ltp_to_cac_intervals(customers).first()
    assert_close_to_bootstrap(interval, profits, costs)
    assert estimates.ltp_to_cac_intervals(customers.repartition(7)).first() == interval


def test_spend_inflection_fit_matches_exhaustive_search(spark, tables):
    def rmse(spends, costs, knee, coeffs=None):
        excess_spend = np.maximum(spends - knee, 0)
        return math.sqrt(
            np.mean(
                (
                    costs
                    - np.polyval(
                        coeffs or np.polyfit(excess_spend, costs, 1), excess_spend
                    )
                )
                ** 2
            )
        )

    _, rows = run_sql(tables, CAMPAIGN_WEEKLY_SQL)
    points = group_by_first_column(
        (campaign_id, spend, spend / acquired)
        for campaign_id, _, spend, acquired in rows
        if acquired > 0
    )
    fits = {
        row.campaign_id: row
        for row in models.spend_inflection_fit(spark, tables).collect()
    }
    for campaign_id, weekly_points in points.items():
        spends, costs = np.array(weekly_points).T
        if len(spends) >= 12 and len(set(spends)) >= 3:
            fit = fits.pop(campaign_id)
            min_rmse = min(rmse(spends, costs, knee) for knee in np.unique(spends)[:-1])
            assert (fit.weeks, fit.rmse) == (len(spends), pytest.approx(min_rmse))
            assert rmse(
                spends, costs, float(fit.knee), [fit.slope, fit.base_cac]
            ) == pytest.approx(min_rmse)
    assert not fits


def test_spend_inflection_recovers_exact_knee_and_requires_three_distinct_spends(spark):
    # CAC is 10 for weekly spend up to 1,000, then rises by 1 per additional 100 spent.
    piecewise_points = [
        (spend, spend // 10 if spend <= 1000 else 100)
        for spend in range(500, 1700, 100)
    ]
    rows = [("bent", *week) for week in piecewise_points] + [
        ("two spends", 100 + week % 2, 5) for week in range(12)
    ]
    weekly_df = create_df(
        spark, "campaign_id string, ad_spend decimal(22,2), new_customers long", *rows
    )
    assert_same_rows(
        ad_response.fit_spend_inflection(weekly_df),
        [("bent", 12, 1000, 10.0, 0.01, 0.0)],
    )


def test_budget_reallocation_matches_bisection(spark, tables):
    rows_by_campaign = group_by_first_column(
        row for row in run_sql(tables, CAMPAIGN_WEEKLY_SQL)[1] if row[2] > 0
    )
    campaigns_by_week = defaultdict(dict)
    for campaign_id, rows in rows_by_campaign.items():
        response_coeff = sum(acquired for *_, acquired in rows) / sum(
            math.log1p(spend / 5200) for _, spend, _ in rows
        )
        for week, spend, _ in rows if response_coeff > 0 else []:
            campaigns_by_week[week][campaign_id] = (spend, response_coeff)

    expected = []
    for week, campaigns in campaigns_by_week.items():
        spends, response_coeffs = np.array(list(campaigns.values())).T
        low, high = 0.0, 1e9
        for _ in range(100):
            marginal_cac = (low + high) / 2
            planned_spends = np.clip(
                response_coeffs * marginal_cac - 5200, spends / 2, spends * 2
            )
            low, high = (
                (marginal_cac, high)
                if planned_spends.sum() < spends.sum()
                else (low, marginal_cac)
            )
        acquired = response_coeffs * np.log1p(planned_spends / 5200)
        expected += zip(
            [week] * len(campaigns),
            campaigns,
            response_coeffs,
            planned_spends,
            acquired,
            strict=True,
        )
    assert_same_rows(
        models.ad_budget_reallocation(spark, tables).drop("actual_spend"), expected
    )


def test_budget_reallocation_handles_spend_bounds_and_single_campaign(spark):
    first_week = day("2024-01-01")
    second_week = day("2024-01-01") + timedelta(weeks=1)
    weekly_df = create_df(
        spark,
        "week_start date, campaign_id string, ad_spend decimal(22,2), new_customers long",
        (first_week, "strong", 100, 50),
        (first_week, "weak", 200, 1),
        (first_week, "useless", 500, None),
        (second_week, "alone", 70, 1),
    )
    planned_df = ad_response.reallocate_ad_budget(weekly_df).select(
        "campaign_id", "planned_spend"
    )
    assert_same_rows(planned_df, [("strong", 200.0), ("weak", 100.0), ("alone", 70.0)])


def test_projected_profit_matches_value_iteration(spark, tables):
    query = f"""
        SELECT customer_id, date_diff('month', DATE '2025-12-01', order_date),
            sum(contribution_profit_before_ads)
        FROM ({load_sql_definition("order_item_economics")})
        WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-12-31' GROUP BY ALL
    """
    state_counts = np.zeros(13)
    repurchases = np.zeros(13)
    profit = np.zeros(13)
    recency_by_customer = {}
    for customer_id, rows in group_by_first_column(run_sql(tables, query)[1]).items():
        profit_by_month, recency = dict(rows), 0
        for next_month in range(min(profit_by_month) + 1, 1):
            state_counts[recency] += 1
            repurchases[recency] += next_month in profit_by_month
            profit[recency] += float(profit_by_month.get(next_month, 0))
            recency = 0 if next_month in profit_by_month else min(recency + 1, 12)
        recency_by_customer[customer_id] = recency

    repurchase_prob, reward, value = (
        repurchases / np.maximum(state_counts, 1),
        profit / np.maximum(state_counts, 1),
        np.zeros(13),
    )
    for _ in range(5000):
        value = 0.99 * (
            reward
            + repurchase_prob * value[0]
            + (1 - repurchase_prob) * np.append(value[1:], value[-1])
        )
    expected = [
        (customer_id, recency, value[recency])
        for customer_id, recency in recency_by_customer.items()
    ]
    assert_same_rows(models.projected_customer_profit(spark, tables), expected)
