"""Tests reports against hand-calculated results for two customers and five order lines.

Customer A subscribes through campaign K1 and orders on days 0, 30 and 90. B is organic and orders once.
"""

from __future__ import annotations

import pytest

from marginloom import Warehouse
from marginloom.operators import profit
from marginloom.plans import PLANS
from tests.comparing import assert_same_rows
from tests.tables import day, make_records, write_tables


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    tables = {
        "dim_campaigns": make_records(
            "campaign_id campaign_name channel", ("K1", "Launch", "Video")
        ),
        "dim_customers": make_records(
            "customer_id first_order_date acquisition_channel acquisition_campaign_id customer_type",
            ("A", "2024-01-01", "Video", "K1", "subscriber"),
            ("B", "2024-01-31", "Organic", None, "one_time"),
        ),
        "fact_ad_performance": make_records(
            "date_day campaign_id product_id ad_spend attributed_sales new_customers",
            ("2024-01-01", "K1", "X", 20, 100, 1),
            ("2024-01-02", "K1", "X", 8, 0, 0),
        ),
        "fact_subscriptions": make_records(
            "subscription_id customer_id product_id start_date cancellation_date",
            ("S1", "A", "X", "2024-01-01", "2024-04-15"),
        ),
        "fact_orders": make_records(
            "order_id customer_id order_date is_subscription_order",
            ("O1", "A", "2024-01-01", False),
            ("O2", "A", "2024-01-31", True),
            ("O3", "B", "2024-01-31", False),
            ("O4", "A", "2024-03-31", True),
        ),
        "fact_order_items": make_records(
            "order_item_id order_id product_id quantity gross_revenue discount_amount coupon_amount "
            "net_revenue_before_refunds",
            ("I1", "O1", "X", 2, 100, 10, 5, 85),
            ("I2", "O1", "Y", 1, 30, 0, 0, 30),
            ("I3", "O2", "X", 1, 50, 5, 0, 45),
            ("I4", "O3", "Y", 1, 30, 0, 0, 30),
            ("I5", "O4", "X", 1, 50, 5, 0, 45),
        ),
        "fact_refunds": make_records(
            "refund_id order_item_id product_id refund_date refund_amount",
            ("R1", "I2", "Y", "2024-02-05", 10),
            ("R2", "I2", "Y", "2024-02-05", 20),
        ),
        "fact_amazon_fees": make_records(
            "order_item_id fee_amount",
            ("I1", 12),
            ("I1", 3),
            ("I2", 4),
            ("I3", 7),
            ("I5", 7),
        ),
        "fact_cogs": make_records(
            "order_item_id cogs_amount", ("I1", 40), ("I2", 10), ("I3", 20), ("I5", 20)
        ),
    }
    return Warehouse(spark, write_tables(tmp_path_factory.mktemp("example"), tables))


@pytest.fixture
def report(books):
    return lambda name, columns: PLANS[name](books.spark, books.folder).select(
        columns.split()
    )


def test_multiple_refunds_and_fees_do_not_fan_out_order_lines(report):
    assert_same_rows(
        report(
            "order_item_economics",
            "order_item_id discounts net_revenue contribution_profit_before_ads",
        ),
        [
            ("I1", 15, 85, 30),
            ("I2", 0, 0, -14),
            ("I3", 5, 45, 18),
            ("I4", 0, 30, 30),
            ("I5", 5, 45, 18),
        ],
    )


def test_ad_spend_counts_only_on_days_with_sales(report):
    assert_same_rows(
        report(
            "daily_business_metrics",
            "date_day orders net_revenue ad_spend contribution_profit tacos",
        ),
        [
            (day("2024-01-01"), 1, 85, 20, -4, 20 / 130),
            (day("2024-01-31"), 2, 75, 0, 48, 0.0),
            (day("2024-03-31"), 1, 45, 0, 18, 0.0),
        ],
    )


def test_keep_idle_spend_includes_days_without_sales(books):
    daily_df = profit.daily_business_metrics(
        books.order_economics, books.ads, keep_idle_spend=True
    )
    no_sales_df = daily_df.where("orders = 0").select(
        "date_day", "contribution_profit", "contribution_margin"
    )
    assert_same_rows(no_sales_df, [(day("2024-01-02"), -8, None)])


def test_fully_refunded_product_without_ads_has_null_margin_and_acos(report):
    metrics_df = report(
        "product_daily_metrics", "date_day product_id contribution_margin tacos acos"
    )
    assert_same_rows(
        metrics_df.where("date_day = '2024-01-01'").drop("date_day"),
        [("X", 10 / 85, 0.2, 0.2), ("Y", None, 0.0, None)],
    )


def test_ltv_window_upper_bound_is_exclusive(report):
    columns = "customer_id ltv_30d ltv_60d ltv_90d lifetime_value lifetime_profit ltv_to_cac ltp_to_cac"
    assert_same_rows(
        report("customer_value", columns),
        [
            ("A", 85, 130, 130, 175, 52, 8.75, 2.6),
            ("B", 30, 30, 30, 30, 30, None, None),
        ],
    )


def test_only_weekly_cac_includes_days_without_new_customers(report):
    assert_same_rows(
        report("acquisition_campaign_metrics", "campaign_id cac"), [("K1", 20.0)]
    )
    assert_same_rows(
        report("campaign_weekly_metrics", "campaign_id new_customer_cac"),
        [("K1", 28.0)],
    )
    assert_same_rows(
        report(
            "ad_spend_reconciliation",
            "ad_spend allocated_cost unallocated_spend spend_without_sales",
        ),
        [(28, 20, 8, 8)],
    )


def test_retention_omits_inactive_months_and_matrix_zero_fills_them(report):
    assert_same_rows(
        report("cohort_monthly_retention", "month_number retention_rate"),
        [(0, 1.0), (2, 0.5)],
    )
    assert_same_rows(report("retention_matrix", "m0 m1 m2 m3"), [(1.0, 0.0, 0.5, 0.0)])


def test_monthly_margin_is_computed_from_monthly_totals(report):
    assert_same_rows(
        report(
            "monthly_pnl", "month net_revenue contribution_profit contribution_margin"
        ),
        [(day("2024-01-01"), 160, 44, 0.275), (day("2024-03-01"), 45, 18, 0.4)],
    )


def test_growth_is_null_when_prior_period_is_missing(report):
    monthly_df = report("period_over_period", "grain product_id growth").where(
        "grain = 'month'"
    )
    assert [row.growth for row in monthly_df.where("product_id is null").collect()] == [
        None,
        None,
    ]


def test_subscription_is_inactive_from_cancellation_date(report):
    active_by_date = dict(
        report("active_subscriptions", "date_day active_subscriptions").collect()
    )
    assert (active_by_date[day("2024-04-14")], active_by_date[day("2024-04-15")]) == (
        1,
        0,
    )
    churn_df = report("subscription_churn", "dimension month churn_rate").where(
        "dimension = 'all'"
    )
    assert [row.churn_rate for row in churn_df.orderBy("month").collect()] == [
        0.0,
        0.0,
        1.0,
    ]


def test_renewal_without_an_order_is_missed(report):
    assert_same_rows(
        report(
            "missed_renewals",
            "renewals_due renewals_missed first_missed_date longest_missed_run",
        ),
        [(3, 1, day("2024-03-01"), 1)],
    )


def test_subscription_revenue_excludes_first_order(report):
    revenue_df = report("subscription_revenue", "dimension_value subscription_revenue")
    assert_same_rows(revenue_df.where("dimension_value = 'X'"), [("X", 90)])


def test_cash_basis_refunds_are_grouped_by_payment_month(report):
    assert_same_rows(
        report("cash_basis_refunds", "month refund_rows refunds"),
        [(day("2024-02-01"), 2, 30)],
    )


def test_cac_payback_occurs_in_first_month(report):
    payback_df = report(
        "cac_payback", "month_number cumulative_profit paid_back"
    ).where("month_number < 3")
    assert_same_rows(payback_df, [(0, 34, True), (1, 34, True), (2, 52, True)])
