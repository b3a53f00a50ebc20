"""Tests for tie-breaking, null handling and date boundaries against hand-calculated results.

Products X and Y tie on revenue, and on July 2024 profit; Z is missing from dim_products. Campaigns K1 and K2
tie on return. Customer C has a null channel and reaches maturity at the end of 2025; D misses it by one day.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from marginloom.plans import PLANS
from tests.comparing import assert_same_rows
from tests.tables import day, make_records, write_tables

TABLES = {
    "dim_products": make_records(
        "product_id sku product_name", ("X", "S", "Lead"), ("Y", "S", "Lead")
    ),
    "dim_campaigns": make_records(
        "campaign_id channel", ("K1", "Video"), ("K2", "Search"), ("K3", "Video")
    ),
    "dim_events": make_records(
        "event_id start_date end_date event_name",
        ("E2", "2024-07-02", "2024-07-03", "Frost Sale"),
        ("E1", "2024-07-01", "2024-07-02", "Deal Days"),
        ("E0", "2025-07-02", "2025-07-01", "Ends before it starts"),
    ),
    "dim_customers": make_records(
        "customer_id first_order_date acquisition_channel acquisition_campaign_id customer_type",
        ("A", "2024-07-01", "Video", "K1", "subscriber"),
        ("B", "2024-07-01", "Video", "K1", "one_time"),
        ("never bought", "2024-07-01", "Video", "K1", "one_time"),
        ("C", "2025-10-02", None, "K2", "one_time"),
        ("D", "2025-10-03", "Organic", None, "one_time"),
    ),
    "fact_ad_performance": make_records(
        "date_day campaign_id product_id ad_spend",
        ("2024-07-01", "K1", "X", 30),
        ("2025-10-02", "K2", "Y", 20),
        ("2024-03-04", "K3", None, 5100),
        ("2024-03-17", "K3", None, 5300),
    ),
    "fact_subscriptions": make_records(
        "subscription_id customer_id product_id start_date cancellation_date",
        ("S1", "A", "X", "2024-07-01", "2024-07-31"),
        ("S2", "A", "Y", "2024-07-01", None),
        ("S3", "D", "X", "2025-12-01", None),
    ),
    "fact_orders": make_records(
        "order_id customer_id order_date",
        ("O1", "A", "2024-07-01"),
        ("O2", "B", "2024-07-02"),
        ("O3", "A", "2025-07-01"),
        ("O4", "C", "2025-10-02"),
        ("O6", "D", "2025-10-03"),
        ("O5", "D", "2025-10-03"),
        ("O7", None, "2024-07-03"),
        *[
            (f"without items {number}", None, f"2025-12-{number}")
            for number in range(10, 30)
        ],
    ),
    "fact_order_items": [
        {**row, "net_revenue_before_refunds": row["gross_revenue"], "quantity": 1}
        for row in make_records(
            "order_item_id order_id product_id gross_revenue",
            ("I1", "O1", "X", 100),
            ("I2", "O2", "Y", 100),
            ("I3", "O3", "X", 200),
            ("I4", "O4", "Y", 200),
            ("I5", "O5", "Z", 50),
        )
    ],
    "fact_refunds": make_records(
        "refund_id order_item_id refund_date refund_amount",
        ("R1", "I3", "2025-07-11", 60),
        ("R2", "I3", "2025-12-01", 40),
        ("R3", "I5", "2025-10-03", 50),
    ),
    "fact_amazon_fees": make_records(
        "fee_id order_item_id fee_date fee_type fee_amount",
        ("F1", "I1", "2024-07-01", "referral_fee", 10),
        ("F2", "I2", "2024-07-31", "referral_fee", 20),
        ("F3", "I3", "2025-07-01", "referral_fee", 30),
        ("F4", None, "2026-01-01", "storage_fee", 7),
    ),
    "fact_cogs": make_records(
        "cogs_id order_item_id cogs_date cogs_amount",
        ("G1", "I1", "2024-07-01", 40),
        ("G2", "I2", "2024-07-02", 60),
        ("G3", "I3", "2025-07-01", 40),
        ("G4", "I4", "2025-10-02", 100),
    ),
}

# Report name -> (selected columns, filter condition, expected rows).
EXPECTED = {
    "acquisition_channel_metrics": (
        "*",
        "true",
        [
            ("Video", 2, 10, 100, 150, 50, 0.5, 15, 5),
            (None, 1, 20, 200, 200, 100, 0, 10, 5),
        ],
    ),
    "channel_ranking": ("channel ranking", "true", [("Video", 1), (None, 2)]),
    "campaign_ranking": (
        "campaign_id ranking pays_back",
        "true",
        [("K1", 1, True), ("K2", 2, True)],
    ),
    "subscription_summary": (
        "*",
        "true",
        [
            ("subscriber", "K1", 2, 1, 0.5, 200, 80, 2),
            ("one_time", "K1", 1, 0, 0, 100, 20, 1),
            ("one_time", "K2", 1, 0, 0, 200, 100, 1),
            ("one_time", None, 1, 1, 0, 0, 0, 1),
        ],
    ),
    "subscription_survival": ("*", "true", [(None, 30, 3, 1, 2 / 3)]),
    "subscription_movements": (
        "period_start active_at_start starts cancellations active_at_end churn_rate",
        "dimension = 'all' AND (grain = 'year' OR grain = 'week' AND cancellations > 0)",
        [
            (day("2024-01-01"), 0, 2, 1, 1, None),
            (day("2024-07-29"), 2, 0, 1, 1, 0.5),
            (day("2025-01-01"), 1, 1, 0, 2, 0),
        ],
    ),
    "customer_segments": (
        "*",
        "true",
        [("subscriber", 1, 100, 80, 2, 1), ("one_time", 3, 100, 40, 1, 0)],
    ),
    "cohort_economics": (
        "dimension_value customers ltp ltp_to_cac",
        "dimension != 'cohort'",
        [
            ("subscriber", 1, 80, 8),
            ("one_time", 2, 60, 4),
            ("Video", 2, 50, 5),
            (None, 1, 100, 5),
        ],
    ),
    "product_scorecard": (
        "product_id net_revenue contribution_profit refund_rate yoy_revenue_growth margin_change",
        "true",
        [("X", 200, 50, 1 / 3, 1, 0.1), ("Y", 300, 100, 0, 1, 0.2)],
    ),
    "product_risk": (
        "product_id margin risk_rank revenue_rank",
        "true",
        [("X", 0.25, 1, 1), ("Y", 1 / 3, 2, 2), ("Z", None, 3, 3)],
    ),
    "margin_bridge": (
        "*",
        "true",
        [("X", 0.2, 0.3, 0, -0.2, 0.3), ("Y", 0.2, 0.4, 0.1, 0.2, -0.1)],
    ),
    "top_sku_in_month": (
        "month product_id contribution_profit",
        "true",
        [
            (day("2024-07-01"), "X", 20),
            (day("2025-07-01"), "X", 30),
            (day("2025-10-01"), "Y", 80),
        ],
    ),
    "annual_kpis": (
        "year contribution_profit aov gross_growth orders_growth profit_change margin_change",
        "true",
        [
            (2024, 40, 100, None, None, None, None),
            (2025, 110, 100, 1.25, 0.5, 70, 110 / 300 - 0.2),
        ],
    ),
    "metric_growth": (
        "metric value prior_value growth",
        "grain = 'year' AND period_start = '2025-01-01' AND dimension_value = 'X' AND metric LIKE '%o%i%'",
        [("contribution_profit", 30, 20, 0.5), ("contribution_margin", 0.3, 0.2, 0.5)],
    ),
    "latest_days": (
        "date_day refunds contribution_profit",
        "true",
        [
            (day("2024-07-01"), 0, 20),
            (day("2024-07-02"), 0, 20),
            (day("2025-07-01"), 100, 30),
            (day("2025-10-02"), 0, 80),
            (day("2025-10-03"), 50, 0),
        ],
    ),
    "month_end_close": (
        "*",
        "true",
        [
            (day("2024-03-01"), 0, 0, 0, 0, 0, 10_400, -10_400),
            (day("2024-07-01"), 40, 0, 0, 0, 0, 0, 40),
            (day("2025-07-01"), 30, 0, 40, 0, 0, 0, 70),
            (day("2025-10-01"), 80, 0, 0, 0, 0, 0, 80),
            (day("2025-12-01"), 0, 0, 0, 40, 0, 0, -40),
            (day("2026-01-01"), 0, 0, 0, 0, 7, 0, -7),
        ],
    ),
    "spend_curve": (
        "week_start beyond_threshold nearest_threshold new_customer_cac",
        "campaign_id = 'K3'",
        [
            (day("2024-03-04"), False, True, None),
            (day("2024-03-11"), True, False, None),
        ],
    ),
    "classify_orders": (
        "order_id new_vs_returning",
        "order_id BETWEEN 'O3' AND 'O7'",
        [
            ("O3", "returning"),
            ("O4", "new"),
            ("O5", "new"),
            ("O6", "returning"),
            ("O7", None),
        ],
    ),
    "tag_events": (
        "order_id is_deal_days is_frost_sale",
        "event_name IS NOT NULL",
        [("O1", True, False), ("O2", True, False), ("O7", False, True)],
    ),
    "value_refunds": (
        "order_item_id refund_date refund_due refund_paid outstanding",
        "true",
        [
            ("I3", day("2025-07-11"), 200, 100, 100),
            ("I5", day("2025-10-03"), 50, 50, 0),
        ],
    ),
    "fee_variance": (
        "product_id standard_fees difference overcharged_items unbilled_items",
        "fee_type = 'referral_fee'",
        [
            ("X", 15, -5, 0, 0),
            ("Y", 15, 5, 1, 0),
            ("X", 30, 0, 0, 0),
            ("Y", 30, -30, 0, 1),
        ],
    ),
    "event_impact": (
        "event_id event_days baseline_days event_net baseline_net net_lift",
        "true",
        [
            ("E0", 0, 28, None, 100 / 28, None),
            ("E1", 2, 28, 100, 0, None),
            ("E2", 2, 27, 50, 0, None),
        ],
    ),
    "revenue_metrics": (
        "dimension dimension_value net_revenue orders aov cogs",
        "dimension != 'date'",
        [
            ("product", "X", 200, 2, 100, 80),
            ("product", "Y", 300, 2, 150, 160),
            ("product", "Z", 0, 1, 0, 0),
            ("customer", "A", 200, 2, 100, 80),
            ("customer", "B", 100, 1, 100, 60),
            ("customer", "C", 200, 1, 200, 100),
            ("customer", "D", 0, 1, 0, 0),
            ("event", "Deal Days", 200, 2, 100, 100),
            ("event", None, 300, 3, 100, 140),
        ],
    ),
    "ad_efficiency": (
        "dimension dimension_value ad_spend clicks roas",
        "dimension IN ('channel', 'product')",
        [
            ("channel", "Video", 10_430, None, None),
            ("channel", "Search", 20, None, None),
            ("product", "X", 30, None, None),
            ("product", "Y", 20, None, None),
            ("product", None, 10_400, None, None),
        ],
    ),
    "ad_spend_reconciliation": (
        "*",
        "true",
        [
            ("K1", day("2024-07-01"), 30, 3, 30, 0, 0, 0),
            ("K2", day("2025-10-01"), 20, 1, 20, 0, 0, 0),
            ("K3", day("2024-03-01"), 10_400, 0, 0, 10_400, 0, 10_400),
        ],
    ),
    "nearest_threshold_week": (
        "week_start",
        "campaign_id = 'K3'",
        [(day("2024-03-04"),)],
    ),
    "spend_threshold_flags": (
        "campaign_id week_start",
        "true",
        [("K3", day("2024-03-11"))],
    ),
    "fee_breakdown": (
        "fee_date fee_type fee_rows amazon_fees",
        "fee_date >= '2024-07-31'",
        [
            (day("2024-07-31"), "referral_fee", 1, 20),
            (day("2025-07-01"), "referral_fee", 1, 30),
            (day("2026-01-01"), "storage_fee", 1, 7),
        ],
    ),
    "cash_basis_refunds": (
        "*",
        "true",
        [
            (day(f"2025-{month:02}-01"), None, 1, amount)
            for month, amount in ((7, 60), (10, 50), (12, 40))
        ],
    ),
    "revenue_leaders": (
        "product_id ranking gross_revenue contribution_margin yoy_revenue_growth is_new",
        "true",
        [("X", 1, 300, 0.25, 1, False), ("Y", 2, 300, 1 / 3, 1, False)],
    ),
    "product_yearly_trend": (
        "*",
        "product_id != 'X'",
        [("Y", 2024, 100, 0.2), ("Y", 2025, 200, 0.4), ("Z", 2025, 50, None)],
    ),
    "kpi_snapshot": ("*", "true", [(450, 300, 110, 110 / 300, 3, 3, 100, 20 / 450)]),
    "subscription_status": (
        "subscription_id status_at_end",
        "true",
        [("S1", "cancelled"), ("S2", "active"), ("S3", "active")],
    ),
    "subscription_rate": (
        "dimension_value customers subscribers subscription_rate",
        "dimension = 'channel'",
        [("Video", 3, 1, 1 / 3), ("Organic", 1, 1, 1), (None, 1, 0, 0)],
    ),
    "analyst_answers": (
        "lead_product_id risk_product_id best_product_id best_campaign_id subscriber_ltp customers",
        "true",
        [("X", "X", "Y", "K1", 80, 4)],
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Yield a future of each report's selected rows. Reports run concurrently, as none uses all cores."""
    source_dir = write_tables(tmp_path_factory.mktemp("ties"), TABLES)

    def collect_report(name):
        columns, condition, _ = EXPECTED[name]
        return (
            PLANS[name](spark, source_dir)
            .where(condition)
            .select(columns.split())
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(collect_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name][2])
