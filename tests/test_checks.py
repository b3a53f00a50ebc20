"""Test passing and failing cases for each check, using rows on either side of its threshold."""

from __future__ import annotations

from datetime import timedelta

import pytest

from marginloom.operators import integrity, patterns
from marginloom.plans import checks
from marginloom.plans.definitions import load_sql_definition
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import day, create_df, make_records, create_raw_table_df, write_tables

PRODUCT_DAILY_SCHEMA = (
    "product_id string, date_day date, gross_revenue decimal(22,2), net_revenue decimal(22,2), "
    "contribution_profit decimal(22,2)"
)


def collect_check_results(result_df):
    return {row[0]: row.passed for row in result_df.collect()}


@pytest.fixture
def events(spark):
    rows = make_records(
        "event_id start_date end_date event_name",
        ("E1", "2024-07-09", "2024-07-09", "Deal Days"),
        ("E2", "2024-10-09", "2024-10-09", "Autumn Deal Days"),
        ("E3", "2024-11-29", "2024-11-29", "Stocktaking"),
        ("E4", "2024-11-29", "2024-11-29", "Big Frost Sale"),
    )
    return create_raw_table_df(spark, "dim_events", rows)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_validation_report_matches_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    report = checks.validation_report(spark, data_dir)
    assert_matches_sql(
        report.drop("message"), data_dir, load_sql_definition("validation_verdicts")
    )
    assert report.dropna().count() == 19


def test_valid_tables_pass_all_integrity_checks(spark, tmp_path):
    totals = {"gross_revenue": 9, "net_revenue_before_refunds": 6}
    header = {"customer_id": "A", "discounts": 2, "coupons": 1, "units": 3, **totals}
    item = {
        "order_item_id": "I1",
        "discount_amount": 2,
        "coupon_amount": 1,
        "quantity": 3,
        **totals,
    }
    tables = {
        "dim_products": make_records("sku asin", ("a", None), ("A", None)),
        "dim_customers": [{"customer_id": "A"}],
        "fact_orders": [
            {"order_id": "with items", "order_date": "2024-01-01", **header},
            {"order_id": "without items", "order_date": "2025-12-31", **header},
        ],
        "fact_order_items": [{"order_id": "with items", **item}],
    }
    results = collect_check_results(
        checks.data_contract_checks(spark, write_tables(tmp_path, tables))
    )
    assert list(results.values()) == [True] * 9


def test_referential_integrity_counts_each_orphan_once_with_duplicate_parents(spark):
    child_df = create_df(spark, "key string", ("known",), ("lost",), ("lost",), (None,))
    parent_df = create_df(spark, "key string", ("known",), ("known",), (None,))
    assert_same_rows(
        integrity.check_referential_integrity("parents", child_df, parent_df, "key"),
        [("parents", 3, False)],
    )


def test_subscriber_value_requires_strictly_higher_ltv_and_repeat_rate(spark):
    schema = "customer_type string, ltv_90d decimal(22,2), is_repeat_customer boolean"
    higher_ltv_df = create_df(
        spark, schema, ("subscriber", "10.01", True), ("one_time", 10, True)
    )
    higher_repeat_df = create_df(
        spark, schema, ("subscriber", 10, True), ("one_time", 10, False)
    )
    assert list(
        collect_check_results(patterns.check_subscriber_value(higher_ltv_df)).values()
    ) == [True, False]
    assert list(
        collect_check_results(
            patterns.check_subscriber_value(higher_repeat_df)
        ).values()
    ) == [False, True]


@pytest.mark.parametrize("sale_customer_repeats", [False, True])
def test_event_cohort_ignores_customers_of_other_events(
    spark, events, sale_customer_repeats
):
    customers = create_df(
        spark,
        "first_order_date date, is_repeat_customer boolean",
        ("2024-07-09", sale_customer_repeats),
        ("2024-10-09", False),
        ("2024-01-01", True),
    )
    expected = (1, 1, float(sale_customer_repeats), 1.0, not sale_customer_repeats)
    assert_same_rows(patterns.check_event_cohort(customers, events), [expected])


@pytest.mark.parametrize(("other_gross", "found"), [(100, False), ("100.01", True)])
def test_refund_outlier_must_exceed_twice_overall_refund_rate(
    spark, other_gross, found
):
    daily_df = create_df(
        spark,
        "product_id string, date_day date, gross_revenue decimal(22,2), refunds decimal(22,2)",
        ("faulty", "2025-07-01", 100, 10),
        ("sound", "2025-07-01", other_gross, 0),
        ("sound", "2025-06-30", 100, 100),
    )
    assert collect_check_results(patterns.check_refund_outlier(daily_df)) == {
        "faulty": found,
        "sound": False,
    }


def test_revenue_vs_margin_ranks_ties_equally_and_requires_below_portfolio_margin(
    spark,
):
    product_totals = [
        ("rich", 300, 200),
        ("tied", 300, 0),
        ("second", 200, 0),
        ("third", 100, 0),
    ]
    rows = [
        (product_id, None, gross, gross, profit)
        for product_id, gross, profit in product_totals
    ]
    daily_df = create_df(spark, PRODUCT_DAILY_SCHEMA, *rows)
    results = collect_check_results(patterns.check_revenue_vs_margin(daily_df))
    assert results == {"rich": False, "tied": True, "second": True, "third": False}


def test_growth_vs_margin_requires_growth_and_strictly_lower_margin(spark):
    daily_df = create_df(
        spark,
        PRODUCT_DAILY_SCHEMA,
        *[
            (product_id, "2024-12-31", 100, 100, 10)
            for product_id in ("thinner", "steady", "flat")
        ],
        ("thinner", "2025-01-01", 300, 300, 29),
        ("steady", "2025-01-01", 300, 300, 30),
        ("flat", "2025-01-01", 100, 100, 1),
        ("new", "2025-01-01", 100, 100, 1),
    )
    results = collect_check_results(patterns.check_growth_vs_margin(daily_df))
    assert results == {"thinner": True, "steady": False, "flat": False, "new": False}


def test_seasonality_requires_summer_to_winter_ratio_above_threshold(spark):
    winter = [("a", "2024-01-01", 100), ("b", "2024-03-31", 100)]
    summer = [("a", "2025-08-31", "145.01"), ("b", "2024-06-01", 145)]
    daily_df = create_df(
        spark,
        "product_id string, date_day date, gross_revenue decimal(22,2)",
        *winter,
        *summer,
    )
    products = create_df(
        spark, "product_id string, category string", ("a", "Outdoor"), ("b", None)
    )
    assert collect_check_results(patterns.check_seasonality(daily_df, products)) == {
        "Outdoor": True,
        None: False,
    }


@pytest.mark.parametrize(("sale_margin", "found"), [(0.1, True), (0.2, False)])
def test_event_margin_includes_sale_days_with_overlapping_events(
    spark, events, sale_margin, found
):
    margins = [
        ("2024-11-29", sale_margin),
        ("2024-10-01", 0.2),
        ("2024-10-02", None),
        ("2024-09-30", 0.9),
    ]
    daily_df = create_df(spark, "date_day date, contribution_margin double", *margins)
    assert_same_rows(
        patterns.check_event_margin(daily_df, events), [(sale_margin, 0.2, found)]
    )


def test_diminishing_returns_compares_spend_bands(spark):
    weekly_df = create_df(
        spark,
        "campaign_id string, ad_spend decimal(22,2), new_customer_cac double",
        *[
            (campaign_id, spend, 10.0)
            for campaign_id in ("saturated", "steady", "small")
            for spend in (4000, 6000)
        ],
        ("saturated", "8500.01", 13.01),
        ("steady", 9000, 13.0),
        ("small", 8500, 99.0),
    )
    results = collect_check_results(patterns.check_diminishing_returns(weekly_df))
    assert results == {"saturated": True, "steady": False, "small": False}


def test_cac_spike_window_spans_three_calendar_weeks_before_and_after(spark):
    cac_by_week = {0: 10.0, 1: None, 3: 17.1, 7: 500.0}
    rows = [
        ("K", day("2024-01-01") + timedelta(weeks=week), cac)
        for week, cac in cac_by_week.items()
    ]
    weekly_df = create_df(
        spark, "campaign_id string, week_start date, new_customer_cac double", *rows
    )
    result = patterns.check_cac_spike(weekly_df)
    assert [row[-2:] for row in result.orderBy("week_start").collect()] == [
        (17.1, False),
        (13.55, False),
        (10.0, True),
        (None, False),
    ]


def test_cheap_acquisition_compares_to_best_campaign_with_strictly_higher_cac(spark):
    campaigns = create_df(
        spark,
        "campaign_id string, cac double, ltp double, ltp_to_cac double",
        ("free", 0.0, 5.0, None),
        ("cheap", 10.0, 10.0, 1.0),
        ("bargain", 10.0, 90.0, 9.0),
        ("dear", 20.0, 40.0, 2.0),
        ("dearer", 30.0, 60.0, 2.0),
    )
    result = patterns.check_cheap_acquisition(campaigns)
    assert_same_rows(
        result.select("campaign_id", "rival_id", "cheap_acquisition", "premium_ltp"),
        [
            ("free", "bargain", False, True),
            ("cheap", "dear", True, True),
            ("bargain", "dear", False, False),
            ("dear", "dearer", False, True),
            ("dearer", None, False, False),
        ],
    )


@pytest.mark.parametrize(("search_profit", "found"), [(11, True), (10, False)])
def test_coupon_economics_requires_lower_profit_than_largest_search_campaign(
    spark, search_profit, found
):
    customers = create_df(
        spark,
        "acquisition_campaign_id string, customer_type string, lifetime_profit decimal(22,2)",
        ("coupon", "subscriber", 10),
        ("search", "subscriber", search_profit),
        ("search", "one_time", search_profit),
        ("niche", "one_time", 999),
        (None, "subscriber", 0),
    )
    campaigns = create_df(
        spark,
        "campaign_id string, channel string, objective string",
        ("coupon", "Video", "promotion"),
        ("search", "Web Search", None),
        ("niche", "Web Search", None),
    )
    expected = ("coupon", 1.0, 1 / 3, 10.0, search_profit, found)
    assert_same_rows(patterns.check_coupon_economics(customers, campaigns), [expected])


def test_uniqueness_checks_reject_null_ids_but_allow_null_product_codes(spark):
    rows = [
        dict.fromkeys(("order_id", "order_item_id", "customer_id", "asin"), key)
        for key in ("a", None, None)
    ]
    orders, items, customers, products = (
        create_raw_table_df(spark, table, rows)
        for table in (
            "fact_orders",
            "fact_order_items",
            "dim_customers",
            "dim_products",
        )
    )
    assert (
        integrity.check_unique("unique_order_ids", orders, "order_id")
        .first()
        .violations
        == 2
    )
    key_checks_df = integrity.check_order_tables(orders, items, customers).where(
        "check_name RLIKE 'unique|valid'"
    )
    assert [row.violations for row in key_checks_df.collect()] == [2, 2, 2, 2]
    assert all(row.passed for row in integrity.check_product_codes(products).collect())
