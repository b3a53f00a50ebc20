"""Test the accounting rules against hand-calculated values, and the standard ledger job that applies them."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from marginloom import Warehouse
from marginloom.jobs.quarantine import ORDER_TABLES
from marginloom.jobs.standard_ledger import build_ledger, verify_ledger
from marginloom.operators import ledger
from marginloom.settings import STANDARD_PRICING, CostRules
from marginloom.sources.parquet import read_table
from tests.comparing import assert_same_rows
from tests.tables import append_table_file, make_records, write_tables


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    tables = {
        "dim_products": make_records(
            "product_id category unit_cost list_price",
            ("PR0001", "Accessories", 10, 100),
            ("lead", "Accessories", "0.20", "0.10"),
            ("food", None, 10, 10),
        ),
        "dim_events": make_records(
            "event_id start_date end_date event_name",
            ("E1", "2025-11-28", "2025-11-28", "Frost Sale"),
        ),
        "dim_campaigns": make_records("campaign_id objective", ("K1", "promotion")),
        "dim_customers": make_records(
            "customer_id acquisition_campaign_id", ("A", "K1")
        ),
        "fact_orders": make_records(
            "order_id customer_id order_date is_subscription_order",
            ("first", "A", "2025-11-28", True),
            ("later", "A", "2027-01-05", None),
            ("guest", None, "2023-06-01", False),
        ),
        "fact_order_items": make_records(
            "order_item_id order_id product_id quantity net_revenue_before_refunds",
            ("capped", "first", "PR0001", 1, 50),
            ("halves", "first", "lead", 3, "0.10"),
            ("plain", "later", "food", 2, 20),
            ("early", "guest", "PR0001", 1, 100),
        ),
    }
    return Warehouse(spark, write_tables(tmp_path_factory.mktemp("ledger"), tables))


def get_item_amounts(df, item_id, *columns):
    return [
        str(value)
        for value in df.where(df.order_item_id == item_id).select(*columns).first()
    ]


def priced(warehouse, rules=STANDARD_PRICING):
    coupon_orders = ledger.get_coupon_orders(
        warehouse.orders, warehouse.customers, warehouse.campaigns
    )
    return ledger.build_priced_lines(
        warehouse.items,
        warehouse.orders,
        warehouse.products,
        warehouse.events,
        coupon_orders,
        rules,
    )


@pytest.mark.parametrize(
    ("item", "expected"),
    [
        ("capped", ["42.00", "25.00", "33.00"]),
        ("halves", ["0.11", "0.08", "0.11"]),
        ("plain", ["0.00", "0.00", "20.00"]),
        ("early", ["8.00", "0.00", "92.00"]),
    ],
)
def test_discounts_stack_up_to_cap_that_excludes_coupon(books, item, expected):
    columns = ("discount_amount", "coupon_amount", "net_revenue_before_refunds")
    assert get_item_amounts(priced(books), item, *columns) == expected


def test_pricing_rules_can_be_overridden(books):
    rules = replace(STANDARD_PRICING, sale_discounts={}, product_discounts={})
    assert get_item_amounts(priced(books, rules), "capped", "discount_amount") == [
        "10.00"
    ]


def test_cogs_applies_linear_inflation_and_uses_unrounded_unit_cost(books):
    lines = ledger.build_catalog_lines(books.items, books.orders, books.products)
    cogs_df = ledger.compute_item_cogs(lines)
    assert get_item_amounts(cogs_df, "halves", "unit_cost", "cogs_amount") == [
        "0.21",
        "0.62",
    ]
    assert get_item_amounts(cogs_df, "plain", "unit_cost", "cogs_amount") == [
        "10.75",
        "21.50",
    ]
    assert get_item_amounts(cogs_df, "capped", "unit_cost") == ["10.70"]
    assert get_item_amounts(cogs_df, "early", "unit_cost") == ["10.00"]
    assert get_item_amounts(
        ledger.compute_item_cogs(lines, CostRules(base_year=2022)), "early", "unit_cost"
    ) == ["10.70"]


@pytest.mark.parametrize(
    ("item", "referral", "fulfillment", "storage", "other"),
    [
        ("capped", "8.50", "6.40", "0.85", "0.60"),
        ("halves", "0.02", "15.30", "2.55", "0.00"),
        ("plain", "3.00", "8.50", "0.76", "0.24"),
    ],
)
def test_fee_rate_precedence_is_product_then_category_then_default(
    books, item, referral, fulfillment, storage, other
):
    fees_df = ledger.compute_marketplace_fees(
        ledger.build_catalog_lines(books.items, books.orders, books.products)
    )
    assert dict(
        fees_df.where(fees_df.order_item_id == item)
        .select("fee_type", "fee_amount")
        .collect()
    ) == {
        "referral_fee": Decimal(referral),
        "fulfillment_fee": Decimal(fulfillment),
        "storage_fee": Decimal(storage),
        "other_marketplace_fee": Decimal(other),
    }


def test_build_ledger_produces_unique_ids_and_is_idempotent(spark, awkward, tmp_path):
    def build_and_collect():
        build_ledger(spark, awkward, str(tmp_path))
        return {
            table: read_table(spark, str(tmp_path), table).collect()
            for table in ORDER_TABLES
        }

    first_run = build_and_collect()
    second_run = build_and_collect()
    for table, rows in first_run.items():
        assert len({row[0] for row in rows}) == len(rows) > 0
        assert_same_rows(second_run[table], rows)
    assert (
        len(first_run["fact_amazon_fees"])
        == 4 * len(first_run["fact_order_items"])
        == 4 * len(first_run["fact_cogs"])
    )

    append_table_file(
        tmp_path,
        "fact_order_items",
        [first_run["fact_order_items"][0].asDict() | {"quantity": 5}],
    )
    with pytest.raises(ValueError, match="1 headers"):
        verify_ledger(spark, str(tmp_path))


def test_build_ledger_rejects_overwriting_source(spark, awkward):
    with pytest.raises(ValueError, match="must differ"):
        build_ledger(spark, awkward, f"{awkward}/")
