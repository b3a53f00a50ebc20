"""Test growth, month-end close, refund reserve and basket affinity on data small enough to verify by hand."""

from __future__ import annotations

import pytest

from marginloom import Warehouse
from marginloom.jobs.month_end import close_months
from marginloom.operators import closing
from marginloom.operators.growth import period_over_period
from marginloom.plans import products, profit
from tests.comparing import assert_same_rows
from tests.tables import day, get_file_mtimes, create_df, make_records, write_tables

ITEM_COLUMNS = "order_item_id order_id product_id net_revenue_before_refunds"
REFUND_COLUMNS = "refund_id order_item_id refund_date refund_amount"


class TestGrowth:
    @pytest.fixture
    def series(self, spark):
        return create_df(
            spark,
            "date_day date, channel string, profit decimal(22,2), net decimal(22,2), margin double",
            ("2025-01-31", None, 10, 100, 0.1),
            ("2025-01-31", "Video", 50, 100, 0.5),
            ("2025-02-01", None, 9, 10, 0.9),
            ("2025-02-02", None, 11, 90, 0.12),
        )

    def test_computes_ratio_of_sums_and_separates_null_group_from_overall_total(
        self, series
    ):
        monthly_df = period_over_period(
            series, "profit", "channel", ["month"], per="net"
        )
        february_df = monthly_df.where("period_start = '2025-02-01'").drop(
            "grain", "period_start"
        )
        assert_same_rows(
            february_df, [(None, False, 0.2, 0.1, 1.0), (None, True, 0.2, 0.3, -1 / 3)]
        )

    def test_rejects_non_additive_ratio_metric(self, series):
        with pytest.raises(ValueError, match="numerator"):
            period_over_period(series, "margin", "channel")


def test_close_deduplicates_and_writes_nothing_when_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    tables = {
        "fact_orders": make_records("order_id order_date", ("O", "2025-01-31")) * 2,
        "fact_order_items": make_records(ITEM_COLUMNS, ("I", "O", "X", 100)) * 3,
        "fact_refunds": make_records(REFUND_COLUMNS, ("R", "I", "2025-02-01", 10)) * 2,
    }
    warehouse = Warehouse(spark, write_tables(tmp_path / "tables", tables))
    output_dir = str(tmp_path / "output")
    assert_same_rows(
        close_months(warehouse, output_dir),
        [
            (day("2025-01-01"), 480, -390, 10, 0, 0, 0, 100),
            (day("2025-02-01"), 0, 0, 0, 10, 0, 0, -10),
        ],
    )
    mtimes_before = get_file_mtimes(output_dir)
    monkeypatch.setitem(closing.ADJUSTMENTS, "charges_moved_in", 1)
    with pytest.raises(ValueError, match="February 2025 does not reconcile"):
        close_months(warehouse, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_refund_reserve_applies_rates_for_lags_beyond_sale_age(spark, tmp_path):
    tables = {
        "fact_orders": make_records(
            "order_id order_date",
            ("old", "2025-01-01"),
            ("31 days", "2025-11-30"),
            ("30 days", "2025-12-01"),
        ),
        "fact_order_items": make_records(
            ITEM_COLUMNS,
            ("A", "old", "X", 300),
            ("B", "31 days", "X", 100),
            ("C", "30 days", "X", 50),
        ),
        "fact_refunds": make_records(
            REFUND_COLUMNS,
            ("R1", "A", "2025-02-01", 40),
            ("R2", "A", "2025-10-01", 60),
            ("R3", "C", "2026-01-01", 50),
        ),
    }
    # The refund rate is 40 / 400 at a 31-day lag and 60 / 300 at a 273-day lag.
    assert_same_rows(
        profit.refund_reserve(spark, write_tables(tmp_path, tables)).drop(
            "product_id", "month"
        ),
        [(300, 100, 0, 200), (100, 0, 20, 80), (50, 0, 15, 35)],
    )


def test_basket_affinity_deduplicates_products_and_counts_single_product_baskets(
    spark, tmp_path
):
    order_items = [
        ("1", "O1", "X", 10),
        ("2", "O1", "X", 20),
        ("3", "O1", "Y", 5),
        ("3", "O1", "Y", 5),
    ]
    order_items += [
        ("4", "O2", "X", 1),
        ("5", "O3", "Z", 1),
        ("6", "no order", "X", 1),
        ("7", "no order", "Y", 1),
    ]
    tables = {
        "fact_orders": make_records(
            "order_id", ("O1",), ("O1",), ("O2",), ("O3",), ("no items",)
        ),
        "fact_order_items": make_records(ITEM_COLUMNS, *order_items),
        "fact_refunds": make_records(REFUND_COLUMNS, ("R", "3", "2025-01-01", 2)) * 2,
    }
    assert_same_rows(
        products.basket_affinity(spark, write_tables(tmp_path, tables)),
        [("X", "Y", 1, 2, 1, 1.5, 33)],
    )


def test_very_large_basket_yields_each_pair_once(spark, tmp_path):
    order_items = [(f"I{number}", "O", f"P{number}", 1) for number in range(300)]
    tables = {
        "fact_orders": [{"order_id": "O"}],
        "fact_order_items": make_records(ITEM_COLUMNS, *order_items),
    }
    pairs_df = products.basket_affinity(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        pairs_df.groupBy("orders_together", "lift").count(), [(1, 1, 300 * 299 // 2)]
    )
