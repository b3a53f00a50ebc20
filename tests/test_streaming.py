"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from marginloom.jobs.quarantine import ORDER_TABLES
from marginloom.plans.definitions import load_sql_definition
from marginloom.streaming.advertising import SpendGuardrail
from marginloom.streaming.charges import FeeSettlement, RefundRestatement
from marginloom.streaming.line_ledger import LineLedger
from marginloom.streaming.orders import CustomerRevenue, DailySales
from tests.awkward_tables import generate_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import append_table_file, day, make_records


@pytest.mark.parametrize(
    ("live_table", "statement", "streamed"),
    [
        (DailySales, "stream_daily_sales", ["fact_orders"]),
        (CustomerRevenue, "stream_customer_value", ["fact_orders"]),
        (RefundRestatement, "stream_refund_restatement", ["fact_refunds"]),
        (
            FeeSettlement,
            "stream_fee_settlement",
            ["fact_order_items", "fact_amazon_fees"],
        ),
        (SpendGuardrail, "stream_spend_guardrail", ["fact_ad_performance"]),
        (LineLedger, "stream_line_ledger", list(ORDER_TABLES)),
    ],
)
def test_stream_matches_sql_after_out_of_order_batches_and_crash_recovery(
    spark, tmp_path, live_table, statement, streamed
):
    class FailAfterWriteTable(live_table):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise OSError("stopped before the batch was committed")

    def append_chunks(*chunk_indices):
        for table in streamed:
            for chunk_index in chunk_indices:
                append_table_file(source, table, tables[table][chunk_index::4])

    tables = generate_edge_case_tables()
    source = str(tmp_path / "source")
    output = str(tmp_path / "output")
    for table in tables.keys() - streamed:
        append_table_file(source, table, tables[table])

    append_chunks(0)
    assert_matches_sql(
        live_table(spark, source, output).catch_up(),
        source,
        load_sql_definition(statement),
    )
    append_chunks(1, 2, 3)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailAfterWriteTable(spark, source, output, files_per_batch=1).catch_up()
    resumed = live_table(spark, source, output, files_per_batch=1)
    assert_matches_sql(resumed.catch_up(), source, load_sql_definition(statement))
    assert resumed.table.versions() == [0, 1, 2, 3]


def test_ledger_deduplicates_charges_without_stateful_operators(spark, tmp_path):
    def ingest_duplicates(*tables):
        for table in ORDER_TABLES:
            append_table_file(tmp_path, table, [row, row] if table in tables else [])
        ledger = LineLedger(spark, str(tmp_path), str(tmp_path / "live"))
        query = ledger.start()
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        return ledger.read().select(
            "has_order", "refunds", "amazon_fees", "cogs", "profit_before_ads"
        )

    row = dict.fromkeys(
        ("order_id", "order_item_id", "refund_id", "fee_id", "cogs_id"), "same"
    )
    row |= {"order_date": "2024-01-01", "net_revenue_before_refunds": 10}
    row |= dict.fromkeys(("refund_amount", "fee_amount", "cogs_amount"), 1)
    assert_same_rows(ingest_duplicates("fact_amazon_fees"), [])
    assert_same_rows(ingest_duplicates(*ORDER_TABLES), [(True, 1, 1, 1, 7)])


def test_late_arriving_order_shifts_90_day_window_earlier(spark, tmp_path):
    def ingest_and_get_revenue_90d(*orders):
        columns = "order_id customer_id order_date net_revenue_before_refunds"
        append_table_file(tmp_path, "fact_orders", make_records(columns, *orders))
        return (
            CustomerRevenue(spark, str(tmp_path), str(tmp_path / "live"))
            .catch_up()
            .first()
            .revenue_90d
        )

    assert (
        ingest_and_get_revenue_90d(
            ("O2", "A", "2024-03-30", 10), ("O3", "A", "2024-03-31", 100)
        )
        == 110
    )
    assert (
        ingest_and_get_revenue_90d(
            ("O1", "A", "2024-01-01", 1), ("O2", "A", "2024-03-30", 10)
        )
        == 11
    )


def test_running_stream_updates_and_clears_alert_as_rows_arrive(spark, tmp_path):
    def append_ad_spend(date_day, amount):
        row = {"date_day": date_day, "campaign_id": "K", "ad_spend": amount}
        append_table_file(tmp_path, "fact_ad_performance", [row])

    def get_alerts():
        query.processAllAvailable()
        return guardrail.read().select("crossed_on")

    append_ad_spend("2024-01-05", 5200)
    guardrail = SpendGuardrail(spark, str(tmp_path), str(tmp_path / "live"))
    query = guardrail.start(every="100 milliseconds")
    try:
        assert_same_rows(get_alerts(), [(day("2024-01-05"),)])
        append_ad_spend("2024-01-03", 5200)
        assert_same_rows(get_alerts(), [(day("2024-01-03"),)])
        append_ad_spend("2024-01-01", "-5200.01")
        assert_same_rows(get_alerts(), [])
    finally:
        query.stop()


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    daily_sales = DailySales(spark, str(tmp_path), str(tmp_path / "live"))
    append_table_file(
        tmp_path, "fact_orders", [{"order_id": "O1", "order_date": "2024-01-01"}]
    )
    assert daily_sales.catch_up().first().orders == 1
    append_table_file(
        tmp_path, "fact_orders", [{"order_id": "O2", "order_date": "2024-01-01"}]
    )
    os.utime(tmp_path / "fact_orders.parquet" / "part-1.parquet", (1e9, 1e9))
    assert daily_sales.catch_up().first().orders == 2
