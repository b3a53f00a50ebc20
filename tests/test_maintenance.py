"""Test that the table cleanup and update jobs are idempotent and resumable."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from marginloom import Warehouse
from marginloom.jobs import ad_reports, derived_tables, quarantine
from marginloom.jobs.daily_profit import DailyProfit, split_batches_by_date
from marginloom.operators import relational
from marginloom.operators.ad_reports import parse_report_lines
from marginloom.plans.definitions import load_sql_definition
from marginloom.sources.keyed_table import KeyedTable
from marginloom.sources.parquet import read_table
from marginloom.sources.schemas import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import (
    append_table_file,
    day,
    get_file_mtimes,
    create_df,
    write_tables,
)
from tests.traffic import traffic


class TestAdReports:
    # Synthetic, deliberately malformed report lines mapped to their expected reject reasons.
    BROKEN = {
        None: "the line is missing",
        "": "expected 9 fields, found 1",
        '2024-01-01,K,P,"1,50",,,,,': "expected 9 fields, found 10",
        '2024-01-01,K",P,1,,,,,': "campaign_id has a stray quote",
        '2024-01-01,K,""P"",1,,,,,': "product_id has a stray quote",
        '2024-01-01,K,",1,,,,,': "product_id has a stray quote",
        '2024-01-01,"",P,1,,,,,': "campaign_id is empty",
        "2023-02-29,K,P,1,,,,,": "date_day is not a date",
        "2024-1-1,K,P,1,,,,,": "date_day is not a date",
        "2024-01-01,K,P,+1,,,,,": "ad_spend is not an amount",
        "2024-01-01,K,P,1.,,,,,": "ad_spend is not an amount",
        "2024-01-01,K,P,12345678901,,,,,": "ad_spend is not an amount",
        "2024-01-01,K,P,1,1234567890,,,,": "impressions is not a count",
        "2024-01-01,K,P,1,,٣,,,": "clicks is not a count",
        "2024-01-01,K,P,1,,,,1e2,": "attributed_sales is not an amount",
        "2024-01-01,K,P,1,,,,,1\n": "new_customers is not a count",
    }

    def test_malformed_lines_have_reject_reason_and_null_fields(self, spark):
        parsed_df = parse_report_lines(
            create_df(spark, "csv_line string", *[(line,) for line in self.BROKEN])
        )
        assert_same_rows(
            parsed_df,
            [
                (line, False, *[None] * 9, reason)
                for line, reason in self.BROKEN.items()
            ],
        )

    def test_strips_quotes_and_preserves_whitespace(self, spark):
        line = '"2024-02-29", K ,"","-9999999999.9",007,,-0,1,"2"'
        expected_values = (
            day("2024-02-29"),
            " K ",
            None,
            Decimal("-9999999999.90"),
            7,
            None,
            0,
            1,
            2,
        )
        parsed_df = parse_report_lines(create_df(spark, "csv_line string", (line,)))
        assert_same_rows(parsed_df, [(line, True, *expected_values, None)])

    @pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
    def test_every_line_is_stored_as_accepted_or_rejected(
        self, request, spark, tables, tmp_path
    ):
        data_dir = request.getfixturevalue(tables)
        lines = Warehouse(spark, data_dir).ad_report_lines
        result_df = ad_reports.load_report_lines(lines, str(tmp_path))
        accepted_df = read_table(spark, str(tmp_path), ad_reports.ACCEPTED_TABLE)
        rejected_df = read_table(spark, str(tmp_path), ad_reports.REJECTED_TABLE)
        assert_matches_sql(
            accepted_df.drop("file_name"),
            data_dir,
            load_sql_definition("accepted_report_lines"),
        )
        assert_same_rows(
            rejected_df.drop("reject_reason"),
            lines.join(accepted_df, "line_id", "left_anti"),
        )
        assert (result_df.count(), result_df.where("accepted").count()) == (
            lines.count(),
            accepted_df.count(),
        )

    def test_merge_handles_out_of_order_batches_and_is_idempotent(
        self, spark, awkward, tmp_path
    ):
        warehouse = Warehouse(spark, awkward)
        lines = warehouse.ad_report_lines
        for received_day in (3, 1, 2):
            batch = lines.where(F.day("received_at") == received_day)
            ad_reports.merge_report_lines(warehouse.ads, batch, str(tmp_path))
        mtimes_before = get_file_mtimes(tmp_path)
        merged_table = ad_reports.merge_report_lines(
            warehouse.ads, lines, str(tmp_path)
        )
        assert get_file_mtimes(tmp_path) == mtimes_before
        assert_matches_sql(
            merged_table.read().drop("received_at"),
            awkward,
            load_sql_definition("ad_performance_upsert"),
        )


class TestDailyProfit:
    @pytest.fixture
    def deliveries(self, spark, awkward):
        return split_batches_by_date(
            Warehouse(spark, awkward), [day("2024-07-09"), day("2025-06-30"), date.max]
        )

    def test_resume_after_failure_matches_full_recompute(
        self, spark, awkward, deliveries, tmp_path, monkeypatch
    ):
        def fail_upsert(*_):
            raise OSError("stopped before the days were stored")

        assert DailyProfit(spark, str(tmp_path)).catch_up(deliveries[:1]) == [1]
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(KeyedTable, "upsert", fail_upsert)
            DailyProfit(spark, str(tmp_path)).catch_up(deliveries)

        resumed_job = DailyProfit(spark, str(tmp_path))
        assert resumed_job.catch_up(deliveries) == [2, 3]
        mtimes_before = get_file_mtimes(tmp_path)
        assert not resumed_job.apply(2, deliveries[1])
        assert get_file_mtimes(tmp_path) == mtimes_before
        daily_metrics_sql = load_sql_definition("daily_business_metrics")
        full_recompute_sql = f"SELECT date_day, net_revenue, contribution_profit FROM ({daily_metrics_sql})"
        assert_matches_sql(resumed_job.read(), awkward, full_recompute_sql)

    def test_handles_out_of_order_and_duplicate_rows_across_batches(
        self, spark, awkward, tmp_path
    ):
        daily_profit = DailyProfit(spark, str(tmp_path / "output"))
        for batch_index in range(3):
            rows = {
                table: rows[batch_index::3]
                for table, rows in generate_edge_case_tables().items()
            }
            daily_profit.apply(
                batch_index + 1,
                Warehouse(spark, write_tables(tmp_path / str(batch_index), rows)),
            )
        daily_metrics_sql = load_sql_definition("daily_business_metrics")
        assert_matches_sql(
            daily_profit.read(),
            awkward,
            f"SELECT date_day, net_revenue, contribution_profit FROM ({daily_metrics_sql})",
        )

    def test_rejects_gap_in_batch_sequence(self, spark, deliveries, tmp_path):
        with pytest.raises(ValueError, match="delivery 1 must be applied"):
            DailyProfit(spark, str(tmp_path)).apply(2, deliveries[1])


def test_quarantine_split_is_lossless_and_idempotent(spark, awkward, tmp_path):
    first_output = tmp_path / "first"
    second_output = tmp_path / "second"
    quarantine.quarantine_facts(spark, awkward, str(first_output))
    for table in quarantine.ORDER_TABLES:
        valid_df = spark.read.parquet(
            str(first_output / quarantine.CLEAN / f"{table}.parquet")
        )
        quarantined_df = spark.read.parquet(
            str(first_output / quarantine.REMOVED / f"{table}.parquet")
        )
        assert valid_df.schema == SCHEMAS[table]
        assert_same_rows(
            valid_df.union(quarantined_df.drop("reason")),
            read_table(spark, awkward, table),
        )

    append_table_file(
        first_output / quarantine.CLEAN,
        "dim_customers",
        generate_edge_case_tables()["dim_customers"],
    )
    quarantine.quarantine_facts(
        spark, str(first_output / quarantine.CLEAN), str(second_output)
    )
    assert quarantine.summarize_quarantine(spark, str(second_output)).isEmpty()


def test_quarantine_shuffles_only_keys_of_valid_rows(spark, tmp_path):
    rng = Random(0)
    sale = {"customer_id": "C", "order_id": "O", "order_item_id": "I"}
    fees = [
        {**sale, "fee_id": f"fee {n}", "fee_type": rng.randbytes(500).hex()}
        for n in range(2000)
    ]
    tables = dict.fromkeys(("dim_customers", "fact_orders", "fact_order_items"), [sale])
    tables["fact_amazon_fees"] = [*fees, fees[0], {"fee_id": "stray"}]
    source = write_tables(tmp_path / "source", tables)
    output = str(tmp_path / "output")
    with traffic(spark) as io_metrics:
        quarantine.quarantine_facts(spark, source, output)
    assert io_metrics["bytes_shuffled"] < 100 * len(fees)
    assert read_table(
        spark, f"{output}/{quarantine.CLEAN}", "fact_amazon_fees"
    ).count() == len(fees)
    summary_df = quarantine.summarize_quarantine(spark, output).drop("table_name")
    assert_same_rows(summary_df, [("fee 0", "repeat", 1), ("stray", "no_item", 1)])


def test_quarantine_keeps_valid_rows_on_hash_collision(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "_MOST_KEYS_TO_BROADCAST", 2)
    quarantine.quarantine_facts(spark, awkward, str(tmp_path))
    summary_df = quarantine.summarize_quarantine(spark, str(tmp_path))
    assert_matches_sql(summary_df, awkward, load_sql_definition("fact_quarantine"))


def test_update_customers_upserts_only_changed_rows(spark, tmp_path):
    source = write_tables(tmp_path / "source", generate_edge_case_tables())
    output = str(tmp_path / "output")
    derived_tables.update_customers(spark, source, output)
    assert derived_tables.update_customers(spark, source, output).versions() == [0]

    first_order_date = day("2024-07-09")
    append_table_file(
        source,
        "fact_orders",
        [
            {
                "order_id": "new",
                "customer_id": "newcomer",
                "order_date": first_order_date,
            }
        ],
    )
    customer_table = derived_tables.update_customers(spark, source, output)
    new_customer = (
        "newcomer",
        first_order_date,
        None,
        None,
        None,
        "one_time",
        "never_subscribed",
        "Deal Days 2024",
    )
    assert_same_rows(customer_table.written_by(1), [new_customer])
    assert_matches_sql(
        customer_table.read(), source, load_sql_definition("customer_dimension")
    )


def test_correct_order_headers_is_idempotent(spark, awkward, tmp_path):
    first_output = str(tmp_path / "first")
    second_output = str(tmp_path / "second")
    assert not derived_tables.correct_order_headers(
        spark, awkward, first_output
    ).isEmpty()
    stored_ids = read_table(spark, first_output, "fact_orders").select("order_id")
    assert_same_rows(
        stored_ids,
        read_table(spark, awkward, "fact_orders").select("order_id").distinct(),
    )

    append_table_file(
        first_output,
        "fact_order_items",
        generate_edge_case_tables()["fact_order_items"],
    )
    assert derived_tables.correct_order_headers(
        spark, first_output, second_output
    ).isEmpty()


def test_build_calendar_covers_date_range_and_rejects_reversed_range(
    spark, awkward, tmp_path
):
    sunday = day("2024-06-30")
    monday = day("2024-07-01")
    derived_tables.build_calendar(spark, awkward, str(tmp_path), sunday, monday)
    calendar_df = read_table(spark, str(tmp_path), "dim_calendar")
    assert_same_rows(
        calendar_df.select("date_day", "day_of_week", "is_weekend", "event_name"),
        [(sunday, 7, True, None), (monday, 1, False, "Shortage")],
    )
    with pytest.raises(ValueError, match="before its start"):
        derived_tables.build_calendar(spark, awkward, str(tmp_path), monday, sunday)
