"""Test the CLI using the shared test SparkSession."""

from __future__ import annotations

import json

import pytest

from marginloom.cli import main
from marginloom.plans import PLANS
from marginloom.streaming.orders import DailySales
from tests.comparing import assert_same_rows
from tests.tables import day

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_plan(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(f"{name:30}{plan.__doc__}" in stdout for name, plan in PLANS.items())


def test_run_saves_report_for_given_period(spark, awkward, tmp_path):
    output_path = str(tmp_path / "days")
    period_args = ["--period", "2024-02-01", "2024-02-29"]
    assert (
        main(
            ["run", "calendar_dimension", awkward, *period_args, "--save", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 29


def test_sql_prints_query_result(awkward, capsys):
    assert main(["sql", awkward, "SELECT max(event_id) FROM raw.dim_events"]) == 0
    assert "E7" in capsys.readouterr().out


def test_load_casts_csv_to_table_schema(spark, tmp_path):
    (tmp_path / "customers.csv").write_bytes(b"A,2024-01-31,,,one_time\r\n")
    assert (
        main(
            [
                "load",
                "dim_customers",
                str(tmp_path),
                str(tmp_path / "customers.csv"),
                "--crlf",
            ]
        )
        == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "dim_customers.parquet"))
    assert_same_rows(loaded_df, [("A", day("2024-01-31"), None, None, "one_time")])


def test_validate_lists_failed_checks_and_returns_exit_code_1(empty, capsys):
    assert main(["validate", empty]) == 1
    captured = capsys.readouterr()
    assert len(captured.out.splitlines()) == 19
    assert "PASS unique_order_ids" in captured.out
    assert "14 of 19 checks failed: date_coverage, subscriber_ltv90" in captured.err


def test_validate_subjects_reports_each_failure_for_unknown_subjects(empty, capsys):
    subject_args = ["--seasonal-products", "P1", "P2", "--spike-week", "2024-01-08"]
    assert main(["validate-subjects", empty, *subject_args]) == 1
    captured = capsys.readouterr()
    assert captured.out.count("FAIL") == 9
    assert "P1 and P2 sell" in captured.out and "week of 2024-01-08" in captured.out
    assert "9 of 9 checks failed: refund_outlier" in captured.err


def test_write_job_requires_output_path(awkward, capsys):
    assert main(["run", "fact_quarantine", awkward]) == 2
    assert "give --output" in capsys.readouterr().err


def test_export_accepts_brand_and_period(empty, tmp_path):
    path = tmp_path / "site" / "data.json"
    assert (
        main(
            [
                "export",
                empty,
                str(path),
                "--brand",
                "Paws",
                "--period",
                "2026-01-01",
                "2026-03-31",
            ]
        )
        == 0
    )
    meta = json.loads(path.read_text())["meta"]
    assert (meta["brand"], meta["period"]) == ("Paws", "2026-01-01 / 2026-03-31")


def test_deliver_is_idempotent(awkward, tmp_path, capsys):
    for _ in range(2):
        assert main(["deliver", awkward, str(tmp_path), "--number", "1"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "delivery 1 applied",
        "delivery 1 was applied before",
    ]


def test_follow_stops_after_processing_available_data(spark, awkward, tmp_path):
    assert main(["follow", "daily_sales", awkward, str(tmp_path)]) == 0
    assert not DailySales(spark, awkward, str(tmp_path)).read().isEmpty()


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ([], "fact_refunds.parquet is missing"),
        (["--output", "anywhere"], "takes no --output"),
    ],
)
def test_usage_errors_print_message_and_return_exit_code_2(
    tmp_path, capsys, options, complaint
):
    assert main(["run", "cash_basis_refunds", str(tmp_path), *options]) == 2
    assert complaint in capsys.readouterr().err
