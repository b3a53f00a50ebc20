"""Tests for the store build, SQL views, dashboard export, refresh job and recommended actions."""

from __future__ import annotations

import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from marginloom.jobs import catalog, dashboard, refresh, store
from marginloom.jobs.read_only_sql import run_query
from marginloom.operators import insights, products
from marginloom.plans import PLANS, publishing
from marginloom.plans.definitions import load_sql_definition
from marginloom.sources.parquet import read_table, write_table
from marginloom.sources.schemas import SCHEMAS, STORE_TABLES, TEXT
from marginloom.warehouse import SEMANTIC_VIEWS, Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import append_table_file, get_file_mtimes, create_df, write_tables
from tests.traffic import traffic


def test_store_overwrites_previous_build_and_preserves_values_except_empty_strings(
    spark, awkward, tmp_path
):
    write_tables(tmp_path, generate_edge_case_tables(seed=1))
    profile_df = publishing.warehouse_build(spark, awkward, str(tmp_path))

    expected_profile = []
    for table in STORE_TABLES:
        _, source_rows = run_sql(awkward, f"FROM {table}")
        expected_rows = [
            [None if value == "" else value for value in row] for row in source_rows
        ]
        assert_same_rows(spark.table(f"raw_{table}"), expected_rows)
        for field, values in zip(
            SCHEMAS[table], zip(*expected_rows, strict=True), strict=True
        ):
            total_length = (
                sum(len(value or "") for value in values)
                if field.dataType == TEXT
                else None
            )
            expected_profile.append(
                (table, field.name, len(values), values.count(None), total_length)
            )
    assert_same_rows(profile_df, expected_profile)


def test_store_compresses_staged_csv(spark, tmp_path):
    fees = [
        {"fee_id": f"fee {n}", "fee_type": "other_marketplace_fee"}
        for n in range(20_000)
    ]
    source_dir = write_tables(tmp_path / "source", {"fact_amazon_fees": fees})
    store_dir = str(tmp_path / "store")
    with traffic(spark) as metrics:
        store.build_store(spark, source_dir, store_dir)
    assert 0 < metrics["bytes_written"] < 15 * len(fees)
    assert read_table(spark, store_dir, "fact_amazon_fees").count() == len(fees)


def test_store_casts_string_columns_to_schema_types(spark, awkward, tmp_path):
    source_dir = str(tmp_path / "source")
    store_dir = str(tmp_path / "store")
    write_tables(Path(source_dir), {})
    typed_df = read_table(spark, awkward, "fact_cogs")
    write_table(
        typed_df.select([col(name).cast("string") for name in typed_df.columns]),
        source_dir,
        "fact_cogs",
    )
    store.build_store(spark, source_dir, store_dir)
    assert_same_rows(read_table(spark, store_dir, "fact_cogs"), typed_df)


def test_store_partitioned_by_day_enables_partition_pruning(spark, tmp_path, capsys):
    orders = [
        {"order_id": "O1", "order_date": "2024-05-01"},
        {"order_id": "O2", "order_date": "2025-05-01"},
    ]
    source_dir = write_tables(tmp_path / "source", {"fact_orders": orders})
    store_dir = str(tmp_path / "store")
    store.build_store(spark, source_dir, store_dir, by_day=True)
    assert_same_rows(
        read_table(spark, store_dir, "fact_orders"),
        read_table(spark, source_dir, "fact_orders"),
    )
    PLANS["kpi_snapshot"](spark, store_dir).explain("formatted")
    assert re.search(
        "PartitionFilters: .*order_date.* >= 2025-01-01", capsys.readouterr().out
    )


def test_failed_csv_load_preserves_existing_table(spark, tmp_path):
    append_table_file(tmp_path, "dim_customers", [{"customer_id": "A"}])
    # Synthetic row that is deliberately malformed.
    (tmp_path / "customers.csv").write_text("B,yesterday,,,one_time\n")
    with pytest.raises(Exception, match="Malformed"):
        store.load_csv(
            spark, str(tmp_path / "customers.csv"), str(tmp_path), "dim_customers"
        )
    assert read_table(spark, str(tmp_path), "dim_customers").first().customer_id == "A"


@pytest.fixture(scope="class")
def listing(spark, empty, awkward):
    catalog.register_views(spark, empty)
    return publishing.semantic_catalog(spark, awkward)


@pytest.mark.usefixtures("listing")
class TestCatalog:
    def test_lists_latest_registered_views_with_row_counts(
        self, spark, awkward, listing
    ):
        statements = {("raw", table): f"FROM {table}" for table in STORE_TABLES}
        statements |= {
            ("analytics", view): load_sql_definition(view) for view in SEMANTIC_VIEWS
        }
        expected = [
            (*view, len(run_sql(awkward, sql)[1])) for view, sql in statements.items()
        ]
        assert_same_rows(listing, expected)
        registered_views = {view.name for view in spark.catalog.listTables()}
        assert registered_views >= {
            "raw_ad_report_lines",
            *("_".join(view) for view in statements),
        }

    def test_query_supports_qualified_names_comments_and_trailing_semicolon(
        self, spark
    ):
        statement = """
            WITH days AS (SELECT * FROM analytics.daily_business_metrics)  -- it's a comment
            SELECT date_day::string, 'raw.dim_events;' FROM days ORDER BY 1 DESC;  -- the end
        """
        dates, literals = zip(*run_query(spark, statement).collect(), strict=True)
        assert list(dates) == sorted(dates, reverse=True)
        assert set(literals) == {"raw.dim_events;"}

    def test_views_can_be_listed_and_described(self, spark):
        for statement in ("SHOW TABLES", "show all tables;"):
            assert "analytics_customer_value" in [
                row.tableName for row in run_query(spark, statement).collect()
            ]
        for statement in (
            "DESCRIBE raw.fact_orders",
            "DESC `raw`.`fact_orders`",
            "SHOW COLUMNS IN raw.fact_orders",
        ):
            assert [row[0] for row in run_query(spark, statement).collect()] == SCHEMAS[
                "fact_orders"
            ].names

    @pytest.mark.parametrize(
        ("statement", "report"),
        [
            ("SELECT * FROM raw.dim_calendar", "calendar_dimension"),
            (
                "SELECT * FROM raw.fact_customer_acquisition",
                "allocate_acquisition_cost",
            ),
            (
                "SELECT DISTINCT order_id, customer_id, order_date, new_vs_returning FROM model.fact_orders",
                "classify_orders",
            ),
        ],
    )
    def test_derived_tables_and_columns_do_not_require_materialization(
        self, spark, awkward, statement, report
    ):
        assert_matches_sql(
            run_query(spark, statement), awkward, load_sql_definition(report)
        )

    def test_alias_matching_layer_name_is_not_rewritten(self, spark):
        assert (
            run_query(spark, "SELECT raw.event_id FROM raw.dim_events AS raw").count()
            == 8
        )

    @pytest.mark.parametrize(
        "statement",
        [
            "DROP VIEW raw.dim_events",
            "SET spark.sql.ansi.enabled = false",
            "SELECT 1; DROP VIEW raw.dim_events",
            "WITH one AS (SELECT 1) INSERT INTO raw.dim_events SELECT * FROM raw.dim_events",
            "FROM raw.dim_events INSERT INTO raw.dim_events SELECT *",
            "SELECT 1) INSERT INTO raw.dim_events (SELECT * FROM raw.dim_events",
            "CACHE TABLE raw.dim_events",
            "EXECUTE IMMEDIATE 'DROP VIEW raw_dim_events'",
            "SELECT java_method('java.lang.System', 'setProperty', 'a', 'b')",
            "WITH t AS (SELECT try_reflect('java.lang.Math', 'random') AS r) SELECT (SELECT max(r) FROM t)",
            "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'random')",
            "SELECT TRANSFORM(event_id) USING 'cat' FROM raw.dim_events",
        ],
    )
    def test_rejects_statements_that_are_not_read_only(self, spark, statement):
        with pytest.raises(ValueError, match="read-only"):
            run_query(spark, statement)
        assert spark.table("raw_dim_events").count() == 8


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_profile_reports_exact_null_counts_and_approximate_distinct_counts(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    profile = {
        row[:3]: row for row in publishing.catalog_profile(spark, data_dir).collect()
    }
    assert profile["raw", "fact_cogs", "unit_cost"].data_type == "decimal(12,2)"
    statements = {("raw", table): f"FROM {table}" for table in STORE_TABLES}
    statements |= {
        ("analytics", view): load_sql_definition(view) for view in SEMANTIC_VIEWS
    }
    for view, statement in statements.items():
        columns, rows = run_sql(data_dir, statement)
        for index, column in enumerate(columns):
            stats = profile.pop((*view, column))
            values = [row[index] for row in rows]
            expected_distinct = pytest.approx(len(set(values) - {None}), rel=0.05)
            assert (stats.position, stats.null_count) == (index + 1, values.count(None))
            assert stats.distinct_values == (
                None if stats.data_type == "double" else expected_distinct
            )
    assert not profile


def test_star_schema_preserves_rows_and_analytics_views(spark, awkward, tmp_path):
    write_tables(tmp_path, generate_edge_case_tables(seed=1))
    source_mtimes = get_file_mtimes(awkward)
    store.build_star_schema(spark, awkward, str(tmp_path))
    assert get_file_mtimes(awkward) == source_mtimes
    for table in STORE_TABLES:
        assert_matches_sql(
            spark.table(f"raw_{table}").select(SCHEMAS[table].names),
            awkward,
            f"FROM {table}",
        )
    assert "acquisition_event" in spark.table("raw_dim_customers").columns
    for view in ("order_item_economics", "customer_value"):
        assert_matches_sql(
            spark.table(f"analytics_{view}"), awkward, load_sql_definition(view)
        )


def test_extra_order_and_customer_columns_propagate_to_sql_views(
    spark, awkward, tmp_path
):
    for table in STORE_TABLES:
        df = read_table(spark, awkward, table).withColumn("region", lit(table))
        write_table(df, str(tmp_path), table)
    catalog.register_views(spark, str(tmp_path))
    assert spark.table("analytics_order_item_economics").first().region == "fact_orders"
    assert spark.table("analytics_customer_value").first().region == "dim_customers"


def test_reports_run_on_materialized_views_without_fact_tables(
    spark, awkward, tmp_path
):
    catalog.materialize_views(spark, awkward, str(tmp_path))
    warehouse = Warehouse(
        spark, str(tmp_path), catalog.read_tables(spark, str(tmp_path))
    )
    assert_matches_sql(
        products.margin_diagnosis(warehouse.product_days),
        awkward,
        load_sql_definition("margin_diagnosis"),
    )


def test_materialized_views_preserve_duplicate_items_and_orders(spark, tmp_path):
    tables = generate_edge_case_tables()
    for index, (item_copies, order_copies) in enumerate(
        [(2, 3), (2, 20), (20, 3), (20, 20)]
    ):
        ids = {"order_id": f"copied {index}", "order_item_id": f"copied {index}"}
        tables["fact_order_items"] += [
            tables["fact_order_items"][0] | ids
        ] * item_copies
        tables["fact_orders"] += [tables["fact_orders"][0] | ids] * order_copies
    source_dir = write_tables(tmp_path / "source", tables)
    for view, df in catalog.materialize_views(
        spark, source_dir, str(tmp_path / "views")
    ).items():
        assert_matches_sql(df, source_dir, load_sql_definition(view))


def test_dashboard_export_includes_all_columns_and_overwrites_previous_file(
    spark, awkward, tmp_path
):
    path = tmp_path / "dashboard.json"
    path.write_text("an earlier export")
    publishing.dashboard_export(spark, awkward, str(path), brand="Pföten")

    document = json.loads(path.read_text("utf-8"))
    assert list(document) == ["meta", "snapshot", *dashboard.SECTIONS]
    assert document["meta"] == {
        "brand": "Pföten",
        "period": "2024-01-01 / 2025-12-31",
        "currency": "USD",
    }
    columns, (kpi_values,) = run_sql(awkward, load_sql_definition("kpi_snapshot"))
    assert document["snapshot"] == pytest.approx(
        dict(zip(columns, map(float, kpi_values), strict=True))
    )
    for section, report in (
        ("products", "product_scorecard"),
        ("campaigns", "campaign_ranking"),
    ):
        columns, _ = run_sql(awkward, load_sql_definition(report))
        assert all(list(record) == columns for record in document[section])
    assert None in [event["description"] for event in document["events"]]


def test_refresh_resumes_after_failure_and_restarts_on_new_data(
    spark, tmp_path, monkeypatch
):
    def fail_export(*_):
        raise OSError("the export was interrupted")

    source_dir = write_tables(tmp_path / "source", generate_edge_case_tables())
    job = refresh.RefreshJob(spark, source_dir, str(tmp_path / "output"))
    assert job.run(stop_after="build") == ["build"]
    store_mtimes = get_file_mtimes(job.store)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(refresh, "export_dashboard", fail_export)
        job.run()
    assert job.run() == ["export"]
    assert job.run() == []
    Path(job.dashboard).unlink()
    assert job.run() == ["export"]
    assert get_file_mtimes(job.store) == store_mtimes

    def get_expected_rows(report):
        return run_sql(job.store, load_sql_definition(report))[1]

    section_counts = Counter(row[0] for row in get_expected_rows("dashboard_export"))
    assert_same_rows(
        job.summary(),
        [("build", *row, True) for row in get_expected_rows("table_row_counts")]
        + [("validate", *row) for row in get_expected_rows("validation_verdicts")]
        + [
            ("export", section, section_counts[section], True)
            for section in dashboard.SECTIONS
        ],
    )

    append_table_file(
        source_dir, "fact_orders", [{"order_id": "new", "order_date": "2025-01-01"}]
    )
    assert job.run(stop_after="build") == ["build"]
    assert (
        read_table(spark, job.store, "fact_orders").where("order_id = 'new'").count()
        == 1
    )


def test_refresh_returns_complete_summary_for_empty_tables(spark, empty):
    stage_counts = Counter(
        row.stage for row in publishing.full_refresh(spark, empty).dropna().collect()
    )
    assert stage_counts == {"build": 11, "validate": 19, "export": 8}


def test_actions_are_ranked_by_profit_at_stake(spark):
    amount_cols = (
        "gross_revenue",
        "net_revenue",
        "contribution_profit",
        "refunds",
        "ad_spend",
    )
    product_days_df = create_df(
        spark,
        "product_id string, date_day date, "
        + ", ".join(f"{name} decimal(22,2)" for name in amount_cols),
        ("thinning", "2024-05-01", 1000, 1000, 300, 0, 0),
        ("thinning", "2025-05-01", 2000, 2000, 200, 0, 0),
        ("faulty", "2025-05-01", 1000, 600, 0, 400, 0),
        ("given away", "2025-05-01", 0, 0, -25, 0, 0),
    )
    product_names = {"thinning": "Bed", "faulty": "Lead", "given away": "Ball"}
    products_df = create_df(
        spark, "product_id string, product_name string", *product_names.items()
    )
    weekly_df = create_df(
        spark,
        "campaign_id string, campaign_name string, ad_spend decimal(22,2), new_customers long",
        ("bursty", "Burst", 1000, 100),
        ("bursty", "Burst", 6000, 200),
        ("won one", "Thin", 9000, 1),
        ("won nobody", "Void", 9000, 0),
    )
    campaigns_df = create_df(
        spark,
        "campaign_id string, campaign_name string, customers long, cac double, ltp double, ltp_to_cac double",
        ("losing", "Wide", 10, 50.0, 30.0, 0.6),
        ("paying", "Narrow", 10, 50.0, 50.0, 1.0),
    )
    ltp_df = create_df(
        spark,
        "acquisition_channel string, customer_type string, lifetime_profit decimal(22,2)",
        *[("Video", "one_time", 10), ("Video", "subscriber", 90)],
        *[("Search", "subscriber", 90)] * 2,
    )
    actions = insights.recommend_actions(
        product_days_df, products_df, weekly_df, campaigns_df, ltp_df
    ).collect()
    assert [
        (row.priority, row.action, row.subject_id, row.profit_at_stake)
        for row in actions
    ] == [
        (1, "cap_spend", "won nobody", 9000),
        (2, "cap_spend", "won one", 8990),
        (3, "cap_spend", "bursty", 4000),
        (4, "restore_margin", "thinning", 400),
        (5, "reduce_refunds", "faulty", 300),
        (6, "rework_campaign", "losing", 200),
        (7, "win_subscribers", "Video", 40),
        (8, "restore_margin", "given away", 25),
    ]
    assert actions[2].recommendation == "Keep the weekly spend of Burst under 5,200."


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_actions_have_consecutive_priorities_and_no_nulls(request, spark, tables):
    actions = publishing.recommended_actions(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert [row.priority for row in actions] == list(range(1, len(actions) + 1))
    assert all(None not in tuple(row) for row in actions)
