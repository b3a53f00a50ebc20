"""Tests for physical query plans and their behaviour under data skew."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from marginloom.operators import calendar, lines
from marginloom.operators.relational import join_lookup
from marginloom.plans import PLANS
from marginloom.warehouse import SEMANTIC_VIEWS
from tests.comparing import assert_same_rows
from tests.tables import day, create_df, make_records, create_raw_table_df, write_tables
from tests.traffic import traffic


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [*SEMANTIC_VIEWS, "price_order_items", "event_impact", "missed_renewals"]
)
def test_plans_use_only_equi_joins_without_forced_broadcasts(
    spark, awkward, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition",
        plan_of(PLANS[name](spark, awkward)),
    )


@pytest.mark.parametrize(
    "name", [*SEMANTIC_VIEWS, "fee_variance", "data_contract_checks"]
)
def test_orders_and_items_are_not_broadcast_despite_small_size_estimates(
    spark, awkward, capsys, name
):
    PLANS[name](spark, awkward).explain()
    assert not re.search(
        "BroadcastHashJoin .*order_(item_)?id", capsys.readouterr().out
    )


def test_fees_table_is_scanned_once_with_column_pruning(spark, awkward, plan_of):
    scans = re.findall(
        r"ReadSchema: struct<(.*fee_.*)>", plan_of(PLANS["monthly_pnl"](spark, awkward))
    )
    assert scans == ["order_item_id:string,fee_amount:decimal(12,2)"]


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("kpi_snapshot", "GreaterThanOrEqual(order_date,2025-01-01)"),
        ("latest_days", "GreaterThanOrEqual(order_date,202"),
        ("latest_days", "GreaterThanOrEqual(date_day,202"),
        ("margin_bridge", "GreaterThanOrEqual(order_date,2024-01-01)"),
        ("check_growth_vs_margin", "LessThanOrEqual(order_date,2025-12-31)"),
        ("retention_matrix", "LessThan(first_order_date,2025-07-01)"),
        ("subscription_revenue", "EqualTo(is_subscription_order,true)"),
    ],
)
def test_order_filters_are_pushed_down_to_scan(
    spark, awkward, plan_of, name, condition
):
    assert condition in plan_of(PLANS[name](spark, awkward))


def test_integrity_checks_read_each_table_once(spark, awkward, plan_of):
    scans = re.findall(
        r"Location: .*/(\w+)\.parquet",
        plan_of(PLANS["data_contract_checks"](spark, awkward)),
    )
    assert sorted(scans) == [
        "dim_customers",
        "dim_products",
        "fact_order_items",
        "fact_orders",
    ]


def test_publishing_reads_fees_once_for_all_views(spark, tmp_path):
    sale = {
        "order_id": "O",
        "order_item_id": "I",
        "order_date": "2025-01-01",
        "fee_amount": 1,
    }
    tables = {
        "fact_orders": [sale],
        "fact_order_items": [sale],
        "fact_amazon_fees": [sale] * 10_000,
    }
    source_dir = write_tables(tmp_path / "source", tables)
    output_dir = tmp_path / "views"
    with traffic(spark) as metrics:
        PLANS["published_views"](spark, source_dir, str(output_dir))
    assert 10_000 <= metrics["rows_read"] < 11_000
    for view in ("order_item_economics", "daily_business_metrics"):
        assert (
            spark.read.parquet(str(output_dir / f"{view}.parquet")).first().amazon_fees
            == 10_000
        )


def test_open_ended_event_is_not_exploded_into_daily_rows(spark):
    date_ranges = [
        ("2024-07-01", "2024-07-02"),
        ("2021-03-05", "2031-01-09"),
        ("2024-01-01", "9999-12-31"),
    ]
    rows = [
        (f"E{index}", f"E{index}", *date_range)
        for index, date_range in enumerate(date_ranges)
    ]
    events_df = create_raw_table_df(
        spark,
        "dim_events",
        make_records("event_id event_name start_date end_date", *rows),
    )
    assert (
        sum(lookup_df.count() for lookup_df in calendar.build_event_lookups(events_df))
        < 8000
    )

    dates = [day("2020-01-01") + timedelta(offset) for offset in range(5000)] + [
        day("9999-12-31")
    ]
    expected = [
        (
            date,
            next((row[0] for row in rows if day(row[2]) <= date <= day(row[3])), None),
        )
        for date in dates
    ]
    assert_same_rows(
        calendar.with_event(
            create_df(spark, "at date", *zip(dates)), "at", events_df
        ).drop("event_type"),
        expected,
    )


def test_join_lookup_allows_aqe_skew_join_optimization(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(0, 200_000, 1, 16).withColumn("key", skewed_key)
    counts_df = skewed_df.groupBy("key").count()
    joined_df = (
        join_lookup(skewed_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def replicate_items_and_orders(spark, num_copies):
    row = {
        "order_item_id": "I",
        "order_id": "O",
        "quantity": 1,
        "gross_revenue": "0.03",
    }
    copy_index = explode(sequence(lit(1), lit(num_copies)))
    dfs = (
        create_raw_table_df(spark, table, [row])
        for table in ("fact_order_items", "fact_orders")
    )
    return [df.withColumn("copy", copy_index).drop("copy") for df in dfs]


def test_duplicate_key_fan_out_is_balanced_across_partitions(spark):
    empty_charges_df = lines.item_charges(
        *[
            create_raw_table_df(spark, f"fact_{name}", [])
            for name in ("refunds", "amazon_fees", "cogs")
        ]
    )
    economics_df = lines.order_item_economics(
        *replicate_items_and_orders(spark, 2000), empty_charges_df
    )
    partition_sizes = [
        row["count"]
        for row in economics_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 2000
    assert (
        max(partition_sizes)
        < 3 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )


def test_duplicate_orders_and_items_are_aggregated_without_join_fan_out(spark):
    items_df, orders_df = replicate_items_and_orders(spark, 10**5)
    for compute_economics in (lines.order_economics, lines.line_economics):
        (row,) = compute_economics(lines.item_economics(items_df), orders_df).collect()
        assert (row.units, row.gross_revenue_cents) == (10**10, 3 * 10**10)
