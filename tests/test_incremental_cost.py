"""Test that a small incremental batch does not scan, shuffle or rewrite the full history."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import takewhile
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, xxhash64

from marginloom import Warehouse
from marginloom.jobs.daily_profit import DailyProfit
from marginloom.sources.keyed_table import KeyedTable
from marginloom.streaming.charges import RefundRestatement
from marginloom.streaming.line_ledger import LineLedger
from marginloom.streaming.orders import CustomerRevenue
from tests.comparing import assert_same_rows
from tests.tables import append_table_file, get_file_mtimes, write_tables

HISTORY_SIZE = 30_000


def generate_sales_tables(sale_ids):
    """Generate one order, order item and refund for each sale ID."""
    rows = [
        {
            **{
                key: f"{key} {sale_id}"
                for key in ("order_id", "order_item_id", "customer_id", "product_id")
            },
            **dict.fromkeys(("order_date", "refund_date"), "2025-01-01"),
            "refund_id": uuid4().hex,
            "net_revenue_before_refunds": 5,
            "refund_amount": 1,
        }
        for sale_id in sale_ids
    ]
    return dict.fromkeys(("fact_orders", "fact_order_items", "fact_refunds"), rows)


@pytest.fixture
def touching_little(spark, configure):
    """Return a context manager asserting that its stages read and shuffle only a small fraction of the history."""
    # Shrink Parquet pages so the page-to-table size ratio resembles production.
    configure({"parquet.page.row.count.limit": 100})
    jvm_sc = spark.sparkContext._jsc.sc()

    def iter_stages_latest_first():
        jvm_sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    @contextmanager
    def assert_bounded_io():
        baseline_stage_id = next(iter_stages_latest_first()).stageId()
        yield
        stages = takewhile(
            lambda stage: stage.stageId() > baseline_stage_id,
            iter_stages_latest_first(),
        )
        input_records, shuffle_records = map(
            sum,
            zip(
                *[
                    (stage.inputRecords(), stage.shuffleWriteRecords())
                    for stage in stages
                ]
            ),
        )
        assert 0 < input_records < HISTORY_SIZE / 4 and shuffle_records < 300

    return assert_bounded_io


def test_incremental_batch_avoids_full_scan(spark, tmp_path, touching_little):
    daily_profit = DailyProfit(spark, str(tmp_path / "output"))
    daily_profit.apply(
        1,
        Warehouse(
            spark,
            write_tables(
                tmp_path / "large", generate_sales_tables(range(HISTORY_SIZE))
            ),
        ),
    )
    small_batch_dir = write_tables(
        tmp_path / "tiny",
        generate_sales_tables([-1])
        | {"fact_refunds": generate_sales_tables([7])["fact_refunds"]},
    )
    with touching_little():
        daily_profit.apply(2, Warehouse(spark, small_batch_dir))
    assert daily_profit.read().first().net_revenue == 4 * (HISTORY_SIZE + 1)


@pytest.mark.parametrize("live_table", [RefundRestatement, CustomerRevenue, LineLedger])
def test_micro_batch_after_restart_avoids_full_scan(
    spark, tmp_path, touching_little, live_table
):
    source = write_tables(
        tmp_path / "source", generate_sales_tables(range(HISTORY_SIZE))
    )
    output = tmp_path / "output"
    live_table(spark, source, str(output)).catch_up()
    lookup_mtimes = get_file_mtimes(output / "sold_items.parquet")
    for table, rows in generate_sales_tables([7, -1]).items():
        append_table_file(source, table, rows)
    restarted_stream = live_table(spark, source, str(output))
    with touching_little():
        restarted_stream.start().awaitTermination()
    assert 1 <= restarted_stream.table.written_by(1).count() <= 2
    assert get_file_mtimes(output / "sold_items.parquet") == lookup_mtimes


def test_small_upserts_are_merged_without_full_table_rewrite(
    spark, tmp_path, touching_little
):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=3)
    table.upsert(spark.range(HISTORY_SIZE).withColumn("value", xxhash64("id")))
    with touching_little():
        for key in range(5):
            update_df = spark.range(key, key + 1, numPartitions=1).withColumn(
                "value", -col("id")
            )
            table.upsert(update_df, delete_if=col("id") == 0)
            table.expire_own_versions()
        assert_same_rows(table.read_keys(spark.range(-1, 3)), [(1, -1), (2, -2)])
    assert (
        tmp_path / "snapshots"
    ).exists() and table.read().count() == HISTORY_SIZE - 1
