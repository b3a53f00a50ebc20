"""Month-end close: write a statement that reconciles booked profit with reported profit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.operators import closing
from marginloom.sources.parquet import write_table
from marginloom.sources.scratch import checkpoint, staged
from marginloom.warehouse import Warehouse


def close_months(warehouse: Warehouse, output: str) -> DataFrame:
    """Write and return `monthly_statement`. Raise without overwriting it if any month fails to reconcile."""
    with staged(
        closing.build_dated_sales_lines(warehouse.items, warehouse.orders).drop(
            "product_id"
        )
    ) as lines_df:
        statement_df = checkpoint(
            closing.month_end_close(
                lines_df,
                warehouse.refunds,
                warehouse.fees,
                warehouse.cogs,
                warehouse.ads,
            )
        )
    reconciliation_df = statement_df.select(
        "month", closing.unexplained_profit().alias("gap")
    )
    if mismatch := reconciliation_df.where("NOT gap <=> 0").first():
        raise ValueError(
            f"{mismatch.month:%B %Y} does not reconcile: {mismatch.gap} is unexplained"
        )
    return write_table(statement_df, output, "monthly_statement")
