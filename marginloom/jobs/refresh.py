"""Resumable full refresh: build the store, validate it and export the dashboard."""

from __future__ import annotations

import logging
import posixpath
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marginloom.jobs.dashboard import (
    DEFAULT_BRAND,
    export_dashboard,
    read_section_lengths,
)
from marginloom.jobs.store import build_store, read_store_tables
from marginloom.jobs.validation import run_validation
from marginloom.operators.integrity import table_row_counts
from marginloom.operators.relational import union_by_name
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources import files
from marginloom.sources.parquet import (
    read_table,
    table_path,
    fingerprint_tables,
    write_table,
)
from marginloom.sources.schemas import STORE_TABLES
from marginloom.warehouse import Warehouse

STAGES = ("build", "validate", "export")

_REPORT_TABLE = "validation_report"
_log = logging.getLogger(__name__)


class RefreshJob:
    """Refreshes `store/`, `validation_report.parquet` and `dashboard.json` in one output folder.

    `progress.txt` there lists the finished stages under a fingerprint of the source files. A run
    skips those stages while the source is unchanged, and starts over once it is not.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        brand: str = DEFAULT_BRAND,
        period: Period = REPORTING_PERIOD,
    ) -> None:
        self.spark = spark
        self.source = source
        self.output = output
        self.brand = brand
        self.period = period
        self.store = posixpath.join(output, "store")
        self.dashboard = posixpath.join(output, "dashboard.json")
        self._progress = posixpath.join(output, "progress.txt")

    def run(self, stop_after: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including `stop_after`, and return their names.

        Failed checks are logged and persisted, but do not block the export.
        """
        fingerprint = fingerprint_tables(
            self.spark, self.source, STORE_TABLES, f"{self.brand} {self.period}"
        )
        completed_stages = self._finished_stages(fingerprint)
        pending_stages = list(
            STAGES[len(completed_stages) : STAGES.index(stop_after) + 1]
        )

        def record_progress() -> None:
            files.write_file(
                self.spark,
                self._progress,
                ["\n".join([fingerprint, *completed_stages])],
            )

        record_progress()
        with Warehouse.staged(self.spark, self.store) as warehouse:
            stage_runners = {
                "build": lambda: build_store(self.spark, self.source, self.store),
                "validate": lambda: self._validate(warehouse),
                "export": lambda: export_dashboard(
                    warehouse, self.dashboard, self.brand, self.period
                ),
            }
            for stage in pending_stages:
                stage_runners[stage]()
                completed_stages.append(stage)
                record_progress()
        return pending_stages

    def summary(self) -> DataFrame:
        """Summarize the outputs of a completed refresh as `stage`, `item`, `amount` and `ok`.

        Includes the row count of each table, the observed value of each check, and the length
        of each dashboard array.
        """
        ok = lit(True)
        report_df = read_table(self.spark, self.output, _REPORT_TABLE)
        stage_summaries = {
            "build": table_row_counts(read_store_tables(self.spark, self.store)).select(
                "*", ok
            ),
            "validate": report_df.select("check_name", "observed", "passed"),
            "export": read_section_lengths(self.spark, self.dashboard).select("*", ok),
        }
        return union_by_name(
            df.select(lit(stage), "*").toDF("stage", "item", "amount", "ok")
            for stage, df in stage_summaries.items()
        )

    def _finished_stages(self, fingerprint: str) -> list[str]:
        """Return the leading stages that completed for this fingerprint and whose outputs still exist."""
        recorded_fingerprint, *recorded_stages = (
            files.read_text(self.spark, self._progress) or ""
        ).split("\n")
        output_paths = {
            "build": [table_path(self.store, table) for table in STORE_TABLES],
            "validate": [table_path(self.output, _REPORT_TABLE)],
            "export": [self.dashboard],
        }

        def is_complete(stage: str) -> bool:
            return stage in recorded_stages and all(
                files.exists(self.spark, path) for path in output_paths[stage]
            )

        return (
            list(takewhile(is_complete, STAGES))
            if recorded_fingerprint == fingerprint
            else []
        )

    def _validate(self, warehouse: Warehouse) -> None:
        report_df = write_table(
            run_validation(warehouse, self.period), self.output, _REPORT_TABLE
        )
        for check in report_df.where(~col("passed")).collect():
            _log.warning("check %s failed: %s", check.check_name, check.message)
