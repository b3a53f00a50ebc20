"""Collect input, shuffle and output metrics for the Spark stages run by a block of code."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter of `rows_read`, `bytes_shuffled` and `bytes_written`, populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages_latest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    metrics = Counter()
    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_latest_first()), -1
    )
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, iter_stages_latest_first()
    ):
        metrics.update(
            rows_read=stage.inputRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
            bytes_written=stage.outputBytes(),
        )
