"""Predefined reports and jobs. Each takes a SparkSession and a folder of tables and returns a DataFrame.

A plan applies operators to tables with the default settings. Plans that write data also take `output`,
which defaults to a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marginloom.plans import (
    advertising,
    calendar,
    checks,
    customers,
    ledger,
    models,
    products,
    profit,
    publishing,
    streams,
    subscriptions,
)

TOPICS = (
    profit,
    products,
    customers,
    advertising,
    subscriptions,
    calendar,
    ledger,
    checks,
    publishing,
    streams,
    models,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in TOPICS
    for name, plan in vars(module).items()
    if inspect.isfunction(plan) and plan.__module__ == module.__name__
}
