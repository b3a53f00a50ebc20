"""Test that every plan with a SQL definition matches it on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from marginloom.plans import PLANS
from marginloom.plans.definitions import load_sql_definition, has_sql_definition
from tests.comparing import assert_matches_sql

PLANS_WITH_SQL = [name for name in PLANS if has_sql_definition(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Yield a comparison future per selected plan. They run concurrently because no single plan uses all cores."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    plan_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def assert_plan_matches_sql(name):
        assert_matches_sql(
            PLANS[name](spark, data_dir), data_dir, load_sql_definition(name)
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(assert_plan_matches_sql, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql(comparisons, name):
    comparisons[name].result()
