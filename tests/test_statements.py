"""Tests for each built-in query against its reference SQL on typical, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from storelens.queries.listing import all_queries
from storelens.queries.statements import list_sql_queries, load_sql
from tests.support import assert_matches_sql, get_physical_plan

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# Maps each scenario to its (Spark session, snapshot) fixture names.
SCENARIOS = {
    "chain": ("spark", "chain"),
    "awkward": ("spark", "awkward"),
    "shuffled": ("no_broadcasts", "awkward"),
    "empty": ("spark", "empty"),
}


def check(name, spark, folder):
    result_df = all_queries()[name](spark, folder)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if name in list_sql_queries():
        assert_matches_sql(result_df, folder, load_sql(name))
    else:
        result_df.toArrow()  # Only check that the query runs; its values are tested elsewhere


@pytest.fixture(scope="module")
def outcomes(request):
    """Yield futures for the selected cases, run concurrently because each uses only one core."""
    selected = (
        item for item in request.session.items if item.originalname == "test_query"
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["setting"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (name, setting): pool.submit(
            check, name, *map(request.getfixturevalue, SCENARIOS[setting])
        )
        for name, setting in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_queries())
@pytest.mark.parametrize("setting", SCENARIOS)
def test_query(outcomes, setting, name):
    outcomes[name, setting].result()


def test_every_sql_statement_has_registered_query():
    assert set(list_sql_queries()) <= set(all_queries())
