"""Run every query on realistic, edge-case and empty tables.

Queries with reference SQL must return the same columns, types and rows as DuckDB. The rest are only
smoke-tested here; their results are covered by dedicated tests.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from creasebook import catalog
from tests.builders import MANY_TASKS_CONFIG
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = catalog.get_all_queries()

SQL = {
    name: sql
    for package in catalog.PACKAGES
    if find_spec(f"creasebook.{package}.sql")
    for name in catalog.get_package_queries(package)
    if (
        sql := getattr(
            import_module(f"creasebook.{package}.sql"), f"{name.upper()}_SQL", None
        )
    )
}

ORDERED_QUERIES = """
    aggressive_batters anchor_batters hard_hitters boundary_share_hitters economical_bowlers
    wicket_taking_bowlers all_rounders all_rounders_combined_rank boundaries_by_team
    dot_balls_by_team top_extras_bowlers runs_by_venue venue_runs_by_year wicketkeepers
    partnership_breakers pressure_bowlers chase_finishers
""".split()


def check(spark, name, data_dir, is_empty):
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result)
    )
    if name in SQL:
        assert_matches_sql(result, data_dir, SQL[name], name in ORDERED_QUERIES)
    else:
        assert (result.collect() == []) == is_empty


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def outcomes(request, spark):
    """Check all selected queries and return the futures keyed by query name.

    The checks run concurrently because each spends most of its time waiting on Spark.
    """
    session = spark.newSession()
    if request.param == "odd_dir":
        for key, value in MANY_TASKS_CONFIG.items():
            session.conf.set(key, value)
    data_dir = request.getfixturevalue(request.param)
    is_empty = request.param == "empty_dir"
    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, session, name, data_dir, is_empty)
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()
