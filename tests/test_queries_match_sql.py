"""Tests that every query with a SQL equivalent matches DuckDB on the same tables and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, physical_plan
from tillsight.plans.catalogue import discover_queries
from tillsight.plans.statements import find_sql_files, build_sql

QUERIES = discover_queries()
AREA_BY_QUERY = {
    name: path.parent.name for name, path in find_sql_files().items() if name in QUERIES
}

# Joins without equi-join keys, row-at-a-time Python UDFs, and exact percentiles that collect all values in one task.
UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|partial_percentile\("
)


@pytest.mark.parametrize("area", sorted(set(AREA_BY_QUERY.values())))
def test_queries_match_reference_sql(spark, any_data, area, subtests):
    def check_query(name: str) -> None:
        result = QUERIES[name](spark, any_data)
        assert not UNSCALABLE_OPERATORS.search(physical_plan(result))
        assert_matches_sql(result, any_data, build_sql(name))

    # Run queries concurrently, since each uses only one core on tables this small.
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(check_query, name)
            for name in AREA_BY_QUERY
            if AREA_BY_QUERY[name] == area
        }
    for name, future in futures.items():
        with subtests.test(name):
            future.result()
