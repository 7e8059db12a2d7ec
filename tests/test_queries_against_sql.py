"""Check that every query with a SQL equivalent matches the DuckDB result.

Queries on tables this small spend most of their time waiting, so each test class runs its queries concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from supplyops.registry import get_all_queries
from supplyops.warehouse.dimensions import date_dimension
from tests.comparison import assert_same_rows, connect_duckdb, plan_of
from tests.conditions import nothing_is_small, settings
from tests.statements import SqlStatements

QUERIES = get_all_queries()
STATEMENTS = SqlStatements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]


def assert_agrees(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    plan = plan_of(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    )
    assert_same_rows(
        result_df, connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table()
    )


@contextmanager
def comparing(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Submit a comparison for each selected test in the requesting class, starting with the composite jobs."""
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            name: pool.submit(assert_agrees, spark, name, data_dir)
            for name in reversed(query_names)
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample_tables(request, spark, sample_dir):
    with comparing(request, spark, sample_dir) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_odd_rows(request, spark, odd_dir):
    non_utc_timezone = settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    with nothing_is_small(spark), non_utc_timezone, comparing(
        request, spark, odd_dir
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, empty_dir):
    with comparing(request, spark, empty_dir) as futures:
        yield futures


def test_date_dimension(spark, empty_dir):
    assert_same_rows(
        date_dimension(spark),
        connect_duckdb(empty_dir).sql(STATEMENTS["dim_date"]).to_arrow_table(),
    )
