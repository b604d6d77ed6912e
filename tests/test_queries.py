"""Run every query against dense edge-case data, a real extract and empty tables.

Queries that have reference SQL must return the same rows as DuckDB.
"""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_extract
from tests.compare import assert_matches_sql, physical_plan
from txnlake.queries.catalog import QUERIES, get_reference_sql

EDGE_CASES = "edge_cases"
SMALL = "sf0.001"
EMPTY = "empty"


def _check_query(spark, name: str, extract: str) -> int:
    """Check a query's plan, compare its result with any reference SQL and return the row count."""
    result = QUERIES[name](spark, extract)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    sql = get_reference_sql(name)
    return assert_matches_sql(result, sql, extract) if sql else len(result.collect())


@pytest.fixture(scope="module")
def checks(
    request, spark, awkward_dir, data_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected case, keyed by test ID.

    Cases run concurrently because query planning dominates the runtime on inputs this small.
    """
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_extract(empty_dir, empty=True)
    extract_dirs = {
        EDGE_CASES: awkward_dir,
        SMALL: str(data_dir / SMALL),
        EMPTY: str(empty_dir),
    }
    cases = {
        item.nodeid: item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        test_id: pool.submit(
            _check_query, spark, case["name"], extract_dirs[case["extract"]]
        )
        for test_id, case in cases.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("extract", [EDGE_CASES, SMALL, EMPTY])
def test_query(request, checks, name, extract):
    row_count = checks[request.node.nodeid].result()
    assert row_count > 0 or extract != EDGE_CASES


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
