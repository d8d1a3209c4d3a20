"""Check that every query with a SQL equivalent returns the same result as its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from lanemeter import catalog
from lanemeter.sources.tables import SCHEMAS
from tests.support import assert_tables_equal, run_sql, write_parquet

QUERIES = catalog.queries()


def query_futures(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently, since small queries spend most time waiting."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from query_futures(request, spark, data_dir)


@pytest.fixture(scope="module")
def results_without_rows(request, spark, tmp_path_factory):
    empty_tables_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_parquet(empty_tables_dir / f"{table}.parquet", table, [])
    yield from query_futures(request, spark, str(empty_tables_dir))


@pytest.mark.parametrize("name", list(filter(catalog.has_sql, QUERIES)))
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(catalog.sql(name), data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results_without_rows, name):
    assert results_without_rows[name].result().num_rows == 0
