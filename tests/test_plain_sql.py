"""Check each query against its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import assert_tables_equal, run_reference_query, write_tables
from tillhouse.plain_sql import has_statement
from tillhouse.queries import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "typical": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=2)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, strained_spark, folders):
    """Yield a future per selected test case. Cases run concurrently because planning dominates on small tables."""

    def run_query(tables: str, name: str):
        return QUERIES[name](
            strained_spark if tables == "awkward" else spark, folders[tables]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, tables, name):
    actual = results[tables, name].result()
    assert_tables_equal(actual, run_reference_query(name, folders[tables]))
    assert actual.num_rows or tables == "empty"


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
@pytest.mark.parametrize("tables", ["empty"])
def test_approximate_query_returns_no_rows_for_empty_input(results, tables, name):
    assert results[tables, name].result().num_rows == 0
