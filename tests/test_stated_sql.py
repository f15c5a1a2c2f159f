"""Test each query against its reference SQL on sample, messy, mostly null and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import make_mostly_null_tables, write_tables
from trialmetry.plans.catalogue import QUERIES, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def checks(request, spark, messy_dir, tmp_path_factory):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    folders = {
        "messy": messy_dir,
        "barren": write_tables(
            tmp_path_factory.mktemp("barren"), **make_mostly_null_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    if "TEST_DATA_DIR" in os.environ:
        folders["sample"] = f"{request.getfixturevalue('data_root')}/sf0.01"

    def check_query(name: str, tables: str) -> None:
        if tables not in folders:
            pytest.skip("TEST_DATA_DIR is not set")
        result_df = QUERIES[name](spark, folders[tables])
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(result_df, folders[tables], get_reference_sql(name))
        else:
            result_df.collect()

    pool = ThreadPoolExecutor(4)
    selected = (item for item in request.session.items if "checks" in item.fixturenames)
    yield {
        item.name: pool.submit(check_query, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "messy", "barren", "empty"])
def test_query_matches_reference_sql(request, checks, name, tables):
    checks[request.node.name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["barren", "empty"])
def test_query_without_reference_sql_handles_null_and_empty_input(
    request, checks, name, tables
):
    checks[request.node.name].result()


@pytest.mark.parametrize(
    "other", [[], [(1, None)], [(1, 0.500001)], [(2, 0.5)], [(1, 0.5)] * 2]
)
def test_assert_rows_equal_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([(1, 0.5)], other)
