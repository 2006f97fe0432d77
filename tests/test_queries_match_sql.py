"""Check that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtally import catalog, plain_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    sample_dir,
    select,
    settings,
)

QUERIES = catalog.get_all_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & plain_sql.load_sql_files().keys())


@pytest.fixture(scope="module", params=["sample", "awkward", "blank", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset, concurrently for speed; return completed futures by query name."""
    dataset = request.param
    data_dir = (
        sample_dir("sf0.01")
        if dataset == "sample"
        else request.getfixturevalue(f"{dataset}_dir")
    )
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    query_names = [
        params["name"] for params in selected_params if params["comparisons"] == dataset
    ]

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, plain_sql.build_statement(name)
        )

    with settings(
        spark, LARGE_DATA_CONF if dataset == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_returns_rows_on_edge_case_data(awkward_dir, name):
    assert select(awkward_dir, "*", name)
