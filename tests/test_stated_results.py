"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filmstar.registry import all_queries, get_reference_sql
from tests.support import assert_same_rows, get_data_dir, collect_rows, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

ORDERED_QUERIES = {
    "sort_asc",
    "sort_desc",
    "top_k",
}


@pytest.fixture(scope="module")
def answers(request, spark, cluster, awkward_folder, empty_folder):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""
    inputs = {
        "supplied": (spark, get_data_dir("sf0.001")),
        "awkward": (cluster, awkward_folder),
        "empty": (spark, empty_folder),
    }

    def run_query(tables: str, name: str):
        session, data_dir = inputs[tables]
        result_df = QUERIES[name](session, data_dir)
        return data_dir, result_df.dtypes, collect_rows(result_df)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
def test_query_matches_reference_sql(answers, tables, name):
    data_dir, columns, rows = answers[tables, name].result()
    expected_columns, expected_rows = run_sql(
        data_dir, get_reference_sql(QUERIES[name])
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    if name in ORDERED_QUERIES:
        assert rows == expected_rows
    if tables == "awkward":
        assert (
            rows
        ), "the awkward tables are meant to give every query something to find"
