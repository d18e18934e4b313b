"""Check each query against its reference SQL statement, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from importlib import import_module

import pyarrow as pa
import pytest

from footfall.plans.catalog import all_queries
from tests.support import assert_same_rows, data_dir, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
SKEW_HANDLING_QUERIES = [
    "business_overlap",
    "top_pairs_by_city",
    "active_user_itemsets_report",
    "chunk_candidate_itemsets",
    "closed_itemsets",
    "bundle_support",
    "bundle_pair_jaccard",
    "similar_users_exact",
    "similar_business_groups",
    "nearest_businesses",
    "user_similarity",
    "business_neighbourhoods",
    "neighbour_recommendations",
    "predict_user_cf",
    "predict_item_cf",
    "predict_hybrid_blend",
    "covisit_edges",
    "friend_suggestions",
    "window_distinct_backfill",
]


@pytest.fixture(scope="class")
def result_of(request, spark):
    """Yield a function that returns the result of a named query on an input directory.

    One small query leaves most cores idle, so all queries selected for the class run concurrently.
    """
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(4)

    def run_query(name: str, input_dir: str) -> pa.Table:
        return QUERIES[name](spark, input_dir).toArrow()

    @cache
    def submit_queries(input_dir: str) -> dict[str, Future]:
        names = [item.callspec.params["name"] for item in selected_tests]
        return {name: pool.submit(run_query, name, input_dir) for name in names}

    yield lambda name, input_dir: submit_queries(input_dir)[name].result()
    pool.shutdown(cancel_futures=True)


def assert_matches_sql(result_of, name: str, input_dir: str) -> None:
    expected = run_sql(SQL_STATEMENTS[name], input_dir)
    assert expected.num_rows > 0, "the input should exercise the query"
    assert_same_rows(result_of(name, input_dir), expected)


class TestOnOddRows:
    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_matches_sql(self, result_of, odd_dir, name):
        assert_matches_sql(result_of, name, odd_dir)


class TestOnTheSampleTables:
    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_matches_sql(self, result_of, name):
        assert_matches_sql(result_of, name, data_dir("sf0.01"))


class TestOnEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_only_summary_queries_return_rows(self, result_of, empty_dir, name):
        expected_counts = {"review_summary_report": 1, "partition_load_report": 24}
        assert result_of(name, empty_dir).num_rows == expected_counts.get(name, 0)
