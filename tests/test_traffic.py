"""Tests that searches shuffle integer codes instead of string IDs and avoid redundant shuffles."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from footfall.operators.codes import Codes
from footfall.operators.graph import louvain
from footfall.operators.graph.components import ENDS, Graph
from footfall.operators.minhash import MinHash
from footfall.operators.overlap import Sets
from tests.odd_rows import EDGE_CASE_IDS
from tests.support import assert_same_rows, run_sql, table
from tests.test_queries_against_sql import QUERIES, SQL_STATEMENTS

ENCODED_ID_QUERIES = [
    "predictor_leaderboard",
    "predict_hybrid_blend",
    "predict_item_cf",
    "predict_user_cf",
    "frequent_review_sequences",
    "user_similarity",
    "nearest_businesses",
    "two_pass_business_sets",
    "basket_recommendations",
    "recommendation_ranking_quality",
    "predict_hybrid_switch",
    "business_neighbourhoods",
    "chunk_candidate_itemsets",
    "neighbour_recommendations",
]


@pytest.mark.parametrize("name", ENCODED_ID_QUERIES)
def test_set_searches_use_encoded_keys(spark, odd_dir, monkeypatch, name):
    key_types, original_hot = set(), Sets.hot

    def spy_hot(sets: Sets, *args):
        key_types.add(dict(sets.rows.dtypes)["key"])
        return original_hot(sets, *args)

    monkeypatch.setattr(Sets, "hot", spy_hot)
    assert_same_rows(
        QUERIES[name](spark, odd_dir), run_sql(SQL_STATEMENTS[name], odd_dir)
    )
    assert key_types == {"bigint"}


def test_id_encoding_preserves_sort_order_and_round_trips(spark):
    ids = sorted(set(EDGE_CASE_IDS))
    df = table(
        spark, [(name, name) for name in [*ids, None]], "name string, copy string"
    )
    codes = Codes(df, "name")
    encoded_df = codes.encode(df, "copy")
    assert [row.name for row in encoded_df.orderBy("copy").collect()] == ids
    assert_same_rows(codes.decode(encoded_df, "copy"), zip(ids, ids))


def test_small_set_is_not_replicated_across_pages_of_large_set(spark):
    rows = [(0, n) for n in range(0, 20_000, 500)] + [(1, n) for n in range(20_000)]
    sets = Sets(table(spark, rows, "key long, member long"))
    pair_df = table(spark, [(0, 1)], "key_a long, key_b long")
    assert sets._probes(pair_df).agg(F.sum(size("member_a"))).first()[0] == 40
    assert_same_rows(
        sets.common_members(pair_df), [(0, 1, n) for n in range(0, 20_000, 500)]
    )


def test_bipartite_communities_match_for_encoded_and_raw_ids(spark):
    rng = random.Random(0)
    visits = {
        (f"a{u}", f"b{u // 10 * 4 + rng.randrange(5)}") for u in list(range(40)) * 3
    }
    edges_df = table(spark, sorted(visits), "src string, dst string")
    expected = louvain.bipartite_communities(
        Graph(edges_df), col("vertex") < "b"
    ).toArrow()
    codes = Codes(edges_df.select("src").union(edges_df.select("dst")), "src")
    is_user = col("vertex").isin(
        [row.code for row in codes.table.filter("id < 'b'").collect()]
    )
    actual = louvain.bipartite_communities(
        Graph(codes.encode(edges_df, *ENDS)), is_user, codes
    )
    assert_same_rows(codes.decode(actual, "vertex", "community"), expected)


def test_bipartite_louvain_skips_move_admission_on_large_component(spark, monkeypatch):
    monkeypatch.setattr(louvain, "MAX_TASK_LINKS", 40)
    monkeypatch.setattr(
        louvain, "_admitted", lambda *_: pytest.fail("moves took turns")
    )
    internal_edges = [
        (user, 100 + user // 6 * 3 + n) for user in range(24) for n in range(3)
    ]
    graph = Graph(
        table(
            spark,
            internal_edges + [(0, 103), (6, 106), (12, 109)],
            "src long, dst long",
        )
    )
    actual = louvain.bipartite_communities(graph, col("vertex") < 100)
    assert_same_rows(
        actual,
        {(vertex, edge[0] // 6 * 6, 9) for edge in internal_edges for vertex in edge},
    )


def test_recall_audit_generates_pairs_from_encoded_keys(spark, monkeypatch):
    key_types = []
    original_touching_pairs = Sets.touching_pairs

    def spy_touching_pairs(sets: Sets):
        key_types.append(dict(sets.rows.dtypes)["key"])
        return original_touching_pairs(sets)

    monkeypatch.setattr(Sets, "touching_pairs", spy_touching_pairs)
    rows = [(key, "u0") for key in "ab"] + [("c", f"u{n}") for n in range(1000)]
    recall_df = MinHash().recall_by_tenth(
        Sets(table(spark, rows, "key string, member string"))
    )
    assert_same_rows(recall_df.drop("expected_found"), [(0, 2, 0), (10, 1, 1)])
    assert key_types == ["bigint"]
