"""Tests for biconnected components (blocks), twin vertices and betweenness on reduced graphs."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.operators.graph import blocks, paths
from footfall.operators.graph.blocks import Blocks
from footfall.operators.graph.components import Graph
from footfall.operators.graph.reduction import GraphReduction
from footfall.operators.graph.suggestions import suggest_links
from footfall.operators.graph.traversal import label_biconnected_components
from footfall.plans import graph as queries
from footfall.plans.graph_sql import COVISIT_EDGES
from tests import brute_force
from tests.support import assert_same_rows, data_dir, rows_of, run_sql
from tests.test_graph import MIXED_EDGES, make_graph, parse_edges

# Adjacent and non-adjacent twins, some with a pendant subgraph that changes their weight.
EDGES_WITH_TWINS = [
    *combinations("ghijk", 2),
    *product("jk", "lmn"),
    *product("lmn", "op"),
]
EDGES_WITH_TWINS += parse_edges("pq qr rs sq nt gu")


def make_sparse_edges(n: int, seed: int) -> list[tuple[str, str]]:
    """Generate a shallow random tree with a few extra edges."""
    rng = random.Random(seed)
    edges = {(rng.randrange(v // 3 + 1), v) for v in range(1, n)}
    edges |= {tuple(sorted(rng.sample(range(n), 2))) for _ in range(n // 6)}
    return [(f"v{a:03}", f"v{b:03}") for a, b in edges]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.sampled_from(list(combinations(range(11), 2))), min_size=1, max_size=16)
)
def test_in_memory_blocks_match_brute_force(edges):
    edges = sorted(edges)
    labels, outside_counts = label_biconnected_components(*np.array(edges).T, 11)
    for block in brute_force.blocks(edges):
        indices = [edges.index(edge) for edge in block]
        assert np.flatnonzero(labels == labels[indices[0]]).tolist() == indices
        expected = brute_force.count_vertices_outside_block(edges, block)
        assert outside_counts[:, indices].T.tolist() == [
            [expected[a], expected[b]] for a, b in block
        ]


def test_join_based_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_TASK_LINKS", 5)
    edges = MIXED_EDGES + EDGES_WITH_TWINS + make_sparse_edges(60, seed=1)
    decomposition = Blocks(make_graph(spark, edges))
    members = decomposition.members.join(decomposition.names, "block")
    members = members.select(
        "block_a", "block_b", "vertex", "n_members", "n_links", "n_behind"
    )
    assert_same_rows(members, [row[:-1] for row in brute_force.block_members(edges)])


def test_blocks_report_matches_brute_force_on_edge_case_and_sample_data(spark, odd_dir):
    for input_dir in (odd_dir, data_dir("sf0.001")):
        edges = [(a, b) for a, b, _ in rows_of(run_sql(COVISIT_EDGES, input_dir))]
        actual = queries.graph_blocks_report(spark, input_dir)
        assert_same_rows(actual, brute_force.block_members(edges))


@pytest.mark.parametrize("max_task_links", [1000, 7], ids=["in tasks", "by joins"])
def test_betweenness_on_reduced_graph_is_exact(spark, monkeypatch, max_task_links):
    monkeypatch.setattr(paths, "REDUCTION_WORK", 10)
    monkeypatch.setattr(paths, "MAX_TASK_LINKS", max_task_links)
    edges = (
        MIXED_EDGES
        + EDGES_WITH_TWINS
        + (make_sparse_edges(40, seed=2) if max_task_links > 7 else [])
    )
    expected = [
        (*edge, float(score)) for edge, score in brute_force.betweenness(edges).items()
    ]
    assert_same_rows(paths.edge_betweenness(make_graph(spark, edges)), expected)


def test_two_hubs_with_many_common_neighbours_reduce_to_one_edge(spark):
    n = 50_000
    graph = Graph(
        spark.range(n).selectExpr("explode(array(-2L, -1L)) AS src", "id AS dst")
    )
    reduction = GraphReduction(graph)
    assert reduction.graph.links.count() == 1
    scores = paths.edge_betweenness(graph).groupBy("betweenness").count()
    assert_same_rows(scores, [(1 + (n - 1) / 2 + 1 / n, 2 * n)])


def test_link_suggestions_avoid_enumerating_neighbour_pairs_of_hubs_and_cliques(spark):
    n = 100_000
    star = spark.range(n).selectExpr("-1L AS src", "id AS dst")
    clique = spark.range(n, n + 200).selectExpr(
        "id", f"explode(sequence(id + 1, {n + 200}))"
    )
    suggestions = suggest_links(Graph(star.union(clique)), k=2)
    counts = suggestions.groupBy(
        "suggested", F.round(col("score") * np.log(n), 9)
    ).count()
    assert_same_rows(counts, [(0, 1.0, n - 1), (1, 1.0, n - 1), (2, 1.0, 2)])
