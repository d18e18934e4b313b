"""Tests for distributed Girvan-Newman edge removal and Louvain convergence."""

import copy
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from footfall.operators.graph import girvan_newman, louvain, path_table
from footfall.operators.graph.components import Graph
from footfall.operators.graph.cutting import sharded
from footfall.operators.graph.cutting.forecast import Forecast
from footfall.operators.graph.cutting.ledger import CutTracker
from footfall.operators.graph.cutting.pieces import PieceLimits
from footfall.operators.graph.girvan_newman import GirvanNewman
from footfall.operators.graph.path_table import (
    ConnectedComponents,
    PathTable,
    IncrementalBetweenness,
)
from footfall.operators.graph.traversal import Subgraph
from footfall.plans import graph as queries
from footfall.plans.itemsets_sql import DISTINCT_VISITS
from tests import brute_force
from tests.support import arrow_table, assert_same_rows, data_dir, rows_of, run_sql
from tests.test_graph import (
    MIXED_EDGES,
    make_clustered_edges,
    make_graph,
    parse_edges,
    to_trace_rows,
)
from tests.test_graph_reduction import EDGES_WITH_TWINS, make_sparse_edges


def recompute_betweenness(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    n = dst.max(initial=0) + 1
    return Subgraph(src, dst, n).link_flows(np.arange(n)) / 2


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.lists(st.sampled_from(list(combinations(range(12), 2))), min_size=1, unique=True)
)
def test_shard_scores_sum_to_exact_betweenness_for_any_cut_order(edges):
    src, dst = np.array(edges).T
    shards = [PathTable(src, dst) for _ in range(3)]
    scores = sum(table.search(shard, 3) for shard, table in enumerate(shards))
    for edge in range(len(edges)):
        expected = recompute_betweenness(src[edge:], dst[edge:])
        assert scores[edge:] == pytest.approx(expected)
        partial_scores, deltas = zip(*(table.cut(edge) for table in shards))
        assert sum(partial_scores) == pytest.approx(expected[0])
        scores += sum(deltas)


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(
    st.lists(st.sampled_from(list(combinations(range(12), 2))), min_size=1, unique=True)
)
def test_recomputed_and_forecast_scores_are_exact_on_small_graphs(edges):
    src, dst = np.array(edges).T
    forecast = Forecast(ConnectedComponents(src, dst, dst.max() + 1))
    table = PathTable(src, dst)
    scores = table.search()
    for edge in range(len(edges)):
        assert scores[edge:] == pytest.approx(
            recompute_betweenness(src[edge:], dst[edge:])
        )
        assert table.score(edge) == pytest.approx(scores[edge])
        scores += forecast.cut(edge, table.cut(edge)[0])


def test_forecast_yields_same_cuts_in_under_half_the_rounds(monkeypatch):
    """The graph is a ring of twenty 30-vertex cycles with chords, plus some random edges."""
    rng = np.random.default_rng(0)
    vertices = np.arange(600)
    cycle_start = vertices - vertices % 30
    internal_edges = [
        [vertices, cycle_start + offset % 30]
        for offset in (vertices + 1, rng.integers(30, size=600))
    ]
    endpoints = np.hstack(
        [
            *internal_edges,
            [cycle_start, (cycle_start + 45) % 600],
            rng.integers(600, size=(2, 20)),
        ]
    )
    src, dst = np.unique(
        np.sort(endpoints[:, endpoints[0] != endpoints[1]], axis=0), axis=1
    )
    edges = {
        "src": src,
        "dst": dst,
        "alive": src >= 0,
        "degree_src": src,
        "degree_dst": dst,
    }

    def collect_cuts_by_round() -> list[list[int]]:
        planner = sharded._CutPlanner(pa.table(edges), PieceLimits(vertices=60))
        table = PathTable(src, dst)
        rounds = []
        while planner.ledger.is_open.any():
            results = list(map(copy.deepcopy(table).cut, planner._guessed)) or [
                (0, table.search())
            ]
            planner.review(*zip(*results))
            rounds.append(planner._made)
            for edge in planner._made:
                table.cut(edge, with_flows=False)
        return rounds

    with_forecast = collect_cuts_by_round()
    monkeypatch.setattr(sharded, "Forecast", lambda components: None)
    without_forecast = collect_cuts_by_round()
    assert sum(with_forecast, []) == sum(without_forecast, []) and 2 * len(
        with_forecast
    ) < len(without_forecast)


def test_cut_updates_only_affected_roots_in_one_biconnected_component(monkeypatch):
    """In a chain of 100 pentagons, no shortest path from the root opposite an edge uses that edge."""
    edges = [
        sorted((4 * n + i, 4 * n + (i + 1) % 5)) for n in range(100) for i in range(5)
    ]
    table = PathTable(*np.array(edges).T)
    updated_cells = []
    table.search()
    monkeypatch.setattr(
        table,
        "_mend",
        lambda cells: (updated_cells.extend(cells), PathTable._mend(table, cells)),
    )
    _, delta = table.cut(251)
    assert len(table._distance) == 100 * 5 * 5
    assert (
        len(updated_cells) == 6
        and len(set(table._pairs(np.array(updated_cells))[0])) == 4
    )
    assert np.flatnonzero(delta).tolist() == list(range(250, 255))


def test_tie_after_large_score_drop_requires_recomputation():
    scores = IncrementalBetweenness(np.array([2.0, 1e9, 1.0]))
    assert scores.top(np.arange(3)) == (1, True)
    scores.add(np.array([0, 2 - 1e9, 0]))
    assert scores.top(np.arange(3)) == (0, False)


def test_cut_tracker_marks_cut_edge_as_removed():
    square = {"src": [0, 0, 1, 2], "dst": [1, 3, 2, 3], "alive": [True] * 4}
    other_columns = "piece n_members n_links gates degree_src degree_dst".split()
    edges = pa.table(square | dict.fromkeys(other_columns, [2] * 4))
    tracker = CutTracker(edges, PieceLimits(links=3))
    tracker.record(0, 2.0)
    assert tracker.outcome(edges)["alive"].to_pylist() == [False, True, True, True]


def test_each_edge_is_cut_once_when_cycle_switches_strategy_without_splitting(
    spark, monkeypatch
):
    monkeypatch.setattr(girvan_newman, "TABLE_WORK", 30)
    edges = parse_edges("ab bc cd de ef fa")
    trace = GirvanNewman(make_graph(spark, edges)).trace()
    assert_same_rows(trace, to_trace_rows(brute_force.girvan_newman(edges)))


def test_sharded_cuts_match_brute_force_in_fewer_rounds_than_cuts(spark, monkeypatch):
    monkeypatch.setattr(girvan_newman, "MAX_PIECE_VERTICES", 5)
    monkeypatch.setattr(girvan_newman, "TABLE_WORK", 8)
    monkeypatch.setattr(sharded, "SHARD_PAIRS", 100)
    rounds, original_reviewed = [], sharded._reviewed
    monkeypatch.setattr(
        sharded, "_reviewed", lambda *args: rounds.append(1) or original_reviewed(*args)
    )
    edges = make_sparse_edges(30, seed=3) + EDGES_WITH_TWINS + MIXED_EDGES
    trace = GirvanNewman(make_graph(spark, edges)).trace()
    assert_same_rows(trace, to_trace_rows(brute_force.girvan_newman(edges)))
    assert 2 < len(rounds) < 12


@pytest.mark.parametrize("trusted_fall", [16, 1])
def test_planner_commits_correct_cuts_regardless_of_speculation(
    monkeypatch, trusted_fall
):
    monkeypatch.setattr(path_table, "_TRUSTED_FALL", trusted_fall)
    edges = sorted(set(make_clustered_edges(12, seed=5)))
    largest_component, *_ = sorted(brute_force.components(edges), key=len, reverse=True)
    edges = [(*edge, True, 1, 1) for edge in edges if edge[0] in largest_component]
    schema = "src string, dst string, alive boolean, degree_src int, degree_dst int"
    planner = sharded._CutPlanner(arrow_table(schema, edges), PieceLimits(links=0))
    shards = [PathTable(*planner.ledger.parts.ends) for _ in range(2)]
    while planner.ledger.is_open.any():
        shard_results = [
            list(map(copy.deepcopy(table).cut, planner._guessed))
            or [(0, table.search(shard, 2))]
            for shard, table in enumerate(shards)
        ]
        snapshot = copy.deepcopy(planner.ledger)
        planner.review(
            *zip(*([a + b for a, b in zip(*step)] for step in zip(*shard_results)))
        )
        for edge in planner._made:
            active_edges = np.flatnonzero(snapshot.parts.is_alive)
            scores = (
                recompute_betweenness(*snapshot.parts.ends[:, active_edges]).round(9)
                * snapshot.is_open[active_edges]
            )
            assert edge == active_edges[scores.argmax()]
            snapshot.record(edge, scores.max())
            for table in shards:
                table.cut(edge, with_flows=False)


def test_closed_form_clique_cuts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(girvan_newman, "TABLE_WORK", 8)
    edges = [
        *combinations("acegikm", 2),
        *combinations("bdfhj", 2),
        *combinations("wxyz", 2),
    ]
    edges += parse_edges("ab cn mo ko")
    trace = GirvanNewman(make_graph(spark, edges)).trace()
    assert_same_rows(trace, to_trace_rows(brute_force.girvan_newman(edges)))


def test_trace_removes_every_edge_of_1000_vertex_clique(spark):
    clique = spark.range(999).selectExpr(
        "id AS src", "explode(sequence(id + 1, 999)) AS dst"
    )
    trace = GirvanNewman(Graph(clique)).trace()
    actual = trace.filter(col("step").isin(1, 999, 1000, 499_500)).select(
        trace.columns[:5]
    )
    expected = [(1, 0, 1, 1.0, 1), (999, 0, 999, 999.0, 2), (1000, 1, 2, 1.0, 2)]
    assert_same_rows(actual, [*expected, (499_500, 998, 999, 1.0, 1000)])
    assert trace.filter("step = 499500").first()[-2:] == (pytest.approx(-1 / 1000), 0)


def run_louvain_level(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, int]:
    degree = np.bincount(np.append(src, dst))
    arcs = np.append(src, dst), np.append(dst, src), np.ones(2 * len(src), int)
    optimizer = louvain.LocalLouvain(
        np.random.default_rng(0).permutation(len(degree)), 4.0 * len(src)
    )
    return (
        optimizer.label(louvain.LouvainLevel(*arcs, np.array([degree, degree], float))),
        optimizer.n_sweeps,
    )


def test_louvain_merges_2000_vertex_clique_in_few_sweeps():
    labels, n_sweeps = run_louvain_level(*np.triu_indices(2000, 1))
    assert len(set(labels)) == 1 and n_sweeps < 8


def test_louvain_converges_on_power_law_graph_in_under_60_sweeps():
    weights = np.arange(1, 30_001) ** -0.8
    endpoints = np.random.default_rng(0).choice(
        30_000, (2, 160_000), p=weights / weights.sum()
    )
    src, dst = np.unique(
        np.sort(endpoints[:, endpoints[0] != endpoints[1]], axis=0), axis=1
    )
    labels, n_sweeps = run_louvain_level(src, dst)
    degree_fractions = np.bincount(labels[np.append(src, dst)]) / (2 * len(src))
    assert (
        n_sweeps < 60
        and (labels[src] == labels[dst]).mean() - degree_fractions @ degree_fractions
        > 0.25
    )


def test_market_segments_are_connected_with_both_vertex_types_and_high_modularity(
    spark, odd_dir
):
    for input_dir, min_modularity in ((odd_dir, 0.3), (data_dir("sf0.01"), 0.7)):
        visits = rows_of(run_sql(DISTINCT_VISITS, input_dir))
        edges = [
            (("user", user), ("business", business)) for user, business, _ in visits
        ]
        rows = rows_of(queries.market_segments(spark, input_dir))
        segment_by_vertex, m = {row[:2]: row[2] for row in rows}, len(edges)
        internal_edges = [
            (a, b) for a, b in edges if segment_by_vertex[a] == segment_by_vertex[b]
        ]
        user_degrees, business_degrees = (
            Counter(segment_by_vertex[edge[side]] for edge in edges) for side in (0, 1)
        )
        modularity = (
            len(internal_edges) / m
            - sum(
                user_degrees[label] * business_degrees[label] for label in user_degrees
            )
            / m**2
        )
        expected = []
        for component in brute_force.components(
            internal_edges, brute_force.degrees(edges)
        ):
            users = [entity_id for kind, entity_id in component if kind == "user"]
            assert 0 < len(users) < len(component)
            segment_stats = (
                min(users),
                len(users),
                len(component) - len(users),
                modularity,
            )
            expected += [(*member, *segment_stats) for member in component]
        assert_same_rows(rows, expected)
        assert modularity > min_modularity
