import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators.graph import components, girvan_newman, groups, louvain, paths
from footfall.operators.graph.components import Graph, connected_components
from footfall.operators.graph.girvan_newman import GirvanNewman
from footfall.operators.graph.path_table import PathTable
from footfall.operators.graph.traversal import Subgraph
from footfall.plans import graph as queries
from footfall.plans.graph_sql import COVISIT_EDGES
from footfall.plans.itemsets_sql import DISTINCT_VISITS
from tests import brute_force
from tests.support import assert_same_rows, data_dir, rows_of, run_sql, table


def parse_edges(text: str) -> list[tuple[str, str]]:
    return [tuple(sorted(pair)) for pair in text.split()]


TRIANGLES = parse_edges("ab ac bc cd de df ef")
SQUARE_WITH_TAIL = parse_edges("ab ac bd cd de")
# Several components with many betweenness ties, and IDs whose UTF-16 and code point orders differ.
MIXED_EDGES = TRIANGLES + parse_edges(
    "AB AC BD CD DE EF FG GH HE EG 12 23 34 45 56 61 ～😀 😀é xy"
)


def make_graph(spark, links) -> Graph:
    return Graph(table(spark, links, "src string, dst string"))


def make_clustered_edges(n_clusters: int, seed: int) -> list[tuple[str, str]]:
    """Generate edges for dense eight-vertex clusters connected in a tree."""
    rng = random.Random(seed)
    clusters = [[f"{rng.random():.9f}" for _ in range(8)] for _ in range(n_clusters)]
    edges = [
        pair for c in clusters for pair in combinations(c, 2) if rng.random() < 0.6
    ]
    for n in range(1, n_clusters):
        edges.append((rng.choice(clusters[n]), rng.choice(rng.choice(clusters[:n]))))
    return [tuple(sorted(edge)) for edge in edges]


def to_trace_rows(steps) -> list[tuple]:
    return [
        (n, *edge, float(betweenness), len(communities), *map(float, scores))
        for n, (edge, betweenness, communities, *scores) in enumerate(steps, start=1)
    ]


def to_communities(memberships) -> list[frozenset]:
    communities = defaultdict(set)
    for vertex, community, *_ in memberships:
        communities[community].add(vertex)
    return [frozenset(vertices) for vertices in communities.values()]


@settings(deadline=None, database=None, derandomize=True)
@given(st.sets(st.sampled_from(list(combinations(range(9), 2))), min_size=1))
def test_in_task_betweenness_matches_brute_force(links):
    links = sorted(links)
    src, dst = np.array(links).T
    flows = Subgraph(src, dst, 9).link_flows(np.arange(9))
    assert flows / 2 == pytest.approx(
        [float(x) for x in brute_force.betweenness(links).values()]
    )


def assert_incremental_cuts_match_recomputation(links: list[tuple[int, int]]) -> None:
    src, dst = np.array(sorted(links)).T
    path_table = PathTable(src, dst)
    active_edges = np.arange(len(src))
    while len(active_edges):
        graph = Subgraph(src[active_edges], dst[active_edges], dst.max() + 1)
        scores = graph.link_flows(np.flatnonzero(graph.degree)) / 2
        top_index = np.flatnonzero(
            np.isclose(scores, scores.max(), rtol=1e-11, atol=0)
        )[0]
        assert path_table.cut_top(active_edges) == (
            top_index,
            pytest.approx(scores.max(), rel=1e-11),
        )
        active_edges = np.delete(active_edges, top_index)


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(st.sets(st.sampled_from(list(combinations(range(12), 2))), min_size=1))
def test_incremental_path_table_matches_full_recomputation(links):
    assert_incremental_cuts_match_recomputation(links)


def test_path_table_preserves_ties_on_torus():
    grid = np.arange(121).reshape(11, 11)
    edges = [
        sorted(endpoints)
        for axis in (0, 1)
        for endpoints in zip(grid.flat, np.roll(grid, 1, axis).flat)
    ]
    assert_incremental_cuts_match_recomputation(edges)


def test_symmetric_edges_tie_at_high_betweenness():
    """Each diamond in the ring has three parallel paths, so flows are thirds and sum inexactly."""
    hubs = np.arange(0, 4 * 151, 4)
    rng = np.random.default_rng(0)
    diamonds = zip(hubs, np.roll(hubs, -1))
    edges = [
        (hub, hub_pair[0] + n)
        for hub_pair in diamonds
        for hub in hub_pair
        for n in (1, 2, 3)
    ]
    src, dst = np.array(
        sorted(map(sorted, rng.permutation(4 * 151)[np.array(edges)].tolist()))
    ).T
    top_index, score = PathTable(src, dst).cut_top(np.arange(len(src)))
    assert top_index == 0 and score > 10_000


def test_connected_components_of_long_path_and_star_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    edges = list(pairwise(f"p{n:03}" for n in range(200))) + [
        ("hub", f"s{n}") for n in range(100)
    ]
    actual = connected_components(make_graph(spark, edges + MIXED_EDGES).links)
    assert_same_rows(
        actual, brute_force.membership_rows(brute_force.components(edges + MIXED_EDGES))
    )


@pytest.fixture(params=["shards", "joins"])
def search_route(request, monkeypatch):
    monkeypatch.setattr(paths, "PAIRS_PER_SHARD", 1)
    monkeypatch.setattr(paths, "MIN_ROOTS_PER_SHARD", 2)
    if request.param == "joins":
        monkeypatch.setattr(paths, "MAX_TASK_LINKS", 6)
        monkeypatch.setattr(paths, "PAIRS_PER_JOINED_SEARCH", 60)


def test_edge_betweenness(spark, search_route):
    expected = [
        (*edge, float(score))
        for edge, score in brute_force.betweenness(MIXED_EDGES).items()
    ]
    assert_same_rows(paths.edge_betweenness(make_graph(spark, MIXED_EDGES)), expected)


def test_shortest_paths(spark, search_route):
    expected = [
        (a, b, *path_stats)
        for (a, b), path_stats in brute_force.all_pairs_shortest_paths(
            MIXED_EDGES
        ).items()
        if a < b
    ]
    assert_same_rows(paths.shortest_paths(make_graph(spark, MIXED_EDGES)), expected)


def test_shortest_paths_from_given_roots(spark, search_route):
    all_pairs = brute_force.all_pairs_shortest_paths(MIXED_EDGES)
    arcs = MIXED_EDGES + [(b, a) for a, b in MIXED_EDGES]
    expected = []
    for (root, target), (distance, n_paths) in all_pairs.items():
        if root in "aADG1😀":
            predecessors = [
                b for a, b in arcs if a == target and all_pairs[root, b][0] < distance
            ]
            expected.append(
                (root, target, distance, n_paths, min(predecessors, default=None))
            )
    roots = table(spark, zip("aADG1😀a?"), "vertex string")
    assert_same_rows(
        paths.shortest_paths_from(make_graph(spark, MIXED_EDGES), roots), expected
    )


def test_group_scores_match_trace_score_for_same_partition(spark):
    grouping = table(spark, zip("abcdef", "xxxyyy"), "vertex string, group string")
    group_score = float(brute_force.girvan_newman(TRIANGLES)[0].remaining_score / 2)
    actual = groups.compute_remaining_scores(make_graph(spark, TRIANGLES), grouping)
    assert_same_rows(actual, [("x", 3, 3, group_score), ("y", 3, 3, group_score)])


def test_sampled_betweenness_is_within_tolerance_on_large_component(spark):
    graph = make_graph(spark, make_clustered_edges(300, seed=1) + MIXED_EDGES)
    exact = {(a, b): score for a, b, score in rows_of(paths.edge_betweenness(graph))}
    estimates = rows_of(paths.estimate_edge_betweenness(graph))
    errors = [(abs(estimate - exact[a, b]), n) for a, b, n, estimate in estimates]
    assert len(estimates) == len(exact)
    assert all(error <= 0.05 * n * (n - 1) / 2 for error, n in errors)
    assert 1 < sum(error for error, _ in errors) <= 0.3 * sum(exact.values())


@pytest.mark.parametrize(
    ("limit", "value"),
    [
        ("TABLE_WORK", 1000),
        ("TABLE_WORK", 10),
        ("MAX_PIECE_LINKS", 6),
        ("MAX_SHARDED_LINKS", 6),
    ],
    ids=["in tasks", "with tables", "first cuts in shards", "first cuts by joins"],
)
def test_girvan_newman_trace_matches_brute_force(spark, monkeypatch, limit, value):
    monkeypatch.setattr(girvan_newman, limit, value)
    edges = MIXED_EDGES + parse_edges("AH")
    trace = GirvanNewman(make_graph(spark, edges)).trace()
    assert_same_rows(trace, to_trace_rows(brute_force.girvan_newman(edges)))


def test_modularity_and_remaining_score_can_select_different_partitions(spark):
    detector = GirvanNewman(make_graph(spark, SQUARE_WITH_TAIL))
    assert_same_rows(
        detector.communities(), [(vertex, "a", 5, 0.0) for vertex in "abcde"]
    )
    by_remaining_score = to_communities(
        rows_of(detector.communities("remaining_score"))
    )
    assert set(by_remaining_score) == {frozenset("ac"), frozenset("bd"), frozenset("e")}


def test_join_based_louvain_matches_in_task_louvain(spark, monkeypatch):
    graph = make_graph(spark, make_clustered_edges(5, seed=3) + MIXED_EDGES)
    in_task_rows = rows_of(louvain.louvain_communities(graph))
    monkeypatch.setattr(louvain, "MAX_TASK_LINKS", 40)
    assert rows_of(louvain.louvain_communities(graph)) == in_task_rows


def test_louvain_communities_are_connected_and_near_girvan_newman_modularity(spark):
    edges = make_clustered_edges(30, seed=2) + MIXED_EDGES
    graph = make_graph(spark, edges)
    memberships = rows_of(louvain.louvain_communities(graph))

    community_by_vertex = {vertex: label for vertex, label, _ in memberships}
    internal_edges = [
        (a, b) for a, b in edges if community_by_vertex[a] == community_by_vertex[b]
    ]
    assert_same_rows(
        memberships,
        brute_force.membership_rows(
            brute_force.components(internal_edges, community_by_vertex)
        ),
    )
    baseline = brute_force.modularity(edges, brute_force.components(edges))
    girvan_newman_best = (
        GirvanNewman(graph).trace().agg({"modularity": "max"}).first()[0]
    )
    assert brute_force.modularity(
        edges, to_communities(memberships)
    ) >= baseline + 0.95 * (girvan_newman_best - baseline)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def links(folder):
    return [(a, b) for a, b, _ in rows_of(run_sql(COVISIT_EDGES, folder))]


@pytest.fixture(scope="module")
def steps(links):
    return brute_force.girvan_newman(links)


def test_edge_removal_trace_on_sample_graph(spark, folder, steps):
    trace = rows_of(queries.edge_removal_trace(spark, folder))
    assert_same_rows(trace, to_trace_rows(steps))
    assert trace[-1][-1] == 0


def test_best_remaining_score_on_sample_graph(spark, folder, steps):
    best = max(steps, key=lambda step: step.remaining_score)
    assert_same_rows(
        queries.community_report(spark, folder), brute_force.membership_rows(best.parts)
    )


def test_best_modularity_on_sample_graph(spark, folder, steps):
    best = max(steps, key=lambda step: step.modularity)
    expected = [
        (*row, float(best.modularity))
        for row in brute_force.membership_rows(best.parts)
    ]
    assert_same_rows(queries.communities_best_modularity(spark, folder), expected)


def test_louvain_communities_on_sample_graph(spark, folder, links, steps):
    communities = to_communities(
        rows_of(queries.communities_large_graph(spark, folder))
    )
    baseline = brute_force.modularity(links, brute_force.components(links))
    girvan_newman_best = max(step.modularity for step in steps)
    assert brute_force.modularity(links, communities) >= baseline + 0.95 * (
        girvan_newman_best - baseline
    )


def test_estimated_betweenness_is_exact_on_small_sample_graph(spark, folder, links):
    expected = [
        (*edge, float(score)) for edge, score in brute_force.betweenness(links).items()
    ]
    assert_same_rows(
        queries.edge_betweenness_estimate(spark, folder).drop("n_members"), expected
    )


def test_community_profiles_on_sample_graph(spark, folder, links, steps):
    visits = rows_of(run_sql(DISTINCT_VISITS, folder))
    expected = []
    for community in max(steps, key=lambda step: step.modularity).parts:
        edge_counts = Counter((a in community) + (b in community) for a, b in links)
        visitor_counts = Counter(
            business for user, business, _ in visits if user in community
        )
        top_business = max(sorted(visitor_counts), key=visitor_counts.get)
        expected.append(
            (
                min(community),
                len(community),
                edge_counts[2],
                edge_counts[1],
                top_business,
                visitor_counts[top_business],
            )
        )
    assert_same_rows(queries.community_profiles(spark, folder), expected)
