"""Tests for Girvan-Newman on components that consist mostly of twin vertices."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from footfall.operators.graph import girvan_newman
from footfall.operators.graph.components import Graph
from footfall.operators.graph.cutting import by_twins
from footfall.operators.graph.cutting.folded import Folded
from footfall.operators.graph.cutting.pieces import is_clique
from footfall.operators.graph.girvan_newman import GirvanNewman
from tests import brute_force
from tests.support import assert_same_rows
from tests.test_graph import MIXED_EDGES, make_graph, to_trace_rows


def random_twin_classes(n_classes: int, max_class_size: int, seed: int) -> Folded:
    """Generate a connected graph of twin classes with interleaved vertex IDs.

    About half of the classes are cliques.
    """
    rng = random.Random(seed)
    sizes = [rng.randint(1, max_class_size) for _ in range(n_classes)]
    vertices = np.array(rng.sample(range(sum(sizes)), sum(sizes)))
    adjacency = np.diag([rng.random() < 0.5 for _ in sizes])
    tree_edges = [(i, rng.randrange(i)) for i in range(1, n_classes)]
    for a, b in tree_edges + [
        p for p in combinations(range(n_classes), 2) if rng.random() < 0.2
    ]:
        adjacency[a, b] = adjacency[b, a] = True
    return Folded(
        [np.sort(ids) for ids in np.split(vertices, np.cumsum(sizes)[:-1])], adjacency
    )


def expand_to_edges(component: Folded) -> list[tuple[int, int]]:
    class_pairs = zip(*component.linked.nonzero())
    pairs = (
        pair
        for a, b in class_pairs
        for pair in product(component.members[a], component.members[b])
    )
    return sorted((int(src), int(dst)) for src, dst in pairs if src < dst)


@pytest.fixture
def made(monkeypatch) -> list:
    """Capture the cuts and remaining components returned by `cut_by_twins`."""
    outputs, original = [], by_twins.cut_by_twins
    monkeypatch.setattr(
        girvan_newman,
        "cut_by_twins",
        lambda *a: outputs.extend(original(*a)) or outputs,
    )
    return outputs


@pytest.mark.parametrize("seed", range(20))
def test_each_cut_in_batch_removes_highest_betweenness_edge_of_expanded_graph(seed):
    stack = [(random_twin_classes(2 + seed % 5, 6 - seed % 5, seed), ())]
    while stack:
        component, last_cut = stack.pop()
        if is_clique(component.n_members, component.n_links):
            continue
        edges, batch = expand_to_edges(component), component.cut(
            last_cut, most=2 + seed
        )
        vertices = brute_force.degrees(edges)
        for neighbour, score in zip(batch.partners, batch.scores):
            assert len(brute_force.components(edges, vertices)) == 1
            scores, last_cut = brute_force.betweenness(edges), tuple(
                sorted((batch.vertex, neighbour))
            )
            assert last_cut == max(edges, key=scores.get) and score == pytest.approx(
                scores[last_cut]
            )
            edges.remove(last_cut)
        assert (
            sorted(edge for part in batch.parts for edge in expand_to_edges(part))
            == edges
        )
        assert len(batch.parts) == len(brute_force.components(edges, vertices))
        stack += [(part, last_cut) for part in batch.parts]


def test_overlapping_cliques_stay_compressed_and_are_cut_in_large_batches():
    members = np.split(np.arange(400), [100, 300])
    component = Folded(members, np.array([[1, 1, 0], [1, 1, 1], [0, 1, 1]], bool))
    last_cut, batch_sizes = (), []
    while not is_clique(component.n_members, component.n_links):
        batch = component.cut(last_cut, most=1000)
        component = max(batch.parts, key=lambda part: part.n_members)
        last_cut = batch.vertex, batch.partners[-1]
        batch_sizes.append(len(batch.scores))
        assert len(component.sizes) < 10
    assert sum(batch_sizes) >= 20_000 and len(batch_sizes) < sum(batch_sizes) / 20


@pytest.mark.parametrize("max_classes", [600, 5])
def test_compressed_and_plain_components_match_brute_force(
    spark, monkeypatch, made, max_classes
):
    """With at most five classes, components exit `cut_by_twins` early, with their cut edges."""
    monkeypatch.setattr(girvan_newman, "MAX_PIECE_VERTICES", 8)
    monkeypatch.setattr(by_twins, "MIN_MEAN_CLASS", 2)
    monkeypatch.setattr(by_twins, "MAX_CLASSES", max_classes)
    monkeypatch.setattr(by_twins, "CUTS_AT_ONCE", 3)
    graphs = {
        "overlap": {*combinations("acegik", 2), *combinations("bcdfgh", 2)},
        "two hubs": {*product("dk", "abcefghij")},
        "three groups": {
            *combinations("aeim", 2),
            *product("aeim", "bf"),
            *product("bf", "cgkno"),
        },
        "ring": {*zip("abcdefghi", "bcdefghia")},
    }
    edges = [
        tuple(sorted(v + name for v in edge))
        for name, pairs in graphs.items()
        for edge in pairs
    ]
    trace = GirvanNewman(make_graph(spark, edges + MIXED_EDGES)).trace()
    assert_same_rows(
        trace, to_trace_rows(brute_force.girvan_newman(edges + MIXED_EDGES))
    )
    assert {cut.src[1:] for cut in made[0].collect()} == set(graphs) - {"ring"}


def test_dense_branch_is_compressed_after_splitting_from_hub(spark, monkeypatch, made):
    monkeypatch.setattr(girvan_newman, "MAX_PIECE_VERTICES", 12)
    monkeypatch.setattr(girvan_newman, "DENSE_DEGREE", 3)
    monkeypatch.setattr(by_twins, "MIN_MEAN_CLASS", 2)
    edges = sorted(
        {*combinations("acegik", 2), *combinations("bcdfgh", 2), *product("0", "axyz")}
    )
    trace = GirvanNewman(make_graph(spark, edges + MIXED_EDGES[-12:-1])).trace()
    assert_same_rows(
        trace, to_trace_rows(brute_force.girvan_newman(edges + MIXED_EDGES[-12:-1]))
    )
    assert not made[0].isEmpty()


def test_large_overlapping_cliques_split_without_shortest_path_tables(
    spark, monkeypatch
):
    """Cliques 0 to 309 and 300 to 709 overlap. The larger one keeps the ten shared vertices."""
    monkeypatch.setattr(girvan_newman, "cut_in_shards", None)
    monkeypatch.setattr(girvan_newman, "cut_with_tables", None)
    dst_expr = "explode(sequence(id + 1, if(id < 300, 309, 709))) AS dst"
    graph = Graph(spark.range(709).selectExpr("id AS src", dst_expr))
    algorithm = GirvanNewman(graph)
    trace = algorithm.trace()
    actual = trace.filter(col("step").isin(1, 3000, 3001)).select(trace.columns[:5])
    expected = [
        (1, 0, 300, 41.0, 1),
        (3000, 299, 309, 300 * 410.0, 2),
        (3001, 0, 1, 1.0, 2),
    ]
    assert_same_rows(actual, expected)
    assert trace.filter(col("step") == graph.n_links).first().remaining_score == 0
    assert_same_rows(
        algorithm.communities().groupBy("community").count(), [(0, 300), (300, 410)]
    )
