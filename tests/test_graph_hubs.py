"""Tests for Girvan-Newman on components held together by a single hub vertex."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from footfall.operators.graph import girvan_newman
from footfall.operators.graph.components import Graph
from footfall.operators.graph.cutting import hubs
from footfall.operators.graph.cutting.branches import try_branches
from footfall.operators.graph.girvan_newman import GirvanNewman
from tests import brute_force
from tests.support import assert_same_rows
from tests.test_graph import MIXED_EDGES, make_graph, to_trace_rows

TRIAL_COLUMNS = (
    "src dst degree_src degree_dst alive piece branch n_members reach guess".split()
)


def around(hub: str, n_branches: int, share: float, seed: int) -> list[tuple[str, str]]:
    """Generate the edges of a hub with random branches of up to five vertices.

    The hub is adjacent to one vertex of each branch, and to each other with probability `share`.
    """
    rng, edges = random.Random(seed), []
    for _ in range(n_branches):
        vertices = [f"{rng.random():.9f}" for _ in range(rng.randint(1, 5))]
        edges += [
            (vertex, rng.choice(vertices[:i])) for i, vertex in enumerate(vertices) if i
        ]
        edges += [pair for pair in combinations(vertices, 2) if rng.random() < 0.3]
        edges += [
            (hub, dst)
            for i, dst in enumerate(vertices)
            if not i or rng.random() < share
        ]
    return sorted({tuple(sorted(edge)) for edge in edges})


@pytest.fixture
def rounds(monkeypatch) -> list:
    calls, cut_once = [], hubs._cut_once
    monkeypatch.setattr(
        hubs, "_cut_once", lambda edges: calls.append(1) or cut_once(edges)
    )
    return calls


def find_confirmed_cuts(
    edges: list, hub: str, reach: int, estimates: dict, together: bool
) -> list:
    """Simulate one round without Spark and return the confirmed cuts.

    Updates `estimates` in place with the component sizes observed in the round.
    """
    degree = brute_force.degrees(edges)
    branches = brute_force.components(
        [edge for edge in edges if hub not in edge], set(degree) - {hub}
    )
    size, min_size = len(degree), len(degree) - reach
    groups = [
        [
            (
                *edge,
                *map(degree.get, edge),
                True,
                hub,
                min(branch),
                size,
                reach,
                estimates[edge],
            )
            for edge in edges
            if branch & set(edge)
        ]
        for branch in branches
    ]
    trial_cuts = [
        row
        for group in ([sum(groups, [])] if together else groups)
        for row in try_branches(
            pa.table(dict(zip(TRIAL_COLUMNS, zip(*group))))
        ).to_pylist()
        if row["turn"] is not None
    ]
    orderings = (
        sorted(trial_cuts, key=lambda r: (*r[key].values(), r["turn"]))
        for key in ("high", "low")
    )
    confirmed, is_valid = [], True
    for cut, other_cut in zip(*orderings):
        edge = cut["src"], cut["dst"]
        is_valid &= (
            cut is other_cut
            and cut["is_sure"]
            and cut["tried_size"] == size >= min_size
        )
        confirmed += [(edge, pytest.approx(cut["betweenness"]))] * is_valid
        estimates[edge], size = size, size - cut["lost_members"]
    assert size == 1
    return confirmed


@pytest.mark.parametrize("seed", range(12))
def test_confirmed_cuts_match_brute_force_for_any_size_estimates(seed):
    rng = random.Random(seed)
    edges = around("0.5", 7, share=seed % 3 / 2, seed=seed)
    size = len(brute_force.degrees(edges))
    expected = [
        (step.link, float(step.betweenness))
        for step in brute_force.girvan_newman(edges)
    ]
    for reach in (0, 3, size // 2, size):
        estimates = {edge: rng.randint(1, size) for edge in edges}
        for _ in range(3):
            confirmed = find_confirmed_cuts(
                edges, "0.5", reach, estimates, together=seed % 2
            )
            assert confirmed == expected[: len(confirmed)]
        assert confirmed or reach


def test_components_with_and_without_hub_match_brute_force(spark, monkeypatch, rounds):
    monkeypatch.setattr(girvan_newman, "MAX_PIECE_VERTICES", 12)
    monkeypatch.setattr(hubs, "BRANCH_TABLE_WORK", 30)
    edges = (
        around("0.5", 7, share=1, seed=1)
        + around("0", 6, share=0.3, seed=2)
        + MIXED_EDGES
    )
    trace = GirvanNewman(make_graph(spark, edges)).trace()
    assert_same_rows(trace, to_trace_rows(brute_force.girvan_newman(edges)))
    assert len(rounds) > 1


def test_hub_with_thousands_of_branches_is_split_in_few_rounds(
    spark, monkeypatch, rounds
):
    """Hub 0 has leaves 1 to 10,000 and 10,000 triangles, each with an odd vertex and the next."""
    monkeypatch.setattr(girvan_newman, "MAX_PIECE_VERTICES", 500)
    hub_edges = spark.range(1, 30_001).selectExpr("0L AS src", "id AS dst")
    outer_edges = spark.range(10_001, 30_001, 2).selectExpr("id", "id + 1")
    trace = GirvanNewman(Graph(hub_edges.union(outer_edges))).trace()

    step = col("step")
    n_remaining = 30_001 - col("step")
    outer_src = 10_001 + 2 * (step - 30_001)
    expected = (
        when(step <= 10_000, array(lit(0), step, n_remaining, step + 1))
        .when(step > 30_000, array(outer_src, outer_src + 1, lit(1), step - 9_999))
        .when(step % 2 == 1, array(lit(0), step, n_remaining - 1, (step + 10_001) / 2))
        .otherwise(array(lit(0), step, 2 * n_remaining, (step + 10_002) / 2))
    )
    actual = array("src", "dst", F.round("betweenness", 6), "n_components")
    assert trace.filter(actual == expected).count() == 40_000
    assert trace.filter(step == 40_000).first().remaining_score == 0
    assert len(rounds) <= 3
