"""Brute-force reference implementations of graph metrics, in exact arithmetic, for small graphs."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

Edge = tuple[str, str]


class Step(NamedTuple):
    link: Edge
    betweenness: Fraction
    parts: list[frozenset]
    modularity: Fraction
    remaining_score: Fraction


def all_pairs_shortest_paths(edges: list[Edge]) -> dict[Edge, tuple[int, int]]:
    """Return the distance and number of shortest paths for each ordered pair of connected vertices."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    paths = {}
    for root in neighbours:
        frontier, distance = {root: 1}, 0
        while frontier:
            paths.update({(root, end): (distance, n) for end, n in frontier.items()})
            next_frontier = Counter()
            for end, n in frontier.items():
                next_frontier.update(
                    {v: n for v in neighbours[end] if (root, v) not in paths}
                )
            frontier, distance = next_frontier, distance + 1
    return paths


def betweenness(edges: list[Edge]) -> dict[Edge, Fraction]:
    paths = all_pairs_shortest_paths(edges)
    return {
        (a, b): sum(
            Fraction(paths[start, a][1] * paths[b, end][1], n)
            for (start, end), (distance, n) in paths.items()
            if (start, a) in paths
            and paths[start, a][0] + 1 + paths[b, end][0] == distance
        )
        for a, b in edges
    }


def components(edges: list[Edge], vertices=()) -> list[frozenset]:
    component_of = {
        vertex: frozenset([vertex]) for vertex in [*vertices, *degrees(edges)]
    }
    for a, b in edges:
        if b not in component_of[a]:
            merged = component_of[a] | component_of[b]
            component_of.update(dict.fromkeys(merged, merged))
    return list(set(component_of.values()))


def degrees(edges: list[Edge]) -> Counter:
    return Counter(vertex for edge in edges for vertex in edge)


def modularity(edges: list[Edge], communities: list[frozenset]) -> Fraction:
    degree, m = degrees(edges), len(edges)
    return sum(
        Fraction(sum(a in community and b in community for a, b in edges), m)
        - Fraction(sum(degree[vertex] for vertex in community), 2 * m) ** 2
        for community in communities
    )


def girvan_newman(edges: list[Edge]) -> list[Step]:
    remaining_edges = sorted(edges)
    m = len(edges)
    steps = []
    while remaining_edges:
        scores = betweenness(remaining_edges)
        top_edge = max(remaining_edges, key=scores.get)
        remaining_edges.remove(top_edge)
        communities, degree = components(remaining_edges, degrees(edges)), degrees(
            remaining_edges
        )
        remaining_sum = sum(
            ((a, b) in remaining_edges) - Fraction(degree[a] * degree[b], 2 * m)
            for community in communities
            for a, b in combinations(sorted(community), 2)
        )
        steps.append(
            Step(
                top_edge,
                scores[top_edge],
                communities,
                modularity(edges, communities),
                remaining_sum / (2 * m),
            )
        )
    return steps


def membership_rows(communities: list[frozenset]) -> list[tuple[str, str, int]]:
    return [
        (vertex, min(members), len(members))
        for members in communities
        for vertex in members
    ]


def blocks(edges: list[Edge]) -> list[list[Edge]]:
    """Group edges into blocks (biconnected components) that no single vertex removal separates."""
    signatures = defaultdict(list)
    for removed in degrees(edges):
        groups = components(
            [edge for edge in edges if removed not in edge], degrees(edges)
        )
        component_id = {vertex: min(group) for group in groups for vertex in group}
        for a, b in edges:
            signatures[a, b].append(component_id[b if a == removed else a])
    edges_by_signature = defaultdict(list)
    for edge in edges:
        edges_by_signature[tuple(signatures[edge])].append(edge)
    return list(edges_by_signature.values())


def count_vertices_outside_block(
    edges: list[Edge], block: list[Edge]
) -> dict[str, int]:
    groups = components([edge for edge in edges if edge not in block], degrees(edges))
    return {
        vertex: len(group) - 1
        for group in groups
        for vertex in group & set(degrees(block))
    }


def block_members(edges: list[Edge]) -> list[tuple]:
    """Return one row per block and vertex.

    Each row holds the block id (its two smallest vertices), the vertex, the block's vertex and edge
    counts, the number of outside vertices attached through the vertex, and its smallest twin
    (structurally equivalent vertex).
    """
    neighbourhood = {
        v: {end for edge in edges if v in edge for end in edge} for v in degrees(edges)
    }
    min_twin = {
        v: min(
            w
            for w in neighbourhood
            if neighbourhood[v] - {v, w} == neighbourhood[w] - {v, w}
        )
        for v in neighbourhood
    }
    return [
        (
            *sorted(degrees(block))[:2],
            vertex,
            len(degrees(block)),
            len(block),
            n,
            min_twin[vertex],
        )
        for block in blocks(edges)
        for vertex, n in count_vertices_outside_block(edges, block).items()
    ]
