"""A connected component compressed into its twin classes (a quotient graph), maintained across cuts.

All edges between two classes have the same betweenness, so the cost of a search is independent of
the class sizes. A cut removes both endpoints from their classes, but they soon merge with new
twins, such as all vertices that have lost their edge to the same vertex.

A vertex that has lost one edge tends to lose its other edges to that class next. The states along
such a *run* differ only in the sizes of two classes, so they are scored in one batch.
"""

from typing import NamedTuple

import numpy as np

from footfall.operators.graph.path_table import DRIFT
from footfall.operators.graph.traversal import label_components
from footfall.operators.ranking import SCORE_DECIMALS

# Maximum total number of class pairs across the states scored in one batch.
_PAIRS_PER_BATCH = 1 << 16


class Run(NamedTuple):
    """Consecutive cuts between a `vertex` and its `partners`. Only the last may split the part."""

    vertex: int
    partners: np.ndarray
    scores: np.ndarray
    # Sum of both endpoints' degrees before the first cut.
    end_degrees: int
    parts: list["Folded"]


class Folded:
    """A quotient graph of twin classes.

    `members` holds each class's vertices in ascending order. `linked` is the class adjacency
    matrix, whose diagonal marks the classes whose members are adjacent to each other.
    """

    def __init__(self, members: list[np.ndarray], adjacency: np.ndarray):
        self.members, self.linked = members, adjacency
        self.sizes = np.array([len(vertices) for vertices in members])
        self.degrees = adjacency @ self.sizes - adjacency.diagonal()
        self.n_members, self.n_links = (
            int(self.sizes.sum()),
            int(self.degrees @ self.sizes) // 2,
        )

    def cut(self, last_endpoints: tuple[int, ...] = (), most: int = 1) -> Run:
        """Cut the highest-betweenness edge. The part must not be a clique.

        If the edge is incident to one of `last_endpoints`, the run from that endpoint continues for
        up to `most` cuts, as long as each of them is the top edge at its step.
        """
        min_members = np.array([vertices[0] for vertices in self.members])
        (src_class,), (dst_class,), scores = _find_top_links(
            self.linked, self.sizes[None], min_members[None]
        )
        if min_members[dst_class] in last_endpoints:
            src_class, dst_class = dst_class, src_class

        # Append two classes: the vertex itself, and the neighbours that have lost their edge to it.
        parent_classes = [*range(len(min_members)), src_class, dst_class]
        adjacency = self.linked[parent_classes][:, parent_classes]
        adjacency[-1, -2] = adjacency[-2, -1] = False
        most = min(most, self.sizes[dst_class], _PAIRS_PER_BATCH // adjacency.size)
        if (
            min_members[src_class] in last_endpoints
            and self.degrees[dst_class] > 1
            and most > 1
        ):
            scores = np.append(
                scores, self._further(adjacency, parent_classes, min_members, most)
            )

        endpoints = self.members[src_class][:1], self.members[dst_class][: len(scores)]
        members = [*self.members, *endpoints]
        members[src_class], members[dst_class] = (
            members[src_class][1:],
            members[dst_class][len(scores) :],
        )
        end_degrees = int(self.degrees[src_class] + self.degrees[dst_class])
        return Run(
            int(min_members[src_class]),
            endpoints[1],
            scores,
            end_degrees,
            _merge_twins_and_split(members, adjacency),
        )

    def _further(
        self,
        adjacency: np.ndarray,
        parent_classes: list[int],
        min_members: np.ndarray,
        most: int,
    ) -> np.ndarray:
        """Return the scores of a run's cuts after the first, until another edge ranks highest."""
        (*_, src_class, dst_class), n_removed = parent_classes, np.arange(1, most)
        sizes, min_members = (
            np.tile(row[parent_classes], (len(n_removed), 1))
            for row in (self.sizes, min_members)
        )
        sizes[:, src_class] -= 1
        sizes[:, dst_class] -= n_removed
        sizes[:, -2], sizes[:, -1] = 1, n_removed
        min_members[:, src_class], min_members[:, dst_class] = (
            self.members[src_class][:2][-1],
            self.members[dst_class][n_removed],
        )
        *top_classes, scores = _find_top_links(adjacency, sizes, min_members)
        continues_run = (np.minimum(*top_classes) == dst_class) & (
            np.maximum(*top_classes) == len(parent_classes) - 2
        )
        return scores[np.logical_and.accumulate(continues_run)]


def _find_top_links(
    adjacency: np.ndarray, sizes: np.ndarray, min_members: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the top edge's two classes and score for each row of `sizes` and `min_members`."""
    scores = _compute_class_betweenness(adjacency, sizes).reshape(len(sizes), -1)
    threshold = (scores.max(axis=1, keepdims=True) * (1 - DRIFT)).round(SCORE_DECIMALS)
    is_tied = (scores * (1 + DRIFT)).round(SCORE_DECIMALS) >= threshold
    edge_keys = (min_members[:, :, None] << 32 | min_members[:, None]).reshape(
        scores.shape
    )
    top_indices = np.where(is_tied, edge_keys, np.iinfo(np.int64).max).argmin(axis=1)
    return (
        *np.divmod(top_indices, len(adjacency)),
        scores[np.arange(len(top_indices)), top_indices],
    )


def _compute_class_betweenness(adjacency: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the betweenness of a single edge between each pair of classes, per row of `sizes`.

    Runs a breadth-first search from one root per class using matrix products. Adjacent twins use
    their direct edge, which scores 1 and never ranks highest outside a clique. Paths between
    non-adjacent twins are split evenly over their common neighbours.
    """
    unvisited = ~np.eye(len(adjacency), dtype=bool)
    transitions = 1.0 * (adjacency & unvisited)
    frontier = np.eye(len(adjacency))
    levels = []
    n_roots = sizes[:, :, None]
    n_targets = sizes[:, None]
    while (n_paths := frontier @ transitions * unvisited).any():
        levels.append((frontier, n_paths))
        frontier = n_paths * n_targets
        unvisited = unvisited & (n_paths == 0)

    flows = downstream_flow = 0.0
    for frontier, n_paths in reversed(levels):
        flow_per_path = (
            (n_paths > 0) * (1 / np.maximum(n_paths, 1) + downstream_flow) * n_targets
        )
        flows = flows + (frontier * n_roots).mT @ flow_per_path
        downstream_flow = flow_per_path @ transitions
    intra_class_flow = (
        ~adjacency.diagonal() * (sizes - 1) / np.maximum(sizes @ transitions, 1)
    )
    n_edges = n_roots * n_targets * transitions
    directed_scores = flows / np.maximum(2 * n_edges, 1) + intra_class_flow[:, :, None]
    return (directed_scores + directed_scores.mT) * (n_edges > 0)


def _merge_twins_and_split(
    members: list[np.ndarray], adjacency: np.ndarray
) -> list[Folded]:
    """Merge the last two classes into any matching twin classes; return the connected components.

    Only those two classes have had their neighbours changed. Empty classes are dropped.
    """
    sizes = np.array([len(vertices) for vertices in members])
    for new_class in (-2, -1):
        differs = (adjacency != adjacency[new_class]) & (sizes > 0)
        differs[:, new_class] &= sizes[new_class] > 1
        np.fill_diagonal(differs, differs.diagonal() & (sizes > 1))
        differs[new_class] = True
        for twin in np.flatnonzero(~differs.any(axis=1) & (sizes > 0))[:1]:
            members[twin] = np.sort(
                np.append(members[twin], members[new_class]), kind="stable"
            )
            adjacency[twin, twin], sizes[twin], sizes[new_class] = (
                adjacency[twin, new_class],
                len(members[twin]),
                0,
            )

    non_empty = np.flatnonzero(sizes)
    labels = label_components(
        *adjacency[non_empty][:, non_empty].nonzero(), len(non_empty)
    )
    parts = (non_empty[labels == label] for label in np.unique(labels))
    return [
        Folded([members[i] for i in part], adjacency[part][:, part]) for part in parts
    ]
