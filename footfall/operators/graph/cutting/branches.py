"""Speculatively cut branches off their hub, processing many branches per task.

An edge's score is a linear function of the component size: its betweenness within the branch and
the hub, plus its flow from the hub for every vertex outside. A branch's cuts occur in consecutive
runs. Once its top edge (the run's *leader*) is cut, the branch keeps the highest priority as long
as it outscores the leader's score function. Only leaders therefore compete with other branches, and
the component size has to be estimated only for them.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.operators.graph.cutting.ledger import (
    PriorityStack,
    to_priority_structs,
    to_priority_list_array,
)
from footfall.operators.graph.cutting.tiny import argmax_per_piece
from footfall.operators.graph.path_table import PathTable
from footfall.operators.graph.traversal import (
    Subgraph,
    sort_edges,
    index_vertices,
    label_components,
    get_vertex_attribute,
)
from footfall.operators.ranking import SCORE_DECIMALS

# What a cut removes from the hub's component: vertices, edges, original degrees, and hub edges.
LOSS_COLUMNS = ("lost_members", "lost_links", "lost_degrees", "lost_spokes")
# `n_between` counts the edges whose endpoints are separated by the cut. `branch_degrees` sums the
# remaining degrees of the cut edge's endpoints, excluding the hub.
_FIGURES = (*LOSS_COLUMNS, "n_between", "branch_degrees", "turn", "tried_size")


def trial_schema(links: DataFrame) -> str:
    types, key_type = (
        dict(links.dtypes),
        links.schema["gates"].dataType.elementType.simpleString(),
    )
    types |= {"left_at": "long", "part": types["piece"]} | dict.fromkeys(
        _FIGURES, "long"
    )
    types |= {"betweenness": "double", "cut_gates": types["gates"]}
    types |= {"high": key_type, "low": key_type, "is_sure": "boolean"}
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def try_branches(links: pa.Table) -> pa.Table:
    """Speculatively cut complete branches and return their edges annotated with the results.

    Each edge gets the step at which it left the hub's component (`left_at`), its resulting `part`,
    and its cut metrics if it was cut.

    `high` and `low` are the priorities of a cut's run at both bounds of the size range set by
    `reach`. `is_sure` is true if, at both bounds, that run has the same leader and sorts after the
    previous run. A branch whose next cut falls outside the size range is abandoned with that cut.
    """
    links = sort_edges(links)
    branches = _Branches(links)
    size_estimates = links["guess"].to_numpy()
    max_size, reach = (
        links[name].to_numpy()[branches.first_links] for name in ("n_members", "reach")
    )
    sizes = np.array([max_size, max_size, max_size - reach])
    leaders = np.tile([[np.inf], [0], [0]], len(max_size))
    run_keys = np.full((2, len(max_size)), -np.inf + 0j)

    metrics = np.full((len(_FIGURES), len(links)), -1)
    cut_keys = np.zeros((2, len(links)), complex)
    scores = np.zeros(len(links))
    is_sure = np.ones(len(links), bool)
    stacks = defaultdict(PriorityStack)
    priority_keys = [[]] * len(links)
    step = 0
    while len(active := branches.active()):
        candidates = branches.top_lines(sizes)
        priorities = _compute_priority(candidates, sizes[:, active])
        is_leader = priorities[0] > _compute_priority(
            leaders[:, active], sizes[0, active]
        )
        selected = np.where(is_leader, candidates[:, 1], candidates[:, 0])
        cut_edges = selected[2].astype(int)
        new_runs = active[is_leader]
        bounds = priorities[1:, is_leader]

        is_sure[cut_edges[is_leader]] = (bounds[0].imag == bounds[1].imag) & (
            bounds > run_keys[:, new_runs]
        ).all(axis=0)
        leaders[:, new_runs], run_keys[:, new_runs] = selected[
            :, is_leader
        ], np.maximum(run_keys[:, new_runs], bounds)
        sizes[0, new_runs] = np.clip(
            size_estimates[cut_edges[is_leader]],
            branches.n_members[new_runs],
            sizes[0, new_runs],
        )

        size = sizes[0, active]
        scores[cut_edges], cut_keys[:, cut_edges] = (
            selected[0] + selected[1] * size,
            run_keys[:, active],
        )
        losses = branches.cut(cut_edges, step, given_up=active[size < sizes[2, active]])
        metrics[:, cut_edges] = [*losses, np.full(len(cut_edges), step), size]
        for edge, score, closes in zip(
            cut_edges.tolist(), scores[cut_edges].tolist(), losses[1] > 1
        ):
            priority_keys[edge] = stacks[branches.of_link[edge]].add(
                edge, score, closes
            )
        sizes[0, active] -= losses[0]
        step += 1

    columns = dict(zip(links.column_names, links.columns))
    columns["left_at"] = branches.left_at
    columns["part"] = branches.ids.take(pa.array(branches.part, mask=branches.part < 0))
    columns |= {
        name: pa.array(row, mask=row < 0) for name, row in zip(_FIGURES, metrics)
    }
    columns |= {
        "betweenness": scores,
        "cut_gates": to_priority_list_array(priority_keys, links),
    }
    columns["high"], columns["low"] = (
        to_priority_structs(key.real, key.imag, links) for key in cut_keys
    )
    return pa.table(columns | {"is_sure": is_sure})


def _compute_priority(score_functions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return ascending sort keys as complex numbers, which compare by real, then imaginary part."""
    intercept, slope, edge = score_functions
    return 1j * edge - (intercept + slope * sizes).round(SCORE_DECIMALS)


class _Branches:
    """A batch of branches, each with its own copy of the hub. A single branch uses a path table."""

    def __init__(self, links: pa.Table):
        self.ids, *endpoints = index_vertices(links)
        hub, branch = (
            pc.index_in(links[n], self.ids).to_numpy() for n in ("piece", "branch")
        )
        _, self.first_links, self.of_link = np.unique(
            branch, return_index=True, return_inverse=True
        )
        self.left_at, self.part = np.full((2, len(links)), -1)

        self._hubs = len(self.ids) + np.arange(len(self.first_links))
        self._ends = np.where(
            np.equal(endpoints, hub), self._hubs[self.of_link], endpoints
        )
        self._degree = get_vertex_attribute(links, "degree", *self._ends)
        self._of_vertex = np.full(len(self._degree), -1)
        self._of_vertex[self._ends] = self.of_link
        self._is_held = self._of_vertex >= 0
        self._open = self._alive = np.flatnonzero(links["alive"].to_numpy())
        self._table = (
            PathTable(*self._ends[:, self._alive]) if len(self._hubs) == 1 else None
        )
        self._held = self._count_held()

    @property
    def n_members(self) -> np.ndarray:
        return self._held[0]

    def active(self) -> np.ndarray:
        """Return the indices of the branches that still have vertices attached to the hub."""
        return np.flatnonzero(self.n_members > 1)

    def top_lines(self, sizes: np.ndarray) -> np.ndarray:
        """Return the top edge's intercept, slope and index per row of `sizes` and active branch."""
        graph = Subgraph(*self._ends[:, self._open], len(self._degree))
        active = self.active()
        branch = self.of_link[self._open]
        slopes = graph.link_flows(self._hubs[active])
        external_scores = slopes * (sizes - self.n_members)[:, branch]
        if self._table:
            table_indices = np.searchsorted(self._alive, self._open)
            top_edges = np.array(
                [[self._table.top(table_indices, offset)] for offset in external_scores]
            )
            internal_scores = np.zeros(len(table_indices))
            internal_scores[np.unique(top_edges)] = [
                self._table.score(edge) for edge in np.unique(table_indices[top_edges])
            ]
        else:
            internal_scores = graph.link_flows(np.flatnonzero(graph.degree)) / 2
            top_edges = np.array(
                [
                    argmax_per_piece(internal_scores + offset, branch)[1]
                    for offset in external_scores
                ]
            )
        intercepts = (
            internal_scores[top_edges] - slopes[top_edges] * self.n_members[active]
        )
        return np.array([intercepts, slopes[top_edges], self._open[top_edges]])

    def cut(
        self, links: np.ndarray, step: int, given_up: np.ndarray
    ) -> list[np.ndarray]:
        """Cut one edge per active branch; return `LOSS_COLUMNS`, `n_between`, `branch_degrees`."""
        if self._table and not len(given_up):
            self._table.cut_scored(np.searchsorted(self._alive, links[0]))
        degree = np.bincount(
            self._ends[:, self._open].ravel(), minlength=len(self._degree)
        )
        degree[self._hubs] = 0
        is_retained = ~np.isin(self._open, links) & ~np.isin(
            self.of_link[self._open], given_up
        )
        labels = label_components(*self._ends[:, self._open[is_retained]], len(degree))
        is_detached = self._is_held & (labels != labels[self._hubs[self._of_vertex]])
        self._is_held &= ~is_detached

        is_internal = is_detached[self._ends].all(axis=0)
        is_crossing = is_detached[self._ends].any(axis=0) & self._is_held[
            self._ends
        ].any(axis=0)
        self.left_at[is_internal | is_crossing] = step
        self.part[is_internal] = labels[self._ends[0, is_internal]]
        self._open = self._open[is_retained & ~is_internal[self._open]]
        previous_counts, self._held = self._held, self._count_held()
        losses = [
            *(previous_counts - self._held),
            np.bincount(self.of_link, is_crossing).astype(int),
        ]
        return [
            *(row[self.of_link[links]] for row in losses),
            degree[self._ends[:, links]].sum(0),
        ]

    def _count_held(self) -> np.ndarray:
        """Return each branch's totals still attached to the hub, in `LOSS_COLUMNS` order."""
        count = partial(np.bincount, minlength=len(self._hubs))
        attached = np.flatnonzero(self._is_held)
        vertices = self._of_vertex[attached]
        links = self.of_link[self._open]
        hub_edges = links[self._ends[:, self._open].max(axis=0) >= len(self.ids)]
        counts = (
            count(vertices),
            count(links),
            count(vertices, self._degree[attached]),
            count(hub_edges),
        )
        return np.array(counts, np.int64)
