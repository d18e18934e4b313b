"""Cut tracking for a single piece, shared by the strategies that use a path table."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from footfall.operators.graph.components import ENDS
from footfall.operators.graph.cutting.pieces import (
    DELTA_COLUMNS,
    LINK_COLUMNS,
    PieceLimits,
    append_priority_keys,
)
from footfall.operators.graph.path_table import ConnectedComponents
from footfall.operators.graph.traversal import index_vertices, get_vertex_attribute
from footfall.operators.ranking import SCORE_DECIMALS

PriorityKeys = list[tuple[float, int]]


class PriorityStack:
    """Monotonic stack of priority keys (`gates`) for a sequence of cuts."""

    def __init__(self):
        # Keys of the last cut that closed a component, and of the lowest-scoring cut since then.
        self._gates: PriorityKeys = []
        self._gate = ()

    def add(self, edge: int, betweenness: float, closes: bool) -> PriorityKeys:
        """Add the next cut and return its priority keys.

        Set `closes` if the cut produces a component that is handed off to another strategy.
        """
        self._gate = max(self._gate, (-_round_like_spark(betweenness), edge))
        keys = [key for key in self._gates if key > self._gate] + [self._gate]
        if closes:
            self._gates, self._gate = keys, ()
        return keys


class CutTracker:
    """Track which edges of a piece have been cut and which are still candidates.

    `is_open` marks the uncut edges whose component still exceeds the limits. The input must be
    sorted by edge. Edges that are initially `alive` are indexed from 0.
    """

    def __init__(self, links: pa.Table, limits: PieceLimits):
        _, self._src, self._dst = index_vertices(links)
        self._rows = np.flatnonzero(links["alive"].to_numpy())
        self._degree = get_vertex_attribute(links, "degree", self._src, self._dst)
        self._limits = limits
        self.parts = ConnectedComponents(
            self._src[self._rows], self._dst[self._rows], len(self._degree)
        )
        self.is_open = np.ones(len(self._rows), bool)
        self._cuts: dict[int, tuple] = {}
        self._closed_parts: dict[int, PriorityKeys] = {}
        self._stack = PriorityStack()

    def record(self, edge: int, betweenness: float) -> None:
        parts, (u, v) = self.parts, self.parts.ends[:, edge]
        pairs_delta = (
            2 * (1 + parts.degree[u] + parts.degree[v])
            - 8 * parts.n_links[parts.label[u]]
        )
        deltas = 0, 0, 0, pairs_delta
        if parts.cut(edge):
            side = (parts.label == parts.label[u]) + 2 * (parts.label == parts.label[v])
            n_crossing = np.count_nonzero(side[self._src] + side[self._dst] == 3)
            cross_term = (
                2 * self._degree[side == 1].sum() * self._degree[side == 2].sum()
            )
            deltas = (
                1,
                -n_crossing,
                -cross_term,
                pairs_delta - 8 * parts.n_links[parts.label[[u, v]]].prod(),
            )

        affected_parts = [
            part for part in {parts.label[u], parts.label[v]} if parts.n_links[part]
        ]
        closed_parts = [
            p
            for p in affected_parts
            if self._limits.hold(parts.size[p], parts.n_links[p])
        ]
        keys = self._stack.add(edge, betweenness, bool(closed_parts))
        self._cuts[edge] = keys, betweenness, len(self._cuts), *deltas
        self.is_open[edge] = False
        for part in closed_parts:
            self.is_open &= parts.label[parts.ends[0]] != part
            self._closed_parts[part] = keys

    def outcome(self, links: pa.Table) -> pa.Table:
        """Return each edge with its resulting component and its cut, if any, in `outcome_schema`."""
        label = self.parts.label[self._src]
        is_internal = (label == self.parts.label[self._dst]) & (
            self.parts.n_links[label] > 0
        )
        part = pa.array(label, mask=~is_internal)
        part_keys = [
            self._closed_parts.get(vertex, []) for vertex in range(len(self._degree))
        ]
        cut_index = np.full(len(links), -1)
        cut_index[self._rows[list(self._cuts)]] = np.arange(len(self._cuts))
        cut_index = pa.array(cut_index, mask=cut_index < 0)
        cut_keys, *metrics = zip(*self._cuts.values())
        indexed_edges = links.select(ENDS).take(self._rows)
        columns = {
            **{name: links[name] for name in LINK_COLUMNS},
            "piece": index_vertices(links)[0].take(part),
            "alive": pc.and_(links["alive"], cut_index.is_null()),
            "n_members": self.parts.size[label],
            "n_links": self.parts.n_links[label],
            "part_gates": to_priority_list_array(part_keys, indexed_edges).take(part),
            "cut_gates": to_priority_list_array(cut_keys, indexed_edges).take(
                cut_index
            ),
        }
        metric_names = "betweenness", "turn", *DELTA_COLUMNS
        return pa.table(
            columns
            | {n: pa.array(m).take(cut_index) for n, m in zip(metric_names, metrics)}
        )


def to_priority_structs(
    scores: np.ndarray, edge_indices: np.ndarray, links: pa.Table
) -> pa.StructArray:
    """Convert priority keys to their Spark struct form, replacing edge indices with endpoints."""
    endpoints = (
        links[end].take(edge_indices.astype(int)).combine_chunks() for end in ENDS
    )
    return pa.StructArray.from_arrays([pa.array(scores), *endpoints], ["score", *ENDS])


def to_priority_list_array(
    key_lists: list[PriorityKeys], links: pa.Table
) -> pa.ListArray:
    structs = to_priority_structs(
        *np.reshape([key for keys in key_lists for key in keys], (-1, 2)).T, links
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, key_lists)], dtype=np.int32), structs
    )


def outcome_schema(links: DataFrame) -> str:
    types = dict(links.dtypes)
    return ", ".join(
        [f"{name} {types[name]}" for name in LINK_COLUMNS]
        + [f"{name} {types['gates']}" for name in ("part_gates", "cut_gates")]
        + ["betweenness double", *(f"{name} long" for name in ("turn", *DELTA_COLUMNS))]
    )


def split_cuts_and_parts(outcome: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized `CutTracker.outcome` into cuts and the resulting components' edges."""
    cuts = outcome.filter(isnotnull("turn")).withColumn(
        "gates", append_priority_keys(col("cut_gates"))
    )
    parts = outcome.filter(isnotnull("piece")).withColumn(
        "gates", append_priority_keys(col("part_gates"))
    )
    return cuts, parts.select(*LINK_COLUMNS)


def _round_like_spark(score: float) -> float:
    """Round half up, as Spark does, so that priority keys are comparable across strategies."""
    return float(
        Decimal(str(score)).quantize(Decimal(10) ** -SCORE_DECIMALS, ROUND_HALF_UP)
    )
