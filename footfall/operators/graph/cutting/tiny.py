"""Cut tiny pieces in batches, recomputing betweenness for the whole batch after each round."""

import heapq
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from footfall.operators.graph.components import ENDS
from footfall.operators.graph.cutting.pieces import (
    DELTA_COLUMNS,
    append_priority_keys,
    cut_priority_key,
)
from footfall.operators.graph.traversal import (
    Subgraph,
    sort_edges,
    index_vertices,
    get_vertex_attribute,
)
from footfall.operators.joins import repartition_for_compute
from footfall.operators.ranking import SCORE_DECIMALS
from footfall.session import get_parallelism

# Pieces are hash-partitioned into groups of roughly this many edges.
MAX_LINKS_PER_GROUP = 20_000


def cut_tiny_pieces(links: DataFrame, max_edges: int) -> DataFrame:
    """Return all cuts of the given pieces. `max_edges` is an upper bound on their total edge count."""
    n_groups = max(
        2 * get_parallelism(links.sparkSession),
        math.ceil(max_edges / MAX_LINKS_PER_GROUP),
    )
    grouped = links.withColumn("group", pmod(xxhash64("piece"), lit(n_groups)))
    id_type = links.schema["src"].dataType.simpleString()
    schema = ", ".join(
        [f"gates {links.schema['gates'].dataType.simpleString()}"]
        + [f"{name} {id_type}" for name in (*ENDS, "gate_src", "gate_dst")]
        + [f"{name} double" for name in ("betweenness", "gate_betweenness")]
        + [f"{name} long" for name in ("turn", *DELTA_COLUMNS)]
    )
    cuts = (
        repartition_for_compute(grouped, "group")
        .groupBy("group")
        .applyInArrow(_cut_all_links, schema)
    )
    priority_key = cut_priority_key(
        col("gate_betweenness"), col("gate_src"), col("gate_dst")
    )
    return cuts.withColumn("gates", append_priority_keys(array(priority_key)))


def _cut_all_links(links: pa.Table) -> pa.Table:
    """Repeatedly cut the highest-betweenness edge of every piece until no edges remain."""
    links = sort_edges(links)
    ids, src, dst = index_vertices(links)
    degree = get_vertex_attribute(links, "degree", src, dst)
    alive = np.flatnonzero(links["alive"].to_numpy())
    betweenness = np.zeros(len(src))
    deltas = np.zeros((len(DELTA_COLUMNS), len(src)), dtype=np.int64)
    parent_cut = np.full(len(ids), -1)
    dependents = defaultdict(list)

    def compute_contributions(subgraph: Subgraph) -> np.ndarray:
        """Return each vertex's contribution to the four totals tracked by `DELTA_COLUMNS`."""
        piece = subgraph.piece
        remaining_degree = subgraph.degree
        return np.array(
            [
                piece == np.arange(len(ids)),
                np.bincount(src[piece[src] == piece[dst]], minlength=len(ids)),
                degree * np.bincount(piece, degree)[piece],
                remaining_degree
                * (np.bincount(piece, remaining_degree)[piece] - remaining_degree),
            ]
        )

    subgraph = Subgraph(src[alive], dst[alive], len(ids))
    contributions = compute_contributions(subgraph)
    while len(alive):
        scores = subgraph.link_flows(np.flatnonzero(subgraph.degree)) / 2
        pieces, top_indices = argmax_per_piece(scores, subgraph.piece[src[alive]])
        cut_edges = alive[top_indices]
        alive = np.delete(alive, top_indices)
        betweenness[cut_edges] = scores[top_indices]
        for edge in cut_edges:
            dependents[parent_cut[src[edge]]].append(edge)
        parent_cut[pieces] = cut_edges
        parent_cut = parent_cut[subgraph.piece]

        prev_piece, prev_contributions = subgraph.piece, contributions
        subgraph = Subgraph(src[alive], dst[alive], len(ids))
        contributions = compute_contributions(subgraph)
        deltas[:, cut_edges] = [
            np.bincount(prev_piece, row)[pieces]
            for row in contributions - prev_contributions
        ]

    order, key_edges = _order_cuts(betweenness, dependents)
    return pa.table(
        {name: links[name].take(order) for name in ("gates", "src", "dst")}
        | {f"gate_{end}": links[end].take(key_edges) for end in ("src", "dst")}
        | {
            "betweenness": betweenness[order],
            "gate_betweenness": betweenness[key_edges],
        }
        | {"turn": np.arange(len(order))}
        | dict(zip(DELTA_COLUMNS, deltas[:, order]))
    )


def argmax_per_piece(
    scores: np.ndarray, piece: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece IDs and the index of each one's top-scoring edge, taking the first on ties."""
    scores = scores.round(SCORE_DECIMALS)
    max_scores = np.full(piece.max() + 1, -np.inf)
    np.maximum.at(max_scores, piece, scores)
    tied = np.flatnonzero(scores == max_scores[piece])
    pieces, first = np.unique(piece[tied], return_index=True)
    return pieces, tied[first]


def _order_cuts(
    betweenness: np.ndarray, waiting: dict[int, list[int]]
) -> tuple[list, list]:
    """Return the cuts in sequential execution order, and the lowest-scoring cut up to each one.

    `waiting` maps each cut to the cuts that depend on it. Key -1 holds those with no dependency.
    """
    priority = (-betweenness.round(SCORE_DECIMALS)).tolist()
    ready = sorted((priority[edge], edge) for edge in waiting[-1])
    max_key, order, key_edges = ready[0], [], []
    while ready:
        cut = heapq.heappop(ready)
        max_key = max(max_key, cut)
        order.append(cut[1])
        key_edges.append(max_key[1])
        for edge in waiting[cut[1]]:
            heapq.heappush(ready, (priority[edge], edge))
    return order, key_edges
