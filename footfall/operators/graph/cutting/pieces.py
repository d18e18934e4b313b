"""Schemas and helpers for the edge and cut rows exchanged between cutting strategies.

A piece is a connected component of the partially cut graph. It retains its cut edges, with `alive`
set to false, until their endpoints are disconnected.

A cut depends on the cuts that produced its piece, so its global order is determined by a list of
priority keys (`gates`). The first key is that of the lowest-scoring cut among those dependencies
and the cut itself, the second is that of the lowest-scoring cut after that one, and so on. Cuts in
the same piece with identical `gates` are ordered by `turn`.
"""

import math
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, struct

from footfall.operators.graph.components import ENDS, Graph, join_vertex_attributes
from footfall.operators.ranking import SCORE_DECIMALS

Size = TypeVar("Size", int, Column)

# Per-cut deltas to the totals over all pieces.
DELTA_COLUMNS = (
    "added_pieces",
    "added_inner_links",
    "added_degree_squares",
    "added_remaining_pairs",
)
CUT_COLUMNS = (*ENDS, "betweenness", "gates", "turn", *DELTA_COLUMNS)
# Degrees refer to the original graph, and `n_links` counts only `alive` edges.
LINK_COLUMNS = (
    "piece",
    "n_members",
    "n_links",
    "gates",
    *ENDS,
    "alive",
    "degree_src",
    "degree_dst",
)


@dataclass(frozen=True)
class PieceLimits:
    """Size limits for pieces passed on to later strategies. `work` is vertices times edges."""

    vertices: float = math.inf
    links: float = math.inf
    work: float = math.inf
    mean_degree: float = math.inf

    def hold(self, n_members: Size, n_links: Size) -> bool | Column:
        """Return whether a piece of this size is within the limits. Cliques always qualify."""
        is_small = (n_members <= self.vertices) & (n_links <= self.links)
        is_small &= 2 * n_links / n_members <= self.mean_degree
        return is_small & (1.0 * n_members * n_links <= self.work) | is_clique(
            n_members, n_links
        )


def is_clique(n_members: Size, n_links: Size) -> bool | Column:
    return 2 * n_links / n_members == n_members - 1


def build_initial_pieces(graph: Graph) -> DataFrame:
    """Return the edges of the uncut graph, with one piece per connected component."""
    vertices = graph.vertices.withColumnRenamed("component", "piece")
    empty_keys = F.slice(
        array(cut_priority_key(lit(0.0), col("src"), col("dst"))), 1, 0
    )
    piece_columns = {
        name: col(f"{name}_src") for name in ("piece", "n_members", "n_links")
    }
    edges = join_vertex_attributes(graph.links, vertices)
    return edges.withColumns(
        {**piece_columns, "gates": empty_keys, "alive": lit(True)}
    ).select(*LINK_COLUMNS)


def empty_cuts(edges: DataFrame) -> DataFrame:
    """Return an empty cuts DataFrame, for a strategy that passes all `edges` through."""
    return edges.limit(0).withColumns(
        dict.fromkeys(["betweenness", "turn", *DELTA_COLUMNS], lit(0))
    )


def cut_priority_key(betweenness: Column, src: Column, dst: Column) -> Column:
    """Build the priority key for a cut. Smaller keys are cut first."""
    score = -F.round(betweenness, SCORE_DECIMALS)
    return struct(score.alias("score"), src.alias("src"), dst.alias("dst"))


def append_priority_keys(new_keys: Column) -> Column:
    """Append `new_keys` to `gates`, keeping only existing keys greater than the first new one."""
    return concat(F.filter("gates", lambda key: key > new_keys[0]), new_keys)
