"""Community detection by repeatedly cutting the highest-betweenness edge (Newman and Girvan 2004).

A cut only affects betweenness within its own connected component (piece), so pieces are processed
independently. Each piece uses the cheapest strategy in `cutting` that can handle it, and moves on
to cheaper strategies as it splits. Every strategy compares scores after rounding and breaks ties by
the smallest edge.

A single sort then recovers the order in which a sequential run would have made the cuts. Each cut
also records its deltas to a few integer totals, from which both quality scores are derived exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when, zeroifnull

from footfall.operators.graph.components import ENDS, Graph
from footfall.operators.graph.cutting.by_joins import cut_by_joins
from footfall.operators.graph.cutting.by_twins import cut_by_twins
from footfall.operators.graph.cutting.cliques import cut_cliques
from footfall.operators.graph.cutting.hubs import cut_around_hubs
from footfall.operators.graph.cutting.pieces import (
    DELTA_COLUMNS,
    CUT_COLUMNS,
    PieceLimits,
    is_clique,
    build_initial_pieces,
)
from footfall.operators.graph.cutting.sharded import cut_in_shards
from footfall.operators.graph.cutting.tabled import cut_with_tables
from footfall.operators.graph.cutting.tiny import cut_tiny_pieces
from footfall.operators.joins import union_all
from footfall.operators.ranking import add_row_number
from footfall.workspace import materialize

# Use a path table if searching from every vertex of a piece would traverse more edges than this.
TABLE_WORK = 30_000
# Limits for a piece whose path table fits in one task, at up to ten bytes per vertex pair.
MAX_PIECE_VERTICES = 4_000
MAX_PIECE_LINKS = 40_000
# Above this mean degree, check for twin vertices even if the piece fits in one task.
DENSE_DEGREE = 40
# Maximum number of edges replicated to the shards of a larger path table.
MAX_SHARDED_LINKS = 1_000_000

SCORES = ("modularity", "remaining_score")


class GirvanNewman:
    """Compute a graph's full sequence of cuts and select the best partitions from it."""

    def __init__(self, graph: Graph):
        self._graph = graph
        totals = {name.removeprefix("added_"): name for name in DELTA_COLUMNS}
        cuts = _compute_all_cuts(graph).unionByName(
            _uncut(graph), allowMissingColumns=True
        )
        steps = add_row_number(materialize(cuts), ["gates", "turn"], "step", totals)

        # Scores are kept as integer numerators, so that equal partitions tie exactly.
        m = lit(graph.n_links).cast("decimal(18, 0)")
        step = col("step") - 1
        self._steps = steps.select(
            step.alias("step"),
            *ENDS,
            "betweenness",
            "pieces",
            (4 * m * col("inner_links") - col("degree_squares")).alias("modularity"),
            (4 * m * (m - step) - col("remaining_pairs")).alias("remaining_score"),
        )

    def trace(self) -> DataFrame:
        """Return one row per `step` with the cut edge, its `betweenness` and the post-cut metrics.

        `modularity` is measured on the original graph. `remaining_score` sums, over the vertex pairs
        in each component, the remaining adjacency minus its expectation given the remaining degrees.
        """
        return self._steps.filter(col("step") > 0).select(
            "step",
            *ENDS,
            "betweenness",
            col("pieces").alias("n_components"),
            self._scaled(col("modularity")).alias("modularity"),
            (self._scaled(col("remaining_score")) / 2).alias("remaining_score"),
        )

    def communities(self, by: str = "modularity") -> DataFrame:
        """Return the earliest top-scoring partition as `vertex, community, n_members, modularity`.

        `by` is one of `SCORES`. The uncut graph is also a candidate, with a remaining score of zero.
        """
        score = col(by)
        if by == "remaining_score":
            score = when(col("step") > 0, score).otherwise(0)
        best = self._steps.orderBy(score.desc(), "step").first()
        members = self._graph.split_by(self._steps.filter(col("step") > best.step))
        return members.withColumn(
            "modularity", self._scaled(lit(float(best.modularity)))
        )

    def _scaled(self, numerator: Column) -> Column:
        return try_divide(numerator.cast("double"), lit(4.0 * self._graph.n_links**2))


def _uncut(graph: Graph) -> DataFrame:
    """Return the initial totals as a single delta row, which has no `gates` and so sorts first.

    `degree_squares` is the sum over pieces of the squared total original degree. `remaining_pairs`
    is the sum of the products of remaining degrees over the ordered vertex pairs within each piece.
    """
    degree_squares = zeroifnull(F.sum(col("degree") * 2 * col("n_links")))
    totals = graph.vertices.agg(
        count_if(col("vertex") == col("component")),
        lit(graph.n_links),
        degree_squares,
        degree_squares - zeroifnull(F.sum(col("degree") * col("degree"))),
    )
    return totals.toDF(*DELTA_COLUMNS)


def _compute_all_cuts(graph: Graph) -> DataFrame:
    """Return one cut per edge. Each strategy runs until its pieces are cliques or within its limits."""
    single_task_limits = PieceLimits(MAX_PIECE_VERTICES, MAX_PIECE_LINKS)
    strategies = [
        (cut_around_hubs, single_task_limits),
        (
            cut_by_twins,
            PieceLimits(MAX_PIECE_VERTICES, MAX_PIECE_LINKS, mean_degree=DENSE_DEGREE),
        ),
        (cut_by_joins, PieceLimits(links=MAX_SHARDED_LINKS)),
        (cut_in_shards, single_task_limits),
        (cut_with_tables, PieceLimits(work=TABLE_WORK)),
    ]
    edges = materialize(build_initial_pieces(graph))
    cut_dfs = []
    size = col("n_members"), col("n_links")
    for strategy, limits in strategies:
        if not (oversized := edges.filter(~limits.hold(*size))).isEmpty():
            cuts, parts = strategy(oversized, limits)
            cut_dfs.append(cuts)
            edges = edges.filter(limits.hold(*size)).unionByName(parts)

    is_large_clique = is_clique(*size) & (1.0 * size[0] * size[1] > TABLE_WORK)
    if not (cliques := edges.filter(is_large_clique)).isEmpty():
        cut_dfs.append(cut_cliques(cliques))
    cut_dfs.append(cut_tiny_pieces(edges.filter(~is_large_clique), graph.n_links))
    return union_all(cuts.select(*CUT_COLUMNS) for cuts in cut_dfs)
