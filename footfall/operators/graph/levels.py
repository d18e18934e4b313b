"""Level-synchronous breadth-first search using joins, for components too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from footfall.operators.graph.components import ENDS, Graph
from footfall.operators.joins import symmetrize_pairs, tiled_join, union_all
from footfall.workspace import materialize


def arcs_of(graph: Graph) -> DataFrame:
    """Materialize every edge in both directions, as arcs from `vertex` to `next`.

    Each arc carries the `copies` and `mass` of its target. Both are 1, except in a reduced graph.
    """
    arcs = symmetrize_pairs(graph.links.select(*ENDS), *ENDS).toDF("vertex", "next")
    if "mass" not in graph.vertices.columns:
        return materialize(arcs).withColumns({"copies": lit(1), "mass": lit(1)})
    target_attributes = graph.vertices.selectExpr("vertex AS next", "copies", "mass")
    return materialize(arcs.join(target_attributes, "next"))


def build_root_level(roots: DataFrame) -> DataFrame:
    return roots.selectExpr(
        "vertex AS root",
        "vertex",
        "0 AS distance",
        "1d AS n_paths",
        "nullif(vertex, vertex) AS parent",
    )


def bfs_levels_by_joins(arcs: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Return one DataFrame of reached vertices per distance, starting at 0.

    The join is tiled to handle skew from high-degree vertices.
    """
    levels, frontier = [], build_root_level(roots)
    while not frontier.isEmpty():
        levels.append(frontier)
        # In an undirected graph, an already visited neighbor can only be in the last two levels.
        frontier = materialize(
            tiled_join(
                frontier.select("root", "vertex", "n_paths"),
                arcs,
                ["vertex"],
                "root",
                "next",
            )
            .groupBy("root", "next")
            .agg(
                lit(len(levels)), F.sum(col("n_paths") * col("copies")), F.min("vertex")
            )
            .toDF(*frontier.columns)
            .join(union_all(levels[-2:]), ["root", "vertex"], "left_anti")
        )
    return levels
