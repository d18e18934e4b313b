"""Link prediction using the Adamic-Adar index over common neighbours (Adamic and Adar 2003)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, ln, log, sequence

from footfall.operators.graph.components import ENDS, Graph
from footfall.operators.graph.twins import find_twin_classes
from footfall.operators.joins import symmetrize_pairs, tiled_join
from footfall.operators.overlap import KEY_COLUMNS, Sets
from footfall.operators.ranking import (
    score_desc,
    groups_fit_in_task,
    add_group_row_number,
    top_k_per_group,
)
from footfall.operators.tails import with_tails
from footfall.workspace import materialize

# Equivalent candidates are paginated, with each page this many times larger than the previous one.
PAGE_GROWTH_FACTOR = 16


def suggest_links(graph: Graph, k: int = 5) -> DataFrame:
    """Return the top `k` suggestions per `vertex`: rank (`place`), `suggested`, `n_common`, `score`.

    The score of two non-adjacent vertices is the sum of 1 / ln(degree) over their common neighbours.
    To avoid generating all pairs of a hub's neighbours, a vertex is joined to at most degree + k + 1
    candidates with the same tail, which leaves k after excluding itself and its own neighbours.
    Each twin class is limited to k + 1 representatives.
    """
    degrees = materialize(graph.degrees)
    arcs = symmetrize_pairs(graph.links, *ENDS)
    neighbour_weights = (
        degrees.filter("degree > 1")
        .select("vertex", 1 / ln("degree"))
        .toDF("dst", "value")
    )
    sets = Sets(
        materialize(
            arcs.join(neighbour_weights, "dst").selectExpr(
                "src key", "dst member", "value"
            )
        )
    )
    rows = with_tails(sets)

    representatives = top_k_per_group(
        find_twin_classes(graph.links), ["twin"], ["vertex"], k + 1
    )
    candidates = rows.join(
        representatives.selectExpr("vertex AS key"), "key", "left_semi"
    )
    groups_fit = groups_fit_in_task(rows, ["member", "tail"])
    candidates = add_group_row_number(
        candidates, ["member", "tail"], ["key"], "place", small_groups=groups_fit
    )
    candidates = candidates.selectExpr("member", "key AS key_b", "place").withColumn(
        "page", _page_number("place")
    )

    rank_limits = degrees.select(
        col("vertex").alias("key"), (col("degree") + k + 1).alias("need")
    )
    pages = explode(sequence(lit(0), _page_number("need"))).alias("page")
    probes = rows.join(rank_limits, "key").select(
        "member", pages, col("key").alias("key_a"), "need"
    )
    matches = tiled_join(
        probes, materialize(candidates), ["member", "page"], *KEY_COLUMNS
    )
    pairs = (
        matches.filter("place <= need AND key_a != key_b")
        .select(*KEY_COLUMNS)
        .distinct()
    )
    unlinked_pairs = pairs.join(arcs.toDF(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")

    scored = sets.overlaps(unlinked_pairs, {"score": col("value_a")})
    top_k = top_k_per_group(scored, ["key_a"], [score_desc("score"), "key_b"], k)
    output_columns = "vertex", "place", "suggested", "n_common", "score"
    return top_k.select("key_a", "place", "key_b", "n_shared", "score").toDF(
        *output_columns
    )


def _page_number(rank_col: str) -> Column:
    return floor(log(float(PAGE_GROWTH_FACTOR), rank_col))
