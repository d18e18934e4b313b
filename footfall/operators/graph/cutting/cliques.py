"""Compute all cuts of a clique of any size in closed form.

A clique's vertices are twins, so all edges tie at a betweenness of 1 and the smallest vertex's
first edge is cut. That vertex's shortest paths then share its remaining edges, which therefore
score highest until it is disconnected. The remaining vertices form a clique again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, zeroifnull

from footfall.operators.graph.cutting.pieces import (
    append_priority_keys,
    cut_priority_key,
)
from footfall.operators.joins import lookup_join


def cut_cliques(links: DataFrame) -> DataFrame:
    """Return the cuts of components in which every pair of vertices is adjacent."""
    src_stats = links.groupBy("src").agg(
        count("*").alias("n_others"),
        F.min("dst").alias("first_dst"),
        F.sum("degree_dst").alias("other_degrees"),
    )
    dst_stats = src_stats.select("src", "n_others").toDF("dst", "n_beyond")
    enriched = lookup_join(
        lookup_join(links, src_stats, "src"), dst_stats, "dst", "left"
    )

    # Degrees just before the cut: `dst` still has all `n_others` of its edges in the current clique.
    dst_degree = col("n_others")
    src_degree = zeroifnull("n_beyond") + 1
    degree_sum = dst_degree * (dst_degree - 1) + 2 * src_degree
    is_last = (src_degree == 1).cast("long")
    return enriched.withColumns(
        {
            "betweenness": dst_degree / src_degree,
            "gates": append_priority_keys(
                array(cut_priority_key(lit(1.0), col("src"), col("first_dst")))
            ),
            "turn": dst_degree - src_degree,
            "added_pieces": is_last,
            "added_inner_links": -is_last * dst_degree,
            "added_degree_squares": -2
            * is_last
            * col("degree_src")
            * col("other_degrees"),
            "added_remaining_pairs": 2 * (1 + src_degree + dst_degree) - 4 * degree_sum,
        }
    )
