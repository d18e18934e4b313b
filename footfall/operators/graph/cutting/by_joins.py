"""Cut components too large for a single task using joins, one cut per component per iteration.

Scores are stored on the edges and updated incrementally. If a cut changes a vertex pair's shortest
paths, one vertex of the pair is closer to each endpoint of the cut edge. Only the smaller of those
two sides is therefore searched, before and after the cut, and the delta is added to the scores.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    zeroifnull,
)

from footfall.operators.graph.components import ENDS, Graph, join_vertex_attributes
from footfall.operators.graph.cutting.pieces import (
    DELTA_COLUMNS,
    CUT_COLUMNS,
    LINK_COLUMNS,
    PieceLimits,
    append_priority_keys,
    cut_priority_key,
)
from footfall.operators.graph.path_table import DRIFT
from footfall.operators.graph.paths import (
    flows_from,
    edge_betweenness,
    shortest_paths_from,
)
from footfall.operators.joins import lookup_join, union_all
from footfall.operators.ranking import SCORE_DECIMALS, top_k_per_group
from footfall.session import run_concurrently
from footfall.workspace import (
    materialize,
    materialize_step,
    release,
    new_scratch_path,
    scratch_scope,
)


def cut_by_joins(links: DataFrame, limits: PieceLimits) -> tuple[DataFrame, DataFrame]:
    """Cut components until they fit `limits`; return the cuts and the resulting parts' edges."""

    def compute_initial_scores() -> DataFrame:
        scores = edge_betweenness(Graph(links.filter("alive")))
        return links.join(scores.withColumn("peak", col("betweenness")), ENDS, "left")

    spark = links.sparkSession
    paths = new_scratch_path(spark, "cuts"), new_scratch_path(spark, "parts")
    within_limits = limits.hold(col("n_members"), col("n_links"))
    scored = materialize_step(spark, compute_initial_scores)
    while not scored.isEmpty():
        with scratch_scope(spark) as retain:
            cuts, parts = _cut_once(scored)
            for df, path in zip(
                (
                    cuts.select(*CUT_COLUMNS),
                    parts.filter(within_limits).select(*LINK_COLUMNS),
                ),
                paths,
            ):
                df.write.mode("append").parquet(path)
            previous, scored = scored, retain(parts.filter(~within_limits))
        release(previous)
    return tuple(map(spark.read.parquet, paths))


def _select_top_links(links: DataFrame) -> DataFrame:
    """Select each component's edge with the highest rounded score, breaking ties by endpoints.

    The comparison tolerates floating-point drift from the incremental score updates.
    """
    score = col("betweenness")
    drift = DRIFT * col("peak")
    thresholds = links.groupBy("piece").agg(
        F.round(F.max(score - drift), SCORE_DECIMALS).alias("least")
    )
    is_tied = F.round(score + drift, SCORE_DECIMALS) >= col("least")
    top_edges = top_k_per_group(
        lookup_join(links, thresholds, "piece").filter(is_tied), ["piece"], ENDS, 1
    )
    return top_edges.select("piece", "gates", *ENDS, "betweenness", "place")


def _affected_roots(graph: Graph, top_edges: DataFrame) -> DataFrame:
    endpoints = top_edges.select("piece", explode(array(*ENDS)).alias("root"))
    sides = materialize(
        shortest_paths_from(graph, endpoints.selectExpr("root AS vertex"))
        .groupBy("vertex")
        .agg(min_by("root", "distance").alias("root"), F.sum("distance").alias("both"))
        .filter("both % 2 = 1")
    )
    side_sizes = sides.groupBy("root").count().join(endpoints, "root")
    smaller_sides = top_k_per_group(side_sizes, ["piece"], ["count", "root"], 1)
    return lookup_join(sides, smaller_sides, "root", "left_semi")


def _update_betweenness(
    links: DataFrame, old_graph: Graph, new_graph: Graph, roots: DataFrame
) -> DataFrame:
    searches = [partial(flows_from, graph, roots) for graph in (old_graph, new_graph)]
    old_flows, new_flows = run_concurrently(links.sparkSession, searches)
    links = links.join(old_flows.toDF(*ENDS, "old"), ENDS, "left").join(
        new_flows, ENDS, "left"
    )
    score = col("betweenness") + (zeroifnull("flow") - zeroifnull("old"))
    return links.withColumns({"betweenness": score, "peak": greatest("peak", score)})


def _cut_once(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut the highest-betweenness edge of every component."""
    old_graph = Graph(links.filter("alive"))
    top_edges = materialize(_select_top_links(links.filter("alive")))
    new_graph = Graph(old_graph.links.join(top_edges, ENDS, "left_anti"))
    rescored = _update_betweenness(
        links, old_graph, new_graph, _affected_roots(old_graph, top_edges)
    )
    membership = old_graph.vertices.select("vertex").join(
        new_graph.vertices, "vertex", "left"
    )
    membership = membership.select(
        "vertex", coalesce("component", "vertex").alias("piece"), "n_members"
    )
    edges_after = materialize(
        join_vertex_attributes(rescored, membership)
        .join(top_edges.select(*ENDS, "place"), ENDS, "left")
        .withColumn("alive", col("alive") & isnull("place"))
    )

    edges_before = links.withColumns(
        {"piece_src": col("piece"), "piece_dst": col("piece")}
    )
    negated_sums = _aggregate_piece_sums(edges_before).select(
        "piece", *(-col(name) for name in DELTA_COLUMNS)
    )
    deltas = _aggregate_piece_sums(edges_after).union(negated_sums).groupBy("piece")
    priority_key = cut_priority_key(col("betweenness"), col("src"), col("dst"))
    cuts = materialize(
        top_edges.join(
            deltas.agg(*(F.sum(name).alias(name) for name in DELTA_COLUMNS)), "piece"
        )
        .withColumn("gates", append_priority_keys(array(priority_key)))
        .withColumn("turn", lit(0).cast("long"))
    )
    parts = (
        edges_after.filter("alive")
        .groupBy("piece", "piece_src")
        .agg(F.max("n_members_src").alias("n_members"), count("*").alias("n_links"))
        .join(cuts.select("piece", "gates"), "piece")
        .withColumn("piece", col("piece_src"))
    )
    internal_edges = edges_after.filter("piece_src = piece_dst").drop(
        "piece", "n_members", "n_links", "gates"
    )
    return cuts, materialize(
        lookup_join(internal_edges, parts, "piece_src").select(
            *LINK_COLUMNS, "betweenness", "peak"
        )
    )


def _aggregate_piece_sums(links: DataFrame) -> DataFrame:
    """Return the `DELTA_COLUMNS` terms of each `piece`, with one row per part for callers to sum.

    The parts are identified by `piece_src` and `piece_dst`.
    """
    endpoints = union_all(
        links.select(
            "piece",
            col(f"piece_{end}").alias("part"),
            col(end).alias("vertex"),
            col(f"degree_{end}").alias("degree"),
            "alive",
            (col("piece_src") == col("piece_dst")).alias("inner"),
        )
        for end in ENDS
    )
    vertices = endpoints.groupBy("piece", "part", "vertex", "degree").agg(
        count_if("alive").alias("remaining"), count_if("inner").alias("inner")
    )
    parts = vertices.groupBy("piece", "part").agg(
        lit(1),
        expr("sum(inner) div 2"),
        expr("sum(degree) * sum(degree)"),
        expr("sum(remaining) * sum(remaining) - sum(remaining * remaining)"),
    )
    return parts.drop("part").toDF("piece", *DELTA_COLUMNS)
