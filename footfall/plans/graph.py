"""Queries on the co-visit graph, whose edges connect users with many businesses in common."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from footfall.jobs import graph as jobs
from footfall.jobs.graph import MIN_SHARED
from footfall.operators.graph import groups, paths
from footfall.operators.graph.components import Graph
from footfall.operators.graph.girvan_newman import GirvanNewman
from footfall.operators.graph.louvain import louvain_communities
from footfall.operators.graph.suggestions import suggest_links
from footfall.operators.overlap import order_pair_keys
from footfall.operators.ranking import top_k_per_group
from footfall.plans import inputs
from footfall.sources.files import DEFAULT_HEADERS
from footfall.sources.tables import export_csv, read_table
from footfall.workspace import materialize, new_scratch_path


def covisit_edges(
    spark: SparkSession, data_dir: str, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return the edges, with the number of businesses that the two users share."""
    pairs = inputs.read_user_baskets(spark, data_dir).pairs_sharing(min_shared)
    return order_pair_keys(pairs, "user_a", "user_b", "n_shared")


def covisit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component and degree of each user in the graph."""
    vertices = _build_user_graph(spark, data_dir).vertices
    return _rename_to_user_columns(
        vertices.select("vertex", "component", "n_members", "degree")
    )


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and number of shortest paths for every pair of connected users."""
    return _rename_to_user_columns(
        paths.shortest_paths(_build_user_graph(spark, data_dir))
    )


def shortest_paths_from_roots(
    spark: SparkSession, data_dir: str, n_roots: int = 3
) -> DataFrame:
    """Return distances and parent pointers from the highest-degree users of each component."""
    graph = _build_user_graph(spark, data_dir)
    roots = top_k_per_group(
        graph.vertices, ["component"], [desc("degree"), "vertex"], n_roots
    )
    return _rename_to_user_columns(paths.shortest_paths_from(graph, roots))


def edge_betweenness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that computes the betweenness of every edge."""
    input_path = export_csv(spark, data_dir, "visits")
    output_path = new_scratch_path(spark, "betweenness")
    return _rename_to_user_columns(
        jobs.betweenness(
            spark, input_path, output_path, multi_line=True, headers=DEFAULT_HEADERS
        )
    )


def edge_betweenness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness of every edge, sampling source vertices in large components."""
    return _rename_to_user_columns(
        paths.estimate_edge_betweenness(_build_user_graph(spark, data_dir))
    )


def user_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's betweenness centrality."""
    return _rename_to_user_columns(
        paths.vertex_betweenness(_build_user_graph(spark, data_dir))
    )


def edge_removal_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Girvan-Newman edge removal, with the quality of the resulting partition."""
    return _rename_to_user_columns(
        GirvanNewman(_build_user_graph(spark, data_dir)).trace()
    )


def community_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that writes the Girvan-Newman partition scoring best on the remaining graph."""
    input_path = export_csv(spark, data_dir, "visits")
    output_path = new_scratch_path(spark, "communities")
    members = jobs.communities(
        spark, input_path, output_path, multi_line=True, headers=DEFAULT_HEADERS
    )
    return _rename_to_user_columns(members.drop("modularity"))


def communities_best_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Girvan-Newman partition with the highest modularity on the original graph."""
    return _rename_to_user_columns(
        GirvanNewman(_build_user_graph(spark, data_dir)).communities()
    )


def communities_large_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-modularity communities by Louvain merging instead of iterative edge removal."""
    return _rename_to_user_columns(
        louvain_communities(_build_user_graph(spark, data_dir))
    )


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Girvan-Newman community's size, edge counts and most visited business."""
    baskets = inputs.read_user_baskets(spark, data_dir)
    graph = Graph.of_overlaps(baskets, MIN_SHARED)
    members = GirvanNewman(graph).communities()
    assignments = materialize(members.select("vertex", col("community").alias("group")))
    top_businesses = groups.most_common_members(assignments, baskets)
    return (
        groups.compute_group_stats(graph, assignments)
        .join(top_businesses, "group")
        .select(
            col("group").alias("community"),
            "n_members",
            "inner_links",
            "outer_links",
            col("member").alias("top_business"),
            col("count").alias("top_visitors"),
        )
    )


def city_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's contribution to modularity when users are grouped by home city."""
    baskets = inputs.read_user_baskets(spark, data_dir)
    graph = Graph.of_overlaps(baskets, MIN_SHARED)
    home_cities = groups.group_by_home_city(
        graph, baskets, read_table(spark, data_dir, "businesses")
    )
    stats = groups.compute_group_stats(graph, materialize(home_cities)).drop(
        "outer_links"
    )
    return stats.withColumnsRenamed({"group": "city", "n_members": "n_users"})


def grouping_remaining_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home city's contribution to the graph's score after removing inter-city edges."""
    baskets = inputs.read_user_baskets(spark, data_dir)
    graph = Graph.of_overlaps(baskets, MIN_SHARED)
    home_cities = groups.group_by_home_city(
        graph, baskets, read_table(spark, data_dir, "businesses")
    )
    scores = groups.compute_remaining_scores(graph, materialize(home_cities))
    return scores.withColumnsRenamed({"group": "group_id", "n_members": "n_users"})


def graph_blocks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that writes the graph's blocks, bridges and articulation points."""
    input_path = export_csv(spark, data_dir, "visits")
    output_path = new_scratch_path(spark, "blocks")
    return jobs.blocks(spark, input_path, output_path, multi_line=True)


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that jointly clusters all users and businesses into market segments."""
    input_path = export_csv(spark, data_dir, "visits")
    output_path = new_scratch_path(spark, "markets")
    return jobs.markets(spark, input_path, output_path, multi_line=True)


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` predicted links for each user in the graph, based on common neighbours."""
    suggestions = suggest_links(_build_user_graph(spark, data_dir), k)
    return suggestions.toDF("user_id", "place", "suggested_id", "n_common", "score")


def _build_user_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of_overlaps(inputs.read_user_baskets(spark, data_dir), MIN_SHARED)


def _rename_to_user_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"vertex": "user_id", "src": "user_a", "dst": "user_b"}
    )
