"""Summary statistics and quality scores for a given grouping of a graph's vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, zeroifnull

from footfall.operators.cleaning import get_latest_listings, drop_nulls
from footfall.operators.graph.components import ENDS, Graph, join_vertex_attributes
from footfall.operators.joins import lookup_join
from footfall.operators.overlap import Sets
from footfall.operators.ranking import top_k_per_group


def compute_group_stats(graph: Graph, grouping: DataFrame) -> DataFrame:
    """Compute each group's size, edge counts and modularity contribution.

    `grouping` is a materialized table of `vertex, group`. The `contribution` values sum to the
    modularity of the grouping.
    """
    sizes = (
        grouping.join(graph.degrees, "vertex")
        .groupBy("group")
        .agg(count("*").alias("n_members"), F.sum("degree").alias("degree_sum"))
    )
    internal_edge_counts = (
        join_vertex_attributes(graph.links, grouping)
        .filter(col("group_src") == col("group_dst"))
        .groupBy(col("group_src").alias("group"))
        .count()
    )
    inner_links = zeroifnull("count")
    degree_sum = col("degree_sum")
    m = graph.n_links
    return sizes.join(internal_edge_counts, "group", "left").select(
        "group",
        "n_members",
        inner_links.alias("inner_links"),
        (degree_sum - 2 * inner_links).alias("outer_links"),
        "degree_sum",
        (inner_links / m - (degree_sum / (2 * m)) ** 2).alias("contribution"),
    )


def compute_remaining_scores(graph: Graph, grouping: DataFrame) -> DataFrame:
    """Compute each group's contribution to the score after removing all edges between groups.

    The `contribution` values sum to the `remaining_score` reported by Girvan-Newman.
    """
    internal_edges = join_vertex_attributes(graph.links, grouping).filter(
        col("group_src") == col("group_dst")
    )
    degrees = (
        internal_edges.select(explode(array(*ENDS)).alias("vertex"))
        .groupBy("vertex")
        .count()
    )
    degree = zeroifnull("count").cast("decimal(19, 0)")
    m = graph.n_links
    inner_links = (F.sum(degree) / 2).cast("long")
    pair_products = (F.sum(degree) * F.sum(degree) - F.sum(degree * degree)).cast(
        "double"
    )
    return (
        grouping.join(graph.degrees, "vertex", "left_semi")
        .join(degrees, "vertex", "left")
        .groupBy("group")
        .agg(
            count("*").alias("n_members"),
            inner_links.alias("inner_links"),
            ((inner_links - pair_products / (4 * m)) / (2 * m)).alias("contribution"),
        )
    )


def group_by_home_city(graph: Graph, baskets: Sets, businesses: DataFrame) -> DataFrame:
    """Group users by the most common city among their businesses, defaulting to an empty string."""
    cities = drop_nulls(get_latest_listings(businesses, "city"), "city").toDF(
        "member", "group"
    )
    users = graph.degrees.select("vertex")
    visited = lookup_join(
        baskets.rows.toDF("vertex", "member"), users, "vertex", "left_semi"
    )
    home_cities = _most_common(
        lookup_join(visited, cities, "member"), "vertex", "group"
    )
    return (
        users.join(home_cities, "vertex", "left")
        .select("vertex", "group")
        .fillna("", ["group"])
    )


def most_common_members(grouping: DataFrame, baskets: Sets) -> DataFrame:
    """Return the most frequent `member` across the baskets of each `group`, with its `count`."""
    group_members = baskets.rows.toDF("vertex", "member").join(grouping, "vertex")
    return _most_common(group_members, "group", "member")


def _most_common(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    counts = df.groupBy(key_col, value_col).count()
    return top_k_per_group(counts, [key_col], [desc("count"), value_col], 1).drop(
        "place"
    )
