"""Reports on the user graph, built from CSV files of visits.

Unless `headers` is specified, the first line of each file is treated as a header, regardless of
its column names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, concat_ws, sort_array

from footfall.functions.text import (
    format_plain_decimal,
    format_quoted_list,
    format_quoted_tuple,
)
from footfall.operators.graph.blocks import Blocks
from footfall.operators.graph.components import ENDS, Graph
from footfall.operators.graph.girvan_newman import SCORES, GirvanNewman
from footfall.operators.graph.markets import market_segments
from footfall.operators.graph.paths import edge_betweenness
from footfall.operators.graph.twins import find_twin_classes
from footfall.operators.joins import lookup_join
from footfall.operators.overlap import Sets
from footfall.operators.ranking import SCORE_DECIMALS
from footfall.session import run_concurrently
from footfall.sources import files, sinks
from footfall.workspace import materialize

# Two users share an edge when they have at least this many businesses in common.
MIN_SHARED = 7


def betweenness(
    spark: SparkSession,
    visits_path: str,
    output_path: str,
    min_shared: int = MIN_SHARED,
    multi_line: bool = False,
    headers: Sequence[str] = files.ANY_HEADERS,
) -> DataFrame:
    """Write every edge and its betweenness, highest first, as lines like `('a', 'b'), 4.0`."""
    graph = _build_user_graph(
        files.read_visits(spark, visits_path, multi_line, headers), min_shared
    )
    scores = materialize(edge_betweenness(graph))
    rounded_score = F.round("betweenness", SCORE_DECIMALS)
    line = concat_ws(
        ", ", format_quoted_tuple(array(*ENDS)), format_plain_decimal(rounded_score)
    )
    sinks.write_text(scores, output_path, line, [rounded_score.desc(), *ENDS])
    return scores


def communities(
    spark: SparkSession,
    visits_path: str,
    output_path: str,
    score: str = "remaining_score",
    min_shared: int = MIN_SHARED,
    multi_line: bool = False,
    headers: Sequence[str] = files.ANY_HEADERS,
) -> DataFrame:
    """Write the Girvan-Newman communities, smallest first, as lines like `'a', 'b'`.

    `score` is the metric used to select the partition: `remaining_score`, or `modularity` on the
    original graph.
    """
    if score not in SCORES:
        raise ValueError(f"score must be one of {SCORES}")
    graph = _build_user_graph(
        files.read_visits(spark, visits_path, multi_line, headers), min_shared
    )
    members = materialize(GirvanNewman(graph).communities(score))
    grouped = members.groupBy("n_members", "community").agg(
        collect_list("vertex").alias("ids")
    )
    line = format_quoted_list(sort_array("ids"))
    sinks.write_text(grouped, output_path, line, ["n_members", "community"])
    return members


def blocks(
    spark: SparkSession,
    visits_path: str,
    output_path: str,
    min_shared: int = MIN_SHARED,
    multi_line: bool = False,
    headers: Sequence[str] = files.ANY_HEADERS,
) -> DataFrame:
    """Write the user graph's biconnected components, bridges and articulation points as Parquet.

    Each biconnected component (block) is identified by its two smallest user ids. `members` lists
    each block's users, the number of outside users that reach the block only through them, and the
    smallest user id with the same neighbours. `bridges` and `cut_users` list the edges and the
    users whose removal disconnects a component.
    """
    graph = _build_user_graph(
        files.read_visits(spark, visits_path, multi_line, headers), min_shared
    )
    biconnected, twins = run_concurrently(
        spark, [lambda: Blocks(graph), lambda: find_twin_classes(graph.links)]
    )
    members = lookup_join(biconnected.members, biconnected.names, "block").join(
        twins, "vertex"
    )
    metric_columns = "n_members", "n_links", "n_behind"
    members = members.select("block_a", "block_b", "vertex", *metric_columns, "twin")
    renames = {"vertex": "user_id", "n_members": "n_users", "twin": "twin_id"}
    tables = {
        "members": materialize(members.withColumnsRenamed(renames)),
        "bridges": biconnected.bridges.toDF("user_a", "user_b", "n_side_a", "n_side_b"),
        "cut_users": biconnected.cut_vertices.withColumnsRenamed(renames),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_path}/{name}")
    return tables["members"]


def markets(
    spark: SparkSession,
    visits_path: str,
    output_path: str,
    multi_line: bool = False,
    headers: Sequence[str] = files.ANY_HEADERS,
) -> DataFrame:
    """Cluster users and businesses into markets with few cross-market visits; write as Parquet."""
    visits = files.read_visits(spark, visits_path, multi_line, headers)
    segments = materialize(market_segments(visits))
    segments.write.parquet(output_path)
    return segments


def _build_user_graph(visits: DataFrame, min_shared: int) -> Graph:
    return Graph.of_overlaps(Sets.of(visits, "user_id", "business_id"), min_shared)
