"""Market segmentation by community detection on the bipartite user-business visit graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count_if, explode, expr, lit, when

from footfall.operators.codes import Codes
from footfall.operators.graph.components import ENDS, Graph, join_vertex_attributes
from footfall.operators.graph.louvain import bipartite_communities
from footfall.operators.joins import lookup_join
from footfall.workspace import materialize, short_lived_shuffles

# Id prefixes that prevent user/business collisions and make every market's smallest vertex a user.
_USER, _BUSINESS = "1", "2"


def market_segments(visits: DataFrame) -> DataFrame:
    """Assign each user and business (`kind`, `id`) to a market `segment`, with the market's sizes.

    A market is a group whose users mostly visit its own businesses, and is identified by its
    smallest user id. Every market has both users and businesses, and is connected by its internal
    visits. `modularity` is the same in all rows: the fraction of distinct visits within markets
    minus the fraction expected by chance.
    """
    endpoints = concat(lit(_USER), "user_id"), concat(lit(_BUSINESS), "business_id")
    links = visits.select(*endpoints).toDF(*ENDS)
    with short_lived_shuffles(visits.sparkSession):
        codes = Codes(links.select(explode(array(*ENDS)).alias("vertex")), "vertex")
        graph = Graph(codes.encode(links, *ENDS).distinct())
        (max_user_code,) = (
            codes.table.filter(col("id").startswith(_USER)).agg(F.max("code")).first()
        )
        is_user = col("vertex") <= (max_user_code or 0)
        members = materialize(
            bipartite_communities(graph, is_user, codes).drop("n_members")
        )

    market_stats = materialize(
        members.join(graph.vertices, "vertex")
        .groupBy("community")
        .agg(
            count_if(is_user).alias("n_users"),
            count_if(~is_user).alias("n_businesses"),
            F.sum(when(is_user, col("degree"))).cast("decimal(18, 0)").alias("made"),
            F.sum(when(~is_user, col("degree")))
            .cast("decimal(18, 0)")
            .alias("received"),
        )
    )
    m = max(1, graph.n_links)
    n_intra_links = (
        join_vertex_attributes(graph.links, members)
        .filter("community_src = community_dst")
        .count()
    )
    null_model_term = int(
        market_stats.agg(F.sum(col("made") * col("received"))).first()[0] or 0
    )
    kind = when(is_user, "user").otherwise("business")
    assignments = lookup_join(members, market_stats, "community").withColumn(
        "kind", kind
    )
    return codes.decode(assignments, "community", "vertex").select(
        "kind",
        expr("substr(vertex, 2) AS id"),
        expr("substr(community, 2) AS segment"),
        "n_users",
        "n_businesses",
        lit((n_intra_links * m - null_model_term) / m**2).alias("modularity"),
    )
