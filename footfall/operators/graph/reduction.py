"""Graph reduction that preserves exact edge betweenness (Sariyuce et al. 2013).

A shortest path between two vertices of a block (biconnected component) never leaves that block.
Each block can therefore be searched independently, provided each vertex is weighted by the number
of vertices that reach the block through it. Within a block, twins of equal weight are
interchangeable, so each twin class is collapsed into one representative vertex.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    monotonically_increasing_id,
    when,
)

from footfall.operators.graph.blocks import Blocks
from footfall.operators.graph.components import ENDS, Graph, join_vertex_attributes
from footfall.operators.graph.twins import find_twin_classes
from footfall.operators.joins import lookup_join
from footfall.workspace import materialize

_TWIN_COLUMNS = [f"twin_{end}" for end in ENDS]


class GraphReduction:
    """A reduced `graph` with one component per block and one vertex per twin class.

    Vertices and both endpoints of each edge carry the class size (`copies`) and the total class
    weight (`mass`). Bridges and other complete blocks need no traversal and are excluded.
    """

    def __init__(self, full_graph: Graph):
        blocks = Blocks(full_graph)
        block_vertices = blocks.members.filter(
            "2 * n_links / n_members < n_members - 1"
        )
        block_vertices = materialize(
            block_vertices.withColumn("place", monotonically_increasing_id())
        )
        edges = blocks.links
        for end in ENDS:
            endpoint_ids = block_vertices.selectExpr(
                "block", f"vertex AS {end}", f"place AS place_{end}"
            )
            edges = edges.join(endpoint_ids, ["block", end], "left")
        edges = materialize(edges)
        self._complete = edges.filter(isnull("place_src"))

        block_edges = edges.filter(isnotnull("place_src")).selectExpr(
            "struct(src, dst) AS link", "place_src AS src", "place_dst AS dst"
        )
        block_vertices = block_vertices.selectExpr(
            "place AS vertex", "n_behind + 1 AS weight", "degree", "block"
        )
        twin_classes = find_twin_classes(
            block_edges, block_vertices.select("vertex", "weight")
        )
        block_vertices = materialize(block_vertices.join(twin_classes, "vertex"))
        self._links = materialize(
            join_vertex_attributes(block_edges, block_vertices.drop("block"))
        )
        self.graph = _build_quotient_graph(self._links, block_vertices)

    def betweenness(self, reduced_scores: DataFrame) -> DataFrame:
        """Derive the original graph's edge `betweenness` from the scores of the reduced `graph`.

        The score between two classes is split evenly across their edges. Paths within a class are
        then added: adjacent twins use their direct edge, and non-adjacent twins use each common
        neighbour equally.
        """
        edges = self._links.withColumns(
            {"src": least(*_TWIN_COLUMNS), "dst": greatest(*_TWIN_COLUMNS)}
        )
        score = expr("betweenness / copies_src / copies_dst")
        for end in ENDS:
            intra_class_score = (
                f"pow(weight_{end}, 2) * (copies_{end} - 1) / degree_{end}"
            )
            score += expr(f"if(are_linked_{end}, 0, {intra_class_score})")
        score = when(expr("src = dst"), F.pow("weight_src", 2)).otherwise(score)
        scored_edges = lookup_join(edges, reduced_scores, ENDS, "left").select(
            "link.*", score.alias("betweenness")
        )
        complete_block_score = expr("(n_behind_src + 1d) * (n_behind_dst + 1)")
        return scored_edges.union(self._complete.select(*ENDS, complete_block_score))


def _build_quotient_graph(edges: DataFrame, block_vertices: DataFrame) -> Graph:
    classes = block_vertices.filter("vertex = twin").selectExpr(
        "vertex", "block AS component", "copies", "copies * weight AS mass"
    )
    class_edges = edges.select(least(*_TWIN_COLUMNS), greatest(*_TWIN_COLUMNS)).toDF(
        *ENDS
    )
    class_edges = materialize(
        join_vertex_attributes(class_edges.filter("src != dst").distinct(), classes)
    )
    vertex_counts = classes.groupBy("component").agg(count("*").alias("n_members"))
    edge_counts = (
        class_edges.groupBy("component_src").count().toDF("component", "n_links")
    )
    vertices = materialize(
        lookup_join(classes, vertex_counts.join(edge_counts, "component"), "component")
    )
    return Graph(class_edges.drop("component_src", "component_dst"), vertices)
