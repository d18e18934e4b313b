"""Biconnected components (blocks): maximal subgraphs that no single vertex removal disconnects.

Two edges are in the same block if they lie on a common simple cycle. Blocks meet at *cut vertices*
and form the block-cut tree with them. An edge that forms a block by itself is a *bridge*.

Components that fit in one task are processed locally. For larger ones, a BFS tree is built with
joins. Each non-tree edge closes a cycle in that tree. All cycles are traced upward together, one
level at a time, connecting the tree edges they contain in an auxiliary graph. The blocks are the
connected components of that auxiliary graph.
"""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    zeroifnull,
)

from footfall.operators.graph.components import (
    ENDS,
    Graph,
    join_vertex_attributes,
    connected_components,
)
from footfall.operators.graph.levels import arcs_of, bfs_levels_by_joins
from footfall.operators.graph.traversal import (
    index_vertices,
    label_biconnected_components,
)
from footfall.operators.joins import lookup_join, repartition_for_compute, union_all
from footfall.operators.ranking import top_k_per_group
from footfall.workspace import materialize, materialize_step

# Maximum number of edges in a component that is processed within a single task.
MAX_TASK_LINKS = 1_000_000

_BEHIND = [f"n_behind_{end}" for end in ENDS]


class Blocks:
    """A graph's materialized `links`, with their `block` and `n_behind` for both endpoints.

    For a vertex in a block, `n_behind` counts the vertices outside the block that can only reach
    the block through that vertex. `block` is an arbitrary label.
    """

    def __init__(self, graph: Graph):
        fits_in_task = col("n_links") <= MAX_TASK_LINKS
        local_blocks = _find_blocks_in_tasks(graph.component_links.filter(fits_in_task))

        def label_links() -> DataFrame:
            if graph.vertices.filter(~fits_in_task).isEmpty():
                return local_blocks
            return local_blocks.unionByName(
                _find_blocks_by_joins(graph.components_where(~fits_in_task))
            )

        self.links = materialize_step(graph.links.sparkSession, label_links)

    @cached_property
    def members(self) -> DataFrame:
        """One row per `block` and `vertex`: `n_behind`, in-block `degree`, `n_members, n_links`."""
        endpoints = [
            expr(f"struct({end} AS vertex, n_behind_{end} AS n_behind)") for end in ENDS
        ]
        members = (
            self.links.select("block", inline(array(*endpoints)))
            .groupBy("block", "vertex", "n_behind")
            .agg(count("*").alias("degree"))
        )
        sizes = members.groupBy("block").agg(
            count("*").alias("n_members"), expr("sum(degree) div 2").alias("n_links")
        )
        return materialize(lookup_join(members, sizes, "block"))

    @property
    def names(self) -> DataFrame:
        """Each `block` with its two smallest vertices, which together identify it uniquely."""
        smallest_vertices = top_k_per_group(
            self.members, ["block"], ["vertex"], 2
        ).groupBy("block")
        return smallest_vertices.agg(
            F.min("vertex").alias("block_a"), F.max("vertex").alias("block_b")
        )

    @property
    def bridges(self) -> DataFrame:
        """The bridges, with the vertex counts on their `src` and `dst` sides."""
        bridge_blocks = self.members.filter("n_links = 1").select("block")
        side_sizes = [
            (col(name) + 1).alias(f"n_{end}_side") for end, name in zip(ENDS, _BEHIND)
        ]
        return self.links.join(bridge_blocks, "block", "left_semi").select(
            *ENDS, *side_sizes
        )

    @property
    def cut_vertices(self) -> DataFrame:
        """Each cut `vertex` with its `n_blocks` and `n_cut_off`.

        `n_cut_off` counts the vertices that its removal disconnects from the largest remaining part.
        """
        by_cut_vertex = self.members.filter("n_behind > 0").groupBy("vertex")
        return by_cut_vertex.agg(
            count("*").alias("n_blocks"), F.min("n_behind").alias("n_cut_off")
        )


def _find_blocks_in_tasks(links: DataFrame) -> DataFrame:
    def find_blocks(component: pa.Table) -> pa.Table:
        ids, src, dst = index_vertices(component)
        block, n_behind = label_biconnected_components(src, dst, len(ids))
        endpoints = {end: component[end] for end in ENDS}
        return pa.table(
            {"block": ids.take(block), **endpoints, **dict(zip(_BEHIND, n_behind))}
        )

    id_type = dict(links.dtypes)["src"]
    schema = [f"{name} {id_type}" for name in ("block", *ENDS)] + [
        f"{n} long" for n in _BEHIND
    ]
    components = repartition_for_compute(
        links.select("component", *ENDS), "component"
    ).groupBy("component")
    return components.applyInArrow(find_blocks, ", ".join(schema))


def _find_blocks_by_joins(graph: Graph) -> DataFrame:
    """Find blocks with joins. Tree edges are keyed by child vertex, so a block is a vertex set."""
    roots = graph.vertices.filter("vertex = component")
    levels = bfs_levels_by_joins(arcs_of(graph), roots)
    tree = union_all(_with_subtree_sizes(levels))
    links = materialize(
        join_vertex_attributes(graph.links, tree.select("vertex", "distance", "parent"))
    )
    aux_components = connected_components(
        materialize(_find_cycle_link_pairs(links, levels))
    ).select("vertex", "component")
    tree = tree.join(aux_components, "vertex", "left").withColumn(
        "block", coalesce("component", "vertex")
    )
    tree = materialize(tree)

    # Each block is rooted at its `top` vertex, whose own parent edge belongs to another block.
    parent_blocks = tree.selectExpr("vertex AS parent", "block AS block_above")
    block_tops = materialize(
        tree.join(parent_blocks, "parent")
        .filter("block != block_above")
        .groupBy("block", "root", col("parent").alias("top"))
        .agg(F.sum("size").alias("n_below"))
    )
    child_block_sizes = block_tops.groupBy(col("top").alias("vertex")).agg(
        F.sum("n_below").alias("n_hanging")
    )
    block_tops = lookup_join(
        block_tops, roots.selectExpr("vertex AS root", "n_members"), "root"
    )
    vertices = materialize(
        tree.select("vertex", "block").join(child_block_sizes, "vertex", "left")
    )
    deeper_endpoint_block = expr(
        "if(distance_src > distance_dst, block_src, block_dst)"
    )
    labeled_links = lookup_join(
        join_vertex_attributes(links, vertices).withColumn(
            "block", deeper_endpoint_block
        ),
        block_tops,
        "block",
    )
    n_behind_exprs = [
        f"if({end} = top, n_members - 1 - n_below, zeroifnull(n_hanging_{end})) AS {name}"
        for end, name in zip(ENDS, _BEHIND)
    ]
    return labeled_links.selectExpr("block", *ENDS, *n_behind_exprs)


def _with_subtree_sizes(levels: list[DataFrame]) -> list[DataFrame]:
    sized_levels = [levels[-1].withColumn("size", lit(1).cast("long"))]
    for level in reversed(levels[:-1]):
        descendant_counts = (
            sized_levels[-1]
            .groupBy(col("parent").alias("vertex"))
            .agg(F.sum("size").alias("size"))
        )
        level = level.join(descendant_counts, "vertex", "left")
        sized_levels.append(
            materialize(level.withColumn("size", zeroifnull("size") + 1))
        )
    return sized_levels


def _find_cycle_link_pairs(links: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return enough pairs of tree edges that share a cycle to connect each block."""
    non_tree_links = links.filter("NOT (parent_src <=> dst OR parent_dst <=> src)")
    # If an edge spans two levels, move its deeper endpoint to its parent so both are on one level.
    level_pairs = non_tree_links.selectExpr(
        "if(distance_src > distance_dst, parent_src, src) AS src",
        "if(distance_dst > distance_src, parent_dst, dst) AS dst",
        "least(distance_src, distance_dst) AS distance",
    )
    aux_links = [non_tree_links.select(*ENDS)]
    frontier = non_tree_links.select(*ENDS).limit(0)
    for distance in reversed(range(1, len(levels))):
        pairs = frontier.union(
            level_pairs.filter(col("distance") == distance).select(*ENDS)
        )
        pairs = pairs.select(least(*ENDS), greatest(*ENDS)).toDF(*ENDS).distinct()
        pairs = materialize(
            join_vertex_attributes(pairs, levels[distance].select("vertex", "parent"))
        )
        non_sibling_pairs = pairs.filter("parent_src != parent_dst")
        aux_links += [
            pairs.select(*ENDS),
            non_sibling_pairs.select("src", "parent_src").toDF(*ENDS),
        ]
        frontier = non_sibling_pairs.select("parent_src", "parent_dst").toDF(*ENDS)
    return union_all(aux_links)
