"""Graphs and their connected components."""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from footfall.operators.graph.traversal import (
    index_vertices,
    label_components,
    get_vertex_attribute,
)
from footfall.operators.joins import lookup_join, suffix_columns
from footfall.operators.overlap import Sets, order_pair_keys
from footfall.workspace import materialize, release

# Target number of edges per task in each contraction round.
LINKS_PER_TASK = 250_000

ENDS = ["src", "dst"]


class Graph:
    """A graph defined by its distinct edges with `src < dst`. Isolated vertices are excluded."""

    def __init__(self, links: DataFrame, vertices: DataFrame | None = None):
        """Use `links` as is if `vertices` is provided; otherwise materialize them first."""
        if vertices is None:
            self.links = materialize(links.select(*ENDS))
        else:
            self.links, self.vertices = links, vertices

    @classmethod
    def of_overlaps(cls, sets: Sets, min_shared: int) -> "Graph":
        """Build a graph that connects keys whose sets share at least `min_shared` members."""
        return cls(order_pair_keys(sets.pairs_sharing(min_shared), *ENDS))

    @cached_property
    def n_links(self) -> int:
        return self.links.count()

    @property
    def degrees(self) -> DataFrame:
        endpoints = self.links.select(explode(array(*ENDS)).alias("vertex"))
        return endpoints.groupBy("vertex").agg(F.count("*").alias("degree"))

    @cached_property
    def vertices(self) -> DataFrame:
        """Each `vertex` with its `degree`, `component` and the component's `n_members, n_links`."""
        labeled_vertices = _contract(self.links, self.n_links).join(
            self.degrees, "vertex"
        )
        n_links = expr("sum(degree) div 2").alias("n_links")
        return materialize(
            label_groups_by_min_vertex(labeled_vertices, "component", n_links)
        )

    @property
    def component_links(self) -> DataFrame:
        """The edges with their `component` and its `n_members` and `n_links`."""
        src_vertices = self.vertices.selectExpr(
            "vertex AS src", "component", "n_members", "n_links"
        )
        return self.links.join(src_vertices, "src")

    def components_where(self, condition: Column) -> "Graph":
        """Filter components by a condition on `component`, `n_members` and `n_links`."""
        links = self.component_links.filter(condition).select(*self.links.columns)
        return Graph(links, self.vertices.filter(condition))

    def split_by(self, remaining_links: DataFrame) -> DataFrame:
        """Return each `vertex` with its `community` and `n_members` using only `remaining_links`."""
        remaining_links = materialize(remaining_links.select(*ENDS))
        labels = self.vertices.select("vertex").join(
            _contract(remaining_links, remaining_links.count()), "vertex", "left"
        )
        return label_groups_by_min_vertex(
            labels.withColumn("label", coalesce("label", "vertex")), "community"
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `vertex` of the materialized `links` with its `component` and `n_members`."""
    return label_groups_by_min_vertex(_contract(links, links.count()), "component")


def label_groups_by_min_vertex(
    labeled_vertices: DataFrame, name: str, *aggregations: Column
) -> DataFrame:
    """Replace `label` with the group's minimum vertex as `name`, `n_members` and `aggregations`."""
    groups = labeled_vertices.groupBy("label").agg(
        F.min("vertex").alias(name), F.count("*").alias("n_members"), *aggregations
    )
    return lookup_join(labeled_vertices, groups, "label").drop("label")


def join_vertex_attributes(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join the materialized `vertices` to both endpoints, suffixing columns `_src` and `_dst`."""
    for end in ENDS:
        endpoint_attributes = suffix_columns(vertices, end).withColumnRenamed(
            f"vertex_{end}", end
        )
        links = links.join(endpoint_attributes, end)
    return links


def _contract(links: DataFrame, n_links: int) -> DataFrame:
    """Assign each `vertex` a `label` that identifies its connected component.

    Each task finds the connected components of its partition, and every vertex is merged into the
    lowest-ranked vertex in any of its local components. Ranks are re-randomized each round, so any
    graph shrinks by a constant factor (Lacki, Mirrokni and Wlodarczyk 2018). Edges are partitioned
    evenly, so high-degree vertices do not cause skew.
    """
    labels, stale_dfs = None, []
    for salt in count():
        ranks = {f"rank_{end}": xxhash64(lit(salt), end) for end in ENDS}
        id_type = links.schema["src"].dataType.simpleString()
        n_tasks = max(1, math.ceil(n_links / LINKS_PER_TASK))
        local_roots = materialize(
            links.repartition(n_tasks)
            .withColumns(ranks)
            .mapInArrow(
                _link_to_local_roots, f"vertex {id_type}, label {id_type}, rank long"
            )
        )
        if n_tasks == 1:
            return relabel(labels, local_roots.drop("rank"))

        min_rank_label = F.min(struct("rank", "label"))["label"].alias("label")
        label_mapping = materialize(local_roots.groupBy("vertex").agg(min_rank_label))
        labels = materialize(relabel(labels, label_mapping))
        label_cols = ["label_src", "label_dst"]
        links = materialize(
            join_vertex_attributes(
                local_roots.select("vertex", "label").toDF(*ENDS), label_mapping
            )
            .select(least(*label_cols).alias("src"), greatest(*label_cols).alias("dst"))
            .filter(col("src") != col("dst"))
            .distinct()
        )
        n_links = links.count()
        release(local_roots, label_mapping, *stale_dfs)
        stale_dfs = [labels, links]


def relabel(labels: DataFrame | None, label_mapping: DataFrame) -> DataFrame:
    """Apply `label_mapping` to `vertex, label` rows, leaving unmapped labels unchanged."""
    if labels is None:
        return label_mapping
    joined_df = labels.join(label_mapping.toDF("label", "next"), "label", "left")
    return joined_df.select("vertex", coalesce("next", "label").alias("label"))


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each vertex in a partition to the lowest-ranked vertex of its local component."""
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    ids, src, dst = index_vertices(links)
    rank = get_vertex_attribute(links, "rank", src, dst)
    rank_order = np.argsort(rank, kind="stable")
    position = np.argsort(rank_order)
    root = rank_order[
        label_components(position[src], position[dst], len(ids))[position]
    ]
    yield pa.record_batch({"vertex": ids, "label": ids.take(root), "rank": rank[root]})
