"""Shortest paths and betweenness centrality.

Both require a breadth-first search (BFS) from many roots. A component's roots are hash-partitioned
into shards, and its edges are replicated to each shard's task. A component too large to replicate
is searched with iterative joins, one BFS level at a time. For exact betweenness, a component that
is expensive to search is first decomposed into blocks (biconnected components), and twin vertices
within each block are collapsed into equivalence classes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.hashing import unit_hash
from footfall.operators.graph.components import ENDS, Graph, join_vertex_attributes
from footfall.operators.graph.levels import (
    arcs_of,
    bfs_levels_by_joins,
    build_root_level,
)
from footfall.operators.graph.reduction import GraphReduction
from footfall.operators.graph.traversal import (
    Subgraph,
    sort_edges,
    index_vertices,
    get_vertex_attribute,
)
from footfall.operators.joins import (
    lookup_join,
    repartition_for_compute,
    tiled_join,
    union_all,
)
from footfall.workspace import materialize

# Maximum number of edges in a component that is replicated to tasks.
MAX_TASK_LINKS = 1_000_000
# Target number of (root, vertex) pairs per task and per join-based BFS batch.
PAIRS_PER_SHARD = 1_000_000
PAIRS_PER_JOINED_SEARCH = 10_000_000_000
# With fewer roots per shard, replicating the edges would cost more than searching them.
MIN_ROOTS_PER_SHARD = 16
# A component is reduced if a BFS from all its vertices would traverse more edges than this.
REDUCTION_WORK = 50_000_000


def shortest_paths(graph: Graph) -> DataFrame:
    """Return `distance` and `n_paths` for every connected pair with `src < dst`."""
    roots = _SampledRoots(lit(1.0))
    results = [
        _search_small_components(
            graph, roots, _compute_shortest_paths, "distance int, n_paths double"
        )
    ]
    for _, levels in _search_large_components(graph, roots):
        results.extend(
            level.filter(col("root") < col("vertex"))
            .select("root", "vertex", lit(distance), "n_paths")
            .toDF(*ENDS, "distance", "n_paths")
            for distance, level in enumerate(levels)
        )
    return union_all(results)


def shortest_paths_from(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return every `vertex` reachable from each `root`, including the root itself.

    `roots` must have a `vertex` column. Each result row has the `distance`, the number of shortest
    paths (`n_paths`), and the smallest predecessor on a shortest path (`parent`). A root without
    edges is not in the graph and produces no rows.
    """
    root_vertices = materialize(
        graph.vertices.join(roots.select("vertex"), "vertex", "left_semi")
    )
    results = [build_root_level(root_vertices)]
    if not (large_component_roots := root_vertices.filter(~_fits_in_task())).isEmpty():
        results += bfs_levels_by_joins(
            _large_component_arcs(graph), large_component_roots
        )[1:]

    n_shards = ceil(count("*") / F.max(_roots_per_shard())).alias("n_shards")
    shard_counts = materialize(
        root_vertices.filter(_fits_in_task()).groupBy("component").agg(n_shards)
    )
    sharded_roots = lookup_join(root_vertices, shard_counts, "component").select(
        "component", pmod(xxhash64("vertex"), "n_shards").alias("shard"), "vertex"
    )
    replicated_links = lookup_join(
        graph.component_links, shard_counts, "component"
    ).select(
        "component",
        explode(sequence(lit(0), col("n_shards") - 1)).alias("shard"),
        *ENDS,
    )
    shards = repartition_for_compute(
        replicated_links.unionByName(sharded_roots, allowMissingColumns=True),
        "component",
        "shard",
    )
    id_type = graph.links.schema["src"].dataType.simpleString()
    schema = f"root {id_type}, vertex {id_type}, distance int, n_paths double, parent {id_type}"
    results.append(
        shards.groupBy("component", "shard").applyInArrow(_compute_path_trees, schema)
    )
    return union_all(results)


def edge_betweenness(graph: Graph) -> DataFrame:
    """Compute the exact betweenness of each edge.

    This is the sum, over all unordered pairs, of the fraction of shortest paths that use the edge.
    """

    def compute_betweenness(subgraph: Graph) -> DataFrame:
        flows = _compute_edge_flows(subgraph, _SampledRoots(lit(1.0)))
        return flows.select(*ENDS, (col("flow") / 2).alias("betweenness"))

    is_expensive = col("n_members") > REDUCTION_WORK / col("n_links")
    if graph.vertices.filter(is_expensive).isEmpty():
        return compute_betweenness(graph)
    reduction = GraphReduction(graph.components_where(is_expensive))
    expensive_scores = reduction.betweenness(compute_betweenness(reduction.graph))
    return compute_betweenness(graph.components_where(~is_expensive)).unionByName(
        expensive_scores
    )


def flows_from(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return each edge's shortest-path `flow` from `roots` (distinct `vertex` rows) to all vertices."""
    root_flags = roots.select("vertex", lit(True).alias("is_root"))
    vertices = materialize(
        graph.vertices.join(root_flags, "vertex", "left").fillna(False, ["is_root"])
    )
    links = join_vertex_attributes(graph.links, vertices.select("vertex", "is_root"))
    return _compute_edge_flows(Graph(links, vertices), _FlaggedRoots(lit(1.0)))


def vertex_betweenness(graph: Graph) -> DataFrame:
    """Compute the exact betweenness of each vertex.

    This is the sum, over all pairs of other vertices, of the fraction of shortest paths through the
    vertex. A path through a vertex uses two of its edges and a path that ends there uses one, so
    the value can be derived from edge betweenness. Any positive value exceeds 1 / `n_members`,
    which distinguishes a true zero from floating-point noise.
    """
    endpoints = edge_betweenness(graph).select(
        explode(array(*ENDS)).alias("vertex"), "betweenness"
    )
    incident_sums = endpoints.groupBy("vertex").agg(
        F.sum("betweenness").alias("around")
    )
    raw_score = (col("around") - (col("n_members") - 1)) / 2
    betweenness = when(raw_score * col("n_members") > 0.5, raw_score).otherwise(0.0)
    scored = graph.vertices.join(incident_sums, "vertex")
    return scored.select("vertex", "degree", betweenness.alias("betweenness"))


def estimate_edge_betweenness(
    graph: Graph, effort: float = 64, seed: int = 553
) -> DataFrame:
    """Return an `estimate` of each edge's betweenness from sampled roots (Brandes and Pich 2007).

    About `effort * log2(n)` roots are sampled from a component of n vertices. The result is exact
    when the sample covers the whole component.
    """
    roots = _SampledRoots(
        least(effort * log2("n_members") / col("n_members"), lit(1.0)), seed
    )
    n_roots = count_if(roots.contains("vertex")).alias("n_roots")
    estimate = col("flow") / 2 * (col("n_members") / greatest("n_roots", lit(1)))
    return (
        lookup_join(
            graph.component_links,
            graph.vertices.groupBy("component").agg(n_roots),
            "component",
        )
        .join(_compute_edge_flows(graph, roots), ENDS, "left")
        .select(*ENDS, "n_members", zeroifnull(estimate).alias("estimate"))
    )


@dataclass(frozen=True)
class _SampledRoots:
    """BFS roots sampled by hash, where `share` is the sampling fraction for each component."""

    share: Column
    seed: int = 0

    def contains(self, vertex: str) -> Column:
        return unit_hash(self.seed, vertex) < self.share

    def in_shard(self, vertex: str, shard: Column, n_shards: Column) -> Column:
        return self.contains(vertex) & (pmod(xxhash64(vertex), n_shards) == shard)


class _FlaggedRoots(_SampledRoots):
    def contains(self, vertex: str) -> Column:
        return col("is_root" if vertex == "vertex" else f"is_root_{vertex}")


def _compute_edge_flows(graph: Graph, roots: _SampledRoots) -> DataFrame:
    flows = [_search_small_components(graph, roots, _sum_edge_flows, "flow double")]
    flows.extend(
        _backpropagate_flows(*batch) for batch in _search_large_components(graph, roots)
    )
    return union_all(flows).groupBy(*ENDS).agg(_total_flow().alias("flow"))


def _total_flow() -> Column:
    """Sum `flow` as decimals so that the result does not depend on row order."""
    return F.sum(col("flow").cast("decimal(38, 15)")).cast("double")


def _fits_in_task() -> Column:
    return col("n_links") <= MAX_TASK_LINKS


def _roots_per_shard() -> Column:
    return greatest(PAIRS_PER_SHARD / col("n_members"), lit(MIN_ROOTS_PER_SHARD))


def _search_small_components(
    graph: Graph,
    roots: _SampledRoots,
    search_fn: Callable[[pa.Table], pa.Table],
    value_schema: str,
) -> DataFrame:
    """Apply `search_fn` to each small component's shards, as edges with endpoint `root` flags."""
    n_shards = ceil(col("n_members") * roots.share / _roots_per_shard())
    root_flags = [
        roots.in_shard(end, col("shard"), n_shards).alias(f"root_{end}") for end in ENDS
    ]
    replicated_links = (
        graph.component_links.filter(_fits_in_task())
        .withColumn("shard", explode(sequence(lit(0), n_shards - 1)))
        .select("component", "shard", *graph.links.columns, *root_flags)
    )
    shards = repartition_for_compute(replicated_links, "component", "shard").groupBy(
        "component", "shard"
    )
    return shards.applyInArrow(
        search_fn, f"{graph.links.select(*ENDS).schema.toDDL()}, {value_schema}"
    )


def _sum_edge_flows(links: pa.Table) -> pa.Table:
    links = sort_edges(links)
    ids, src, dst = index_vertices(links)
    roots = np.flatnonzero(get_vertex_attribute(links, "root", src, dst))
    copies = mass = None
    if "mass_src" in links.column_names:
        copies, mass = (
            get_vertex_attribute(links, name, src, dst) * 1.0
            for name in ("copies", "mass")
        )
    flows = Subgraph(src, dst, len(ids), copies).link_flows(roots, mass)
    return links.select(["src", "dst"]).append_column("flow", pa.array(flows))


def _compute_shortest_paths(links: pa.Table) -> pa.Table:
    ids, src, dst = index_vertices(links)
    roots = np.flatnonzero(get_vertex_attribute(links, "root", src, dst))
    schema = pa.schema(
        {
            "src": ids.type,
            "dst": ids.type,
            "distance": pa.int32(),
            "n_paths": pa.float64(),
        }
    )
    batches = []
    for levels in Subgraph(src, dst, len(ids)).searches(roots):
        for distance, level in enumerate(levels, start=1):
            pair_idx = np.flatnonzero(level.root < level.vertex)
            endpoints = [
                ids.take(level.root[pair_idx]),
                ids.take(level.vertex[pair_idx]),
            ]
            metrics = [
                np.full(len(pair_idx), distance, dtype=np.int32),
                level.n_paths[pair_idx],
            ]
            batches.append(pa.record_batch(endpoints + metrics, schema=schema))
    return pa.Table.from_batches(batches, schema)


def _compute_path_trees(rows: pa.Table) -> pa.Table:
    """Build a component's shortest-path trees from its edge rows and `vertex`-only root rows."""
    ids, src, dst = index_vertices(rows.filter(rows["src"].is_valid()))
    roots = pc.index_in(rows["vertex"].drop_null(), ids).to_numpy().astype(np.intp)
    column_names = ["root", "vertex", "distance", "n_paths", "parent"]
    schema = pa.schema(
        zip(column_names, [ids.type, ids.type, pa.int32(), pa.float64(), ids.type])
    )
    batches = []
    for levels in Subgraph(src, dst, len(ids)).searches(roots):
        for distance, level in enumerate(levels, start=1):
            parent = level.root
            if distance > 1:
                parent = np.full(len(level.vertex), len(ids))
                np.minimum.at(
                    parent, level.step_to, levels[distance - 2].vertex[level.step_from]
                )
            metrics = [np.full(len(parent), distance, dtype=np.int32), level.n_paths]
            columns = [
                ids.take(level.root),
                ids.take(level.vertex),
                *metrics,
                ids.take(parent),
            ]
            batches.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(batches, schema)


def _search_large_components(
    graph: Graph, roots: _SampledRoots
) -> Iterator[tuple[DataFrame, list[DataFrame]]]:
    """Yield the arcs and one DataFrame per BFS level for each batch of large-component roots."""
    root_vertices = graph.vertices.filter(~_fits_in_task() & roots.contains("vertex"))
    n_pairs = root_vertices.agg(F.sum(col("n_members").cast("double"))).first()[0]
    if not n_pairs:
        return
    arcs = _large_component_arcs(graph)
    n_batches = math.ceil(n_pairs / PAIRS_PER_JOINED_SEARCH)
    for batch in range(n_batches):
        in_batch = pmod(xxhash64("vertex"), lit(n_batches)) == batch
        if levels := bfs_levels_by_joins(arcs, root_vertices.filter(in_batch)):
            yield arcs, levels


def _large_component_arcs(graph: Graph) -> DataFrame:
    return arcs_of(graph.components_where(~_fits_in_task()))


def _backpropagate_flows(arcs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Propagate each vertex's mass back towards the root, split in proportion to path counts."""
    flows = []
    frontier = levels[-1].withColumn("onward", lit(0.0))
    for parent_level in reversed(levels[:-1]):
        successors = frontier.selectExpr(
            "root", "vertex AS next", "onward", "n_paths AS n_further"
        )
        path_fraction = col("copies") * col("n_paths") / col("n_further")
        flow = ((col("mass") + zeroifnull("onward")) * path_fraction).alias("flow")
        level_flows = materialize(
            tiled_join(successors, arcs, ["next"], "root", "vertex")
            .join(parent_level, ["root", "vertex"])
            .select("root", "vertex", "next", flow)
        )
        flows.append(level_flows)
        downstream_flows = level_flows.groupBy("root", "vertex").agg(
            _total_flow().alias("onward")
        )
        frontier = parent_level.join(downstream_flows, ["root", "vertex"], "left")
    root_masses = arcs.selectExpr("next AS root", "mass").distinct()
    weighted_flows = lookup_join(union_all(flows), root_masses, "root").withColumn(
        "flow", expr("flow * mass")
    )
    link_key = [
        least("vertex", "next").alias("src"),
        greatest("vertex", "next").alias("dst"),
    ]
    return materialize(
        weighted_flows.groupBy(*link_key).agg(_total_flow().alias("flow"))
    )
