"""Louvain community detection for graphs of any size (Blondel et al. 2008).

Each vertex moves to the neighbouring community with the highest modularity gain, the communities
are contracted into the vertices of a coarser graph, and the process recurses. Each level is refined
again during uncoarsening.

All vertices choose their moves in parallel, so one move can lower or raise the gain of another.
Moves are therefore ordered by descending gain, and each is penalised by the worst-case effect of
the earlier ones. Each also gets a bonus for its edges to earlier movers with the same target, which
lets a dense cluster merge in a single sweep. Each target then accepts the prefix of its moves with
the highest cumulative gain, so every sweep increases modularity. A level has converged when the
gain of a sweep is negligible.

Small components run in a single task and large ones as distributed joins, with the same result.

Each vertex has a `left` and a `right` degree. Under the null model, the expected edge weight
between two vertices is proportional to left * right + right * left. In a bipartite graph, each side
has only one of the two degrees (Barber 2007). Gains are in the units of that product, and `worth`
scales edge weights to those units. Vertices on the same side share neither edges nor a null model
term, so their moves cannot conflict. For a large bipartite component, the first level therefore
alternates between the sides and accepts every move. This takes far fewer steps, but yields a
different partition than the single-task algorithm.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.operators.codes import Codes
from footfall.operators.graph.components import (
    ENDS,
    Graph,
    join_vertex_attributes,
    relabel,
)
from footfall.operators.graph.traversal import index_vertices, get_vertex_attribute
from footfall.operators.joins import (
    SideTable,
    symmetrize_pairs,
    lookup_join,
    repartition_for_compute,
    union_all,
)
from footfall.operators.ranking import groups_fit_in_task, add_group_row_number
from footfall.workspace import materialize, materialize_step, release, scratch_scope

# Maximum number of edges in a component that is processed in a single task.
MAX_TASK_LINKS = 1_000_000
# A level converges when a sweep gains at most this fraction of the component's first sweep's gain.
TOLERANCE = 2.0**-6

_SIDES = ("left", "right")
# Ties in gain are broken by `rank`, a hash of the vertex id.
_FIGURES = (*_SIDES, "rank")
_LINK_COLUMNS = ["component", *ENDS, "weight"]
_LINK_COLUMNS += [f"{attribute}_{end}" for attribute in _FIGURES for end in ENDS]

# Maps (links, state, worth) to the moves to apply, or to None if no move has a positive gain.
Sweep = Callable[[DataFrame, DataFrame, float], DataFrame | None]


def louvain_communities(graph: Graph) -> DataFrame:
    """Deterministically assign each `vertex` to a connected `community` of size `n_members`."""
    degree = col("degree")
    return graph.split_by(
        _find_intra_community_links(
            graph, degree, degree, 4.0 * graph.n_links, _sweep, None
        )
    )


def bipartite_communities(
    graph: Graph, is_left: Column, codes: Codes | None = None
) -> DataFrame:
    """Run Louvain on a bipartite graph, where `is_left` selects the vertices of one side.

    Every community has vertices from both sides: a singleton joins its smallest neighbour.
    A graph encoded with `codes` gets the same communities as the graph of the original ids.
    """
    left, right = (
        when(side, col("degree")).otherwise(0) for side in (is_left, ~is_left)
    )
    edge_scale = 1.0 * graph.n_links
    intra_links = materialize(
        _find_intra_community_links(
            graph, left, right, edge_scale, _bipartite_sweep, codes
        )
    )
    assigned = intra_links.select(explode(array(*ENDS)).alias("src")).distinct()
    singleton_arcs = lookup_join(
        symmetrize_pairs(graph.links, *ENDS), assigned, "src", "left_anti"
    )
    return graph.split_by(
        intra_links.union(singleton_arcs.groupBy("src").agg(F.min("dst")))
    )


def _find_intra_community_links(
    graph: Graph,
    left: Column,
    right: Column,
    worth: float,
    sweep: Sweep,
    codes: Codes | None,
) -> DataFrame:
    # Splitting a component loses at least 1 / m of modularity and gains at most n_links^2 / m^2.
    is_splittable = col("n_links") > graph.n_links**0.5
    links = graph.component_links.filter(is_splittable).withColumn(
        "weight", lit(1).cast("long")
    )
    vertices = graph.vertices.withColumn("name", col("vertex"))
    vertices = codes.decode(vertices, "name") if codes else vertices
    attributes = vertices.select("vertex", left, right, xxhash64("name")).toDF(
        "vertex", *_FIGURES
    )
    links = join_vertex_attributes(links, attributes).select(*_LINK_COLUMNS)
    unsplit = graph.vertices.filter(~is_splittable).select("vertex", "component")
    empty_thresholds = SideTable(
        unsplit.selectExpr("component", "0d AS enough").limit(0), is_small=True
    )
    spark = links.sparkSession
    labels = materialize_step(
        spark, lambda: _partition(links, worth, empty_thresholds, sweep).union(unsplit)
    )
    return (
        join_vertex_attributes(graph.links, labels)
        .filter("label_src = label_dst")
        .select(*ENDS)
    )


def _partition(
    links: DataFrame, worth: float, thresholds: SideTable, sweep: Sweep
) -> DataFrame:
    """Assign a community `label` to each `vertex`; `LocalLouvain` is the in-memory equivalent.

    `links` are weighted edges. For each `component` that has already been swept, `thresholds` holds
    the gain (`enough`) that a sweep must exceed for iteration to continue.
    """
    links = materialize(links)
    large_components = SideTable.of(
        links.groupBy("component").count().filter(col("count") > MAX_TASK_LINKS)
    )
    small_links = thresholds.attach(
        large_components.attach(links, "component", "left_anti"), "component"
    )
    local_labels = _partition_in_tasks(small_links, worth)
    if large_components.is_empty():
        return local_labels
    links = large_components.attach(links, "component", "left_semi")
    endpoints = (
        links.select("component", end, *(f"{attr}_{end}" for attr in _FIGURES), end)
        for end in ENDS
    )
    singletons = union_all(
        df.toDF("component", "vertex", *_FIGURES, "label") for df in endpoints
    )
    state, active = _settle(links, singletons.distinct(), worth, thresholds, sweep)
    if active.is_empty():
        return local_labels.union(state.select("vertex", "label"))
    converged = active.attach(state, "component", "left_anti")
    links, state = (
        active.attach(df, "component", "left_semi") for df in (links, state)
    )
    coarse_labels = relabel(
        state, _partition(_contract(links, state), worth, active, _sweep)
    )
    state, _ = _settle(
        links, state.drop("label").join(coarse_labels, "vertex"), worth, active, sweep
    )
    return local_labels.union(converged.unionByName(state).select("vertex", "label"))


def _settle(
    links: DataFrame,
    state: DataFrame,
    worth: float,
    thresholds: SideTable,
    sweep: Sweep,
) -> tuple[DataFrame, SideTable]:
    """Sweep until all components converge.

    Return the final state and the thresholds of the components still active after the first sweep.
    """
    state, history = materialize(state), []
    while not history or not thresholds.is_empty():
        active_links, active_state = (
            thresholds.attach(df, "component", "semi") if history else df
            for df in (links, state)
        )
        with scratch_scope(links.sparkSession) as keep:
            moves = sweep(active_links, active_state, worth)
            if moves is None:
                return state, (
                    history[0]
                    if history
                    else replace(thresholds, rows=thresholds.rows.limit(0))
                )
            accepted = keep(moves)
        gains = thresholds.attach(
            accepted.groupBy("component").agg(F.sum("gain").alias("gain")), "component"
        )
        gains = gains.withColumn("enough", coalesce("enough", TOLERANCE * col("gain")))
        history.append(
            thresholds := SideTable.of(gains.filter("gain > enough").drop("gain"))
        )
        previous_state, state = state, _apply_moves(state, accepted)
        release(previous_state, accepted)
    return state, history[0]


def _apply_moves(state: DataFrame, moves: DataFrame) -> DataFrame:
    joined = state.join(moves.select("vertex", "target"), "vertex", "left")
    return materialize(
        joined.withColumn("label", coalesce("target", "label")).drop("target")
    )


def _sweep(links: DataFrame, state: DataFrame, worth: float) -> DataFrame | None:
    moves = _best_moves(
        symmetrize_pairs(links.select(*ENDS, "weight"), *ENDS), state, worth
    )
    return None if moves.isEmpty() else _admitted(moves, links, worth)


def _bipartite_sweep(links: DataFrame, state: DataFrame, worth: float) -> DataFrame:
    def orient_from(side: str) -> DataFrame:
        endpoint_exprs = (f"if({side}_{end} > 0, src, dst) AS {end}" for end in ENDS)
        return links.selectExpr(*endpoint_exprs, "weight")

    left_moves = _best_moves(orient_from("left"), state, worth)
    right_moves = _best_moves(
        orient_from("right"), _apply_moves(state, left_moves), worth
    )
    return left_moves.union(right_moves).select("component", "vertex", "target", "gain")


def _best_moves(arcs: DataFrame, state: DataFrame, worth: float) -> DataFrame:
    """Return the best move (`source`, `target`, `gain`) of each vertex that has a positive gain.

    Community degree totals are joined onto the labels first, so that all candidate communities of
    a vertex can be compared in the same partition.
    """
    total_cols = [f"all_{side}" for side in _SIDES]
    community_totals = state.groupBy("label").agg(
        *(F.sum(s).alias(t) for s, t in zip(_SIDES, total_cols))
    )
    state = materialize(lookup_join(state, community_totals, "label"))
    arcs = arcs.withColumnRenamed("src", "vertex")
    neighbours = arcs.join(
        state.select(col("vertex").alias("dst"), "label", *total_cols), "dst"
    )
    vertices = state.select(
        "vertex",
        "component",
        *_FIGURES,
        col("label").alias("source"),
        _null_model_term("all").alias("cost_without_links"),
    )
    is_current = col("label") == col("source")
    cost = _null_model_term("all", is_current.cast("int")) - worth * col("weight")
    current_cost = coalesce(F.max(when(is_current, cost)), "cost_without_links")
    return materialize(
        neighbours.join(vertices, "vertex")
        .groupBy(*vertices.columns, "label", *total_cols)
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*vertices.columns)
        .agg(
            F.min(struct(cost, "label"))["label"].alias("target"),
            (current_cost - F.min(cost)).alias("gain"),
        )
        .filter("gain > 0")
        .drop("cost_without_links")
    )


def _null_model_term(group: str, self_count: Column | int = 1) -> Column:
    """Return the degree product of a vertex with the other members of a group.

    `self_count` is the number of times the group's degree totals include the vertex itself.
    """
    left, right = (col(side).cast("double") for side in _SIDES)
    other_degrees = [col(f"{group}_{side}") - self_count * col(side) for side in _SIDES]
    return left * other_degrees[1] + right * other_degrees[0]


def _admitted(moves: DataFrame, links: DataFrame, worth: float) -> DataFrame:
    """Select the moves to apply together, each with a lower bound on its `gain`."""
    sort_keys = [-col("gain"), col("rank"), col("vertex")]
    moves = moves.withColumn(
        "turn", struct(*(key.alias(f"k{i}") for i, key in enumerate(sort_keys)))
    )
    movers = moves.select("vertex", "turn", "source", "target")
    interactions = materialize(
        join_vertex_attributes(links.select(*ENDS, "weight"), movers)
        .selectExpr(
            "if(turn_src > turn_dst, src, dst) AS vertex",
            "if(turn_src > turn_dst, dst, src) AS earlier",
            "weight * (int(target_src = source_dst) + int(source_src = target_dst)) AS lost",
            "weight * int(target_src = target_dst) * (1 + int(source_src = source_dst)) AS won",
        )
        .filter("lost + won > 0")
    )

    def adjust_gain(df: DataFrame, pairs: DataFrame, delta: Column) -> DataFrame:
        deltas = pairs.groupBy("vertex").agg(F.sum(delta).alias("change"))
        gain = col("gain") + worth * zeroifnull("change")
        return df.join(deltas, "vertex", "left").withColumn("gain", gain).drop("change")

    candidates = adjust_gain(moves, interactions, -col("lost")).filter("gain > 0")
    candidate_pairs = interactions.join(
        candidates.selectExpr("vertex AS earlier"), "earlier", "left_semi"
    )
    candidates = adjust_gain(candidates, candidate_pairs, col("won"))

    affected_labels = moves.select(explode(array("source", "target")).alias("label"))
    is_small = groups_fit_in_task(affected_labels, ["label"])
    for role in ("source", "target"):
        running_sums = {f"{role}_{side}": side for side in _SIDES}
        candidates = add_group_row_number(
            candidates, [role], ["turn"], f"{role}_place", running_sums, is_small
        )
        candidates = candidates.withColumn("gain", col("gain") - _null_model_term(role))
    candidates = add_group_row_number(
        candidates, ["target"], ["turn"], "place", {"so_far": "gain"}, is_small
    )
    candidates = materialize(candidates)
    cutoff = F.min(struct(-col("so_far"), "place"))["place"].alias("last_place")
    cutoffs = candidates.filter("so_far > 0").groupBy("target").agg(cutoff)
    accepted = lookup_join(candidates, cutoffs, "target").filter("place <= last_place")
    return accepted.select("component", "vertex", "target", "gain")


def _contract(links: DataFrame, state: DataFrame) -> DataFrame:
    """Contract each community into one vertex and return the weighted edges between them."""
    label_cols = ["label_src", "label_dst"]
    link_key = least(*label_cols).alias("src"), greatest(*label_cols).alias("dst")
    coarse_links = (
        join_vertex_attributes(links, state.select("vertex", "label"))
        .groupBy("component", *link_key)
        .agg(F.sum("weight").alias("weight"))
        .filter("src != dst")
    )
    degrees = state.groupBy(col("label").alias("vertex"))
    degrees = degrees.agg(*(F.sum(side).alias(side) for side in _SIDES))
    attributes = degrees.join(state.select("vertex", "rank"), "vertex")
    return join_vertex_attributes(coarse_links, attributes).select(*_LINK_COLUMNS)


def _partition_in_tasks(links: DataFrame, worth: float) -> DataFrame:
    def label_component(component: pa.Table) -> pa.Table:
        ids, src, dst = index_vertices(component)
        *degrees, rank = (
            get_vertex_attribute(component, name, src, dst)
            for name in (*_SIDES, "rank")
        )
        weight = np.tile(component["weight"].to_numpy(), 2)
        louvain = LocalLouvain(rank, worth, component["enough"][0].as_py())
        level = LouvainLevel(
            np.append(src, dst), np.append(dst, src), weight, np.array(degrees, float)
        )
        return pa.table({"vertex": ids, "label": ids.take(louvain.label(level))})

    id_type = links.schema["src"].dataType.simpleString()
    components = repartition_for_compute(links, "component").groupBy("component")
    return components.applyInArrow(
        label_component, f"vertex {id_type}, label {id_type}"
    )


class LouvainLevel(NamedTuple):
    """One level's graph: weighted edges in both directions, and left and right `degrees` rows."""

    tail: np.ndarray
    head: np.ndarray
    weight: np.ndarray
    degrees: np.ndarray

    def totals(self, label: np.ndarray) -> np.ndarray:
        return np.array([np.bincount(label, side, len(label)) for side in self.degrees])


@dataclass
class LocalLouvain:
    """NumPy implementation of `_partition`. Sweeps continue while their gain exceeds `enough`."""

    rank: np.ndarray
    worth: float
    enough: float | None = None
    n_sweeps: int = 0

    def label(self, level: LouvainLevel) -> np.ndarray:
        """Return each vertex's label. A contracted community keeps its label vertex's index."""
        label = np.arange(len(self.rank))
        if not self._settle(level, label):
            return label
        tail, head = label[level.tail], label[level.head]
        coarse_arcs = _sum_weights_by_pair(
            *(column[tail != head] for column in (tail, head, level.weight))
        )
        label = self.label(LouvainLevel(*coarse_arcs, level.totals(label)))[label]
        self._settle(level, label)
        return label

    def _settle(self, level: LouvainLevel, label: np.ndarray) -> bool:
        first_gain = gain = self._sweep(level, label)
        if self.enough is None:
            self.enough = TOLERANCE * first_gain
        while gain > self.enough:
            gain = self._sweep(level, label)
        return first_gain > self.enough

    def _sweep(self, level: LouvainLevel, label: np.ndarray) -> float:
        """Apply the accepted moves to `label` in place and return a lower bound on their gain."""
        self.n_sweeps += 1
        n, (target, gain) = len(label), self._best_moves(level, label)
        movers = np.flatnonzero(gain > 0)
        movers = movers[np.lexsort([self.rank[movers], -gain[movers]])]
        move_order = np.full(n, np.nan)
        move_order[movers] = np.arange(len(movers))
        later, earlier, weight = (
            column[move_order[level.tail] > move_order[level.head]]
            for column in level[:3]
        )
        penalty = 1 * (target[later] == label[earlier]) + (
            label[later] == target[earlier]
        )
        gain -= self.worth * np.bincount(later, weight * penalty, n)
        bonus = (target[later] == target[earlier]) * (
            1 + (label[later] == label[earlier])
        )
        movers = movers[gain[movers] > 0]
        gain += self.worth * np.bincount(later, weight * bonus * (gain[earlier] > 0), n)

        gain = gain[movers]
        degrees = level.degrees[:, movers]
        target = target[movers]
        for group in (label[movers], target):
            gain -= sum(
                (_cumsum_by_group(a, group) - a) * b
                for a, b in zip(degrees, degrees[::-1])
            )
        cum_gain = _cumsum_by_group(gain, target)
        by_cum_gain = np.argsort(-cum_gain, kind="stable")[
            : np.count_nonzero(cum_gain > 0)
        ]
        targets, peak_idx = np.unique(target[by_cum_gain], return_index=True)
        cutoff = np.full(n, -1)
        cutoff[targets] = by_cum_gain[peak_idx]
        is_accepted = np.arange(len(movers)) <= cutoff[target]
        label[movers[is_accepted]] = target[is_accepted]
        return gain[is_accepted].sum()

    def _best_moves(
        self, level: LouvainLevel, label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        all_vertices = np.arange(len(label))
        tail, head = (np.append(endpoints, all_vertices) for endpoints in level[:2])
        vertex, candidate, weight = _sum_weights_by_pair(
            tail, label[head], np.append(level.weight, 0 * all_vertices)
        )
        is_current = candidate == label[vertex]
        degrees = level.degrees[:, vertex]
        other_degrees = level.totals(label)[:, candidate] - is_current * degrees
        cost = (degrees * other_degrees[::-1]).sum(axis=0) - self.worth * weight
        min_cost = np.minimum.reduceat(cost, np.searchsorted(vertex, all_vertices))
        best_idx = np.flatnonzero(cost == min_cost[vertex])
        return (
            candidate[best_idx[np.searchsorted(vertex[best_idx], all_vertices)]],
            cost[is_current] - min_cost,
        )


def _sum_weights_by_pair(
    first: np.ndarray, second: np.ndarray, weight: np.ndarray
) -> tuple:
    """Return the distinct pairs in sorted order, with their summed weights."""
    pairs, inverse = np.unique(first << 32 | second, return_inverse=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(inverse, weight)


def _cumsum_by_group(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `values` within each group."""
    order = np.argsort(group, kind="stable")
    sums = np.cumsum(values[order])
    result = np.empty(len(values))
    result[order] = (
        sums - (sums - values[order])[np.searchsorted(group[order], group[order])]
    )
    return result
