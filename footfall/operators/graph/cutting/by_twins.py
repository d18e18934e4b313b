"""Cut large components made up mostly of twin vertices, such as groups visiting the same businesses.

Spark finds the twin classes and the edges between their representatives (smallest members). Only
those edges and the vertices are sent to a task, however many edges the component has. The task
streams out its cuts and each vertex's final part, and joins then assign every edge to its part.
"""

import copy
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    expr,
    inline,
    isnotnull,
    isnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.graph.components import ENDS
from footfall.operators.graph.cutting.folded import Folded
from footfall.operators.graph.cutting.ledger import (
    PriorityKeys,
    PriorityStack,
    to_priority_list_array,
)
from footfall.operators.graph.cutting.pieces import (
    DELTA_COLUMNS,
    LINK_COLUMNS,
    PieceLimits,
    append_priority_keys,
    empty_cuts,
)
from footfall.operators.graph.twins import find_twin_classes
from footfall.operators.joins import SideTable, lookup_join, repartition_for_compute
from footfall.workspace import materialize

# Minimum mean class size for a component to be compressed into its twin classes.
MIN_MEAN_CLASS = 4
# Maximum classes and vertices per task. A part that grows past the class limit is returned as is.
MAX_CLASSES = 600
MAX_MEMBERS = 1_000_000
# A task flushes its buffered cuts once it has this many.
CUTS_AT_ONCE = 20_000

Batches = Iterator[pa.RecordBatch]

_OF_PART = ("piece", "n_members", "n_links", "gates")


def cut_by_twins(links: DataFrame, limits: PieceLimits) -> tuple[DataFrame, DataFrame]:
    """Cut components until they fit `limits`; return the cuts and the resulting parts' edges.

    A component that has too few twins, or still contains cut edges, is returned unchanged. A part
    that loses too many of its twins is returned without further cuts.
    """
    endpoints = (
        expr(f"struct({end} AS vertex, degree_{end} AS degree)") for end in ENDS
    )
    vertices = links.select("piece", "alive", inline(array(*endpoints)))
    vertices = vertices.groupBy("piece", "vertex", "degree").agg(
        every("alive").alias("is_whole")
    )
    members = materialize(vertices.join(find_twin_classes(links), "vertex"))
    n_members = count("*")
    n_classes = expr("count_if(vertex = twin)")
    is_compressible = n_members.between(MIN_MEAN_CLASS * n_classes, MAX_MEMBERS) & (
        n_classes <= MAX_CLASSES
    )
    components = members.groupBy("piece").agg(
        (is_compressible & every("is_whole")).alias("folds")
    )
    eligible = SideTable.of(components.where("folds"))
    if eligible.is_empty():
        return empty_cuts(links), links

    result = materialize(
        _compute_cut_outcome(
            eligible.attach(members, "piece", "left_semi"), links, limits
        )
    )
    cuts, assignments = (result.where(isnotnull(name)) for name in ("turn", "piece"))
    internal_edges = lookup_join(
        links.drop(*_OF_PART), assignments.selectExpr("vertex AS src", *_OF_PART), "src"
    )
    internal_edges = lookup_join(
        internal_edges,
        assignments.selectExpr("vertex AS dst", "piece"),
        ["dst", "piece"],
    )
    parts = internal_edges.join(cuts.select(*ENDS, "turn"), ENDS, "left")
    parts = parts.withColumn("alive", isnull("turn")).select(*LINK_COLUMNS)
    return cuts, materialize(
        parts.unionByName(eligible.attach(links, "piece", "left_anti"))
    )


def _compute_cut_outcome(
    members: DataFrame, links: DataFrame, limits: PieceLimits
) -> DataFrame:
    """Return one row per cut (`turn` is set) and per vertex that retains edges (`piece` is set)."""
    types = dict(links.dtypes)
    schema = StructType.fromDDL(
        ", ".join(
            [f"{name} {types['src']}" for name in ("origin", *ENDS, "vertex", "piece")]
            + [f"own_gates {types['gates']}", "betweenness double"]
            + [
                f"{name} long"
                for name in ("turn", *DELTA_COLUMNS, "n_members", "n_links")
            ]
        )
    )
    class_edges = links.select("piece", "gates", *ENDS)
    for end in ENDS:
        representatives = members.where("vertex = twin").select(
            col("vertex").alias(end)
        )
        class_edges = lookup_join(class_edges, representatives, end, "left_semi")
    class_edges = materialize(class_edges)
    make_cutter = partial(
        _TwinClassCutter, limits, to_arrow_schema(schema), MAX_CLASSES, CUTS_AT_ONCE
    )

    def cut_component(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from make_cutter(pa.Table.from_batches(batches)).rows()

    rows = repartition_for_compute(
        members.unionByName(class_edges.drop("gates"), allowMissingColumns=True),
        "piece",
    )
    inherited_keys = class_edges.groupBy(col("piece").alias("origin")).agg(
        F.first("gates").alias("gates")
    )
    result = lookup_join(
        rows.groupBy("piece").applyInArrow(cut_component, schema),
        inherited_keys,
        "origin",
    )
    return result.withColumn("gates", append_priority_keys(col("own_gates"))).drop(
        "origin", "own_gates"
    )


class _TwinClassCutter:
    """Cuts one component, given a row per vertex and a row per edge between two twin classes.

    Vertices are indexed from 0 in sorted order, and edge IDs preserve the edges' sort order.
    """

    def __init__(
        self,
        limits: PieceLimits,
        schema: pa.Schema,
        max_classes: int,
        batch_size: int,
        rows: pa.Table,
    ):
        self._limits, self._schema = limits, schema
        self._max_classes = max_classes
        self._at_once = batch_size
        members = rows.filter(pc.is_valid(rows["vertex"])).sort_by("vertex")
        class_edges = rows.filter(pc.is_valid(rows["src"]))
        class_ids = pc.unique(members["twin"])
        self._name = rows["piece"][0]
        self._ids = members["vertex"].combine_chunks()
        self._degree = members["degree"].to_numpy()
        self._class, src, dst = (
            pc.index_in(column, class_ids).to_numpy()
            for column in (members["twin"], class_edges["src"], class_edges["dst"])
        )
        adjacency = np.zeros((len(class_ids), len(class_ids)), bool)
        adjacency[src, dst] = adjacency[dst, src] = True
        adjacency[self._class, self._class] = members["are_linked"].to_numpy()
        offsets = np.cumsum(np.bincount(self._class))[:-1]
        self._uncut = Folded(
            np.split(np.argsort(self._class, kind="stable"), offsets), adjacency
        )

    def rows(self) -> Batches:
        """Yield record batches of cuts and vertex assignments.

        Parts are independent, so each is cut separately, starting from its inherited priority keys.
        """
        cuts, step, max_run_length = [], 0, 2
        pending = [(self._uncut, self._census(self._uncut), PriorityStack(), ())]
        while pending:
            part, counts, stack, endpoints = pending.pop()
            run = part.cut(endpoints, max_run_length)
            if run.vertex in endpoints:
                max_run_length = max(2 * len(run.scores), max_run_length // 2)
            part_counts = self._censuses(run.parts, counts)
            continues = len(run.parts) == 1 and self._is_open(*run.parts)

            run_cuts = zip(run.partners.tolist(), run.scores.tolist())
            for i, (neighbour, score) in enumerate(run_cuts):
                is_last = i + 1 == len(run.scores)
                endpoints = tuple(sorted((run.vertex, neighbour)))
                edge_id = endpoints[0] * len(self._ids) + endpoints[1]
                gates = stack.add(edge_id, score, closes=is_last and not continues)
                *deltas, pairs_delta = (
                    self._split(run.parts, part_counts) if is_last else (0, 0, 0, 0)
                )
                pairs_delta += 2 * (1 + run.end_degrees - i) - 8 * (part.n_links - i)
                cuts.append((edge_id, gates, score, step + i, *deltas, pairs_delta))
            step += len(run.scores)

            for child, child_counts in zip(run.parts, part_counts):
                if self._is_open(child):
                    pending.append((child, child_counts, copy.copy(stack), endpoints))
                elif child.n_links:
                    yield self._member_rows(child, gates)
            if len(cuts) >= self._at_once or not pending:
                yield self._cut_rows(cuts)
                cuts = []

    def _is_open(self, part: Folded) -> bool:
        within_class_limit = len(part.sizes) <= self._max_classes
        return within_class_limit and not self._limits.hold(
            part.n_members, part.n_links
        )

    def _census(self, part: Folded) -> np.ndarray:
        """Return a part's vertex count per original class, followed by its original degree sum."""
        members = np.concatenate(part.members)
        counts = np.bincount(self._class[members], minlength=len(self._uncut.sizes))
        return np.append(counts, self._degree[members].sum())

    def _censuses(self, parts: list[Folded], together: np.ndarray) -> list[np.ndarray]:
        """Return each part's counts, deriving the larger part's by subtraction from `together`."""
        if len(parts) == 1:
            return [together]
        smaller = min(parts, key=lambda part: part.n_members)
        smaller_counts = self._census(smaller)
        return [
            smaller_counts if part is smaller else together - smaller_counts
            for part in parts
        ]

    def _split(
        self, parts: list[Folded], part_counts: list[np.ndarray]
    ) -> tuple[int, ...]:
        """Return what splitting into `parts` contributes to a cut's `DELTA_COLUMNS`."""
        if len(parts) == 1:
            return 0, 0, 0, 0
        first, second = part_counts
        n_crossing_edges = first[:-1] @ self._uncut.linked @ second[:-1]
        return (
            1,
            -n_crossing_edges,
            -2 * first[-1] * second[-1],
            -8 * parts[0].n_links * parts[1].n_links,
        )

    def _cut_rows(self, cuts: list[tuple]) -> pa.RecordBatch:
        links, gates, *metrics = zip(*cuts)
        columns = dict(zip(("betweenness", "turn", *DELTA_COLUMNS), metrics))
        return self._batch(
            columns | self._ends(links) | {"own_gates": self._spelled(gates)}
        )

    def _member_rows(self, part: Folded, gates: PriorityKeys) -> pa.RecordBatch:
        members = np.concatenate(part.members)
        zeros = np.zeros_like(members)
        return self._batch(
            {
                "vertex": self._ids.take(members),
                "piece": self._ids.take(zeros + members.min()),
                "n_members": zeros + part.n_members,
                "n_links": zeros + part.n_links,
                "own_gates": self._spelled([gates]).take(zeros),
            }
        )

    def _ends(self, links: list[int]) -> dict[str, pa.Array]:
        return dict(zip(ENDS, map(self._ids.take, np.divmod(links, len(self._ids)))))

    def _spelled(self, key_lists: list[PriorityKeys]) -> pa.ListArray:
        edge_index: dict[int, int] = {}
        key_lists = [
            [
                (s, edge_index.setdefault(edge_id, len(edge_index)))
                for s, edge_id in keys
            ]
            for keys in key_lists
        ]
        return to_priority_list_array(key_lists, pa.table(self._ends(list(edge_index))))

    def _batch(self, columns: dict) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["own_gates"]))
        columns = columns | {"origin": pa.repeat(self._name, len(nulls))}
        all_columns = {name: columns.get(name, nulls) for name in self._schema.names}
        return pa.record_batch(all_columns).cast(self._schema)
