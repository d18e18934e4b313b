"""Cut large pieces using path tables that are sharded by root and materialized between rounds.

Each shard updates only the rows affected by a cut and reports the resulting score deltas. The
aggregated deltas determine the next cut, which would normally cost one round of Spark jobs per cut.
Instead, each round speculates on a sequence of cuts, which the shards evaluate in order. The
aggregated results validate the sequence, and only the correct prefix is committed. Speculation
affects only the number of rounds, never the result. The first cut of a sequence is always correct,
so every round makes progress.
"""

import copy
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, sequence

from footfall.operators.graph.cutting.forecast import Forecast
from footfall.operators.graph.cutting.ledger import (
    CutTracker,
    split_cuts_and_parts,
    outcome_schema,
)
from footfall.operators.graph.cutting.pieces import PieceLimits
from footfall.operators.graph.path_table import PathTable, IncrementalBetweenness
from footfall.operators.graph.traversal import sort_edges
from footfall.operators.joins import SideTable, repartition_for_compute
from footfall.workspace import materialize, release, new_scratch_path

# Approximate per-shard limits on vertex pairs stored and edges traversed by a search.
SHARD_PAIRS = 4_000_000
SHARD_WORK = 40_000_000
# Per-round limits on speculative cuts and on the total number of values in their score deltas.
MAX_GUESSES = 256
MAX_GUESSED_CHANGES = 16_000_000
# Skip forecasting once this many cuts have simply followed the existing score order.
STEADY_CUTS = 16

Batches = Iterator[pa.RecordBatch]

_PLAN = "made array<long>, guessed array<long>, is_done boolean, planner binary"
_SHARD = (
    "shard long, n_shards long, paths binary, step long, score double, change binary"
)


def cut_in_shards(links: DataFrame, limits: PieceLimits) -> tuple[DataFrame, DataFrame]:
    """Cut pieces until they are within `limits`. Return the cuts and the resulting pieces' edges."""
    spark = links.sparkSession
    key = f"piece {dict(links.dtypes)['piece']}"
    checkpoint = partial(materialize, compression="none")

    def initialize_plan(piece: pa.Table) -> pa.Table:
        planner = _CutPlanner(sort_edges(piece), limits)
        table = PathTable(*planner.ledger.parts.ends)
        n_pairs, work = table.extent()
        n_shards = math.ceil(max(n_pairs / SHARD_PAIRS, work / SHARD_WORK))
        return pa.table(
            planner.columns() | {"n_shards": [n_shards], "paths": [_serialize(table)]}
        )

    schema = f"{key}, {_PLAN}, n_shards long, paths binary"
    plans = checkpoint(
        repartition_for_compute(links, "piece")
        .groupBy("piece")
        .applyInArrow(initialize_plan, schema)
    )
    shard = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
    shards = plans.select("piece", shard, "n_shards", "paths")
    shards = shards.repartition(plans.agg(F.sum("n_shards")).first()[0])

    finished_path = new_scratch_path(spark, "planners")
    to_release = []
    n_active = plans.count()
    while True:
        active_plans = SideTable.of(
            plans.filter("NOT is_done").select("piece", "made", "guessed")
        )
        if n_active > (n_active := active_plans.rows.count()):
            plans.filter("is_done").select("planner").write.mode("append").parquet(
                finished_path
            )
        if not n_active:
            break
        active_shards = active_plans.attach(shards, "piece", "inner")
        shard_results = checkpoint(
            active_shards.mapInArrow(_try_cuts, f"{key}, {_SHARD}")
        )
        updated_plans = checkpoint(
            _reviewed(plans, shard_results.filter(isnotnull("step")), key)
        )
        release(plans, *to_release)
        shards = shard_results.filter(isnull("step")).select(*shards.columns)
        plans, to_release = updated_plans, [shard_results]
    release(plans, *to_release)
    outcome = spark.read.parquet(finished_path).mapInArrow(
        _collect_outcomes, outcome_schema(links)
    )
    return split_cuts_and_parts(materialize(outcome))


class _CutPlanner:
    """Plan speculative cuts for one piece. Holds its cut tracker and scores, but no path table.

    An empty list of speculative cuts tells the shards to run a new search.
    """

    def __init__(self, links: pa.Table, limits: PieceLimits):
        self.links = links
        self.ledger = CutTracker(links, limits)
        self._limits = limits
        self._scores: IncrementalBetweenness | None = None
        self._made: list[int] = []
        self._guessed: list[int] = []

    def review(self, scores: list[float], deltas: list[np.ndarray]) -> None:
        """Commit the speculative cuts that the shard results confirm, then plan the next round."""
        self._made = []
        if not self._guessed:
            self._scores = IncrementalBetweenness(deltas[0])
        baseline_cuts = list(self._guess(STEADY_CUTS))
        for edge, score, delta in zip(self._guessed, scores, deltas):
            if self._top(self._scores, self.ledger.is_open) != (edge, True):
                break
            self.ledger.record(edge, score)
            self._scores.add(delta)
            self._made.append(edge)

        n_committed = len(self._made)
        n_speculated = len(self._guessed)
        target_cuts = (
            2 * n_committed + 2
            if n_committed == n_speculated
            else (n_committed + n_speculated + 1) // 2
        )
        max_cuts = max(1, MAX_GUESSED_CHANGES // len(self.ledger.is_open))
        forecast = (
            None
            if self._made[:STEADY_CUTS] == baseline_cuts
            else Forecast(self.ledger.parts)
        )
        self._guessed = list(
            self._guess(min(target_cuts, max_cuts, MAX_GUESSES), forecast)
        )

    def columns(self) -> dict:
        return {
            "piece": self.links["piece"][:1],
            "made": pa.array([self._made], pa.list_(pa.int64())),
            "guessed": pa.array([self._guessed], pa.list_(pa.int64())),
            "is_done": [not self.ledger.is_open.any()],
            "planner": [_serialize(self)],
        }

    def _guess(self, n_cuts: int, forecast: Forecast | None = None) -> Iterator[int]:
        """Yield up to `n_cuts` speculative cuts. Without a `forecast`, assume scores stay fixed."""
        scores = copy.deepcopy(self._scores)
        is_open = self.ledger.is_open.copy()
        for step in range(n_cuts):
            edge, is_certain = self._top(scores, is_open)
            if edge is None or not (is_certain or step):
                return
            yield edge
            is_open[edge] = False
            if forecast and step + 1 < n_cuts:
                scores.add(forecast.cut(edge, scores[edge]))
                is_open &= forecast.is_beyond(self._limits)

    @staticmethod
    def _top(
        scores: IncrementalBetweenness, is_open: np.ndarray
    ) -> tuple[int | None, bool]:
        if not len(candidates := np.flatnonzero(is_open)):
            return None, False
        index, is_certain = scores.top(candidates)
        return candidates[index], is_certain


def _try_cuts(batches: Batches) -> Batches:
    """Apply committed cuts and emit each shard, then evaluate speculative cuts without saving them."""
    for batch in batches:
        shard_schema = batch.select(["piece", "shard", "n_shards", "paths"]).schema
        result_fields = {
            "step": pa.int64(),
            "score": pa.float64(),
            "change": pa.binary(),
        }
        to_batch = partial(
            pa.RecordBatch.from_pylist,
            schema=pa.schema([*shard_schema, *result_fields.items()]),
        )
        for row in batch.to_pylist():
            table = _deserialize(row.pop("paths"))
            speculative_cuts = row["guessed"]
            for edge in row["made"]:
                table.cut(edge, with_flows=False)
            results = map(table.cut, speculative_cuts)
            if not speculative_cuts:
                results = [(0.0, table.search(row["shard"], row["n_shards"]))]
            yield to_batch([row | {"paths": _serialize(table)}])
            for step, (score, delta) in enumerate(results):
                yield to_batch(
                    [row | {"step": step, "score": score, "change": _serialize(delta)}]
                )


def _reviewed(plans: DataFrame, reports: DataFrame, key: str) -> DataFrame:
    """Aggregate the shard reports in parallel by piece and step, and return the updated plans."""

    def aggregate_reports(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores, delta = [], 0
        for batch in batches:
            scores += batch["score"].to_pylist()
            delta = sum(map(_deserialize, batch["change"].to_pylist()), delta)
        group_key = {name: batch[name][:1] for name in ("piece", "step")}
        yield pa.record_batch(
            group_key | {"score": [math.fsum(scores)], "change": [_serialize(delta)]}
        )

    def update_plan(rows: pa.Table) -> pa.Table:
        *steps, plan = rows.sort_by("step").to_pylist()
        planner = _deserialize(plan["planner"])
        planner.review(
            [s["score"] for s in steps], [_deserialize(s["change"]) for s in steps]
        )
        return pa.table(planner.columns())

    reports = repartition_for_compute(
        reports.select("piece", "step", "score", "change"), "piece", "step"
    )
    step_totals = reports.groupBy("piece", "step").applyInArrow(
        aggregate_reports, reports.schema
    )
    planners = plans.filter("NOT is_done").select("piece", "planner")
    combined = repartition_for_compute(
        step_totals.unionByName(planners, allowMissingColumns=True), "piece"
    )
    return combined.groupBy("piece").applyInArrow(update_plan, f"{key}, {_PLAN}")


def _collect_outcomes(batches: Batches) -> Batches:
    for batch in batches:
        for planner in map(_deserialize, batch["planner"].to_pylist()):
            yield from planner.ledger.outcome(planner.links).to_batches()


def _serialize(value: object) -> bytes:
    pickled = cloudpickle.dumps(value)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _deserialize(packed: bytes):
    return cloudpickle.loads(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    )
