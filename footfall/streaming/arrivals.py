"""Archiving, reservoir sampling and heavy hitter detection for a stream of arrivals."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.times import interval_end
from footfall.operators.cleaning import filter_valid_arrivals
from footfall.operators.sketches.heavy_hitters import merge_counters
from footfall.operators.sketches.reservoir import (
    LOGGED_SLOTS,
    Reservoir,
    assign_arrival_numbers,
)
from footfall.sources.sinks import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from footfall.sources.versioned import CsvLog, VersionedTable
from footfall.streaming.base import ForeachBatchJob, StreamJob
from footfall.workspace import materialize


class ArrivalArchive(StreamJob):
    """Write each valid arrival to a CSV folder exactly once, with the end time of its interval."""

    def __init__(self, spark: SparkSession, folder: str, seconds: int = 10):
        super().__init__(spark, folder)
        self._seconds = seconds
        self._output = f"{folder}/log"

    def result(self) -> DataFrame:
        schema = "seq long, received_at timestamp, batch_end timestamp, user_id string"
        reader = self.spark.read.schema(schema).options(**CSV_READ_OPTIONS)
        return reader.csv(self._output, header=True, multiLine=True)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        end = timestamp_seconds(interval_end(col("received_at"), self._seconds))
        valid_arrivals = filter_valid_arrivals(stream)
        rows = valid_arrivals.select(
            "seq", "received_at", end.alias("batch_end"), "user_id"
        )
        return rows.writeStream.format("csv").options(
            path=self._output, **CSV_WRITE_OPTIONS
        )


class ReservoirLog(ForeachBatchJob):
    """Maintain a uniform sample of arrivals and log the given `slots` every `log_every` arrivals."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reservoir: Reservoir = Reservoir(),
        slots: Sequence[int] = LOGGED_SLOTS,
        log_every: int = 100,
    ):
        super().__init__(spark, folder)
        id_fields = ", ".join(f"`{slot}_id` string" for slot in slots)
        self.log = CsvLog(spark, f"{folder}/log", f"seqnum long, {id_fields}")
        self.sample = VersionedTable(
            spark,
            f"{folder}/sample",
            "slot int, arrival_no long, seq long, user_id string",
        )
        self._snapshots = VersionedTable(
            spark,
            f"{folder}/snapshots",
            "seqnum long, slot int, seq long, user_id string",
        )
        self._reservoir = reservoir
        self._slots = list(slots)
        self._every = log_every

    def result(self) -> DataFrame:
        """Return one row per `seqnum` and `slot`, with the `seq` of the arrival in that slot."""
        return self._snapshots.read_all()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_arrivals(stream)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        n_before = self.sample.notes(batch_id - 1).get("n_arrivals", 0)
        n_after = n_before + batch.count()
        placements = self._reservoir.placements(assign_arrival_numbers(batch, n_before))
        placements = materialize(self.sample.read(batch_id - 1).union(placements))
        self.sample.write(
            self._reservoir.contents(placements), batch_id, {"n_arrivals": n_after}
        )

        snapshots = self._reservoir.snapshots(
            placements, self._slots, self._every, n_before + 1, n_after
        )
        self._snapshots.write(snapshots, batch_id)
        by_seqnum = self._snapshots.read(batch_id).groupBy("seqnum")
        id_cols = [
            F.max(when(col("slot") == slot, col("user_id"))) for slot in self._slots
        ]
        self.log.write(by_seqnum.agg(*id_cols).toDF(*self.log.schema.names), batch_id)


class HeavyHitterUsers(ForeachBatchJob):
    """Report the user IDs with at least `share` of all arrivals, using about `1 / error` counters.

    There are no false negatives, and no ID with a share below `share - error` is reported. Each
    estimate undercounts by less than `error` times the total number of arrivals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        share: float = 0.005,
        error: float = 0.001,
    ):
        super().__init__(spark, folder)
        if not 0 < error < share <= 1:
            raise ValueError("need 0 < error < share <= 1")
        self._counters = VersionedTable(
            spark, f"{folder}/counters", "user_id string, count long"
        )
        self._table = VersionedTable(
            spark, f"{folder}/result", "user_id string, estimate long, n_total long"
        )
        self._share = share
        self._n_counters = math.ceil(1 / error)

    def result(self) -> DataFrame:
        return self._table.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_arrivals(stream).select("user_id", lit(1).alias("count"))

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        total = self._counters.notes(batch_id - 1).get("n_total", 0) + batch.count()
        counters = merge_counters(
            self._counters.read(batch_id - 1).union(batch), self._n_counters
        )
        self._counters.write(counters, batch_id, {"n_total": total})

        threshold = total * (self._share - 1 / self._n_counters)
        heavy_hitters = self._counters.read(batch_id).filter(col("count") > threshold)
        self._table.write(
            heavy_hitters.select("*", lit(total)).toDF(*self._table.schema.names),
            batch_id,
        )
