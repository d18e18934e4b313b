"""Streaming distinct-user counts over sliding windows of arrival events."""

from abc import abstractmethod
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from footfall.functions.times import interval_end
from footfall.operators.cleaning import (
    filter_arrivals_and_heartbeats,
    is_heartbeat,
    filter_valid_arrivals,
)
from footfall.operators.joins import lookup_join
from footfall.operators.sketches.distinct import (
    FlajoletMartin,
    SlidingWindows,
    estimate_distinct_count,
    with_window_end_timestamp,
)
from footfall.session import run_concurrently
from footfall.sources import schemas
from footfall.sources.versioned import (
    CsvLog,
    PartitionedTable,
    UpsertTable,
    VersionedTable,
)
from footfall.streaming.base import ForeachBatchJob, IntervalLogJob

# Time range covered by each archive partition, in seconds.
ARCHIVE_SECONDS = 3600


class _ExactWindowCounter(IntervalLogJob):
    """Count distinct users per open window of `time_col`, and log each window when it closes.

    Users are held in the state store, where a watermark evicts them soon after their window closes,
    so state size stays bounded. Windows close by receiver time, `lateness` seconds after they end,
    and only the metrics of open windows are carried between micro-batches.

    Every arrival within the allowed lateness is also written to a time-partitioned `archive`. It is
    used to recompute windows that the state store cannot serve: those with an arrival delivered
    after they closed, and those with a sender whose clock is so far ahead that it would advance the
    watermark prematurely. Arrivals that are too late for the log are written to the `late` table.
    """

    _uses_state_store = True
    _FIGURES: tuple[str, str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows,
        time_col: str,
        lateness: int,
    ):
        super().__init__(spark, folder)
        self.late = VersionedTable(spark, f"{folder}/late", schemas.ARRIVALS.toDDL())
        archive_schema = f"{time_col} timestamp, user_id string, part long"
        self.archive = PartitionedTable(spark, f"{folder}/archive", archive_schema)
        metrics_ddl = ", ".join(
            f"{name} long" for name in ("window_end", *self._FIGURES)
        )
        self._state = VersionedTable(
            spark, f"{folder}/open", f"{metrics_ddl}, is_partial boolean"
        )
        self._windows = windows
        self._time = time_col
        self._lateness = lateness
        delay = (unix_micros("received_at") - unix_micros(time_col)) / 1_000_000
        self._counts = ~is_heartbeat() & (delay <= lateness)
        self._is_ahead = ~is_heartbeat() & (delay < -lateness)

    @property
    def n_late(self) -> int:
        """Number of arrivals that were too late to be included in the log."""
        return self._state.notes(self._state.latest_version()).get("n_late", 0)

    def result(self) -> DataFrame:
        """Return logged and open windows, recomputing those affected by out-of-order arrivals."""
        if not self._state.notes(self._state.latest_version()).get("n_overtaken"):
            return super().result()
        out_of_order = self._windows.attendance(
            self.late.read_all().filter(self._counts), self._time
        )
        affected = out_of_order.select("window_end").distinct()
        current = _window_end_to_seconds(
            super().result().toDF("window_end", *self._FIGURES)
        )
        metrics = current.join(affected, "window_end", "left_anti").union(
            self._recounted(affected)
        )
        return self._log_rows(metrics, None, None)

    @abstractmethod
    def _figures(self, users: DataFrame, windowed_arrivals: DataFrame) -> DataFrame:
        """Compute the `_FIGURES` metrics per `window_end` from distinct users and all arrivals."""

    @abstractmethod
    def _log_rows(
        self, metrics: DataFrame, after: int | None, through: int | None
    ) -> DataFrame:
        """Build the log rows for windows that end in the range (`after`, `through`]."""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Union the arrivals with the updated metrics of the windows they affect."""
        arrivals = filter_arrivals_and_heartbeats(stream).filter(
            isnotnull(self._time) | is_heartbeat()
        )
        on_time = arrivals.filter(self._counts & ~self._is_ahead)
        bucket_time = timestamp_seconds(
            interval_end(col(self._time), self._windows.slide) - 1
        )
        bucketed = on_time.select(bucket_time.alias(self._time), "user_id")
        deduplicated = bucketed.mapInArrow(_deduplicate_batches, bucketed.schema)
        # No open window can end this long before the latest non-empty window.
        watermark_delay = self._windows.length + 2 * self._lateness + 1
        users = (
            with_window_end_timestamp(
                self._windows.attendance(deduplicated, self._time)
            )
            .withWatermark("window_end", f"{watermark_delay} seconds")
            .dropDuplicates(["window_end", "user_id"])
        )
        metrics = self._figures(
            users,
            with_window_end_timestamp(self._windows.attendance(on_time, self._time)),
        )
        return arrivals.unionByName(
            _window_end_to_seconds(metrics), allowMissingColumns=True
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        prev_version = self._state.latest_version(below=batch_id)
        prev_metadata = self._state.notes(prev_version)
        arrivals = batch.filter(isnull("window_end"))
        is_out_of_order = self._counts & ~_is_after_closed_window(
            prev_metadata, unix_seconds(self._time) + 1
        )
        is_late = ~is_heartbeat() & ~self._counts | is_out_of_order
        if not (
            metadata := self._notes(arrivals, prev_metadata, is_out_of_order, is_late)
        ):
            return

        updates = batch.select(
            "window_end", *self._FIGURES, lit(False).alias("is_partial")
        )
        partial_windows = self._windows.attendance(
            arrivals.filter(self._is_ahead), self._time
        )
        partial_windows = partial_windows.selectExpr("window_end", "0", "0", "true")
        windows = self._state.read(prev_version).union(updates).union(partial_windows)
        windows = windows.filter(
            _is_after_closed_window(prev_metadata, col("window_end"))
        ).groupBy("window_end")
        windows = windows.agg(
            *(F.max(name).alias(name) for name in updates.columns[1:])
        )
        partition = floor(unix_seconds(self._time) / ARCHIVE_SECONDS)
        archived = arrivals.filter(self._counts).withColumn("part", partition)
        outputs = {self._state: windows, self.archive: archived}
        if metadata["n_late"] > prev_metadata.get("n_late", 0):
            outputs[self.late] = arrivals.filter(is_late)
        run_concurrently(
            self.spark,
            [
                partial(sink.write, outputs[sink], batch_id, metadata)
                for sink in outputs
            ],
        )

        newly_closed = self._complete(
            batch_id, ~_is_after_closed_window(metadata, col("window_end"))
        )
        log_rows = self._log_rows(
            newly_closed,
            _last_logged_window_end(prev_metadata),
            metadata["closed_through"],
        )
        self.log.write(log_rows, batch_id)

    def _notes(
        self,
        arrivals: DataFrame,
        prev_metadata: dict,
        is_out_of_order: Column,
        is_late: Column,
    ) -> dict:
        """Return the time bounds and counters after a batch, or `{}` if it only evicts state."""
        accepted_time = when(self._counts & ~is_out_of_order, unix_seconds(self._time))
        counters = {
            "n_late": is_late,
            "n_overtaken": is_out_of_order,
            "n_ahead": self._is_ahead,
        }
        max_received_at, min_event_time, *counts = arrivals.agg(
            F.max(unix_seconds("received_at")),
            least(F.min(accepted_time), lit(prev_metadata.get("since"))),
            *(
                count_if(condition) + prev_metadata.get(name, 0)
                for name, condition in counters.items()
            ),
        ).first()
        if max_received_at is None:
            return {}
        cutoff = (
            (max_received_at - self._lateness)
            // self._windows.slide
            * self._windows.slide
        )
        closed_through = max(cutoff, prev_metadata.get("closed_through", cutoff))
        return {
            "closed_through": closed_through,
            "since": min_event_time,
            **dict(zip(counters, counts)),
        }

    def _complete(self, version: int, predicate: Column) -> DataFrame:
        """Return the metrics of matching windows. A version also holds the windows it closed."""
        windows = self._state.read(version).filter(predicate)
        metrics = windows.filter("NOT is_partial").drop("is_partial")
        if not self._state.notes(version).get("n_ahead"):
            return metrics
        return metrics.union(
            self._recounted(windows.filter("is_partial").select("window_end"))
        )

    def _recounted(self, windows: DataFrame) -> DataFrame:
        """Recompute the metrics of `windows`, reading only the archive partitions they overlap."""
        bounds = col("window_end") - self._windows.length, col("window_end") - 1
        partitions = explode(
            sequence(*(floor(bound / ARCHIVE_SECONDS) for bound in bounds))
        )
        partitions = [
            partition
            for (partition,) in windows.select(partitions).distinct().collect()
        ]
        arrivals = self.archive.read_all().filter(col("part").isin(partitions))
        windowed_arrivals = self._windows.attendance(arrivals, self._time)
        windowed_arrivals = lookup_join(
            windowed_arrivals, windows, "window_end", "left_semi"
        )
        return self._figures(windowed_arrivals.distinct(), windowed_arrivals)

    def _open_rows(self) -> DataFrame:
        metadata = self._state.notes(version := self._state.latest_version())
        open_windows = self._complete(
            version, _is_after_closed_window(metadata, col("window_end"))
        )
        return self._log_rows(open_windows, _last_logged_window_end(metadata), None)


def _is_after_closed_window(metadata: dict, epoch_seconds: Column) -> Column:
    """Check whether a time is after the end of the last closed window."""
    return (
        epoch_seconds > metadata["closed_through"]
        if metadata
        else isnotnull(epoch_seconds)
    )


def _last_logged_window_end(metadata: dict) -> int | None:
    """Return the end of the last closed window, or None if no arrival precedes it."""
    closed_through, min_event_time = map(metadata.get, ("closed_through", "since"))
    return (
        closed_through
        if min_event_time is not None and min_event_time < closed_through
        else None
    )


def _window_end_to_seconds(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("window_end", unix_seconds("window_end"))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming deduplication runs only after the shuffle, where a hot key would overload one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names).aggregate(
            []
        ).to_batches()


class DistinctEstimateLog(_ExactWindowCounter):
    """Log `Time,Ground Truth,Estimation` for every window of arrival time, empty ones included.

    A logged row never changes. `result` is exact in any order of delivery: it counts the windows of
    the late arrivals again.
    """

    _FIGURES = "n_users", "estimation"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = SlidingWindows(),
        estimator: FlajoletMartin = FlajoletMartin(),
        lateness: int = 0,
    ):
        super().__init__(spark, folder, windows, "received_at", lateness)
        schema = "Time timestamp, `Ground Truth` long, Estimation long"
        self.log = CsvLog(spark, f"{folder}/log", schema)
        self._estimator = estimator

    def _figures(self, users: DataFrame, windowed_arrivals: DataFrame) -> DataFrame:
        return self._estimator.estimate(
            users, "window_end", count("*").alias("n_users")
        )

    def _log_rows(
        self, metrics: DataFrame, after: int | None, through: int | None
    ) -> DataFrame:
        if after is not None:
            start_row = self.spark.range(after, after + 1, numPartitions=1)
            metrics = metrics.union(start_row.selectExpr("id", "null", "null"))
        filled = with_window_end_timestamp(self._windows.fill_gaps(metrics, through))
        return filled.filter(isnotnull("estimation")).toDF(*self.log.schema.names)


class SenderTimeDistinct(_ExactWindowCounter):
    """Compute exact arrival and distinct-user counts per event-time (`sent_at`) window."""

    _FIGURES = "n_arrivals", "n_users"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = SlidingWindows(),
        lateness: int = 60,
    ):
        super().__init__(spark, folder, windows, "sent_at", lateness)
        schema = "window_end timestamp, n_arrivals long, n_users long"
        self.log = VersionedTable(spark, f"{folder}/log", schema)

    def _figures(self, users: DataFrame, windowed_arrivals: DataFrame) -> DataFrame:
        increments = users.selectExpr("window_end", "0 AS n_arrivals", "1 AS n_users")
        increments = increments.union(
            windowed_arrivals.selectExpr("window_end", "1", "0")
        )
        return increments.groupBy("window_end").agg(
            *(F.sum(name).alias(name) for name in self._FIGURES)
        )

    def _log_rows(
        self, metrics: DataFrame, after: int | None, through: int | None
    ) -> DataFrame:
        return with_window_end_timestamp(metrics)


class DistinctSketch(ForeachBatchJob):
    """Estimate distinct users per window using a sketch of under 2 KB.

    Sketches are held in the state store, and each batch updates only those of its own windows. They
    are never evicted, so arbitrarily late arrivals are counted; a day of default windows uses 14 MB.
    """

    _uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = SlidingWindows(),
        relative_error: float = 0.03,
    ):
        super().__init__(spark, folder)
        schema = "window_end long, n_arrivals long, estimation long"
        self._table = UpsertTable(spark, f"{folder}/result", schema, ["window_end"])
        self._windows = windows
        self._estimation = estimate_distinct_count("user_id", relative_error).alias(
            "estimation"
        )

    def result(self) -> DataFrame:
        return with_window_end_timestamp(self._table.read())

    def _prepare(self, stream: DataFrame) -> DataFrame:
        windowed_arrivals = self._windows.attendance(
            filter_valid_arrivals(stream), "received_at"
        )
        n_arrivals = count("*").alias("n_arrivals")
        return windowed_arrivals.groupBy("window_end").agg(n_arrivals, self._estimation)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch, batch_id)
