"""Base classes for streaming jobs.

Per-key state is kept in Spark's state store. Global state, such as a Bloom filter or a reservoir,
is kept in tables versioned by batch ID: batch n reads version n - 1 and writes version n, which
makes batch retries idempotent.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sources.versioned import VersionedTable
from footfall.workspace import materialize, scratch_scope


class StreamJob(ABC):
    """A streaming query with its checkpoint, state and output under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str = "10 seconds") -> StreamingQuery:
        """Process `stream` every `interval` until the returned query is stopped."""
        return self._checkpointed(stream).trigger(processingTime=interval).start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all data that has arrived in `stream` since the last run, then stop."""
        self._checkpointed(stream).trigger(availableNow=True).start().awaitTermination()
        return self

    def tick(self) -> None:
        """Run time-based work. Called on a running job even when the source is idle."""

    def close(self) -> Self:
        """Signal that the stream has permanently ended. Most jobs have nothing to flush."""
        return self

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter: ...

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        return self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )


class ForeachBatchJob(StreamJob):
    """A job that updates its own tables after every micro-batch."""

    # A batch produced by a stateful operator must be read exactly once, and its session has
    # adaptive query execution disabled. Jobs that set this flag get a materialized copy instead.
    _uses_state_store = False
    _mode = "update"

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the query. Aggregations emit only the updated groups."""
        return stream

    def _condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to the data that `_update` needs."""
        return batch

    @abstractmethod
    def _update(self, batch: DataFrame, batch_id: int) -> None: ...

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                rows = self._condense(batch)
                if self._uses_state_store:
                    rows = materialize(rows, into=self.spark)
                self._update(rows, batch_id)

        return (
            self._prepare(stream)
            .writeStream.outputMode(self._mode)
            .foreachBatch(process_batch)
        )


class IntervalLogJob(ForeachBatchJob):
    """A job that logs each time interval once, after a later arrival or heartbeat closes it."""

    log: VersionedTable
    _state: VersionedTable

    def close(self) -> Self:
        """Signal that the stream has permanently ended, and flush the open intervals to the log."""
        self.log.write(self._open_rows(), self._state.latest_version() + 1)
        return self

    def result(self) -> DataFrame:
        """Return the logged intervals plus partial results for those still open."""
        logged = self.log.read_all()
        return logged if self._is_closed() else logged.union(self._open_rows())

    @abstractmethod
    def _open_rows(self) -> DataFrame: ...

    def _is_closed(self) -> bool:
        return self.log.latest_version() > self._state.latest_version()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if self._is_closed():
            raise RuntimeError(
                f"the log in {self.folder} was closed and takes no more input"
            )
        return super()._writer(stream)
