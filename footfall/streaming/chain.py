"""Multi-stage jobs for sequences of stateful operators that cannot run in a single query.

Each stage is a streaming query with its own state store. It writes each batch's changes to a log,
which the next stage reads as a stream. All stages run concurrently so that their state stays
loaded, and a first-stage batch completes only after its changes have propagated to the last stage.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sources.versioned import UpsertTable, VersionedTable
from footfall.streaming.base import ForeachBatchJob, StreamJob

Step = Callable[[DataFrame], DataFrame]

# How often a downstream stage polls the upstream log for new entries.
POLL_INTERVAL = "100 milliseconds"


class Stage(ForeachBatchJob):
    """Apply `stream_transform` to the stream, then `batch_transform` to each resulting batch.

    Results are written to `output`.
    """

    _uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        stream_transform: Step,
        batch_transform: Step,
        key: Sequence[str] = (),
        mode: str = "update",
    ):
        """If `key` is given, the output is an upsert table instead of an append-only log."""
        super().__init__(spark, folder)
        table_args = spark, f"{folder}/output", schema
        self.output = (
            UpsertTable(*table_args, key) if key else VersionedTable(*table_args)
        )
        self.after_batch: Callable[[], None] = lambda: None
        self._write = self.output.upsert if key else self.output.write
        self._prepare = stream_transform
        self._per_batch = batch_transform
        self._mode = mode

    def result(self) -> DataFrame:
        return self.output.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self._write(self._per_batch(batch), batch_id)
        self.after_batch()


class RunningChain:
    """A handle for monitoring and stopping all queries of a running chain together."""

    def __init__(self, stages: Sequence[Stage], first_writer: DataStreamWriter):
        self.queries: list[StreamingQuery] = []
        with ExitStack() as stack:
            for upstream, stage in pairwise(stages):
                self.queries.append(
                    stage.start(upstream.output.stream(), POLL_INTERVAL)
                )
                stack.callback(self.queries[-1].stop)
            self._later = list(self.queries)
            stages[0].after_batch = self.drain
            self.queries.insert(0, first_writer.start())
            stack.callback(self.queries[0].stop)
            self.stop = stack.pop_all().close
        self.awaitTermination = self.queries[0].awaitTermination

    def drain(self) -> None:
        """Block until the downstream stages have processed all output of the first stage."""
        for query in self._later:
            # Call twice: the first call may return on a poll that started before the latest write.
            query.processAllAvailable()
            query.processAllAvailable()


class ChainedJob(StreamJob):
    """A pipeline of stages whose result is the output of the last stage."""

    def __init__(self, spark: SparkSession, folder: str, stages: Sequence[Stage]):
        super().__init__(spark, folder)
        self.stages = stages

    def start(self, stream: DataFrame, interval: str = "10 seconds") -> RunningChain:
        first_writer = self._checkpointed(stream).trigger(processingTime=interval)
        return RunningChain(self.stages, first_writer)

    def catch_up(self, stream: DataFrame) -> Self:
        chain = RunningChain(
            self.stages, self._checkpointed(stream).trigger(availableNow=True)
        )
        try:
            chain.awaitTermination()
            chain.drain()
        finally:
            chain.stop()
        return self

    def result(self) -> DataFrame:
        return self.stages[-1].result()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.stages[0]._writer(stream)
