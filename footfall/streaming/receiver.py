"""Assign sequence numbers to raw user ID lines and log every interval, including empty ones."""

import threading
import time
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from footfall.functions.times import interval_end
from footfall.operators.cleaning import filter_valid_arrivals
from footfall.operators.ranking import add_row_number
from footfall.sources.versioned import CsvLog
from footfall.streaming.base import ForeachBatchJob


class ReceiverLog(ForeachBatchJob):
    """Number the lines of a `line_stream` from 1 in delivery order, and log them by interval.

    An empty interval gets one row with a null `user_id` and the last assigned number. The clock
    follows `received_at`. While the source is idle, it keeps advancing for up to `silent_intervals`
    intervals after the last line's interval. Any further empty intervals are backfilled when the
    next line arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: int = 10,
        silent_intervals: int = 6,
    ):
        super().__init__(spark, folder)
        schema = (
            "arrival_no long, batch_end timestamp, user_id string, received_micros long"
        )
        self.log = CsvLog(spark, f"{folder}/log", schema)
        self._seconds = seconds
        self._silent_intervals = silent_intervals
        self._last_heard = time.monotonic()
        # Micro-batches and clock ticks write to the log from different threads.
        self._writing = threading.Lock()

    def result(self) -> DataFrame:
        return self.log.read_all().select("batch_end", "arrival_no", "user_id")

    def arrivals(self) -> DataFrame:
        """Return the log as a stream of arrivals that a job can replay after a crash.

        The end of an empty interval is emitted as a heartbeat: a row with null `seq` and `user_id`.
        """
        return self.log.stream().select(
            when(isnotnull("user_id"), col("arrival_no")).alias("seq"),
            coalesce(timestamp_micros("received_micros"), "batch_end").alias(
                "received_at"
            ),
            lit(None).cast("timestamp").alias("sent_at"),
            "user_id",
        )

    def tick(self) -> None:
        self.pass_time(time.monotonic() - self._last_heard)

    def close(self) -> Self:
        """Advance the clock to its idle limit and log the remaining empty intervals."""
        return self.pass_time((self._silent_intervals + 1) * self._seconds)

    def pass_time(self, seconds: float) -> Self:
        """Log the empty intervals that end within `seconds` after the last line was received."""
        with self._writing:
            state = self.log.notes(self.log.latest_version())
            if state:
                max_interval = (
                    state["clock"] // self._seconds + 1 + self._silent_intervals
                )
                through = self._seconds * min(
                    max_interval, int(state["clock"] + seconds) // self._seconds
                )
                if through > state["through"]:
                    empty_intervals = self._intervals(state["through"], through)
                    rows = empty_intervals.withColumn(
                        "arrival_no", lit(state["n_arrivals"])
                    )
                    self._append(rows, state | {"through": through})
        return self

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_arrivals(stream).select(
            "delivery", "received_at", "user_id"
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        with self._writing:
            state = self.log.notes(self.log.latest_version())
            if batch_id <= state.get("batch_id", -1):
                return
            n_before = state.get("n_arrivals", 0)
            indexed = batch.withColumn("position", monotonically_increasing_id())
            lines = add_row_number(indexed, ["delivery", "position"], "number").select(
                (col("number") + n_before).alias("arrival_no"),
                interval_end(col("received_at"), self._seconds).alias("end"),
                "user_id",
                unix_micros("received_at").alias("received_micros"),
            )
            n_lines, first_end, last_end, max_micros = lines.agg(
                count("*"), F.min("end"), F.max("end"), F.max("received_micros")
            ).first()
            if not n_lines:
                return
            logged_through = state.get("through", first_end)
            empty_intervals = self._silences(
                lines, self._intervals(logged_through, last_end), n_before
            )
            clock = max(
                max_micros // 1_000_000, state.get("clock", first_end - self._seconds)
            )
            progress = {
                "n_arrivals": n_before + n_lines,
                "through": max(logged_through, last_end),
            }
            rows = lines.unionByName(empty_intervals, allowMissingColumns=True)
            self._append(rows, progress | {"batch_id": batch_id, "clock": clock})
            self._last_heard = time.monotonic()

    def _intervals(self, after: int, through: int) -> DataFrame:
        return self.spark.range(after + self._seconds, through + 1, self._seconds).toDF(
            "end"
        )

    def _silences(
        self, lines: DataFrame, intervals: DataFrame, n_before: int
    ) -> DataFrame:
        """Return the empty intervals, each with the cumulative line count up to that interval."""
        indicators = lines.select("end", lit(1).alias("n")).union(
            intervals.withColumn("n", lit(0))
        )
        counts = indicators.groupBy("end").agg(F.sum("n").alias("n"))
        empty_intervals = add_row_number(
            counts, ["end"], "place", {"so_far": "n"}
        ).filter("n = 0")
        return empty_intervals.select(
            "end", (col("so_far") + n_before).alias("arrival_no")
        )

    def _append(self, rows: DataFrame, state: dict[str, int]) -> None:
        rows = rows.withColumn("batch_end", timestamp_seconds("end"))
        rows = rows.unionByName(self.log.read(-1), allowMissingColumns=True)
        self.log.write(rows, self.log.latest_version() + 1, state)
