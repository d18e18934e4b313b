"""Bloom filter jobs over a stream of arrivals, which must be delivered in arrival order."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.operators.cleaning import (
    filter_arrivals_and_heartbeats,
    filter_valid_arrivals,
)
from footfall.operators.sketches import ARRIVAL_ORDER
from footfall.operators.sketches.bloom import (
    FixedBloomFilter,
    compute_cumulative_fpr,
    tallies,
)
from footfall.session import get_parallelism
from footfall.sources.versioned import CsvLog, VersionedTable
from footfall.streaming.base import IntervalLogJob, StreamJob


class FalsePositiveLog(IntervalLogJob):
    """Log the Bloom filter's cumulative false positive rate as `Time,FPR` every `seconds`.

    The rate is the fraction of all new IDs that the filter reported as already seen.
    """

    _uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bloom: FixedBloomFilter = FixedBloomFilter(),
        seconds: int = 10,
    ):
        super().__init__(spark, folder)
        self.log = CsvLog(spark, f"{folder}/log", "Time timestamp, FPR double")
        self._bloom = bloom
        self._seconds = seconds
        # Each state version has one row per set bit and one row per interval in its batch.
        bit_fields = "bit_no int, received_at timestamp, seq long"
        rate_fields = (
            "window_end long, n_new long, n_told long, fpr double, is_last boolean"
        )
        self._state = VersionedTable(
            spark, f"{folder}/state", f"{rate_fields}, {bit_fields}"
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Union the arrivals with exact running counts per ID, the ground truth for the filter."""
        arrivals = filter_arrivals_and_heartbeats(stream)
        totals = (
            filter_valid_arrivals(arrivals)
            .groupBy("user_id")
            .agg(count("*").alias("n_ever"))
        )
        return arrivals.unionByName(totals, allowMissingColumns=True)

    def _condense(self, batch: DataFrame) -> DataFrame:
        """Return one row per ID, with `is_new` set if all its arrivals so far are in this batch."""
        first_arrival = F.min(when(isnull("n_ever"), struct(*ARRIVAL_ORDER))).alias(
            "first"
        )
        is_new = F.max("n_ever").eqNullSafe(count("received_at")).alias("is_new")
        last_received_at = F.max("received_at").alias("last_received_at")
        users = batch.groupBy("user_id").agg(first_arrival, last_received_at, is_new)
        return users.select("user_id", "first.*", "last_received_at", "is_new")

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        prev_state = self._state.read(batch_id - 1)
        old_bits = prev_state.where(isnotnull("bit_no")).select(
            "bit_no", *ARRIVAL_ORDER
        )
        new_bits = self._bloom.first_setters(batch.where("is_new")).join(
            old_bits, "bit_no", "anti"
        )
        counts = tallies(batch, new_bits, self._seconds)
        # The open interval holds the running totals, and late IDs are counted in it.
        open_interval = prev_state.where("is_last").select(*counts.columns)
        open_end = open_interval.select("window_end").scalar()
        counts = counts.withColumn(
            "window_end", greatest("window_end", open_end)
        ).union(open_interval)
        rates = compute_cumulative_fpr(counts, self._seconds)
        bits = old_bits.union(new_bits)
        self._state.write(rates.unionByName(bits, allowMissingColumns=True), batch_id)
        self.log.write(
            _log_rows(self._state.read(batch_id).where("NOT is_last")), batch_id
        )

    def _open_rows(self) -> DataFrame:
        return _log_rows(self._state.read().where("is_last"))


def _log_rows(rates: DataFrame) -> DataFrame:
    return rates.select(timestamp_seconds("window_end"), "fpr").toDF("Time", "FPR")


class NewUsersFilter(StreamJob):
    """Deduplicate arrivals by user ID, keeping the first, with about two bytes of state per ID.

    IDs are hash-partitioned into shards in the state store, each a scalable Bloom filter. Fewer
    than 0.4% of new IDs are dropped as false positives, even far beyond `expected_users`.
    """

    IDS_PER_SHARD = 100_000
    MIN_CAPACITY = 1024

    def __init__(
        self, spark: SparkSession, folder: str, expected_users: int = 1_000_000
    ):
        super().__init__(spark, folder)
        self._expected_users = expected_users
        self._output = f"{folder}/new_users"

    def result(self) -> DataFrame:
        schema = "user_id string, seq long, received_at timestamp"
        return self.spark.read.schema(schema).parquet(self._output)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        n_shards, capacity = self._layout()
        hashed = filter_valid_arrivals(stream).select(
            "user_id",
            "seq",
            unix_micros("received_at").alias("micros"),
            pmod(xxhash64("user_id"), lit(n_shards)).alias("shard"),
            xxhash64(lit(1), "user_id").alias("start"),
            xxhash64(lit(2), "user_id").alias("stride"),
        )
        # Deduplicate map-side before the shuffle so that a hot key does not skew its shard.
        deduped = hashed.mapInPandas(
            lambda frames: map(_first_arrivals, frames), hashed.schema
        )
        new_users = deduped.groupBy("shard").applyInPandasWithState(
            partial(_emit_new_users, capacity),
            "user_id string, seq long, micros long",
            "room long, layers array<binary>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        rows = new_users.select(
            "user_id", "seq", timestamp_micros("micros").alias("received_at")
        )
        return rows.writeStream.format("parquet").option("path", self._output)

    def _layout(self) -> tuple[int, int]:
        """Return the shard count and initial shard capacity, both fixed on the job's first run."""
        min_shards = math.ceil(self._expected_users / self.IDS_PER_SHARD)
        n_shards = max(min_shards, get_parallelism(self.spark))
        capacity = max(self.MIN_CAPACITY, math.ceil(self._expected_users / n_shards))
        layout = VersionedTable(
            self.spark, f"{self.folder}/layout", "n_shards long, capacity long"
        )
        initial_layout = self.spark.range(1).select(lit(n_shards), lit(capacity))
        layout.write(initial_layout.toDF(*layout.schema.names), 0)
        return tuple(layout.read().first())


def _first_arrivals(arrivals: pd.DataFrame) -> pd.DataFrame:
    return arrivals.sort_values(["micros", "seq"]).drop_duplicates(["start", "stride"])


def _emit_new_users(
    capacity: int, shard: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bloom = ScalableBloomFilter(capacity, *(state.get if state.exists else ()))
    new_users = None
    for frame in frames:
        unseen = frame[~bloom.contains(frame[["start", "stride"]].to_numpy())]
        new_users = _first_arrivals(pd.concat([new_users, unseen]))
    bloom.add(new_users[["start", "stride"]].to_numpy())
    state.update((bloom.room, bloom.layers))
    yield new_users[["user_id", "seq", "micros"]]


@dataclass
class ScalableBloomFilter:
    """A scalable Bloom filter (Almeida et al. 2007) for one shard.

    Each key is a row of two 64-bit hashes. Each layer has twice the capacity and half the false
    positive rate of the previous one, so the overall rate is less than twice that of the first
    layer. `room` is the remaining capacity of the last layer.
    """

    capacity: int
    room: int = 0
    layers: list[bytes] = field(default_factory=list)

    FIRST_LAYER_HASHES = 9

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), dtype=bool)
        for layer_idx in range(len(self.layers)):
            found |= self._bits(layer_idx)[self._positions(layer_idx, keys)].all(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        while len(keys):
            if self.room == 0:
                self.room = self.capacity << len(self.layers)
                n_hashes = self.FIRST_LAYER_HASHES + len(self.layers)
                self.layers.append(
                    bytes(math.ceil(self.room * n_hashes / math.log(2) / 8))
                )
            chunk, keys = keys[: self.room], keys[self.room :]
            layer_idx = len(self.layers) - 1
            bits = self._bits(layer_idx)
            bits[self._positions(layer_idx, chunk)] = 1
            self.layers[layer_idx] = np.packbits(bits).tobytes()
            self.room -= len(chunk)

    def _bits(self, layer_idx: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.layers[layer_idx], dtype=np.uint8))

    def _positions(self, layer_idx: int, keys: np.ndarray) -> np.ndarray:
        start, stride = np.hsplit(keys.astype(np.uint64), 2)
        hashes = start + stride * np.arange(
            self.FIRST_LAYER_HASHES + layer_idx, dtype=np.uint64
        )
        return hashes % np.uint64(8 * len(self.layers[layer_idx]))
