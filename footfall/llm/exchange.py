"""Two shuffle strategies for co-locating related records: packed messages and tiles.

A corpus has far more words than Spark could shuffle as individual rows. Each task therefore packs
all of its records for one logical partition (a slot) into a single compressed row (a message).

A task that is retried after executor loss must produce identical messages, because some receivers
have already fetched theirs. Every sender therefore reads its input in a deterministic order.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    crc32,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from footfall.llm.arrays import (
    rebatch_columns,
    group_by,
    pack_groups,
    runs,
    unpack_arrays,
)
from footfall.operators.joins import SideTable, repartition_for_compute
from footfall.session import get_parallelism
from footfall.workspace import materialize

Batches = Iterator[pa.RecordBatch]
ReceivedMessages = Iterator[tuple[int, bytes]]

# Maximum number of messages that one batch of records is split into.
FAN_OUT = 512
# Number of records that a forwarding slot buffers before repartitioning them.
FORWARDED_ITEMS = 500_000

PARCEL = "slot int, kind int, payload binary"
_PARCEL_TYPE = pa.struct(
    {"slot": pa.int32(), "kind": pa.int32(), "payload": pa.binary()}
)
_TILE = ["key", "left_band", "right_band"]
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark delete the upstream shuffle files immediately.

    Messages are written without Parquet compression: their payloads are already compressed, so the
    codec would only hold large native buffers.
    """
    options = {"compression": "none"} if "payload" in rows.columns else {}
    conf = rows.sparkSession.conf
    previous_value = conf.get(_DROP_SHUFFLE_FILES)
    conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        return materialize(rows, **options)
    finally:
        conf.set(_DROP_SHUFFLE_FILES, previous_value)


def with_deterministic_order(rows: DataFrame) -> DataFrame:
    """Return `rows` in an order that is identical across task attempts.

    File scans are already deterministic, whereas shuffle output depends on fetch order.
    """
    plan = rows._jdf.queryExecution().simpleString()
    is_scan = "FileScan" in plan and "Exchange" not in plan
    return rows if is_scan else rows.sortWithinPartitions(*rows.columns)


def slot_count(spark: SparkSession, amount: float, per_slot: int) -> int:
    """Return the number of slots needed to split `amount` into at most `per_slot` each.

    More slots may be used to saturate the cluster, provided each gets an eighth of `per_slot`.
    """
    useful_parallelism = min(get_parallelism(spark), math.ceil(8 * amount / per_slot))
    return max(1, useful_parallelism, math.ceil(amount / per_slot))


def to_message_batch(rows: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), _PARCEL_TYPE))


def contents(payload: bytes) -> list[np.ndarray]:
    """Decode the data columns of a message created by `Exchange.send`."""
    return _open(payload)[:-1]


def _open(payload: bytes) -> list[np.ndarray]:
    deltas, *other_columns = unpack_arrays(payload)
    return [np.cumsum(deltas), *other_columns]


def _forward_messages(
    onward: "Exchange", first_slot: int, received: ReceivedMessages
) -> Batches:
    for kind, messages in groupby(received, itemgetter(0)):
        for *columns, slot_offsets in rebatch_columns(
            (_open(payload) for _, payload in messages), FORWARDED_ITEMS
        ):
            yield onward.send(kind, first_slot + slot_offsets, columns)


@dataclass(frozen=True)
class Exchange:
    """Routes messages to `n_slots` slots. Each task processes `per_task` slots sequentially.

    With all-to-all routing, messages would become smaller and more numerous as the data grows.
    Above `FAN_OUT` slots, a message is therefore addressed to a span of slots. One slot in the span
    merges it with other messages and forwards the records to narrower spans, one hop at a time.
    """

    n_slots: int
    per_task: int = 1
    hop: int = 0

    @property
    def span(self) -> int:
        """Number of slots that share an address on this hop; 1 on the final hop."""
        n_hops = max(1, math.ceil(math.log(self.n_slots, FAN_OUT)))
        return math.ceil(self.n_slots ** (1 / n_hops)) ** (n_hops - 1 - self.hop)

    def send(
        self, kind: int, slots: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack rows of 64-bit columns into messages that route each row to its slot.

        The first column is delta-encoded, so it compresses well if it is mostly ascending.
        """
        addresses = slots // self.span
        unique_addresses, order, bounds = group_by(addresses)
        first_column = columns[0].view(np.int64)[order]
        deltas = np.diff(first_column, prepend=0)
        deltas[bounds[:-1]] = first_column[bounds[:-1]]
        other_columns = [
            (column, order) for column in (*columns[1:], slots - addresses * self.span)
        ]
        payloads = pack_groups(
            [(deltas, np.arange(len(deltas))), *other_columns], bounds
        )
        return to_message_batch(
            (address * self.span, kind, payload)
            for address, payload in zip(unique_addresses, payloads)
        )

    def deliver(
        self,
        messages_df: DataFrame,
        receive: Callable[[int, ReceivedMessages], Iterator],
        schema: str,
        *,
        only: range | None = None,
        waiting: DataFrame | None = None,
        finish: Callable[[Iterator], Batches] = iter,
        forward: Callable[
            ["Exchange", int, ReceivedMessages], Batches
        ] = _forward_messages,
    ) -> DataFrame:
        """Shuffle messages and call `receive` with the (kind, payload) pairs of each non-empty slot.

        Each slot's messages are streamed by kind, then in a deterministic order. Slots outside
        `only` are skipped. `waiting` holds messages already addressed to their final slot. `finish`
        converts the combined output of a task's slots to record batches, if conversion is needed.
        Messages that were not created by `send` require a custom `forward` function.
        """
        span = self.span
        only = only or range(self.n_slots)
        if span == 1:
            all_messages_df = (
                messages_df if waiting is None else messages_df.unionByName(waiting)
            )
            return self._hand_over(all_messages_df, only, receive, finish, schema)

        next_hop = replace(self, hop=self.hop + 1)
        slot = col("slot")
        forwarding_slot = slot + crc32("payload") % least(
            lit(span), self.n_slots - slot
        )
        forwarded_df = self._hand_over(
            messages_df.withColumn("slot", forwarding_slot),
            range(
                only.start - only.start % span,
                min(self.n_slots, only.stop + -only.stop % span),
            ),
            lambda slot_id, received: forward(
                next_hop, slot_id - slot_id % span, received
            ),
            iter,
            PARCEL,
        )
        last_hop_kwargs = {"only": only, "waiting": waiting, "finish": finish}
        return next_hop.deliver(
            forwarded_df, receive, schema, forward=forward, **last_hop_kwargs
        )

    def _hand_over(
        self,
        messages_df: DataFrame,
        slots: range,
        receive: Callable,
        finish: Callable,
        schema: str,
    ) -> DataFrame:
        def dispatch_messages(batches: Batches) -> Iterator:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for slot, slot_rows in groupby(rows, itemgetter(0)):
                yield from receive(slot, (row[1:] for row in slot_rows))

        partition_id = ((col("slot") - slots.start) / self.per_task).cast("int")
        return (
            messages_df.select("slot", "kind", "payload")
            .filter(col("slot").between(slots.start, slots.stop - 1))
            .repartitionById(math.ceil(len(slots) / self.per_task), partition_id)
            # Sort by a hash, since sorting by the payload would copy it for every comparison.
            .withColumn("digest", xxhash64("payload"))
            .sortWithinPartitions("slot", "kind", "digest")
            .drop("digest")
            .mapInArrow(lambda batches: finish(dispatch_messages(batches)), schema)
        )


def replicate_into_tiles(
    left_df: DataFrame, right_df: DataFrame, weight: Column, max_weight: int
) -> DataFrame:
    """Replicate rows so that each left/right pair with the same `key` shares exactly one tile.

    Both inputs must have the same columns, including `key` and `id`. Each side of a tile is limited
    to roughly `max_weight`: skewed keys are split into bands by the hash of `id`. Adds the columns
    `is_left`, `left_band` and `right_band`.
    """
    is_left = col("is_left")
    combined_df = left_df.withColumn("is_left", lit(True)).unionByName(
        right_df.withColumn("is_left", lit(False))
    )
    band_counts = [
        ceil(F.sum(when(side, weight)) / max_weight) for side in (is_left, ~is_left)
    ]
    band_counts_df = combined_df.groupBy("key").agg(
        band_counts[0].alias("n_left"), band_counts[1].alias("n_right")
    )
    skewed_keys = SideTable.of(band_counts_df.filter("n_left > 1 OR n_right > 1"))

    n_left, n_right = (greatest(name, lit(1)) for name in ("n_left", "n_right"))
    row_band = pmod(xxhash64("id"), when(is_left, n_left).otherwise(n_right))
    opposite_bands = sequence(lit(0), when(is_left, n_right).otherwise(n_left) - 1)
    return (
        skewed_keys.attach(combined_df, "key")
        .select(
            *combined_df.columns,
            row_band.alias("own"),
            explode(opposite_bands).alias("other"),
        )
        .select(
            *combined_df.columns,
            expr("if(is_left, own, other) AS left_band"),
            expr("if(is_left, other, own) AS right_band"),
        )
    )


def map_tiles(
    tiles_df: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Apply `compare` to record batches that contain only complete tiles.

    Its second argument has one `start, middle, end` row for each tile with rows on both sides. The
    left rows are `start:middle` and the right rows are `middle:end`.
    """

    def align_batches_to_tiles(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = runs(*(batch[name].to_numpy() for name in _TILE))[0][-1]
            pending = [batch[last_tile_start:]]
            yield batch[:last_tile_start]
        yield from pending

    def compare_tiles(batches: Batches) -> Batches:
        for batch in align_batches_to_tiles(batches):
            starts, sizes = runs(*(batch[name].to_numpy() for name in _TILE))
            n_left = np.add.reduceat(
                batch["is_left"].cast(pa.int64()).to_numpy(), starts
            )
            bounds = np.column_stack([starts, starts + n_left, starts + sizes])
            bounds = bounds[(n_left > 0) & (n_left < sizes)]
            if len(bounds):
                yield from compare(batch, bounds)

    sorted_df = repartition_for_compute(tiles_df, *_TILE).sortWithinPartitions(
        *_TILE, desc("is_left")
    )
    return sorted_df.mapInArrow(compare_tiles, schema)
