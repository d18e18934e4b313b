"""Pack examples into training sequences subject to three simultaneous limits.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder
2011). A chunk's demand vector is its token count, one segment and its loss token count. Each
sequence is filled greedily: among the chunks that fit, it takes the one whose demand has the
largest weighted dot product with the remaining capacity.
"""

import math
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    replace,
    rpad,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from footfall.llm.exchange import materialize_and_clean_shuffle
from footfall.llm.rows import pack_row_struct, column, unpack_row_struct
from footfall.llm.tokenizing import ID_BYTES
from footfall.operators.joins import repartition_for_compute

# Chunks are hash-partitioned into pools of about this size, and each pool is packed independently.
POOL_PIECES = 2048


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def split_into_chunks(
    examples: DataFrame,
    limits: SequenceLimits,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
    mask_col: str | None = None,
) -> DataFrame:
    """Split the output of `tokenize` into chunks that fit a sequence; examples that fit stay whole.

    Each chunk has its example's id and `example_tokens`, plus its own `start`, `length`,
    `loss_tokens` and `token_ids`. With `mask_col` it also has a `loss_mask`; otherwise all tokens
    count toward the loss. Null or short masks are padded with ones.

    Every token belongs to exactly one chunk, regardless of example length. Null or empty token ids
    produce no chunks. Duplicate rows and rows with a null id are processed normally. Other columns
    are dropped.
    """
    input_cols = {"ids": column(ids_col)}
    if mask_col:
        mask = coalesce(column(mask_col), lit(b""))
        input_cols["mask"] = rpad(mask, _count_token_ids(column(ids_col)), lit(b"\1"))
    rows = pack_row_struct(examples, [id_col], **input_cols)

    n_tokens = _count_token_ids(col("ids"))
    n_loss_tokens = _count_loss_tokens(col("mask")) if mask_col else n_tokens
    chunk_size = when(n_loss_tokens <= limits.loss_tokens, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    starts = when(n_tokens > 0, sequence(lit(0), n_tokens - 1, "step"))
    start = col("start")
    length = least("step", n_tokens - col("start"))
    metadata_cols = {
        "start": start,
        "length": length,
        "example_tokens": n_tokens,
        "loss_tokens": length,
    }
    payload_cols = {
        "token_ids": substring("ids", start * ID_BYTES + 1, length * ID_BYTES)
    }
    if mask_col:
        payload_cols["loss_mask"] = substring("mask", start + 1, length)
        metadata_cols["loss_tokens"] = _count_loss_tokens(payload_cols["loss_mask"])
    return unpack_row_struct(
        rows.withColumn("step", chunk_size)
        .withColumn("start", explode(starts))
        .select(
            "row",
            *(value.cast("long").alias(name) for name, value in metadata_cols.items()),
            *(value.alias(name) for name, value in payload_cols.items()),
        )
    )


def assign_chunks_to_sequences(chunks: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    `chunks` must have `length` and `loss_tokens` columns, where null counts as 0. A chunk that
    exceeds the limits raises an error. All input columns are preserved, except that existing
    `sequence_id` and `offset` columns are overwritten. Ties between chunks go to the earlier row.
    Empty input gives empty output.
    """
    demand_cols = {
        name: coalesce(name, lit(0)).cast("long") for name in ("length", "loss_tokens")
    }
    rows = materialize_and_clean_shuffle(
        pack_row_struct(
            chunks, chunks.columns, **demand_cols, no=monotonically_increasing_id()
        )
    )
    n_pools = max(1, math.ceil(rows.count() / POOL_PIECES))
    pooled_df = repartition_for_compute(
        rows.withColumn("pool", pmod(xxhash64("no"), lit(n_pools))), "pool"
    )
    assignment_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    pack_pool = partial(_pack_pool, np.array(astuple(limits)), n_pools)
    assigned_df = pooled_df.groupBy("pool").applyInArrow(
        lambda key, pool: pack_pool(key[0].as_py(), pool),
        StructType([rows.schema["row"], *assignment_fields]),
    )
    return unpack_row_struct(assigned_df)


def assemble_sequences(
    assigned_df: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Concatenate the assigned chunks into one row per `sequence_id`.

    Each row has `segment_lengths`, `n_tokens`, `loss_tokens` and `token_ids`. The token ids, and
    the `loss_mask` if present, are padded to the token limit unless `n_tokens` is a power of two.
    """
    pad_values = {"token_ids": pad_id.to_bytes(ID_BYTES, "little"), "loss_mask": b"\0"}
    pad_values = {
        name: pad for name, pad in pad_values.items() if name in assigned_df.columns
    }
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "length", *pad_values))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
        F.sum("loss_tokens").alias("loss_tokens"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        limits.tokens
    )

    def concat_and_pad(name: str, pad: bytes) -> Column:
        concatenated = aggregate(
            f"pieces.{name}", lit(b""), lambda acc, x: concat(acc, x)
        )
        return rpad(
            concatenated, (padded_length * len(pad)).cast("int"), lit(pad)
        ).alias(name)

    return sequences_df.select(
        "sequence_id",
        col("pieces.length").alias("segment_lengths"),
        "n_tokens",
        "loss_tokens",
        *(concat_and_pad(name, pad) for name, pad in pad_values.items()),
    )


def _count_token_ids(ids: Column) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("int")


def _count_loss_tokens(mask: Column) -> Column:
    return octet_length(replace(mask.cast("string"), lit("\0")))


def _pack_pool(
    capacity: np.ndarray, n_pools: int, pool_no: int, pool: pa.Table
) -> pa.Table:
    pool = pool.sort_by("no")
    lengths = pool["length"].to_numpy()
    demand = np.stack([lengths, np.ones(len(pool)), pool["loss_tokens"].to_numpy()])
    if (demand > capacity[:, None]).any():
        raise ValueError(
            "a piece exceeds the limits; cut the examples with the same limits"
        )
    # Normalize each dimension by its limit, and give scarcer dimensions more weight.
    weights = demand.mean(axis=1) / capacity.astype(float) ** 3

    sequence_indices, offsets = np.zeros((2, len(pool)), np.int64)
    unassigned = np.ones(len(pool), bool)
    current_seq, remaining = 0, capacity
    for _ in range(len(pool)):
        fits = unassigned & (demand <= remaining[:, None]).all(axis=0)
        if not fits.any():
            current_seq = current_seq + 1
            remaining = capacity
            fits = unassigned
        best = np.where(fits, (weights * remaining) @ demand, -1).argmax()
        sequence_indices[best], offsets[best], unassigned[best] = (
            current_seq,
            capacity[0] - remaining[0],
            False,
        )
        remaining = remaining - demand[:, best]
    sequence_ids = sequence_indices * n_pools + pool_no
    return pa.table(
        {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
