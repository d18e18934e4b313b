"""Per-document sum aggregation for when many tasks each hold partial sums for most documents.

One row per partial sum would shuffle documents x tasks rows, so they are packed into messages.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import assign_buckets, rebatch_columns, mix64
from footfall.llm.exchange import Batches, Exchange, ReceivedMessages, contents

# An id column followed by any number of value columns.
PartialSums = list[np.ndarray]

# Message kind that identifies partial sums.
SUMS_MESSAGE_KIND = -100
# Number of partial sums that a task aggregates per batch.
_PARTIAL_SUMS_PER_BATCH = 1 << 20


def create_reducer_exchange(n_senders: int) -> Exchange:
    """Create the exchange to the reducer slots. Partial sums are far fewer than the input items."""
    return Exchange(math.ceil(n_senders / 8))


def sum_by_id(*partial_sums: PartialSums) -> PartialSums:
    """Sum the value columns by id across all inputs, returning one row per id, sorted by id."""
    ids, *values = (np.concatenate(column) for column in zip(*partial_sums))
    group_idx, ids = pd.factorize(ids, sort=True)
    return [
        ids,
        *(
            np.bincount(group_idx, v).astype(np.result_type(v, np.int64))
            for v in values
        ),
    ]


def send_sums(exchange: Exchange, sums: PartialSums) -> pa.RecordBatch:
    return exchange.send(
        SUMS_MESSAGE_KIND, assign_buckets(mix64(sums[0]), exchange.n_slots), sums
    )


def totals(exchange: Exchange, messages_df: DataFrame, values_ddl: str) -> DataFrame:
    """Sum the `send_sums` messages by `id`. Columns in `values_ddl` must be longs or doubles."""
    schema = StructType.fromDDL(f"id long, {values_ddl}")
    reduce_fn = partial(_reduce_partial_sums, to_arrow_schema(schema))
    partial_sums_df = exchange.deliver(
        messages_df.where(col("kind") == SUMS_MESSAGE_KIND), reduce_fn, schema.toDDL()
    )
    return partial_sums_df.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in schema.names[1:])
    )


def _reduce_partial_sums(
    schema: pa.Schema, slot: int, received: ReceivedMessages
) -> Batches:
    for batch in rebatch_columns(
        (contents(payload) for _, payload in received), _PARTIAL_SUMS_PER_BATCH
    ):
        typed_columns = [
            column.view(dtype.to_pandas_dtype())
            for column, dtype in zip(batch, schema.types)
        ]
        yield pa.record_batch(sum_by_id(typed_columns), schema)
