"""Apply a Python function to the texts of a DataFrame in size-bounded Arrow batches.

Operators list their passthrough columns in `keep`. These are packed into one struct, `row`, so
their names cannot collide with the operator's own columns. In the result, an output column
replaces a passthrough column of the same name.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from footfall.llm.arrays import slice_by_weight

Built = TypeVar("Built")

# Approximate bytes of text per batch. A longer text gets a batch of its own.
MAX_BATCH_BYTES = 1 << 20
# Per-row overhead, so that empty texts also count towards the batch size.
_ROW_BYTES = 32
# Sentinel for a null id inside tasks.
NULL_ID = -(1 << 63)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def coerce_text(name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def coerce_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(column(name).cast("binary"), lit(b""))


def coerce_id(name: str) -> Column:
    """Cast an id column to long, replacing null with `NULL_ID`."""
    return coalesce(column(name).cast("long"), lit(NULL_ID))


def total_bytes(df: DataFrame, name: str = "text") -> int:
    return df.agg(F.sum(octet_length(name))).first()[0] or 0


def pack_row_struct(df: DataFrame, keep: Sequence[str], **inputs: Column) -> DataFrame:
    """Pack the `keep` columns into the struct `row` and select it with the operator's `inputs`."""
    row = struct(*map(column, keep)).alias("row")
    return df.select(row, *(value.alias(name) for name, value in inputs.items()))


def unpack_row_struct(df: DataFrame) -> DataFrame:
    """Flatten `row` and append the other columns, which replace any fields of the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    columns |= {name.lower(): column(name) for name in df.columns if name != "row"}
    return df.select(*columns.values())


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_BATCH_BYTES, name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `limit` bytes or list elements of column `name`."""
    for batch in batches:
        is_list = pa.types.is_list(batch[name].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[name])
        for row_slice in slice_by_weight(
            lengths.fill_null(0).to_numpy() + _ROW_BYTES, limit
        ):
            yield batch[row_slice]


def map_rows(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Pass `row` through and replace the other columns with the output of `func`.

    `func` receives one Arrow array per input column and returns one array or list per field of
    `schema`. Batches are sized by the first input column, so the largest should come first.
    """
    fields = StructType.fromDDL(schema).fields
    output_schema = StructType([df.schema["row"], *fields])
    names = output_schema.names
    types = [to_arrow_type(field.dataType) for field in fields]
    input_cols = [name for name in df.columns if name != "row"]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, name=input_cols[0]):
            outputs = map(pa.array, func(*(batch[name] for name in input_cols)), types)
            yield pa.record_batch([batch["row"], *outputs], names)

    return df.mapInArrow(map_batches, output_schema)


class WorkerCache(Generic[Built]):
    """Builds an object from a broadcast model file once per Python worker, reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[bytes], Built], content: bytes
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"content": content})

    @property
    def content(self) -> bytes:
        return self._shared.value["content"]

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]
