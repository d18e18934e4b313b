"""Keyed rows in the state store, exposed as a changelog stream.

A streaming aggregation emits a key's new value but not the one it replaces; this changelog emits
both. Keys are hashed into small buckets (pages), because Python's per-call overhead far exceeds its
per-row cost. A batch touches only the pages that contain its keys.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.session import get_parallelism
from footfall.sources.versioned import VersionedTable

# Approximate number of keys per page once the expected key count is reached.
KEYS_PER_PAGE = 256
# Within a page, a key is identified by the 128-bit hash in these two columns.
KEY = ["key_high", "key_low"]

Frames = Iterator[pd.DataFrame]
# Use plain NumPy arrays, because pandas overhead would dominate on pages this small.
Columns = dict[str, np.ndarray]


def get_page_count(spark: SparkSession, folder: str, expected_keys: int) -> int:
    """Return the page count for the job in `folder`, which is fixed on the job's first run."""
    layout = VersionedTable(spark, f"{folder}/layout", "n_pages long")
    n_pages = max(get_parallelism(spark), math.ceil(expected_keys / KEYS_PER_PAGE))
    layout.write(spark.range(n_pages, n_pages + 1, numPartitions=1).toDF("n_pages"), 0)
    return layout.read().first()[0]


def build_keyed_changelog(
    stream: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    reduce_fn: Callable[[pd.DataFrame], pd.DataFrame],
    n_pages: int,
) -> DataFrame:
    """Return the `value_cols` of rows added to (`change` 1) or removed from (`change` -1) the state.

    `reduce_fn` computes the state for a set of keys from any mix of their existing and new rows,
    which also include the `KEY` columns. It also runs as a map-side combine before the shuffle, so
    that a hot key does not skew its page.
    """

    def to_columns(frame: pd.DataFrame) -> Columns:
        return {name: frame[name].to_numpy() for name in (*KEY, *value_cols)}

    def update_page(page_key: tuple, frames: Frames, state: GroupState) -> Frames:
        old = [_deserialize_page(state.get[0])] if state.exists else []
        new = old
        for frame in frames:
            new = [
                to_columns(
                    reduce_fn(
                        pd.DataFrame(
                            _concat_columns(*new, to_columns(frame)), copy=False
                        )
                    )
                )
            ]
        state.update((_serialize_page(new[0]),))
        yield _diff_rows(*new, *old)

    hashes = [
        xxhash64(lit(salt), *key_cols).alias(name) for salt, name in enumerate(KEY)
    ]
    rows = stream.select(*hashes, *value_cols)
    reduced = rows.mapInPandas(
        lambda frames: map(reduce_fn, frames), rows.schema.toNullable()
    )
    pages = reduced.withColumn("page", pmod(KEY[0], lit(n_pages))).groupBy("page")
    schema = stream.select(*value_cols).schema.toNullable().add("change", "long")
    return pages.applyInPandasWithState(
        update_page, schema, "rows binary", "update", GroupStateTimeout.NoTimeout
    )


def _diff_rows(new: Columns, *old: Columns) -> pd.DataFrame:
    """Return the symmetric difference of the `new` and `old` rows, without the `KEY` columns."""
    combined = _concat_columns(new, *old)
    rows = list(zip(*(column.tolist() for column in combined.values())))
    counts = Counter(rows)
    changed_idx = np.flatnonzero([counts[row] == 1 for row in rows])
    diff = {
        name: column[changed_idx]
        for name, column in combined.items()
        if name not in KEY
    }
    return pd.DataFrame(
        diff | {"change": np.where(changed_idx < len(new[KEY[0]]), 1, -1)}, copy=False
    )


def _concat_columns(*parts: Columns) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _serialize_page(columns: Columns) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_page(page: bytes) -> Columns:
    table = pa.ipc.open_stream(page).read_all()
    return {name: table[name].to_numpy() for name in table.column_names}
