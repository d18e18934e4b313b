"""Skew-resistant joins for data in which one key holds a large share of the rows.

Hot keys are detected by sampling. The sample only affects partitioning, never the result.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from footfall.session import get_parallelism
from footfall.workspace import materialize

# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1024
# Fraction of rows sampled to detect hot keys.
SAMPLE = 1 / 32
# Maximum row count for broadcasting a `SideTable`.
MAX_BROADCAST_ROWS = 20_000
# Maximum number of values that a single row is exploded into.
RANGE_BLOCK = 65_536


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed `facts` to an aggregated `lookup` table that has few rows per key.

    Spark broadcasts the lookup table if it is small, and otherwise splits the hot keys of `facts`
    across tasks. Skew join handling requires both sides to come directly from a shuffle, which is
    not the case for a table just grouped by the join key; the rebalance hint adds that shuffle.
    """
    return facts.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


@dataclass(frozen=True)
class SideTable:
    """A computed table that is usually small enough to broadcast, such as a list of hot keys."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "SideTable":
        """Collect `rows` to the driver if they fit the broadcast limit; otherwise materialize them."""
        head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if head.num_rows > MAX_BROADCAST_ROWS:
            return cls(materialize(rows), is_small=False)
        return cls(rows.sparkSession.createDataFrame(head, rows.schema), is_small=True)

    def is_empty(self) -> bool:
        return self.rows.isEmpty()

    def attach(
        self, facts: DataFrame, on: str | list[str], how: str = "left"
    ) -> DataFrame:
        """Join `facts` to this table, broadcasting the table only if it is small."""
        return facts.join(broadcast(self.rows) if self.is_small else self.rows, on, how)


def repartition_for_compute(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition `rows` to full parallelism ahead of a compute-intensive step.

    Spark sizes stages by input bytes, and would otherwise run such a step on only a few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *columns)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    small_keys: bool = False,
    sized_by: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join with two-sided salting, for keys that can have many rows on both sides.

    The rows of a hot key are hashed into bands by `left_id` and `right_id`, and each pair of bands
    (a tile) becomes its own join key. Set `small_keys` to skip hot key detection when there are
    known to be none. If the inputs are expensive to compute, pass their source tables as `sized_by`
    to run the detection on those instead.
    """
    grids = (
        None if small_keys else _compute_tile_grids(*(sized_by or (left, right)), on)
    )
    if grids is None or grids.is_empty():
        return repartition_for_compute(left, *on).join(
            repartition_for_compute(right, *on), list(on)
        )
    tile_key = [*on, "_left_band", "_right_band"]

    def assign_tiles(
        rows: DataFrame, id_col: str, own_band: str, other_band: str
    ) -> DataFrame:
        n_own_bands, n_other_bands = (
            greatest(f"{band}s", lit(1)) for band in (own_band, other_band)
        )
        salted = grids.attach(rows, list(on)).select(
            *rows.columns,
            pmod(xxhash64(id_col), n_own_bands).alias(own_band),
            explode(sequence(lit(0), n_other_bands - 1)).alias(other_band),
        )
        return repartition_for_compute(salted, *tile_key)

    left_tiles = assign_tiles(left, left_id, "_left_band", "_right_band")
    right_tiles = assign_tiles(right, right_id, "_right_band", "_left_band")
    return left_tiles.join(right_tiles, tile_key).drop("_left_band", "_right_band")


def explode_range(
    rows: DataFrame, first: Column, last: Column, step: int, name: str
) -> DataFrame:
    """Explode each row over the inclusive range `first` to `last` by `step`, as column `name`.

    Long ranges are split into blocks that are exploded in parallel. An empty range yields no rows.
    """
    block_span = step * RANGE_BLOCK
    blocks = rows.filter(first <= last).select(
        "*",
        last.alias("_last"),
        explode(sequence(first, last, lit(block_span))).alias("_from"),
    )
    block_last = least(col("_from") + block_span - step, col("_last"))
    values = explode(sequence(col("_from"), block_last, lit(step)))
    return repartition_for_compute(blocks, "_from").select(
        *rows.columns, values.alias(name)
    )


def suffix_columns(rows: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append `suffix` to every column not in `keep`, to disambiguate the sides of a self-join."""
    return rows.toDF(
        *(name if name in keep else f"{name}_{suffix}" for name in rows.columns)
    )


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with columns `first` and `second` swapped."""
    swapped = struct(col(second).alias(first), col(first).alias(second))
    other_cols = [name for name in pairs.columns if name not in (first, second)]
    return pairs.select(inline(array(struct(first, second), swapped)), *other_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> SideTable:
    """Return the hot keys that need more than one tile, with their left and right band counts."""
    combined = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    sampled_per_band = TILE_ROWS * SAMPLE
    return SideTable.of(
        combined.sample(SAMPLE, seed=0)
        .groupBy(*on)
        .agg(
            ceil(count_if("_is_left") / sampled_per_band).alias("_left_bands"),
            ceil(count_if(~col("_is_left")) / sampled_per_band).alias("_right_bands"),
        )
        .filter("_left_bands > 1 OR _right_bands > 1")
    )
