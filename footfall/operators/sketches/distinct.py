"""Exact and approximate distinct user counts over sliding windows.

A window is identified by `window_end`, its exclusive end in epoch seconds.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    lit,
    timestamp_seconds,
    when,
)

from footfall.functions.hashing import (
    COEFFICIENTS,
    Coefficients,
    affine_hashes,
    lowest_set_bit,
    utf8_mod,
)
from footfall.functions.times import interval_end
from footfall.operators.joins import explode_range


def estimate_distinct_count(column: str, relative_error: float = 0.03) -> Column:
    """Return a HyperLogLog++ count aggregate, which is unaffected by duplicates and row order."""
    return approx_count_distinct(column, relative_error)


@dataclass(frozen=True)
class FlajoletMartin:
    """The Flajolet-Martin (1985) estimator, using hashes `((a*x + b) mod prime) mod n_values`.

    The estimate cannot exceed half of `n_values`; increase both moduli for higher cardinalities.
    """

    prime: int = 13_687
    n_values: int = 1_024
    coefficients: Coefficients = COEFFICIENTS

    def estimate(self, df: DataFrame, group_col: str, *aggregates: Column) -> DataFrame:
        """Compute `aggregates` and `estimation`, the mean of 2^(max trailing zeros), per group."""
        hash_estimates = []
        for hashed in affine_hashes(col("residue"), self.prime, self.coefficients):
            value = hashed % self.n_values
            # The value 0 has a single binary digit, so it counts as one trailing zero.
            hash_estimates.append(
                F.max(when(value == 0, 2).otherwise(lowest_set_bit(value)))
            )
        estimation = floor(reduce(add, hash_estimates) / len(hash_estimates)).alias(
            "estimation"
        )
        residues = df.withColumn("residue", utf8_mod(col("user_id"), self.prime))
        return residues.groupBy(group_col).agg(*aggregates, estimation)


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of `length` seconds that end at every epoch multiple of `slide` seconds."""

    length: int = 30
    slide: int = 10

    def __post_init__(self) -> None:
        if self.slide < 1 or self.length < 1 or self.length % self.slide:
            raise ValueError("length must be a positive multiple of slide")

    def attendance(self, arrivals: DataFrame, time_col: str) -> DataFrame:
        """Explode each arrival into one `window_end, user_id, n_arrivals` row per window it is in."""
        first_end = interval_end(col(time_col), self.slide)
        window_ends = array(
            *(first_end + offset for offset in range(0, self.length, self.slide))
        )
        n_arrivals = lit(1).cast("long").alias("n_arrivals")
        return arrivals.select(
            explode(window_ends).alias("window_end"), "user_id", n_arrivals
        )

    def fill_gaps(
        self,
        metrics: DataFrame,
        last_window_end: int | None = None,
        repeat: bool = False,
    ) -> DataFrame:
        """Add rows for empty windows between the first and the last, or up to `last_window_end`.

        The added rows are zero-filled, or forward-filled if `repeat` is true.
        """
        # The unpartitioned window sees only one row per non-empty time window, regardless of the
        # number of arrivals or the gaps between them.
        next_end = lead("window_end").over(Window.orderBy("window_end"))
        fill_until = coalesce(
            next_end - self.slide, lit(last_window_end).cast("long"), "window_end"
        )
        ranges = metrics.withColumn("until", fill_until)
        filled = explode_range(
            ranges, col("window_end"), col("until"), self.slide, "end"
        )
        values = [col(name) for name in metrics.columns[1:]]
        if not repeat:
            values = [
                when(col("end") == col("window_end"), v).otherwise(0) for v in values
            ]
        return filled.select("end", *values).toDF(*metrics.columns)


def aggregate_by_window_user(windowed_arrivals: DataFrame) -> DataFrame:
    """Sum arrivals per window and user. Partial aggregation reduces hot ids before the shuffle."""
    return windowed_arrivals.groupBy("window_end", "user_id").agg(
        F.sum("n_arrivals").alias("n_arrivals")
    )


def count_by_window(user_counts: DataFrame) -> DataFrame:
    """Compute `n_arrivals` and `n_users` per window from `aggregate_by_window_user` output."""
    return user_counts.groupBy("window_end").agg(
        F.sum("n_arrivals").alias("n_arrivals"), count("*").alias("n_users")
    )


def with_window_end_timestamp(df: DataFrame) -> DataFrame:
    """Convert `window_end` from epoch seconds to a timestamp."""
    return df.withColumn("window_end", timestamp_seconds("window_end"))
