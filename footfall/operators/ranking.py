"""Ranks, top-k lists and running totals that never sort a whole table or hot group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from footfall.operators.joins import lookup_join
from footfall.workspace import materialize

SortOrder = Sequence[Column | str]

# Maximum size of a group ranked by a single task.
MAX_GROUP_ROWS = 200_000
# Scores are compared at this precision, so that floating-point noise does not break a tie.
SCORE_DECIMALS = 9


def score_desc(score_col: str) -> Column:
    """Return a descending sort expression for a score rounded to `SCORE_DECIMALS`."""
    return F.round(score_col, SCORE_DECIMALS).desc()


def latest(
    df: DataFrame, key_cols: Sequence[str], order_col: str = "line_no"
) -> DataFrame:
    """Return the row with the highest `order_col` per key. Distinct rows must not tie on it."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        *(max_by(name, order_col).alias(name) for name in value_cols)
    )
    return latest_df.select(*df.columns)


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `place`. The window runs on only those `k` rows."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `place`.

    For `k` up to 1000, Spark limits every group to `k` rows before the shuffle, even skewed ones.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def add_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a global 1-based row number, ordered by `order_by`, as `output_col`.

    `running_totals` maps additional output columns to the columns to sum cumulatively. Rows are
    range-partitioned, and each partition is offset by the counts and sums of the preceding ones.
    """
    running_totals = running_totals or {}
    position_exprs = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_exprs))

    # One row per shuffle partition regardless of input size, so safe to window and broadcast.
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("_n"),
        F.min("_row").alias("_first"),
        *(F.sum(column).alias(total) for total, column in running_totals.items()),
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_stats.select(
        "_range",
        (zeroifnull(F.sum("_n").over(preceding_window)) - col("_first") + 1).alias(
            "_offset"
        ),
        *(
            zeroifnull(F.sum(total).over(preceding_window)).alias(total)
            for total in running_totals
        ),
    )
    running_window = _cumulative_window(["_range"], ["_row"])
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns,
        (col("_row") + col("_offset")).alias(output_col),
        *(
            (col(t) + F.sum(column).over(running_window)).alias(t)
            for t, column in running_totals.items()
        ),
    )


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    running_totals: Mapping[str, str] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Like `add_row_number`, but restart the row number and running totals in each group.

    Set `small_groups` to use a plain window after checking that every group fits in one task.
    Otherwise the table is numbered globally and each group's starting offset is subtracted.
    """
    running_totals = running_totals or {}
    if small_groups:
        running_window = _cumulative_window(group_cols, order_by)
        sums = {
            total: F.sum(column).over(running_window)
            for total, column in running_totals.items()
        }
        return df.withColumns(
            {output_col: F.row_number().over(running_window).cast("long"), **sums}
        )

    numbered = add_row_number(df, [*group_cols, *order_by], output_col, running_totals)
    offsets = numbered.groupBy(*group_cols).agg(
        (F.min(output_col) - 1).alias(f"_before_{output_col}"),
        *(
            min_by(col(t) - col(c), output_col).alias(f"_before_{t}")
            for t, c in running_totals.items()
        ),
    )
    rebased = [
        (col(name) - col(f"_before_{name}")).alias(name)
        for name in (output_col, *running_totals)
    ]
    return lookup_join(numbered, offsets, group_cols).select(*df.columns, *rebased)


def groups_fit_in_task(df: DataFrame, group_cols: Sequence[str]) -> bool:
    return (
        df.groupBy(*group_cols).count().filter(col("count") > MAX_GROUP_ROWS).isEmpty()
    )


def top_fraction(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, divisor: float
) -> DataFrame:
    """Return the top `ceil(n / divisor)` of each group's n rows, with `place` and `n_candidates`."""
    df = materialize(df)
    group_sizes = df.groupBy(*group_cols).agg(count("*").alias("n_candidates"))
    ranked = add_group_row_number(
        df,
        group_cols,
        order_by,
        "place",
        small_groups=groups_fit_in_task(df, group_cols),
    )
    ranked = lookup_join(ranked, group_sizes, group_cols)
    return ranked.filter(col("place") <= ceil(col("n_candidates") / divisor))


def _cumulative_window(group_cols: Sequence[str], order_by: SortOrder) -> WindowSpec:
    frame = (Window.unboundedPreceding, Window.currentRow)
    return Window.partitionBy(*group_cols).orderBy(*order_by).rowsBetween(*frame)
