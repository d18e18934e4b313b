"""Mix data sources according to target weights, with exact token counts.

Each source gets a token budget. The source is repeated for as many full epochs as fit, and the
remainder is filled with its documents in random key order, using a cumulative sum of sizes to find
the cutoff. The sum is computed per range partition, so even a very large source is never sorted by
a single task. Per-source data stays in a DataFrame, so any number of sources is supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.llm.rows import pack_row_struct, column, coerce_text, unpack_row_struct
from footfall.llm.text import WORD
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import add_row_number, add_group_row_number
from footfall.workspace import materialize


class Mixture:
    """Documents with their sources and sizes, materialized once for reuse across mixes.

    Size defaults to the word count (0 for null text). Pass `size` to use another measure, such as a
    token count; null and negative sizes count as 0. A null source is treated as a separate source.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column | None = None,
        source_col: str = "source",
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ):
        size = regexp_count(coerce_text(text_col), lit(WORD)) if size is None else size
        size = greatest(size.cast("long"), lit(0))
        rows = pack_row_struct(
            docs, keep, origin=_origin(column(source_col)), size=size
        )
        # A unique row id lets the sort split otherwise identical rows across partitions.
        self._rows = materialize(
            rows.withColumn("row_no", monotonically_increasing_id())
        )
        self._sources = materialize(
            self._rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )

    @property
    def sources(self) -> DataFrame:
        """Each `source` with its `source_size`, from which weights can be derived."""
        return self._sources.select("origin.source", "source_size")

    def plan(
        self,
        weights: DataFrame,
        total: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> DataFrame:
        """Return the `keep` columns, `size`, `source_size`, source `target` and amount `taken`.

        `total` (by default the sum of all sizes) is allocated using the `source, weight` rows of
        `weights`. Duplicate weight rows are summed, and a source without a positive, finite weight
        gets nothing. Targets are capped at `max_epochs` times the source size, and the excess is
        redistributed to the other sources. Per source, `taken` sums to the rounded target, so one
        document may be truncated.

        Returns one row per input row, including duplicates and empty documents; empty input gives
        empty output. Sort keys are hashed from `seed` and the `keep` columns, with ties broken by
        size, so the plan does not depend on partitioning or row order. Output columns overwrite
        `keep` columns of the same name.
        """
        plan_df = self._planned(weights, total, max_epochs, seed)
        return unpack_row_struct(
            plan_df.select("row", "size", "source_size", "target", "taken")
        )

    def schedule(
        self,
        weights: DataFrame,
        total: int | None = None,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> DataFrame:
        """Return the mix from `plan` in training order, with sources interleaved by weight.

        There is one row per document and `epoch` with a nonzero amount `taken`, holding the `keep`
        columns, `size`, and the `offset` in the mix (contiguous from 0). Rows are ordered by the
        fraction of their source's budget consumed, so a run that stops early still sees the target
        weights. Ties are broken by source. Empty documents and empty input produce no rows.
        """
        epochs_df = _explode_epochs(self._planned(weights, total, max_epochs, seed))
        midpoint = expr("epoch * source_size + through - size + taken / 2")
        epochs_df = materialize(
            epochs_df.withColumn("progress", midpoint / F.round("target"))
        )
        ordered_df = add_row_number(
            epochs_df, ["progress", "origin"], "turn", {"end": "taken"}
        )
        return unpack_row_struct(
            ordered_df.selectExpr(
                "row", "size", "epoch", "taken", "end - taken AS offset"
            )
        )

    def _planned(
        self, weights: DataFrame, total: int | None, max_epochs: int, seed: int
    ) -> DataFrame:
        if max_epochs < 1 or (total or 0) < 0:
            raise ValueError(
                "max_epochs must be at least 1, and total must not be negative"
            )
        keyed_df = self._rows.withColumn("key", xxhash64(lit(seed), "row"))
        order_by = ["key", "size", "row_no"]
        cumulative_df = add_group_row_number(
            keyed_df, ["origin"], order_by, "place", {"through": "size"}
        )

        size = col("size")
        budget = F.round("target").cast("long")
        epoch_size = greatest("source_size", lit(1))
        remaining_budget = budget % epoch_size - (col("through") - size)
        partial_epoch_size = least(greatest(remaining_budget, lit(0)), size)
        plan_df = lookup_join(
            cumulative_df, self._targets(weights, total, max_epochs), "origin"
        )
        return plan_df.withColumn(
            "taken",
            call_function("div", budget, epoch_size) * size + partial_epoch_size,
        )

    def _targets(
        self, weights: DataFrame, total: int | None, max_epochs: int
    ) -> DataFrame:
        """Compute each source's `target` as its weight times a common rate, capped at its limit.

        Sources saturate in order of limit / weight (water-filling). Assuming that the first k are
        saturated gives a candidate rate for the rest, and the true rate is the maximum over all k.
        """
        weight = col("weight").cast("double")
        valid_weights_df = (
            weights.filter((weight > 0) & (weight < float("inf")))
            .groupBy(_origin(col("source")).alias("origin"))
            .agg(F.sum(weight).alias("weight"))
        )
        sources_df = self._sources.join(valid_weights_df, "origin", "left").fillna(
            0.0, ["weight"]
        )
        sources_df = sources_df.withColumn("limit", col("source_size") * max_epochs)
        reverse_saturation_order = [desc(col("limit") / weight), "origin"]
        running_sums = {"open_limit": "limit", "open_weight": "weight"}
        ranked_df = add_row_number(
            sources_df.filter(weight > 0),
            reverse_saturation_order,
            "place",
            running_sums,
        )

        total_size, total_limit = sources_df.agg(
            F.sum("source_size"), F.sum(when(weight > 0, col("limit")))
        ).first()
        excess_budget = ((total_size or 0) if total is None else total) - (
            total_limit or 0
        )
        rate = ranked_df.agg(
            F.max((excess_budget + col("open_limit")) / col("open_weight"))
        ).first()[0]
        target = least(col("limit").cast("double"), weight * (rate or 0.0))
        return sources_df.select("origin", "source_size", target.alias("target"))


def build_mixed_texts(plan_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Expand a plan into the mixed texts, with one row per document and zero-based `epoch`.

    The plan must be sized in words and include the text column. The text that exhausts a budget is
    truncated after its last taken word, and `taken` becomes the word count of each row. Documents
    with nothing taken are dropped.
    """
    return truncate_texts(_explode_epochs(plan_df), text_col)


def truncate_texts(schedule_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Truncate each text to its first `taken` words. The schedule must be sized in words."""
    spaced_words = regexp_extract_all(
        coerce_text(text_col), lit(rf"\G[\x20\x09-\x0D]*+{WORD}"), 0
    )
    truncated = array_join(F.slice(spaced_words, 1, col("taken").cast("int")), "")
    text = when(col("taken") < col("size"), truncated).otherwise(column(text_col))
    return schedule_df.withColumn(text_col, text)


def _explode_epochs(plan_df: DataFrame) -> DataFrame:
    """Explode each document into one row per `epoch`, with the amount `taken` in that epoch."""
    epochs = explode(sequence(lit(0), expr("(taken - 1) div size")))
    epochs_df = plan_df.filter(col("taken") > 0).withColumn("epoch", epochs)
    return epochs_df.withColumn("taken", expr("least(taken - epoch * size, size)"))


def _origin(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(source.alias("source"))
