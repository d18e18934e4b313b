"""Frequent sequence mining, where each user has a single timestamp per item.

Sequences grow from their rarest item; more popular items are inserted at the position given by
their timestamp. Two sequences are combined only if they match on all but their most popular item,
so a hot item is never the join key. Pairs come from the overlap search, which is robust to skew
from hot users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    expr,
    greatest,
    size,
    sort_array,
)

from footfall.operators.joins import lookup_join, suffix_columns, tiled_join, union_all
from footfall.operators.overlap import KEY_COLUMNS, Sets
from footfall.workspace import materialize, materialize_step


def frequent_sequences(item_sets: Sets, min_support: int) -> DataFrame:
    """Return frequent sequences of two or more `items`, with their `support` and `confidence`.

    `item_sets` holds the users of each item, with their timestamp as the `value`. A user supports a
    sequence if their timestamps strictly increase along it, and a sequence is frequent if at least
    `min_support` users support it. Confidence is the support of the sequence divided by the support
    of its prefix (all but the last item).
    """
    item_sets, codes, _ = item_sets.coded()
    occurrences = materialize(
        _filter_frequent(
            materialize(_build_initial_sequences(item_sets, min_support)), min_support
        )
    )
    levels = [
        item_sets.sizes.select(
            array("key").alias("items"), col("size").alias("support")
        )
    ]
    while not occurrences.isEmpty():
        levels.append(occurrences.select("items", "support").distinct())
        spark = occurrences.sparkSession
        occurrences = materialize_step(
            spark,
            lambda: _filter_frequent(
                materialize(_extend_sequences(occurrences)), min_support
            ),
        )
    supports = materialize(union_all(levels))
    sequences = supports.filter(size("items") > 1)
    sequences = sequences.withColumn("before", F.slice("items", 1, size("items") - 1))
    with_prefix_support = lookup_join(
        sequences, supports.toDF("before", "support_before"), "before"
    )
    confidence = expr("support / support_before AS confidence")
    return codes.decode_lists(
        with_prefix_support.select("items", "support", confidence), "items"
    )


def _build_initial_sequences(item_sets: Sets, min_support: int) -> DataFrame:
    """Return one row per user and two-item candidate sequence.

    `top` is the most popular item with its timestamp, `rank` is its popularity sort key, and `stem`
    holds the remaining items.
    """
    time_a = col("value_a")
    time_b = col("value_b")
    directions = {
        "forwards": (time_a < time_b).cast("long"),
        "backwards": (time_b < time_a).cast("long"),
    }
    pairs = item_sets.pairs_sharing(min_support, directions).filter(
        greatest(*directions) >= min_support
    )
    occurrences = item_sets.common_members(
        materialize(pairs.select(*KEY_COLUMNS, "size_b"))
    ).filter(time_a != time_b)
    return occurrences.selectExpr(
        "member",
        "array(struct(value_a AS time, key_a AS item)) AS stem",
        "struct(value_b AS time, key_b AS item) AS top",
        "struct(size_b, key_b) AS rank",
    )


def _filter_frequent(occurrences: DataFrame, min_support: int) -> DataFrame:
    occurrences = occurrences.withColumn(
        "items", sort_array(array_append("stem", col("top")))["item"]
    )
    supports = occurrences.groupBy("items").agg(count("*").alias("support"))
    return lookup_join(
        occurrences, supports.filter(col("support") >= min_support), "items"
    )


def _extend_sequences(occurrences: DataFrame) -> DataFrame:
    join_keys = ["member", "stem"]
    left, right = (
        suffix_columns(
            occurrences.select(*join_keys, "top", "rank"), side, keep=join_keys
        )
        for side in "ab"
    )
    return (
        tiled_join(left, right, join_keys, "rank_a", "rank_b")
        .filter("rank_a < rank_b AND top_a.time != top_b.time")
        .selectExpr(
            "member", "sort_array(array_append(stem, top_a))", "top_b", "rank_b"
        )
        .toDF(*join_keys, "top", "rank")
    )
