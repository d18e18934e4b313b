"""Upserts and incremental aggregate updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from footfall.operators.cleaning import drop_nulls


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with an `outcome` of `inserted`, `kept` or `replaced`.

    Keys must be unique within each input. An update replaces the entire existing row, including
    with nulls. For each column in `tracked_cols`, `previous_{name}` holds the existing value.
    """
    values = struct(*(name for name in updates.columns if name not in key))
    joined = existing.select(*key, values.alias("old")).join(
        updates.select(*key, values.alias("new")), list(key), "full"
    )
    outcome = when(isnull("old"), "inserted").when(isnull("new"), "kept")
    return joined.withColumn("winner", coalesce("new", "old")).select(
        *key,
        "winner.*",
        *(col("old")[name].alias(f"previous_{name}") for name in tracked_cols),
        outcome.otherwise("replaced").alias("outcome"),
    )


def compute_business_stats(reviews: DataFrame) -> DataFrame:
    """Compute additive metrics per business: `n_reviews`, `n_starred` and `star_sum`."""
    return (
        drop_nulls(reviews, "business_id")
        .groupBy("business_id")
        .agg(
            count("*").alias("n_reviews"),
            count("stars").alias("n_starred"),
            F.sum("stars").alias("star_sum"),
        )
    )


def update_business_stats(stats: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `reviews` to `stats`, with `n_new` holding the number of new reviews per business."""
    delta = compute_business_stats(reviews)
    existing = stats.select(*delta.columns, lit(0).alias("n_new"))
    combined = existing.union(delta.withColumn("n_new", col("n_reviews")))
    return combined.groupBy("business_id").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
