"""Hybrid model of ratings and catalog features that can score any user-business pair.

A prediction is the business baseline plus the user bias. A regression on listing features gives
each business a prior, and its baseline moves from that prior towards its own mean as it gains
ratings. Biases and baselines are fitted alternately, so that harsh or generous raters do not
distort a baseline.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    zeroifnull,
)

from footfall.operators.cleaning import (
    USER_BUSINESS_KEY,
    get_latest_listings,
    valid_ratings,
    drop_nulls,
)
from footfall.operators.joins import lookup_join, union_all
from footfall.operators.parsing import MAX_STARS, MIN_STARS
from footfall.operators.predictors import COLD_STARS
from footfall.workspace import materialize

# Regression features, defined for businesses with or without a listing.
FEATURES = (
    "1",
    "int(stars IS NOT NULL)",
    "zeroifnull(stars - 3)",
    "ln(1 + double(greatest(review_count, 0)))",
)
# Stored values are rounded to this many decimals so that summation order does not affect them.
DECIMALS = 6

_MODEL_SCHEMA = "kind string, id string, value double"


@dataclass(frozen=True)
class HybridModel:
    """User biases, business baselines and the unknown-business fallback, as `kind, id, value` rows."""

    table: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        businesses: DataFrame,
        user_damping: float = 2,
        business_damping: float = 4,
        iterations: int = 3,
    ) -> Self:
        """Fit the model. Each damping is the rating count at which data and prior have equal weight."""
        if iterations < 1 or min(user_damping, business_damping) < 0:
            raise ValueError(
                "iterations must be positive, and the dampings must not be negative"
            )
        ratings = valid_ratings(ratings)
        listings = get_latest_listings(businesses, "stars", "review_count")
        ratings_with_bias = ratings.withColumn("offset", lit(0.0))
        for _ in range(iterations):
            rating_stats = ratings_with_bias.groupBy("business_id").agg(
                avg(col("stars") - col("offset")).alias("mean"),
                (count("*") / (count("*") + business_damping)).alias("trust"),
            )
            training_df = rating_stats.join(listings, "business_id", "full").fillna(
                0.0, ["mean", "trust"]
            )
            training_df = materialize(training_df)
            weights = _fit_feature_weights(training_df)
            prior = sum(
                weight * expr(feature) for weight, feature in zip(weights, FEATURES)
            )
            baseline = prior + col("trust") * (col("mean") - prior)
            baselines = training_df.select("business_id", baseline.alias("level"))
            user_bias = F.sum(col("stars") - col("level")) / (count("*") + user_damping)
            user_biases = (
                ratings.join(baselines, "business_id").groupBy("user_id").agg(user_bias)
            )
            ratings_with_bias = lookup_join(
                ratings, user_biases.toDF("user_id", "offset"), "user_id"
            )

        fallback = ratings.sparkSession.range(1).select(lit(None), lit(weights[0]))
        params_by_kind = {
            "user": user_biases,
            "business": baselines,
            "unknown": fallback,
        }
        params_df = union_all(
            df.toDF("id", "value").withColumn("kind", lit(kind))
            for kind, df in params_by_kind.items()
        )
        rounded = F.round("value", DECIMALS).alias("value")
        return cls(materialize(params_df.select("kind", "id", rounded)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` column, dropping pairs with a null user or business id."""
        df = drop_nulls(pairs, *USER_BUSINESS_KEY)
        for kind in ("user", "business"):
            df = df.join(
                self._values(kind).toDF(f"{kind}_id", kind), f"{kind}_id", "left"
            )
        baseline = coalesce(
            "business", self._values("unknown").select("value").scalar()
        )
        stars = greatest(baseline + zeroifnull("user"), lit(MIN_STARS))
        return df.select(
            *pairs.columns, least(stars, lit(MAX_STARS)).alias("prediction")
        )

    def _values(self, kind: str) -> DataFrame:
        return self.table.filter(col("kind") == kind).select("id", "value")


def _fit_feature_weights(businesses: DataFrame) -> list[float]:
    """Fit a ridge regression of `mean` on `FEATURES`, weighting each business by `trust`.

    With few ratings, regularization keeps the weights near those that predict `COLD_STARS`.
    """
    columns = [expr(term).cast("double") for term in (*FEATURES, "mean")]
    sums = [
        zeroifnull(F.sum(col("trust") * a * b)) for a in columns[:-1] for b in columns
    ]
    sums = np.reshape(businesses.agg(*sums).first(), (len(FEATURES), -1))
    ridge = np.eye(len(FEATURES))
    return np.linalg.solve(
        sums[:, :-1] + ridge, sums[:, -1] + COLD_STARS * ridge[0]
    ).tolist()
