"""Incrementally updated tables over review and rating streams that may arrive out of order."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.times import utc_year
from footfall.operators.cleaning import USER_BUSINESS_KEY, valid_ratings, drop_nulls
from footfall.operators.predictors import answer_from_priors, business_priors
from footfall.operators.ranking import top_k_per_group
from footfall.operators.reviews import compute_city_totals, sum_by_city
from footfall.sources.versioned import VersionedTable
from footfall.streaming.base import ForeachBatchJob, StreamJob
from footfall.streaming.chain import ChainedJob, Stage
from footfall.streaming.pages import KEY, build_keyed_changelog, get_page_count
from footfall.workspace import materialize


class CityRatingStats(ForeachBatchJob):
    """Maintain the review count and mean stars per city, using a static businesses table."""

    def __init__(self, spark: SparkSession, folder: str, businesses: DataFrame):
        super().__init__(spark, folder)
        schema = "city string, n_reviews long, star_sum double, stars double"
        self._table = VersionedTable(spark, f"{folder}/result", schema)
        self._businesses = businesses

    def result(self) -> DataFrame:
        return self._table.read().drop("star_sum")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("business_id", "stars")

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        totals = self._table.read(batch_id - 1).union(
            compute_city_totals(batch, self._businesses)
        )
        self._table.write(sum_by_city(totals), batch_id)


class TopBusinesses(ForeachBatchJob):
    """Maintain the top `k` businesses by review count per year.

    There is no watermark, so late reviews are always counted.
    """

    _uses_state_store = True

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        schema = "review_year int, place int, business_id string, n_reviews long"
        self._table = VersionedTable(spark, f"{folder}/result", schema)
        self._k = k

    def result(self) -> DataFrame:
        return self._table.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        year = utc_year(col("reviewed_at")).alias("review_year")
        reviews = drop_nulls(stream, "business_id", "reviewed_at")
        return reviews.groupBy(year, "business_id").agg(count("*").alias("n_reviews"))

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the new top k comes from the previous top k and the updated rows.
        candidates = (
            self._table.read(batch_id - 1)
            .drop("place")
            .union(batch)
            .groupBy("review_year", "business_id")
            .agg(F.max("n_reviews").alias("n_reviews"))
        )
        order = [desc("n_reviews"), "business_id"]
        self._table.write(
            top_k_per_group(candidates, ["review_year"], order, self._k), batch_id
        )


class LatestRatingMeans(ChainedJob):
    """Maintain the mean rating per business, using only each user's latest rating of it.

    The latest rating is determined by `line_no`, not by delivery order. The first stage stores the
    latest ratings and emits a changelog; the second applies it to the per-business totals.
    `expected_ratings` sizes the first stage's state but is not a limit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, expected_ratings: int = 10_000_000
    ):
        def build_changelog(stream: DataFrame) -> DataFrame:
            value_cols = ["business_id", "line_no", "stars"]
            n_pages = get_page_count(spark, folder, expected_ratings)
            return build_keyed_changelog(
                valid_ratings(stream),
                USER_BUSINESS_KEY,
                value_cols,
                _latest_ratings,
                n_pages,
            )

        def sum_by_business(df: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in ("n_raters", "star_sum"))
            return df.groupBy("business_id").agg(*sums)

        def compute_deltas(changelog: DataFrame) -> DataFrame:
            return sum_by_business(
                changelog.selectExpr("*", "change n_raters", "change * stars star_sum")
            )

        def add_mean_stars(totals: DataFrame) -> DataFrame:
            return totals.withColumn("mean_stars", expr("star_sum / n_raters"))

        delta_schema = "business_id string, n_raters long, star_sum double"
        result_schema = "business_id string, n_raters long, mean_stars double"
        stages = [
            Stage(
                spark,
                f"{folder}/standing",
                delta_schema,
                build_changelog,
                compute_deltas,
            ),
            Stage(
                spark,
                f"{folder}/result",
                result_schema,
                sum_by_business,
                add_mean_stars,
                ["business_id"],
            ),
        ]
        super().__init__(spark, folder, stages)


def _latest_ratings(ratings: pd.DataFrame) -> pd.DataFrame:
    line_no, key_high, key_low = (
        ratings[name].to_numpy() for name in ("line_no", *KEY)
    )
    order = np.lexsort([line_no, key_low, key_high])
    is_last = np.ones(len(order), bool)
    is_last[:-1] = (np.diff(key_high[order]) != 0) | (np.diff(key_low[order]) != 0)
    return ratings.take(order[is_last])


class RatingPredictionJob(StreamJob):
    """Write the predicted stars and their `basis` exactly once per (user, business) request."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ratings: DataFrame,
        businesses: DataFrame,
    ):
        super().__init__(spark, folder)
        self._priors = business_priors(ratings, businesses)
        self._output = f"{folder}/answers"

    def result(self) -> DataFrame:
        schema = "line_no long, user_id string, business_id string, prediction double, basis string"
        return self.spark.read.schema(schema).parquet(self._output)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        predictions = answer_from_priors(
            stream.select("line_no", *USER_BUSINESS_KEY), materialize(self._priors)
        )
        return predictions.writeStream.format("parquet").option("path", self._output)
