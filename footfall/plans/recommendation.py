"""Rating prediction, model evaluation, similarity and recommendation queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.jobs import ratings as jobs
from footfall.jobs.refresh import StoredFactors
from footfall.operators import correlation, predictors, top_lists
from footfall.operators.baskets import BUSINESS_PAIR
from footfall.operators.cleaning import get_latest_ratings, valid_ratings
from footfall.operators.codes import PairCodes
from footfall.operators.factorization import (
    FactorModel,
    RatingMatrix,
    search_parameters,
)
from footfall.operators.overlap import order_pair_keys
from footfall.session import apply_defaults, run_concurrently
from footfall.sources import files
from footfall.sources.tables import (
    export_csv,
    export_json,
    export_lines,
    read_table,
    read_tables,
)
from footfall.workspace import materialize, new_scratch_path

_EXPORT_LAYOUT = {"multi_line": True, "numbered": True}


def predict_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job with an ALS model. Pairs with an unknown ID are dropped."""
    return _run_prediction_job(spark, data_dir, case=1)


def predict_catalog_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job with catalog ratings, falling back to training means."""
    return _run_prediction_job(spark, data_dir, case=2)


def predict_mean_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job with training means, falling back to catalog ratings."""
    return _run_prediction_job(spark, data_dir, case=3)


def predict_hybrid_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job with catalog ratings, falling back to item-based filtering."""
    return _run_prediction_job(spark, data_dir, case=4)


def predict_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the test pairs with user-based collaborative filtering."""
    return predictors.user_based(
        _read_prediction_requests(spark, data_dir),
        read_table(spark, data_dir, "ratings"),
    )


def predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the test pairs with item-based collaborative filtering."""
    return predictors.item_based(
        _read_prediction_requests(spark, data_dir),
        read_table(spark, data_dir, "ratings"),
    )


def predict_hybrid_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend item-based predictions with catalog ratings, weighted by catalog review count."""
    return predictors.hybrid_blend(
        _read_prediction_requests(spark, data_dir),
        *_read_training_tables(spark, data_dir),
    )


def predict_learned_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that trains one model on ratings and catalog data and scores every test pair."""
    paths = *_export_job_inputs(spark, data_dir, with_catalog=True), new_scratch_path(
        spark, "hybrid"
    )
    return jobs.predict_learned(spark, *paths, **_EXPORT_LAYOUT)


def pair_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each test pair with training means, the catalog rating and cold-start indicators."""
    requests = _read_prediction_requests(spark, data_dir)
    return predictors.with_context(
        requests, *_read_training_tables(spark, data_dir)
    ).select(
        *requests.columns,
        "user_mean",
        "business_mean",
        "catalog_stars",
        "user_known",
        "business_known",
    )


def popularity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight given to each business's catalog rating in a blended prediction."""
    weights = predictors.catalog_weights(read_table(spark, data_dir, "businesses"))
    return weights.select("business_id", "review_count", "alpha")


def baseline_rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the business-mean baseline, overall and by cold-start segment."""
    holdout = read_table(spark, data_dir, "test_pairs")
    return predictors.errors_by_segment(
        holdout, *_read_training_tables(spark, data_dir)
    )


def predictor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six rule-based and neighbourhood predictors by holdout RMSE."""
    holdout = read_table(spark, data_dir, "test_pairs")
    return predictors.leaderboard(holdout, *_read_training_tables(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of ratings for each user pair where it is defined."""
    pairs = correlation.correlations(
        correlation.profiles(_read_latest_ratings(spark, data_dir), "user_id")
    )
    n_common = col("n_shared").alias("n_common")
    return order_pair_keys(
        pairs, "user_a", "user_b", n_common, "weight", "weight_unrooted"
    )


def business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of ratings for each business pair where it is defined."""
    business_profiles = correlation.profiles(
        _read_latest_ratings(spark, data_dir), "business_id"
    )
    n_common = col("n_shared").alias("n_common")
    return order_pair_keys(
        correlation.correlations(business_profiles), *BUSINESS_PAIR, n_common, "weight"
    )


def business_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fraction of each business's neighbours, ranked by correlation."""
    business_profiles = correlation.profiles(
        _read_latest_ratings(spark, data_dir), "business_id"
    )
    return correlation.neighbourhoods(business_profiles)


def neighbour_recommendations(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Recommend `k` unrated businesses per user, similar to those the user rated highly."""
    return correlation.recommend_from_neighbours(
        _read_latest_ratings(spark, data_dir), k
    )


def recommendation_ranking_quality(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Compute holdout ranking metrics at `k` for the neighbour and popularity recommenders."""
    ratings, holdout = map(
        valid_ratings, read_tables(spark, data_dir, "ratings", "test_pairs")
    )
    encoder = PairCodes(ratings.unionByName(holdout))
    latest_ratings = materialize(get_latest_ratings(encoder.encode(ratings)))
    recommendations = {
        "neighbours": correlation.recommend_from_neighbours(latest_ratings, k),
        "popular": top_lists.recommend_popular(latest_ratings, k),
    }
    return top_lists.evaluate_recommendations(
        recommendations, latest_ratings, encoder.encode(holdout), k
    )


def als_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an ALS model, then reload it and return its latent factors."""
    model_path = new_scratch_path(spark, "model")
    RatingMatrix(read_table(spark, data_dir, "ratings")).factorize().save(model_path)
    return FactorModel.load(spark, model_path).factors


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an ALS model, then fold in users with new ratings without a full retrain."""
    factor_store = StoredFactors(spark, new_scratch_path(spark, "model"))
    factor_store.create(read_table(spark, data_dir, "ratings"))
    return factor_store.fold_in(
        files.read_lines(spark, export_lines(spark, data_dir, "rating_lines"))
    )


def als_top_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend the top `k` unrated businesses per user by ALS score."""
    ratings = valid_ratings(read_table(spark, data_dir, "ratings"))
    return RatingMatrix(ratings).factorize().recommend(ratings, k)


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ALS holdout error over a grid of two ranks and three regularisation values."""
    return search_parameters(*read_tables(spark, data_dir, "ratings", "test_pairs"))


def rating_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest that predicts each year's ratings from prior years and return its errors."""
    apply_defaults(spark)
    return jobs.backtest(
        spark, f"{data_dir}/reviews.parquet", new_scratch_path(spark, "backtest")
    )


def _read_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_pairs").drop("stars")


def _read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "ratings", "businesses")


def _read_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(get_latest_ratings(read_table(spark, data_dir, "ratings")))


def _run_prediction_job(spark: SparkSession, data_dir: str, case: int) -> DataFrame:
    paths = _export_job_inputs(
        spark, data_dir, with_catalog=case in jobs.CASES_WITH_CATALOG
    )
    return jobs.predict(
        spark, *paths, case, new_scratch_path(spark, "predictions"), **_EXPORT_LAYOUT
    )


def _export_job_inputs(
    spark: SparkSession, data_dir: str, with_catalog: bool
) -> tuple[str, str, str]:
    """Export the job inputs and return the training, catalog and test directories.

    The catalog path is an empty string unless `with_catalog` is set.
    """
    export_tasks = [
        partial(export_csv, spark, data_dir, table)
        for table in ("ratings", "test_pairs")
    ]
    if with_catalog:
        export_tasks.append(partial(export_json, spark, data_dir, "businesses"))
    training_path, test_path, catalog_path = [
        *run_concurrently(spark, export_tasks),
        "",
    ][:3]
    return training_path, catalog_path, test_path
