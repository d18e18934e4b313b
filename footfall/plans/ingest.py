"""Validate, load and upsert the raw exports, and prepare ratings for model training."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import ingest as jobs
from footfall.operators import parsing
from footfall.operators.dictionaries import build_dictionary
from footfall.sources.tables import (
    export_csv,
    export_lines,
    read_repartitioned,
    read_table,
    read_tables,
)
from footfall.workspace import new_scratch_path


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each raw export by parse status: valid, or the type of error."""
    parsers = {
        "review_lines": parsing.parse_reviews,
        "business_lines": parsing.parse_businesses,
        "rating_lines": parsing.parse_ratings,
    }
    return parsing.count_by_status(
        {
            name: parse(read_repartitioned(spark, data_dir, name))
            for name, parse in parsers.items()
        }
    )


def load_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review export into a new typed table."""
    input_path = export_lines(spark, data_dir, "review_lines")
    return jobs.load_reviews(
        spark, input_path, new_scratch_path(spark, "reviews"), _quarantine_path(spark)
    )


def load_businesses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog export into a new typed table."""
    lines = read_repartitioned(spark, data_dir, "business_lines")
    return jobs.load_businesses(
        lines, new_scratch_path(spark, "listings"), _quarantine_path(spark)
    )


def load_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incremental rating files into a new typed table."""
    input_path = export_lines(spark, data_dir, "rating_lines")
    return jobs.load_ratings(
        spark, input_path, new_scratch_path(spark, "ratings"), _quarantine_path(spark)
    )


def load_visits_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visit files from two exporters with different column names into one table."""
    input_path = export_csv(spark, data_dir, "visits", header=["user", "item"])
    headers = ["user,item", "user_id,business_id"]
    return jobs.load_visits(
        spark, input_path, new_scratch_path(spark, "visits"), headers, multi_line=True
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog table and upsert the newer export into it."""
    catalog = jobs.Catalog(spark, new_scratch_path(spark, "catalog"))
    catalog.create(read_table(spark, data_dir, "businesses"))
    return catalog.merge(
        read_repartitioned(spark, data_dir, "business_lines"), _quarantine_path(spark)
    )


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the training ratings and upsert the incremental ratings into it."""
    ratings = jobs.Ratings(spark, new_scratch_path(spark, "ratings"))
    ratings.create(read_table(spark, data_dir, "ratings"))
    return ratings.merge(
        read_repartitioned(spark, data_dir, "rating_lines"), _quarantine_path(spark)
    )


def business_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create per-business review statistics and incrementally update them from the review export."""
    stats = jobs.BusinessStats(spark, new_scratch_path(spark, "stats"))
    stats.create(read_table(spark, data_dir, "reviews"))
    return stats.merge(read_repartitioned(spark, data_dir, "review_lines"))


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to every user and business in the training and test data."""
    return build_dictionary(
        *read_tables(spark, data_dir, "ratings", "test_pairs")
    ).drop("n_rows")


def encoded_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training ratings as a sparse matrix with its user and business dictionaries."""
    ratings, test_pairs = read_tables(spark, data_dir, "ratings", "test_pairs")
    return jobs.export_matrix(ratings, test_pairs, new_scratch_path(spark, "matrix"))


def _quarantine_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "quarantine")
