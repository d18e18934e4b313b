"""Readers for the cleaned input data shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.cleaning import filter_valid_arrivals, filter_valid_visits
from footfall.operators.overlap import Sets
from footfall.sources.tables import read_table


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_visits(read_table(spark, data_dir, "visits"))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_arrivals(read_table(spark, data_dir, "arrivals"))


def read_user_baskets(spark: SparkSession, data_dir: str) -> Sets:
    """Return the set of businesses that each user visited."""
    return Sets.of(visits(spark, data_dir), "user_id", "business_id")


def read_business_visitors(spark: SparkSession, data_dir: str) -> Sets:
    """Return the set of users who visited each business."""
    return Sets.of(visits(spark, data_dir), "business_id", "user_id")


def raters(spark: SparkSession, data_dir: str) -> Sets:
    """Return the set of users who rated each business, including ratings with null stars."""
    return Sets.of(read_table(spark, data_dir, "ratings"), "business_id", "user_id")
