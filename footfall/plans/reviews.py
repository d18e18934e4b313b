"""Review statistics, rankings and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from footfall.functions.times import in_year, utc_year
from footfall.jobs import reviews as jobs
from footfall.operators import reviews
from footfall.sources import sinks
from footfall.sources.tables import export_lines, read_table, read_tables
from footfall.workspace import new_scratch_path


def review_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job on the review export: totals, distinct counts and two top-ten lists."""
    export_path = export_lines(spark, data_dir, "review_lines")
    return jobs.review_summary(spark, export_path, new_scratch_path(spark, "summary"))


def partition_load_report(
    spark: SparkSession, data_dir: str, n_partitions: int = 8
) -> DataFrame:
    """Run the job that reports how the review export is distributed across partitions."""
    export_path = export_lines(spark, data_dir, "review_lines")
    return jobs.partition_loads(
        spark, export_path, new_scratch_path(spark, "loads"), n_partitions
    )


def stored_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews with one file per year and run the job that profiles the on-disk skew."""
    year = coalesce(utc_year(col("reviewed_at")).cast("string"), lit("unknown"))
    reviews_by_year = (
        read_table(spark, data_dir, "reviews")
        .withColumn("year", year)
        .repartition("year")
    )
    export_path = new_scratch_path(spark, "reviews")
    sinks.write_json(reviews_by_year, export_path, folder_by=["year"])
    profile = jobs.stored_profile(
        spark, export_path, new_scratch_path(spark, "profile")
    )
    file_label = regexp_extract("file", r"/year=(\w+)/[^/]*$", 1).alias("file_label")
    return profile.select(
        file_label, "n_rows", "skew", "n_partition", "partition_nos", "n_items"
    )


def city_stars_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that ranks all cities by mean rating in the review export."""
    return jobs.city_stars(
        spark,
        export_lines(spark, data_dir, "review_lines"),
        export_lines(spark, data_dir, "business_lines"),
        new_scratch_path(spark, "cities"),
        new_scratch_path(spark, "top-cities"),
    )


def reviews_of_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Return the reviews written in the given calendar year (UTC)."""
    return read_table(spark, data_dir, "reviews").filter(
        in_year(col("reviewed_at"), year)
    )


def reviews_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join reviews to listings to add the city and catalog rating, one row per match."""
    enriched_reviews = reviews.join_listings(
        *read_tables(spark, data_dir, "reviews", "businesses")
    )
    return enriched_reviews.drop("reviewed_at")


def user_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's review counts, distinct business count and mean rating."""
    return reviews.compute_user_stats(read_table(spark, data_dir, "reviews"))


def top_businesses_by_reviews(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` businesses by all-time review count."""
    return reviews.top_k_by_review_count(
        read_table(spark, data_dir, "reviews"), "business_id", k
    )


def top_cities_by_stars(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` cities by mean review rating."""
    return reviews.top_k_cities(
        *read_tables(spark, data_dir, "reviews", "businesses"), k
    )


def city_reviewers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of reviewers in each city."""
    return reviews.estimate_city_reviewers(
        *read_tables(spark, data_dir, "reviews", "businesses")
    )


def city_review_sample(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Take a stratified sample of `size` reviews per city so that small cities are represented."""
    return reviews.sample_by_city(
        *read_tables(spark, data_dir, "reviews", "businesses"), size
    )
