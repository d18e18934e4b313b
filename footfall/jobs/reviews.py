"""Reports on JSON exports of reviews. Invalid lines are skipped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from footfall.operators import reviews
from footfall.operators.cleaning import drop_nulls
from footfall.operators.joins import union_all
from footfall.sources import files, sinks
from footfall.workspace import materialize

DEFAULT_PARTITIONS = 16


def review_summary(
    spark: SparkSession,
    reviews_path: str,
    output_path: str,
    year: int = 2018,
    k: int = 10,
) -> DataFrame:
    """Write one JSON object with review totals and the top users and businesses by review count."""
    records = files.read_json_lines(
        spark, reviews_path, "user_id string, business_id string, date string"
    )
    valid_reviews = drop_nulls(records, "user_id", "business_id")
    summary = materialize(reviews.summarize_reviews(valid_reviews, year, k))
    sinks.write_json(summary, output_path)
    return summary


def partition_loads(
    spark: SparkSession, reviews_path: str, output_path: str, n_partitions: int = 8
) -> DataFrame:
    """Write one JSON object with line counts per partition for the default and a custom layout."""
    lines = files.read_lines(spark, reviews_path)
    layouts = {"default": DEFAULT_PARTITIONS, "customized": n_partitions}
    counts = materialize(
        union_all(
            reviews.partition_loads(lines, n).select(lit(layout).alias("layout"), "*")
            for layout, n in layouts.items()
        )
    )

    def summarize_layout(layout: str) -> Column:
        entry = when(col("layout") == layout, struct("partition_no", "n_items"))
        n_items = sort_array(collect_list(entry))["n_items"].alias("n_items")
        return struct(lit(layouts[layout]).alias("n_partition"), n_items).alias(layout)

    sinks.write_json(counts.agg(*map(summarize_layout, layouts)), output_path)
    return counts


def stored_profile(
    spark: SparkSession, reviews_path: str, output_path: str
) -> DataFrame:
    """Write one JSON object with an export's line counts per partition, without repartitioning.

    Returns each file's line count, its ratio to the mean, and the partitions that hold the file.
    """
    lines = files.read_lines(spark, reviews_path)
    n_partitions = lines.rdd.getNumPartitions()
    locations = lines.select("_metadata.file_path", spark_partition_id())
    counts = materialize(
        locations.toDF("file", "partition_no").groupBy("file", "partition_no").count()
    )
    counts = counts.withColumnRenamed("count", "n_items")

    all_partitions = (
        spark.range(n_partitions)
        .toDF("partition_no")
        .join(counts, "partition_no", "left")
    )
    totals = all_partitions.groupBy("partition_no").agg(
        zeroifnull(F.sum("n_items")).alias("n_items")
    )
    n_items = sort_array(collect_list(struct("*")))["n_items"].alias("n_items")
    n_partition = lit(n_partitions).alias("n_partition")
    sinks.write_json(totals.agg(n_partition, n_items), output_path)
    return reviews.profile_file_partitions(counts).select("*", n_partition)


def city_stars(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    output_path: str,
    top_path: str,
    k: int = 10,
) -> DataFrame:
    """Write each city's mean review stars as CSV, highest first, and the top `k` as JSON lines."""
    ranking = reviews.rank_cities(
        files.read_json_lines(spark, reviews_path, "business_id string, stars double"),
        files.read_json_lines(
            spark, businesses_path, "business_id string, city string"
        ),
    )
    sorted_cities = ranking.orderBy("place")
    sinks.write_csv(sorted_cities.select("city", "stars"), output_path)
    sinks.write_json(sorted_cities.limit(k), top_path)
    return ranking
