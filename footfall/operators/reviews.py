"""Counts, means, rankings and samples of reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.times import in_year
from footfall.operators.cleaning import get_latest_listings, drop_nulls
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import add_row_number, top_k, top_k_per_group
from footfall.operators.sketches.distinct import estimate_distinct_count
from footfall.workspace import materialize


def summarize_reviews(reviews: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """Return one row of totals, distinct counts and the top `k` users and businesses by reviews.

    `reviews` must have `user_id`, `business_id` and `date`, a string that starts with the year.
    """
    entity_types = ("user", "business")
    entity_ids = array(
        *(
            struct(lit(entity).alias("kind"), col(f"{entity}_id").alias("id"))
            for entity in entity_types
        )
    )
    counts = materialize(
        reviews.select(
            inline(entity_ids), col("date").startswith(f"{year}-").alias("in_year")
        )
        .groupBy("kind", "id")
        .agg(count("*").alias("n"), count_if("in_year").alias("n_in_year"))
    )
    top_entities = top_k_per_group(counts, ["kind"], [desc("n"), "id"], k).select(
        col("kind").alias("leads"), "place", struct("id", "n").alias("leader")
    )

    def sum_over_users(column: str) -> Column:
        return zeroifnull(F.sum(when(col("kind") == "user", col(column))))

    agg_exprs = [
        sum_over_users("n").alias("n_review"),
        sum_over_users("n_in_year").alias(f"n_review_{year}"),
    ]
    for entity in entity_types:
        ranked_entries = collect_list(
            when(col("leads") == entity, struct("place", "leader"))
        )
        agg_exprs.append(count_if(col("kind") == entity).alias(f"n_{entity}"))
        agg_exprs.append(sort_array(ranked_entries)["leader"].alias(f"top{k}_{entity}"))
    return counts.unionByName(top_entities, allowMissingColumns=True).agg(*agg_exprs)


def compute_user_stats(reviews: DataFrame, year: int = 2018) -> DataFrame:
    """Compute per-user review counts (total and in `year`), distinct businesses and mean stars."""
    return (
        drop_nulls(reviews, "user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_reviews"),
            count_if(in_year(col("reviewed_at"), year)).alias(f"n_reviews_{year}"),
            count_distinct("business_id").alias("n_businesses"),
            avg("stars").alias("mean_stars"),
        )
    )


def top_k_by_review_count(reviews: DataFrame, key_col: str, k: int = 10) -> DataFrame:
    """Return the `k` values of `key_col` with the most reviews, breaking ties by smaller value."""
    counts = (
        drop_nulls(reviews, key_col).groupBy(key_col).agg(count("*").alias("n_reviews"))
    )
    return top_k(counts, [desc("n_reviews"), key_col], k).select(
        "place", key_col, "n_reviews"
    )


def join_listings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join each review to every listing of its business, adding the listing's city and stars."""
    listings = businesses.select(
        "business_id",
        col("line_no").alias("listing_no"),
        "city",
        col("stars").alias("catalog_stars"),
    )
    return reviews.join(listings, "business_id").select(
        *reviews.columns, *listings.columns[1:]
    )


def compute_city_totals(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute `n_reviews` and `star_sum` per city, counting a review once per business listing.

    Reviews are pre-aggregated by business to avoid skew on the join key.
    """
    business_totals = (
        drop_nulls(reviews, "business_id", "stars")
        .groupBy("business_id")
        .agg(count("*").alias("n_reviews"), F.sum("stars").alias("star_sum"))
    )
    return sum_by_city(
        business_totals.join(_select_business_cities(businesses), "business_id")
    )


def sum_by_city(partial_totals: DataFrame) -> DataFrame:
    """Aggregate partial totals by city and compute the mean rating as `stars`."""
    return partial_totals.groupBy("city").agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("star_sum").alias("star_sum"),
        (F.sum("star_sum") / F.sum("n_reviews")).alias("stars"),
    )


def rank_cities(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rank all cities by descending mean review stars, adding the rank as `place`."""
    city_means = compute_city_totals(reviews, businesses).select("city", "stars")
    return add_row_number(city_means, [desc("stars"), "city"], "place")


def top_k_cities(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` cities with the highest mean review stars."""
    top_cities = top_k(
        compute_city_totals(reviews, businesses), [desc("stars"), "city"], k
    )
    return top_cities.select("place", "city", "stars", "n_reviews")


def estimate_city_reviewers(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each city's review count and approximate number of distinct reviewers."""
    listing_counts = (
        _select_business_cities(businesses).groupBy("business_id", "city").count()
    )
    city_reviews = lookup_join(
        drop_nulls(reviews, "user_id"), listing_counts, "business_id"
    )
    return city_reviews.groupBy("city").agg(
        F.sum("count").alias("n_reviews"),
        estimate_distinct_count("user_id").alias("estimation"),
    )


def sample_by_city(
    reviews: DataFrame, businesses: DataFrame, sample_size: int = 100, seed: int = 553
) -> DataFrame:
    """Uniformly sample `sample_size` distinct review IDs per city by taking the smallest hashes."""
    cities = drop_nulls(get_latest_listings(businesses, "city"), "city")
    city_reviews = lookup_join(
        reviews.select("review_id", "business_id"), cities, "business_id"
    )
    population = city_reviews.select("city", "review_id").distinct()
    population_sizes = population.groupBy("city").agg(count("*").alias("n_population"))
    hashed = population.withColumn("draw", xxhash64(lit(seed), "city", "review_id"))
    sample = top_k_per_group(hashed, ["city"], ["draw", "review_id"], sample_size)
    return sample.join(population_sizes, "city").select(
        "city", "review_id", "n_population"
    )


def partition_loads(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition `df` round-robin into `n_partitions` and count the rows in each partition."""
    partition_counts = (
        df.repartition(n_partitions).groupBy(spark_partition_id().alias("id")).count()
    )
    return (
        df.sparkSession.range(n_partitions)
        .join(partition_counts, "id", "left")
        .select(
            col("id").cast("int").alias("partition_no"),
            lit(n_partitions).alias("n_partition"),
            zeroifnull("count").alias("n_items"),
        )
    )


def profile_file_partitions(partition_counts: DataFrame) -> DataFrame:
    """Aggregate `file, partition_no, n_items` rows into per-file `n_rows`, `skew` and partitions."""
    entries = sort_array(collect_list(struct("partition_no", "n_items")))
    mean_rows_per_file = partition_counts.agg(
        F.sum("n_items") / count_distinct("file")
    ).scalar()
    return (
        partition_counts.groupBy("file")
        .agg(
            F.sum("n_items").alias("n_rows"),
            entries["partition_no"].alias("partition_nos"),
            entries["n_items"].alias("n_items"),
        )
        .withColumn("skew", col("n_rows") / mean_rows_per_file)
    )


def _select_business_cities(businesses: DataFrame) -> DataFrame:
    return drop_nulls(businesses, "business_id", "city").select("business_id", "city")
