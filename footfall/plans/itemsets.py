"""Market basket analysis and frequent itemset mining over user visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    lit,
    size,
    sort_array,
    unix_micros,
)

from footfall.jobs import itemsets as jobs
from footfall.operators import baskets, itemsets
from footfall.operators.cleaning import USER_BUSINESS_KEY, drop_nulls
from footfall.operators.joins import lookup_join, union_all
from footfall.operators.overlap import Sets, order_pair_keys
from footfall.operators.sequences import frequent_sequences
from footfall.plans import inputs
from footfall.sources.tables import export_csv, read_table
from footfall.workspace import materialize, new_scratch_path


def distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (user, business) pair with its row count."""
    return (
        inputs.visits(spark, data_dir)
        .groupBy(*USER_BUSINESS_KEY)
        .agg(count("*").alias("n_rows"))
    )


def visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a basket of businesses for each user and a basket of users for each business."""
    visits = inputs.visits(spark, data_dir)
    return union_all(
        baskets.build_baskets(visits, f"{kind}_id", member_col).select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("basket_id"),
            "members",
            size("members").cast("long").alias("n_members"),
        )
        for kind, member_col in (("user", "business_id"), ("business", "user_id"))
    )


def visit_basket_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate the user and business baskets to keep row size bounded for large baskets."""
    memberships = inputs.visits(spark, data_dir).selectExpr(
        "stack(2, 'user', user_id, business_id, 'business', business_id, user_id)"
    )
    key_cols = ["kind", "basket_id"]
    return baskets.paginate_baskets(
        memberships.toDF(*key_cols, "member"), key_cols, "member", page_size
    )


def active_user_baskets(
    spark: SparkSession, data_dir: str, threshold: int = 12
) -> DataFrame:
    """Build baskets for users with more than `threshold` visits, counting repeat visits."""
    active_visits = baskets.filter_frequent_keys(
        inputs.visits(spark, data_dir), "user_id", threshold
    )
    return baskets.build_baskets(active_visits, *USER_BUSINESS_KEY).withColumnRenamed(
        "members", "business_ids"
    )


def business_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared visitors of each pair of businesses that has at least one."""
    pairs = inputs.read_business_visitors(spark, data_dir).touching_pairs()
    return order_pair_keys(pairs, *baskets.BUSINESS_PAIR, "n_shared")


def top_pairs_by_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` business pairs in each city by shared visitor count."""
    businesses = read_table(spark, data_dir, "businesses")
    return baskets.top_pairs_per_city(inputs.visits(spark, data_dir), businesses, k)


def frequent_business_sets_report(
    spark: SparkSession, data_dir: str, support: int = 10
) -> DataFrame:
    """Run the itemset job to find sets of businesses with at least `support` shared visitors."""
    frequent = jobs.frequent_sets(
        spark, 1, support, *_prepare_report_paths(spark, data_dir), multi_line=True
    )
    return _format_itemsets(frequent, "business_ids")


def frequent_user_sets_report(
    spark: SparkSession, data_dir: str, support: int = 8
) -> DataFrame:
    """Run the itemset job to find sets of users with at least `support` businesses in common."""
    frequent = jobs.frequent_sets(
        spark, 2, support, *_prepare_report_paths(spark, data_dir), multi_line=True
    )
    return _format_itemsets(frequent, "user_ids")


def active_user_itemsets_report(
    spark: SparkSession, data_dir: str, threshold: int = 12, support: int = 5
) -> DataFrame:
    """Run the itemset job on users with more than `threshold` visits."""
    paths = _prepare_report_paths(spark, data_dir)
    frequent = jobs.active_user_sets(spark, threshold, support, *paths, multi_line=True)
    return _format_itemsets(frequent, "business_ids")


def chunk_candidate_itemsets(
    spark: SparkSession, data_dir: str, support: int = 10, chunks: int = 2
) -> DataFrame:
    """Return the business itemsets that are locally frequent in at least one chunk of baskets."""
    candidates = itemsets.find_chunk_candidates(
        inputs.read_business_visitors(spark, data_dir), support, chunks
    )
    return _format_itemsets(candidates, "business_ids")


def two_pass_business_sets(
    spark: SparkSession, data_dir: str, support: int = 10, chunks: int = 2
) -> DataFrame:
    """Run the two-pass (SON) itemset job: find candidates per chunk, then count exact support."""
    paths = _prepare_report_paths(spark, data_dir)
    return _format_itemsets(
        jobs.frequent_sets(spark, 1, support, *paths, chunks, True), "business_ids"
    )


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who visited every business in each bundle, omitting zero-support bundles."""
    items_col = sort_array(array_distinct(array_compact("business_ids"))).alias("items")
    bundles = read_table(spark, data_dir, "bundles").select("bundle_id", items_col)
    support_counts = itemsets.count_support(
        inputs.read_business_visitors(spark, data_dir), bundles
    )
    bundles_with_support = lookup_join(bundles, support_counts, "items")
    return bundles_with_support.select(
        "bundle_id", size("items").alias("set_size"), "support"
    )


def closed_itemsets(spark: SparkSession, data_dir: str, support: int = 10) -> DataFrame:
    """Return the frequent business itemsets that have no proper superset with the same support."""
    closed = itemsets.closed_itemsets(
        inputs.read_business_visitors(spark, data_dir), support
    )
    return closed.withColumnRenamed("items", "business_ids")


def association_rules(
    spark: SparkSession, data_dir: str, support: int = 10, confidence: float = 0.5
) -> DataFrame:
    """Mine association rules from a set of visited businesses to a single consequent business."""
    visitors = inputs.read_business_visitors(spark, data_dir)
    frequent = itemsets.frequent_itemsets(visitors, support)
    return itemsets.derive_association_rules(
        frequent, visitors.popularity.count(), confidence
    )


def basket_recommendations(
    spark: SparkSession, data_dir: str, support: int = 10, confidence: float = 0.5
) -> DataFrame:
    """Run the job that recommends businesses by applying association rules to each basket."""
    paths = _prepare_report_paths(spark, data_dir)
    return jobs.recommend_by_rules(spark, support, confidence, *paths, multi_line=True)


def frequent_review_sequences(
    spark: SparkSession, data_dir: str, support: int = 10
) -> DataFrame:
    """Mine frequent sequences of businesses, ordered by each user's first review of them.

    Confidence is the support of a sequence divided by its support without the last item.
    """
    reviews = drop_nulls(
        read_table(spark, data_dir, "reviews"), *USER_BUSINESS_KEY, "reviewed_at"
    )
    first_reviews = reviews.groupBy("business_id", "user_id").agg(
        unix_micros(F.min("reviewed_at"))
    )
    sequences = frequent_sequences(
        Sets(materialize(first_reviews.toDF("key", "member", "value"))), support
    )
    return sequences.selectExpr(
        "items business_ids", "size(items) n_steps", "support", "confidence"
    )


def _prepare_report_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return export_csv(spark, data_dir, "visits"), new_scratch_path(spark, "itemsets")


def _format_itemsets(df: DataFrame, name: str) -> DataFrame:
    metric_cols = [column for column in df.columns if column != "items"]
    return df.select(
        col("items").alias(name), size("items").alias("set_size"), *metric_cols
    )
