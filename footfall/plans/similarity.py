"""Jaccard similarity between businesses (by their raters) and users (by businesses visited)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from footfall.jobs import ratings as jobs
from footfall.jobs.refresh import SimilarityIndex
from footfall.operators import similarity
from footfall.operators.baskets import BUSINESS_PAIR, explode_pairs
from footfall.operators.minhash import MinHash
from footfall.operators.overlap import order_pair_keys
from footfall.plans import inputs
from footfall.sources import files
from footfall.sources.tables import export_csv, export_lines, read_table
from footfall.workspace import new_scratch_path


def similar_businesses_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that finds all business pairs with a Jaccard similarity of at least 0.5."""
    return _run_similarity_job(spark, data_dir, minhash=False)


def lsh_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity job on MinHash candidates. It may miss pairs but has no false positives."""
    return _run_similarity_job(spark, data_dir, minhash=True)


def similar_businesses_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the similarity index, merge new ratings, and report added, kept and dropped pairs."""
    index = SimilarityIndex(spark, new_scratch_path(spark, "index"))
    index.create(read_table(spark, data_dir, "ratings"))
    return index.merge(
        files.read_lines(spark, export_lines(spark, data_dir, "rating_lines"))
    )


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 150-value MinHash signature per business, for estimating Jaccard similarity."""
    signatures = MinHash().signatures(inputs.raters(spark, data_dir))
    return signatures.toDF("business_id", "n_raters", "signature")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets: groups of businesses whose signatures match across an entire band."""
    buckets = (
        MinHash().buckets(inputs.raters(spark, data_dir)).toDF("band", "business_ids")
    )
    return buckets.withColumn("n_businesses", size("business_ids").cast("long"))


def lsh_bucket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets with one row per member, which scales to buckets of any size."""
    members = MinHash().bucket_members(inputs.raters(spark, data_dir))
    return members.toDF("band", "bucket_id", "business_id", "n_businesses")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business pairs that share an LSH bucket, as candidates for exact comparison."""
    return (
        MinHash()
        .candidates(inputs.raters(spark, data_dir))
        .toDF(*BUSINESS_PAIR, "n_bands")
    )


def lsh_recall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of pairs LSH finds with the expected number at each similarity level."""
    return MinHash().recall_by_tenth(inputs.raters(spark, data_dir))


def bundle_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of each business pair in an analyst-defined bundle."""
    pairs = explode_pairs(read_table(spark, data_dir, "bundles"), "business_ids")
    scored = similarity.compute_pair_similarities(inputs.raters(spark, data_dir), pairs)
    return order_pair_keys(scored, *BUSINESS_PAIR, "n_shared", "n_either", "similarity")


def similar_users_exact(
    spark: SparkSession, data_dir: str, min_businesses: int = 7, threshold: float = 0.5
) -> DataFrame:
    """Find all similar pairs among users who visited at least `min_businesses` businesses."""
    pairs = inputs.read_user_baskets(spark, data_dir).similar_pairs(
        threshold, min_businesses
    )
    return order_pair_keys(pairs, "user_a", "user_b", "n_shared", "similarity")


def nearest_businesses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each business's `k` nearest neighbours by Jaccard similarity of their raters."""
    return similarity.nearest_neighbours(inputs.raters(spark, data_dir), k).select(
        col("key_a").alias("business_id"),
        "place",
        col("key_b").alias("neighbour_id"),
        "similarity",
    )


def similar_business_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find connected components of similar businesses, e.g. duplicate or co-located listings."""
    groups = similarity.cluster_similar_sets(inputs.raters(spark, data_dir), threshold)
    return groups.toDF("business_id", "group_id", "n_members")


def _run_similarity_job(spark: SparkSession, data_dir: str, minhash: bool) -> DataFrame:
    paths = export_csv(spark, data_dir, "ratings"), new_scratch_path(spark, "similar")
    return jobs.similar_businesses(
        spark, *paths, minhash=minhash, multi_line=True, numbered=True
    )
