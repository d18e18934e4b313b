"""Bloom filters, distinct counts and reservoir samples of the recorded id stream, in batch mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds

from footfall.operators.sketches import bloom, distinct
from footfall.operators.sketches.reservoir import (
    LOGGED_SLOTS,
    Reservoir,
    assign_arrival_numbers,
)
from footfall.plans import inputs
from footfall.sources.tables import read_table
from footfall.workspace import materialize


def bloom_filter_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set bit of the stream's Bloom filter with the arrival that first set it."""
    first_arrivals = bloom.get_first_arrivals(inputs.arrivals(spark, data_dir))
    set_bits = bloom.FixedBloomFilter().first_setters(first_arrivals)
    return set_bits.select("bit_no", col("seq").alias("first_seq"))


def bloom_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival's Bloom filter result and whether its id was actually seen before."""
    membership = bloom.FixedBloomFilter().verdicts(inputs.arrivals(spark, data_dir))
    return membership.select("seq", "user_id", "maybe_seen", "really_seen")


def bloom_fpr_backfill(
    spark: SparkSession, data_dir: str, seconds: int = 10
) -> DataFrame:
    """Backfill the Bloom filter's false-positive rate log without replaying the stream."""
    arrivals = inputs.arrivals(spark, data_dir)
    first_arrivals = materialize(
        bloom.get_first_arrivals(arrivals, last_received_at=F.max("received_at"))
    )
    set_bits = bloom.FixedBloomFilter().first_setters(first_arrivals)
    counts = bloom.tallies(
        first_arrivals.withColumn("is_new", lit(True)), set_bits, seconds
    )
    rates = bloom.compute_cumulative_fpr(counts, seconds)
    return rates.select(timestamp_seconds("window_end").alias("batch_end"), "fpr")


def bloom_reviewer_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag arriving users who may be reviewers, using a Bloom filter of two bytes per reviewer."""
    reviewer_filter = bloom.BlockedBloomFilter.build(
        read_table(spark, data_dir, "reviews"), "user_id"
    )
    user_counts = inputs.arrivals(spark, data_dir).groupBy("user_id").count()
    return reviewer_filter.probe(
        user_counts.toDF("user_id", "n_arrivals"), "user_id", "maybe_reviewer"
    )


def window_distinct_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and distinct users per sliding window, including empty windows."""
    windows = distinct.SlidingWindows()
    window_users = distinct.aggregate_by_window_user(
        windows.attendance(inputs.arrivals(spark, data_dir), "received_at")
    )
    return distinct.with_window_end_timestamp(
        windows.fill_gaps(distinct.count_by_window(window_users))
    )


def window_estimate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the Flajolet-Martin estimate log without replaying the stream."""
    windows = distinct.SlidingWindows()
    window_users = distinct.aggregate_by_window_user(
        windows.attendance(inputs.arrivals(spark, data_dir), "received_at")
    )
    exact_count = count("*").alias("ground_truth")
    estimates = distinct.FlajoletMartin().estimate(
        window_users, "window_end", exact_count
    )
    return distinct.with_window_end_timestamp(windows.fill_gaps(estimates))


def reservoir_sample(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return a uniform sample of the arrivals: the reservoir's contents at the end of the stream."""
    reservoir = Reservoir(size)
    numbered_arrivals = assign_arrival_numbers(inputs.arrivals(spark, data_dir))
    return reservoir.contents(reservoir.placements(numbered_arrivals))


def reservoir_snapshots(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Backfill the snapshot log of five reservoir slots without replaying the stream."""
    reservoir = Reservoir()
    arrivals = inputs.arrivals(spark, data_dir)
    slot_assignments = reservoir.placements(assign_arrival_numbers(arrivals))
    return reservoir.snapshots(
        slot_assignments, LOGGED_SLOTS, every, 1, arrivals.count()
    )
