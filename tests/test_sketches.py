"""Tests that compare sketch estimates and samples with exact results."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from footfall.functions.hashing import utf8_byte_sum, utf8_mod
from footfall.operators.sketches.bloom import BlockedBloomFilter, FixedBloomFilter
from footfall.operators.sketches.distinct import (
    FlajoletMartin,
    SlidingWindows,
    aggregate_by_window_user,
)
from footfall.operators.sketches.reservoir import Reservoir
from footfall.plans import reviews, sketches
from footfall.plans.inputs_sql import CURRENT_LISTINGS
from footfall.streaming.membership import ScalableBloomFilter
from tests.odd_rows import EDGE_CASE_IDS
from tests.support import assert_same_rows, data_dir, rows_of, run_sql, table

TWO_HASHES = ((1, 1), (3, 2))


@pytest.fixture
def six_arrivals(spark):
    events = zip("abalcd", (1, 4, 8, 12, 15, 25))
    rows = [
        (second, datetime.fromtimestamp(second, UTC), user) for user, second in events
    ]
    return table(spark, rows, "seq long, received_at timestamp, user_id string")


def test_utf8_hashes_match_python_integer_arithmetic(spark):
    ids = [*EDGE_CASE_IDS, "\0a", "abcd", "z" * 5000]
    id_col = col("id")
    actual = table(spark, zip(ids), "id string").select(
        id_col,
        utf8_mod(id_col, 69_997),
        utf8_mod(id_col, 2**31 - 1),
        utf8_byte_sum(id_col),
    )
    int_by_id = {text: int.from_bytes(text.encode()) for text in ids}
    expected = [
        (t, x % 69_997, x % (2**31 - 1), sum(t.encode())) for t, x in int_by_id.items()
    ]
    assert_same_rows(actual, expected)


def test_small_bloom_filter_gives_false_positive_on_hash_collision(six_arrivals):
    membership_df = FixedBloomFilter(11, TWO_HASHES).verdicts(six_arrivals)
    positives_df = membership_df.filter("maybe_seen").select(
        "seq", "user_id", "really_seen"
    )
    assert_same_rows(positives_df, [(8, "a", True), (12, "l", False)])


def test_flajolet_martin_matches_worked_example(six_arrivals):
    users_df = aggregate_by_window_user(
        SlidingWindows().attendance(six_arrivals, "received_at")
    )
    actual = FlajoletMartin(13, 8, TWO_HASHES).estimate(
        users_df, "window_end", count("*")
    )
    assert_same_rows(
        actual, [(10, 2, 2), (20, 4, 2), (30, 5, 2), (40, 3, 2), (50, 1, 1)]
    )


def test_blocked_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).selectExpr(
        "string(id) AS key", "id % 2 = 0 AS inside"
    )
    probed_df = BlockedBloomFilter.build(keys_df.filter("inside"), "key").probe(
        keys_df, "key", "passes"
    )
    pass_rates = dict(
        probed_df.groupBy("inside").agg(avg(col("passes").cast("int"))).collect()
    )
    assert pass_rates[True] == 1
    assert pass_rates[False] < 0.01


def test_bloom_reviewer_probe_has_no_false_negatives(spark, odd_dir):
    expected_sql = """
        SELECT user_id, count(*), coalesce(user_id IN (SELECT user_id FROM reviews), false)
        FROM arrivals WHERE user_id <> '' GROUP BY user_id
    """
    expected = rows_of(run_sql(expected_sql, odd_dir))
    actual = rows_of(sketches.bloom_reviewer_probe(spark, odd_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(approx[2] for approx, exact in zip(actual, expected) if exact[2])


def test_scalable_bloom_filter_bounds_false_positive_rate_beyond_initial_capacity():
    keys = np.random.default_rng(5).integers(-(2**63), 2**63, size=(200_000, 2))
    inserted_keys, absent_keys = np.split(keys, 2)
    bloom = ScalableBloomFilter(capacity=1024)
    for batch in np.array_split(inserted_keys, 7):
        bloom = ScalableBloomFilter(1024, bloom.room, list(bloom.layers))
        bloom.add(batch)
    assert bloom.contains(inserted_keys).all()
    assert bloom.contains(absent_keys).mean() < 0.005


def test_reservoir_is_uniform_at_every_stream_length(spark):
    numbered_df = spark.range(1, 1_000_001).toDF("arrival_no")
    placements = Reservoir().placements(numbered_df).orderBy("arrival_no").collect()
    slots = {}
    for slot, n in placements:
        slots[slot] = n
        quartile_counts = Counter(
            4 * (arrival_no - 1) // n for arrival_no in slots.values()
        )
        assert slot == n - 1 or n > 100
        assert n < 400 or all(
            7 <= quartile_counts[quartile] <= 45 for quartile in range(4)
        )
    assert len(placements) == pytest.approx(100 * (1 + np.log(10_000)), rel=0.1)


def test_reservoir_sample_contains_distinct_numbered_arrivals(spark, odd_dir):
    numbered_sql = "SELECT row_number() OVER (ORDER BY received_at, seq), seq, user_id FROM arrivals"
    arrivals = set(rows_of(run_sql(f"{numbered_sql} WHERE user_id <> ''", odd_dir)))
    sample = rows_of(sketches.reservoir_sample(spark, odd_dir))
    assert [row[0] for row in sample] == list(range(100))
    assert len({row[1:] for row in sample} & arrivals) == 100


def test_city_reviewer_estimates_are_within_tolerance(spark):
    expected_sql = """
        SELECT city, count(*), count(DISTINCT user_id)
        FROM reviews JOIN businesses USING (business_id)
        WHERE user_id IS NOT NULL AND city IS NOT NULL GROUP BY city
    """
    expected = rows_of(run_sql(expected_sql, data_dir("sf0.1")))
    actual = rows_of(reviews.city_reviewers_estimate(spark, data_dir("sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(approx[2] - exact[2]) <= 0.1 * exact[2] + 3
        for approx, exact in zip(actual, expected)
    )


def test_city_samples_have_expected_size_and_are_uniform(spark):
    population_sql = f"""
        WITH {CURRENT_LISTINGS}
        SELECT city, list(DISTINCT review_id) FROM reviews JOIN listings USING (business_id)
        WHERE city IS NOT NULL GROUP BY city
    """
    populations = dict(rows_of(run_sql(population_sql, data_dir("sf0.1"))))
    samples = defaultdict(set)
    for city, review_id, size in rows_of(
        reviews.city_review_sample(spark, data_dir("sf0.1"))
    ):
        assert size == len(populations[city])
        samples[city].add(review_id)
    for city, population in populations.items():
        median_id = median(population)
        assert samples[city] <= set(population)
        assert len(samples[city]) == min(100, len(population))
        assert (
            len(population) <= 100
            or 20 <= sum(n < median_id for n in samples[city]) <= 80
        )
