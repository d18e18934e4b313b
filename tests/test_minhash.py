from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from footfall.operators import minhash
from footfall.operators.minhash import MinHash
from footfall.operators.overlap import Sets
from footfall.plans import similarity as queries
from footfall.plans.similarity_sql import RATER_SIMILARITIES
from tests.support import assert_same_rows, data_dir, rows_of, run_sql

OVERLAPS_SQL = f"""
WITH {RATER_SIMILARITIES}
SELECT business_id, neighbour_id, n_shared, n_either FROM similarities
WHERE business_id < neighbour_id
"""


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def overlaps(folder):
    return {
        (a, b): (n_shared, n_union)
        for a, b, n_shared, n_union in rows_of(run_sql(OVERLAPS_SQL, folder))
    }


@pytest.fixture(scope="module")
def signatures(spark, folder):
    return collect_signatures(spark, folder)


def collect_signatures(spark, folder: str) -> dict[str, tuple]:
    return {
        key: values
        for key, _, values in rows_of(queries.minhash_signatures(spark, folder))
    }


def expected_lsh_buckets(signatures: dict) -> list[tuple]:
    buckets = defaultdict(list)
    for key, values in sorted(signatures.items()):
        for band in range(50):
            buckets[band, values[3 * band : 3 * band + 3]].append(key)
    return [
        (band, keys, len(keys)) for (band, _), keys in buckets.items() if len(keys) > 1
    ]


def count_shared_bands(signatures: dict) -> Counter:
    return Counter(
        pair
        for _, keys, _ in expected_lsh_buckets(signatures)
        for pair in combinations(keys, 2)
    )


def test_signature_agreement_approximates_jaccard_similarity(signatures, overlaps):
    within_tolerance = [
        abs(np.mean(np.equal(signatures[a], signatures[b])) - n_shared / n_union)
        <= 0.15
        for (a, b), (n_shared, n_union) in overlaps.items()
    ]
    assert {len(values) for values in signatures.values()} == {150}
    assert np.mean(within_tolerance) >= 0.99


def test_lsh_buckets_are_complete(spark, folder, signatures):
    assert_same_rows(
        queries.lsh_buckets(spark, folder), expected_lsh_buckets(signatures)
    )


def test_lsh_search_has_no_false_positives_and_high_recall(spark, folder, overlaps):
    expected = {
        (*pair, n / n_union)
        for pair, (n, n_union) in overlaps.items()
        if 2 * n >= n_union
    }
    actual = rows_of(queries.lsh_similar_pairs(spark, folder))
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(expected) - len(actual) <= 0.01 * len(expected) + 2


def test_recall_audit_counts_every_overlapping_pair(
    spark, folder, signatures, overlaps
):
    candidates = count_shared_bands(signatures)
    similarity_bins = defaultdict(list)
    for pair, (n_shared, n_union) in overlaps.items():
        probability = 1 - (1 - (n_shared / n_union) ** 3) ** 50
        similarity_bins[10 * n_shared // n_union].append(
            (1, probability, pair in candidates)
        )
    expected = [
        (bin_id, *map(sum, zip(*pairs))) for bin_id, pairs in similarity_bins.items()
    ]
    assert_same_rows(queries.lsh_recall_audit(spark, folder), expected)


def make_set_pairs_with_bots(spark, n_pairs: int, n_bots: int) -> Sets:
    """Build set pairs with a Jaccard similarity of exactly 0.5, counting the bots in every set."""
    shared = "string(id div 2)"
    unique = f"transform(sequence(0, {n_bots // 2}), n -> id || '.' || n)"
    bots = f"transform(sequence(1, {n_bots}), n -> 'bot' || n)"
    members = f"explode(concat(array({shared}), {unique}, {bots})) AS member"
    return Sets(spark.range(2 * n_pairs).selectExpr("id AS key", members))


def test_candidates_grow_linearly_when_one_user_rates_everything(spark):
    for n_pairs in (1000, 4000):
        leaf_sizes = (
            MinHash()
            .forest(make_set_pairs_with_bots(spark, n_pairs, 1))
            .groupBy("leaf")
            .count()
        )
        max_leaf_size, n_collisions = leaf_sizes.selectExpr(
            "max(count)", "sum(count - 1)"
        ).first()
        assert max_leaf_size == 2 and n_pairs < n_collisions < 7 * n_pairs


@pytest.mark.parametrize("n_bots", [1, 9])
def test_splitting_hot_buckets_keeps_recall_above_99_percent(
    spark, monkeypatch, n_bots
):
    # At this loss setting, sets with one third hot members rely on the LSH forest alone.
    monkeypatch.setattr(minhash, "SPLITTING_LOSS", 0.008)
    actual = rows_of(
        MinHash().similar_pairs(make_set_pairs_with_bots(spark, 10_000, n_bots))
    )
    assert set(actual) <= {(n, n + 1, 0.5) for n in range(0, 20_000, 2)}
    assert len(set(actual)) == len(actual) > 9900
