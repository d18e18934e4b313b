"""Scalability tests for large and skewed inputs."""

from collections import Counter
from itertools import accumulate, combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, size, spark_partition_id, when

from footfall.operators import itemsets, joins
from footfall.operators.itemsets import (
    closed_itemsets,
    count_candidate_itemsets,
    frequent_itemsets,
)
from footfall.operators.overlap import Sets
from footfall.operators.ranking import add_group_row_number, top_k_per_group
from footfall.operators.similarity import nearest_neighbours, cluster_similar_sets
from footfall.plans import ingest, inputs, reviews
from footfall.workspace import materialize, release, scratch_scope, get_shared_root
from tests.support import assert_same_rows, data_dir, explain_plan, table

# A self-join on a key of this size would take hours, so these tests only finish if it is avoided.
HOT_KEY_SIZE = 200_000


def make_sets_with_hot_member(spark) -> Sets:
    """Build sets of three members: one common to all sets and two shared with one other set."""
    members = "explode(array(-1, id - id % 2, id - id % 2 + 1)) AS member"
    return Sets(spark.range(HOT_KEY_SIZE).selectExpr("id AS key", members))


def test_hot_member_does_not_generate_all_pairs(spark):
    sets = make_sets_with_hot_member(spark)
    assert_same_rows(
        sets.pairs_sharing(2).groupBy("n_shared").count(), [(3, HOT_KEY_SIZE // 2)]
    )
    assert_same_rows(
        sets.similar_pairs(0.5).groupBy("similarity").count(),
        [(1.0, HOT_KEY_SIZE // 2)],
    )


def test_nearest_neighbours_with_hot_member(spark):
    nearest = nearest_neighbours(make_sets_with_hot_member(spark), k=2)
    actual = nearest.groupBy(
        "similarity", when(col("place") == 2, col("key_b"))
    ).count()
    assert_same_rows(
        actual, [(1.0, None, HOT_KEY_SIZE), (0.2, 0, HOT_KEY_SIZE - 2), (0.2, 2, 2)]
    )


def test_nearest_neighbours_prunes_candidates_with_many_hot_members(spark, monkeypatch):
    rng, n, k = np.random.default_rng(0), 4000, 2
    incidence = np.zeros((n, 100 + n), np.float32)
    incidence[:, :100] = np.repeat(rng.random((n, 4)) < 0.4, 25, axis=1)
    incidence[np.repeat(np.arange(n), 3), 100 + rng.integers(n, size=3 * n)] = (
        rng.random(3 * n) < 0.7
    )
    n_shared = (incidence @ incidence.T).astype(float)
    sizes = incidence.sum(axis=1)
    similarity = (
        n_shared / np.maximum(sizes[:, None] + sizes - n_shared, 1) * (1 - np.eye(n))
    )
    nearest = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    expected = [
        (a, b, similarity[a, b], rank + 1) for (a, rank), b in np.ndenumerate(nearest)
    ]

    sets = Sets(table(spark, np.argwhere(incidence).tolist(), "key long, member long"))
    pair_counts = []

    def spy_overlaps(pairs: DataFrame) -> DataFrame:
        pair_counts.append(pairs.count())
        return Sets.overlaps(sets, pairs)

    monkeypatch.setattr(sets, "overlaps", spy_overlaps)
    assert_same_rows(
        nearest_neighbours(sets, k), [row for row in expected if row[2] > 0]
    )
    assert sum(pair_counts) < np.count_nonzero(similarity) / 2 / 20


def test_many_identical_sets_form_one_cluster(spark):
    duplicates = Sets(
        spark.range(HOT_KEY_SIZE).selectExpr(
            "id AS key", "explode(array(1, 2)) AS member"
        )
    )
    assert_same_rows(
        cluster_similar_sets(duplicates).drop("vertex").distinct(), [(0, HOT_KEY_SIZE)]
    )


def test_nearest_neighbours_with_many_identical_sets(spark):
    duplicates = spark.range(20_000).selectExpr(
        "id AS key", "explode(sequence(1, 100)) AS member"
    )
    actual = (
        nearest_neighbours(Sets(duplicates), k=1).groupBy("key_b", "similarity").count()
    )
    assert_same_rows(actual, [(0, 1.0, 19_999), (1, 1.0, 1)])


def test_frequent_itemsets_with_hot_items_and_oversized_basket(spark):
    hot_items = spark.range(HOT_KEY_SIZE).selectExpr(
        "explode(array(-3, -2, -1)) AS key", "id AS member"
    )
    large_basket = spark.range(HOT_KEY_SIZE).selectExpr(
        "id", f"explode(array(-1, {HOT_KEY_SIZE} + id))"
    )
    actual = frequent_itemsets(Sets(hot_items.union(large_basket)), 2)
    expected = [
        (1, 2, HOT_KEY_SIZE),
        (1, HOT_KEY_SIZE, 3),
        (2, HOT_KEY_SIZE, 3),
        (3, HOT_KEY_SIZE, 1),
    ]
    assert_same_rows(actual.groupBy(size("items"), "support").count(), expected)


def test_popular_items_are_not_intersected_pairwise(spark, monkeypatch):
    pair_counts = []
    common_members = Sets.common_members

    def spy_common_members(sets: Sets, pairs: DataFrame) -> DataFrame:
        pair_counts.append(pairs.count())
        return common_members(sets, pairs)

    monkeypatch.setattr(Sets, "common_members", spy_common_members)
    baskets = [*combinations(range(12), 3), (0, 1, 12)] * 5
    rows = [
        (item, basket_id) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = frequent_itemsets(Sets(table(spark, rows, "key long, member long")), 5)
    supports = Counter(
        s for basket in baskets for n in (1, 2, 3) for s in combinations(basket, n)
    )
    assert_same_rows(actual, supports.items())
    assert sum(pair_counts) == 2


def test_identical_baskets_yield_one_closed_itemset(spark):
    items = Sets(
        spark.range(40).selectExpr("id AS key", "explode(sequence(1, 10)) AS member")
    )
    assert_same_rows(closed_itemsets(items, 10), [(list(range(40)), 10, True)])


def test_candidates_do_not_depend_on_branch_splitting(spark, odd_dir, monkeypatch):
    expected = count_candidate_itemsets(
        inputs.read_business_visitors(spark, odd_dir), 10
    ).toArrow()
    monkeypatch.setattr(itemsets, "MAX_BRANCH_ITEMS", 40)
    assert_same_rows(
        count_candidate_itemsets(inputs.read_business_visitors(spark, odd_dir), 10),
        expected,
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(6000).selectExpr("id % 1 AS hot", f"id AS {name}") for name in "ab"
    )
    joined = joins.tiled_join(left, right, ["hot"], "a", "b")
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000**2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_lookup_join_uses_adaptive_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(90_000).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS cargo"
    )
    totals = (
        joins.lookup_join(facts, facts.groupBy("key").count(), "key")
        .groupBy("key")
        .max()
    )
    totals.collect()
    assert "skew=true" in explain_plan(totals)


def test_side_table_is_broadcast_only_within_row_limit(spark, monkeypatch, configure):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for n_rows in (5, 6):
        joined = joins.SideTable.of(spark.range(n_rows)).attach(
            spark.range(10), "id", "inner"
        )
        assert ("Broadcast" in explain_plan(joined)) == (n_rows == 5)
        assert joined.count() == n_rows


def test_group_row_numbers_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).selectExpr("id % 10 = 0 AS rare", "id")
    expected = []
    for is_rare in (False, True):
        ids = [n for n in reversed(range(300)) if (n % 10 == 0) == is_rare]
        expected += [
            (is_rare, *row) for row in zip(ids, range(1, 301), accumulate(ids))
        ]
    assert_same_rows(
        add_group_row_number(df, ["rare"], [desc("id")], "n", {"sum": "id"}), expected
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS group", "id")
    assert "row_number(), 2, Partial" in explain_plan(
        top_k_per_group(df, ["group"], ["id"], 2)
    )


def test_predicate_pushdown_and_column_pruning(spark):
    input_dir = data_dir("sf0.001")
    assert "GreaterThanOrEqual(reviewed_at" in explain_plan(
        reviews.reviews_of_year(spark, input_dir)
    )
    plan = explain_plan(reviews.top_businesses_by_reviews(spark, input_dir))
    assert "ReadSchema: struct<business_id:string>" in plan


def test_each_json_export_is_parsed_once(spark):
    assert (
        explain_plan(ingest.input_quality_report(spark, data_dir("sf0.001"))).count(
            "from_json("
        )
        == 2
    )


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_retained_table_outlives_scope_until_released(spark):
    with scratch_scope(spark) as retain:
        retained_df = retain(materialize(spark.range(3)))
    path = Path(urlsplit(retained_df.inputFiles()[0]).path)
    assert retained_df.count() == 3
    release(retained_df)
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
