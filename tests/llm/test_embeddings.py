from collections import Counter

import numpy as np
import pytest

from footfall.llm import cross_polytope, embedding_dedup, queries
from footfall.llm.cross_polytope import find_nearest_neighbours, rotate
from footfall.llm.embedding_dedup import learn_projection, find_near_duplicate_vectors
from footfall.llm.vectors import l2_normalize
from tests.llm import brute_force
from tests.llm.support import load_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, rows_of, table

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, NAN],
    [INF, 1.0],
    [-INF, 1.0],
]


def embeddings(spark, rows):
    rows = [(*row, 0)[:3] for row in rows]
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def assert_recall(actual, vectors: np.ndarray, query_ids: range, k: int = 10) -> None:
    actual, n_hits = rows_of(actual), 0
    assert [row[:2] for row in actual] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for start, query_id in zip(range(0, len(actual), k), query_ids):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, _, ids, scores = zip(*actual[start : start + k])
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert sorted(set(zip(scores, ids))) == list(zip(scores, ids))
        n_hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:k]))
    assert n_hits >= 0.9 * len(actual)


def test_rotation_is_orthogonal():
    rotation = rotate(np.eye(16), np.random.default_rng(0).choice([-1.0, 1.0], (3, 16)))
    assert rotation @ rotation.T == pytest.approx(np.eye(16))


def test_recall_on_sample_embeddings(spark):
    rows = sorted(
        load_sample_rows("sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    actual = queries.nearest_embeddings(spark, data_dir("sf0.1"))
    assert_recall(actual, vectors, range(0, len(rows), 100))


def test_recall_with_varying_cluster_norms_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(cross_polytope, "TILE_ROWS", 40)
    monkeypatch.setattr(cross_polytope, "BUCKET_ROWS", 2)
    rng = np.random.default_rng(1)
    centroids = 5 + rng.normal(size=(12, 20)) * rng.uniform(0.5, 4, (12, 1))
    vectors = rng.choice(centroids, 1500) + rng.normal(size=(1500, 20))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = find_nearest_neighbours(df.filter("vec_id % 20 = 0"), df)
    assert_recall(actual, vectors, range(0, 1500, 20))


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(spark):
    rows = [(1, [1.0, 0.0]), (3, [1.0, 2.0]), (2, [1.0, -2.0]), (4, [-9.0, 0.0])]
    rows += [(None, [1.0, 0.0])]
    rows = embeddings(
        spark, [*rows, *rows[:2], (4, [1.0, 7.0]), *enumerate(INVALID_VECTORS, 10)]
    )
    actual = find_nearest_neighbours(
        rows.filter("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL"), rows
    )
    assert_same_rows(actual, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 7.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert find_nearest_neighbours(empty_df, empty_df).count() == 0
    assert find_near_duplicate_vectors(empty_df).count() == 0


def test_learned_rotation_has_balanced_bits_and_lower_quantization_error_than_random(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    points = l2_normalize(rng.normal(size=(600, 80)) * np.linspace(0.1, 3, 80))
    points -= points.mean(axis=0)
    projected = points @ learn_projection(points, rng)
    monkeypatch.setattr(embedding_dedup, "ITQ_PASSES", 0)
    assert (
        np.abs(projected).sum()
        > 1.05 * np.abs(points @ learn_projection(points, rng)).sum()
    )
    assert (projected > 0).mean(axis=0) == pytest.approx(0.5, abs=0.08)


def test_near_duplicates_match_brute_force_near_threshold_and_in_dense_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 50)
    rng = np.random.default_rng(3)
    vectors = rng.choice(rng.normal(size=(150, 48)), 900) + 0.14 * rng.normal(
        size=(900, 48)
    )
    vectors[:300] = vectors[0] + 0.03 * rng.normal(size=(300, 48))
    vectors[300:340] = vectors[340]
    vectors[600:] *= rng.uniform(0.01, 100, (300, 1))
    labels = rng.integers(2, size=900).tolist()
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    degree = Counter(sum(edges, []))
    component_ids = brute_force.connected_components(range(900), edges)

    df = embeddings(spark, zip(range(900), vectors.tolist(), labels))
    actual = find_near_duplicate_vectors(df, group_col="label", target_recall=1.0)
    assert_same_rows(
        actual,
        [(n, degree[n], component_ids[n], component_ids[n] == n) for n in range(900)],
    )


def test_invalid_rows_are_unmatched_and_duplicate_rows_match(spark, tmp_path):
    rows = [(2, [1.0, 2.0]), (2, [1.0, 2.0]), (1, [2e-200, 4e-200]), (3, [1.0, 2.0], 1)]
    rows += [(None, [1.0, 2.0]), (4, [1.0, 2.0], None), (5, [1.0, 2.0], None)]
    rows += enumerate(INVALID_VECTORS * 2, 10)
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(1, 2, 1, True), *[(2, 2, 1, False)] * 2] + [
        (n, 0, n, True) for n, *_ in rows[3:]
    ]
    assert_same_rows(queries.near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_vectors_only_match_within_the_same_dimension(spark):
    vectors_16d = np.random.default_rng(4).normal(size=(100, 16)).tolist()
    df = embeddings(spark, enumerate([[1.0, 2.0, 3.0]] * 3 + [[1.0]] + vectors_16d))
    duplicates = find_near_duplicate_vectors(df).filter("n_links > 0")
    assert_same_rows(duplicates, [(n, 2, 0, n == 0) for n in range(3)])
    neighbours = find_nearest_neighbours(df.filter("vec_id IN (0, 3, 4)"), df)
    assert_same_rows(
        neighbours.filter("query_id < 4"), [(0, 1, 1, 0.0), (0, 2, 2, 0.0)]
    )
    assert neighbours.filter("query_id = 4 AND vec_id > 4").count() == 10


@pytest.mark.parametrize(("exact", "least_found"), [(False, 0.99), (True, 1)])
def test_near_duplicate_recall_in_high_dimensions_with_decaying_spectrum(
    spark, exact, least_found
):
    base, noise = (
        np.random.default_rng(5).normal(size=(2, 1000, 768)) * np.arange(1, 769) ** -0.5
    )
    base = l2_normalize(base)
    noise = l2_normalize(noise - base * (noise * base).sum(axis=1, keepdims=True))
    vectors = np.vstack([base, 0.9805 * base + (1 - 0.9805**2) ** 0.5 * noise]).tolist()
    df = embeddings(spark, [(n, vector, n % 10) for n, vector in enumerate(vectors)])
    actual = find_near_duplicate_vectors(df, group_col="label", exact=exact).filter(
        "n_links > 0"
    )
    assert actual.filter("n_links > 1 OR component_id != vec_id % 1000").isEmpty()
    assert actual.count() >= least_found * 2000


def test_search_on_clustered_data_scores_under_ten_percent_of_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    pair_counts = []
    original_search = cross_polytope._search
    vectors = rng.choice(rng.normal(size=(500, 32)), 50_000) + 0.4 * rng.normal(
        size=(50_000, 32)
    )

    def search_spy(query_df, corpus_df, k):
        bucket_sizes = (
            dict(side.groupBy("key").count().collect())
            for side in (query_df, corpus_df)
        )
        query_counts, corpus_counts = map(Counter, bucket_sizes)
        pair_counts.append(
            sum(n * corpus_counts[key] for key, n in query_counts.items())
        )
        return original_search(query_df, corpus_df, k)

    monkeypatch.setattr(cross_polytope, "_search", search_spy)
    df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    actual = find_nearest_neighbours(df.filter("vec_id % 20 = 0"), df)
    assert_recall(actual.filter("query_id % 200 = 0"), vectors, range(0, 50_000, 200))
    assert sum(pair_counts) < 0.1 * 2500 * 50_000
