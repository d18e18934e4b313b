"""Approximate nearest neighbour search with cross-polytope LSH (Andoni et al. 2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. A
vector's hash is the signed axis nearest to its rotated direction, and a bucket key combines several
such hashes. In each hash table, a query probes the buckets whose axes are nearest to it. All
candidates in those buckets are ranked by exact distance.

The number of probes required depends on the data, so it is tuned against exact search on a sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, size

from footfall.llm.arrays import (
    changes,
    concat_ranges,
    runs,
    list_array_to_matrix,
    matrix_to_list_array,
)
from footfall.llm.exchange import (
    Batches,
    replicate_into_tiles,
    map_tiles,
    materialize_and_clean_shuffle,
)
from footfall.llm.rows import pack_row_struct, column, map_rows, unpack_row_struct
from footfall.llm.vectors import (
    is_valid_vector,
    get_distinct_dimensions,
    sample_matrix,
    l2_normalize,
)
from footfall.operators.joins import union_all

# Target number of rows per hash table bucket.
BUCKET_ROWS = 64
# Approximate maximum number of queries, and of candidate rows, that a task compares at a time.
TILE_ROWS = 1024
# Probe count multiplier for retrying queries that find too few neighbours.
WIDENING = 8
# Approximate number of probe candidates held in memory, which sets the vector batch size.
_CANDIDATES = 1 << 20

_FOUND = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    n_tables: int = 12,
    sample_size: int = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest candidates as `query_id, rank, vec_id, score`.

    The score is the Euclidean distance between the original vectors in double precision. Ties are
    broken by the smaller id, and a query never matches its own id. Queries with fewer than `k`
    results are retried with progressively more probes. Each vector dimension gets a separate index,
    tuned on `sample_size` candidates; vectors of different dimensions are never compared.

    A row is excluded if its integer id is null, or if its vector is null, zero or has a null or
    non-finite component. Rows with the same id are deduplicated, keeping the minimum distance.
    Other columns are ignored. The result is empty if there are no queries or no candidates.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k must be at least 1, and target_recall above 0 and at most 1"
        )
    columns = column(id_col).cast("long").alias("id"), column(vector_col).alias(
        "vector"
    )
    queries, candidates = queries.select(*columns), candidates.select(*columns)
    is_valid = is_valid_vector() & col("id").isNotNull()
    queries = queries.filter(is_valid).distinct()
    # Duplicate vectors always tie, so only the k + 1 with the smallest ids can be in the result.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    numbered = (
        candidates.filter(is_valid).distinct().withColumn("copy_no", duplicate_rank)
    )
    candidates = materialize_and_clean_shuffle(
        numbered.filter(col("copy_no") <= k + 1).drop("copy_no")
    )

    results = []
    for dim in sorted(
        {*get_distinct_dimensions(queries)} & {*get_distinct_dimensions(candidates)}
    ) or [0]:
        dim_queries, dim_candidates = (
            df.filter(size("vector") == dim) for df in (queries, candidates)
        )
        sample = sample_matrix(dim_candidates, sample_size)
        index = CrossPolytopeIndex.draw(sample, dim_candidates.count(), n_tables, seed)
        index = index.tuned(
            *_find_exact_neighbours(sample, dim_candidates, k), target_recall
        )
        results += _multi_probe_search(dim_queries, dim_candidates, index, k)
    return union_all(results)


def _multi_probe_search(
    queries: DataFrame, rows: DataFrame, index: "CrossPolytopeIndex", k: int
) -> Iterator[DataFrame]:
    """Yield results per round, retrying queries with fewer than `k` matches with more probes."""
    exploded_cols = "id", "vector", explode("buckets").alias("key")
    indexed = _with_lsh_buckets(rows, replace(index, n_probes=1)).select(*exploded_cols)
    while True:
        hashed_queries = _with_lsh_buckets(queries, index)
        matches = materialize_and_clean_shuffle(
            _search(hashed_queries.select(*exploded_cols), indexed, k)
        )
        completed_ids = matches.filter(col("rank") == k).select("query_id")
        queries = materialize_and_clean_shuffle(
            hashed_queries.drop("buckets").join(
                completed_ids.toDF("id"), "id", "left_anti"
            )
        )
        if index.n_probes == index.n_buckets or queries.isEmpty():
            yield matches
            return
        yield matches.join(completed_ids, "query_id", "left_semi")
        index = replace(index, n_probes=min(index.n_buckets, WIDENING * index.n_probes))


@dataclass(frozen=True)
class CrossPolytopeIndex:
    # Subtracted from each vector before it is normalised.
    centre: np.ndarray
    # Random sign flips, indexed by table, hash function, round and coordinate.
    signs: np.ndarray
    # Number of axes for each hash function in a bucket key.
    n_axes: list[int]
    n_probes: int = 1

    @classmethod
    def draw(cls, sample: np.ndarray, n_rows: int, n_tables: int, seed: int) -> Self:
        padded_dim = max(8, 1 << (sample.shape[1] - 1).bit_length())
        n_axes = [padded_dim]
        while (
            load_factor := n_rows / BUCKET_ROWS / math.prod(2 * n for n in n_axes)
        ) > 2:
            n_axes.append(min(padded_dim, round(load_factor / 2)))
        signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (n_tables, len(n_axes), 3, padded_dim)
        )
        return cls(sample.sum(axis=0) / max(1, len(sample)), signs, n_axes)

    @property
    def n_buckets(self) -> int:
        return math.prod(2 * n for n in self.n_axes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's top `n_probes` buckets per table. Ids are unique across tables."""
        size_per_vector = max(self.signs.shape[-1], self.n_probes * 2 * self.n_axes[0])
        blocks = np.array_split(
            vectors, math.ceil(len(vectors) * size_per_vector / _CANDIDATES)
        )
        return np.vstack(
            [np.hstack(list(self._probe(block))) for block in blocks if len(block)]
        )

    def tuned(
        self, query_vectors: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> Self:
        """Return this index with enough probes to reach `recall` on the query-neighbour pairs."""
        if not len(query_vectors):
            return self
        queries, query_idx = np.unique(query_vectors, axis=0, return_inverse=True)
        query_offsets = (
            np.arange(len(queries))[:, None] * self.n_buckets * len(self.signs)
        )
        neighbour_buckets = (
            replace(self, n_probes=1).buckets(neighbours) + query_offsets[query_idx]
        )
        index = self
        while (
            np.isin(neighbour_buckets, index.buckets(queries) + query_offsets)
            .any(axis=1)
            .mean()
            < recall
        ):
            index = replace(
                index, n_probes=min(self.n_buckets, math.ceil(1.25 * index.n_probes))
            )
        return index

    def _probe(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        directions = np.zeros((self.signs.shape[-1], len(vectors)))
        directions[: vectors.shape[1]] = l2_normalize(vectors - self.centre).T
        for table, table_signs in enumerate(self.signs):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1))
            for signs, n_axes in zip(table_signs, self.n_axes):
                projections = rotate(directions, signs)[:n_axes].T
                combined_scores = (
                    scores[:, :, None]
                    + np.hstack([projections, -projections])[:, None, :]
                )
                combined_scores = combined_scores.reshape(len(vectors), -1)
                n_top = min(self.n_probes, combined_scores.shape[1])
                top_idx = np.argpartition(-combined_scores, n_top - 1, axis=1)[
                    :, :n_top
                ]
                prefix_idx, axis = np.divmod(top_idx, 2 * n_axes)
                buckets = (
                    np.take_along_axis(buckets, prefix_idx, axis=1) * 2 * n_axes + axis
                )
                scores = np.take_along_axis(combined_scores, top_idx, axis=1)
            yield buckets


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying a sign flip and Hadamard transform per row of `signs`."""
    dim = len(columns)
    for flips in signs:
        columns = columns * flips[:, None] / math.sqrt(dim)
        for level in range(dim.bit_length() - 1):
            upper, lower = columns.reshape(1 << level, 2, -1).transpose(1, 0, 2)
            columns = np.stack([upper + lower, upper - lower], axis=1).reshape(dim, -1)
    return columns


def _with_lsh_buckets(rows: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    def hash_rows(vectors: pa.Array) -> list[pa.Array]:
        return [matrix_to_list_array(index.buckets(list_array_to_matrix(vectors)))]

    packed = pack_row_struct(rows, ["id", "vector"], vector=col("vector"))
    return materialize_and_clean_shuffle(
        unpack_row_struct(map_rows(packed, hash_rows, "buckets array<long>"))
    )


def _find_exact_neighbours(
    sample: np.ndarray, rows: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each sampled vector with each of its `k` nearest neighbours, using a full scan."""

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            query_idx, row_idx, distances = _find_top_k_pairs(
                sample, list_array_to_matrix(batch["vector"]), k + 1
            )
            columns = {
                "query_id": query_idx,
                "vec_id": batch["id"].take(row_idx),
                "score": distances,
            }
            yield pa.record_batch({**columns, "vector": batch["vector"].take(row_idx)})

    schema = f"{_FOUND}, vector {rows.schema['vector'].dataType.simpleString()}"
    matches = _ranked(rows.mapInArrow(scan, schema), k + 1).filter("rank > 1").toArrow()
    neighbours = matches["vector"].combine_chunks().flatten().to_numpy()
    return sample[matches["query_id"].to_numpy()], neighbours.reshape(
        -1, sample.shape[1]
    )


def _search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` nearest rows among those that share a bucket `key` with it."""
    tiles = replicate_into_tiles(queries, rows, lit(1), TILE_ROWS)
    matches = map_tiles(tiles, partial(_search_tiles, k), _FOUND)
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return _ranked(deduplicated, k).select("query_id", "rank", "vec_id", "score")


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _search_tiles(k: int, batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    """Yield each query's `k` nearest rows across all tiles in the batch."""
    ids = batch["id"].to_numpy()
    vectors = list_array_to_matrix(batch["vector"])
    tile_results = []
    for start, middle, end in bounds:
        n_duplicates = end - middle - len(np.unique(ids[middle:end]))
        n_needed = k + 1 + n_duplicates
        query_idx, row_idx, distances = _find_top_k_pairs(
            vectors[start:middle], vectors[middle:end], n_needed
        )
        tile_results.append((ids[start + query_idx], ids[middle + row_idx], distances))
    query_idx, row_idx, distances = map(np.concatenate, zip(*tile_results))

    pair_order = np.lexsort([distances, row_idx, query_idx])
    selected = pair_order[
        changes(query_idx[pair_order], row_idx[pair_order])
        & (query_idx != row_idx)[pair_order]
    ]
    selected = selected[np.lexsort([distances[selected], query_idx[selected]])]
    selected = selected[concat_ranges(0, runs(query_idx[selected])[1]) < k]
    columns = {"query_id": query_idx, "vec_id": row_idx, "score": distances}
    yield pa.record_batch(columns).take(selected)


def _find_top_k_pairs(
    queries: np.ndarray, rows: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return index pairs and exact distances covering each query's `n` nearest rows, with ties.

    Pairs are preselected with a matrix product, using a tolerance for floating-point error.
    """
    queries, rows = queries.astype(float), rows.astype(float)
    squared_norms = (rows**2).sum(axis=1)
    approx_scores = squared_norms - 2 * queries @ rows.T
    kth = min(n, len(rows)) - 1
    tolerance = 1e-12 * (squared_norms.max() + (queries**2).sum(axis=1))
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
    query_idx, row_idx = np.nonzero(approx_scores <= cutoff[:, None])
    blocks = np.array_split(
        np.arange(len(row_idx)), 1 + row_idx.size * rows.shape[1] // _CANDIDATES
    )
    distances = [
        np.linalg.norm(queries[query_idx[b]] - rows[row_idx[b]], axis=1) for b in blocks
    ]
    return query_idx, row_idx, np.concatenate(distances)
