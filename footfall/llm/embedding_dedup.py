"""Near-duplicate detection for embeddings using learned binary codes.

Iterative quantisation (ITQ, Gong and Lazebnik 2011) learns rotations that give balanced sign bits
with low quantisation error. Each rotation produces a 64-bit code. As in multi-index hashing
(Norouzi, Punjani and Fleet 2012), the codes are split into substrings with one hash table each,
since codes within a small Hamming distance match on at least one substring. Every candidate pair is
verified using the cosine similarity of the original vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from footfall.llm.arrays import (
    slice_by_weight,
    concat_ranges,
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
from footfall.operators.graph.components import connected_components
from footfall.operators.graph.traversal import label_components
from footfall.operators.joins import lookup_join, union_all

CODE_BITS = 64
ITQ_PASSES = 30
# Maximum number of codes per vector. If recall is still too low, the substrings are shortened.
MAX_CODES = 16
# Extra substring bits beyond those needed to enumerate the vectors in the largest group.
SPARE_BITS = 3
# Number of synthetic pairs, exactly at the similarity threshold, used to estimate recall.
TRIAL_PAIRS = 8192
# Approximate maximum number of a bucket's vectors on each side of a tile compared by a task.
TILE_ROWS = 512
# Approximate number of vector components per chunk when verifying candidate pairs.
_SLAB_NUMBERS = 1 << 21


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    group_col: str | None = None,
    target_recall: float = 0.999,
    sample_size: int = 2048,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exact: bool = False,
) -> DataFrame:
    """Return each row's integer id with `n_links`, `component_id` and `kept`.

    A candidate pair from the index is linked if its cosine similarity, in double precision, is
    greater than or equal to `threshold` and both rows have the same `group_col` value, if given.
    `component_id` is the smallest id in the connected component, and the row with that id is marked
    `kept`. The codes are trained on `sample_size` vectors to reach `target_recall` for pairs
    exactly at the threshold, both for random noise and for differences drawn from the data. Set
    `exact` to compare all pairs in each group instead, tile by tile, so that no link is missed.

    Identical vectors are always linked, including duplicate rows. A row has no links if its id or
    group is null, or if its vector is null, zero or has a null or non-finite component. Each vector
    dimension gets a separate index, and vectors of different dimensions are never linked. Other
    columns are ignored, and empty input produces no rows.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    rows = embeddings.select(
        column(id_col).cast("long").alias("row_id"),
        (column(group_col) if group_col else lit(0)).alias("group"),
        column(vector_col).alias("vector"),
    )
    is_valid = is_valid_vector() & col("row_id").isNotNull() & col("group").isNotNull()
    grouped = rows.filter(is_valid).groupBy("group", "vector")
    vectors = grouped.agg(
        count("*").alias("n_copies"), F.min("row_id").alias("first_id")
    )
    vectors = materialize_and_clean_shuffle(
        vectors.withColumn("id", monotonically_increasing_id())
    )

    links_per_dim = []
    for dim in get_distinct_dimensions(vectors) or [0]:
        dim_vectors = vectors.filter(size("vector") == dim)
        max_group_size = (
            dim_vectors.groupBy("group").count().agg(F.max("count")).first()[0] or 1
        )
        sample = sample_matrix(dim_vectors, sample_size)
        index = BinaryIndex.fit(
            sample, max_group_size, threshold, 0 if exact else target_recall, seed
        )
        links_per_dim.append(
            _links(
                dim_vectors,
                replace(index, substring_bits=0) if exact else index,
                threshold,
            )
        )
    links = materialize_and_clean_shuffle(union_all(links_per_dim))

    link_counts = links.groupBy("id").agg(F.sum("n_others").alias("n_others"))
    edges = links.filter("id != root").select("root", "id").toDF("src", "dst")
    components = connected_components(
        materialize_and_clean_shuffle(edges.distinct())
    ).withColumnRenamed("vertex", "id")
    labelled = vectors.join(link_counts, "id", "left").join(components, "id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "id"))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = col("n_copies") - 1 + coalesce("n_others", lit(0))

    clustered = lookup_join(labelled, component_ids, "component")
    valid_rows = lookup_join(rows.filter(is_valid), clustered, ["group", "vector"])
    invalid_rows = rows.filter(~is_valid).select("row_id", lit(0), "row_id")
    result = valid_rows.select(
        "row_id", n_links.alias("n_links"), "component_id"
    ).union(invalid_rows)
    is_representative = col("row_id").eqNullSafe(col("component_id")).alias("kept")
    return result.select(
        col("row_id").alias(id_col), "n_links", "component_id", is_representative
    )


@dataclass(frozen=True)
class BinaryIndex:
    centre: np.ndarray
    # Projection matrix with `CODE_BITS` columns per code.
    projection: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "BinaryIndex":
        """Fit an index that reaches `recall`, preferring longer substrings, then fewer codes."""
        rng = np.random.default_rng(seed)
        sample = l2_normalize(sample if len(sample) else np.ones((1, 1)))
        # Fully centring a tight cluster would leave only its noise to encode.
        centre = sample.mean(axis=0)
        centre /= max(1.0, 2 * np.linalg.norm(centre))
        # Codes overfit their training data, so train on one half and evaluate on the other.
        sample, holdout = sample[::2], sample[1::2] if len(sample) > 1 else sample
        anchors, *others = rng.choice(holdout, (3, TRIAL_PAIRS))
        positive_sets = []
        for direction in (rng.standard_normal(anchors.shape), others[0] - others[1]):
            direction = l2_normalize(
                direction - anchors * (direction * anchors).sum(axis=1, keepdims=True)
            )
            positive_sets.append(
                threshold * anchors + math.sqrt(1 - threshold**2) * direction
            )

        rotations, code_diffs = [], []
        max_bits = min(CODE_BITS // 2, n_vectors.bit_length() + SPARE_BITS)
        for bits in range(max_bits, -1, -1):
            is_recalled = np.zeros(2 * TRIAL_PAIRS, bool)
            for n_codes in range(1, MAX_CODES + 1):
                if len(rotations) < n_codes:
                    rotations.append(learn_projection(sample - centre, rng))
                    encode = cls(centre, rotations[-1], bits).codes
                    code_diffs.append(
                        np.vstack(
                            [
                                encode(anchors) ^ encode(positives)
                                for positives in positive_sets
                            ]
                        )
                    )
                index = cls(centre, np.hstack(rotations[:n_codes]), bits)
                is_recalled |= (index.substrings(code_diffs[n_codes - 1]) == 0).any(
                    axis=1
                )
                if is_recalled.reshape(2, -1).mean(axis=1).min() >= recall:
                    return index
        raise AssertionError("substrings of no bits find every pair")

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (l2_normalize(vectors) - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64)

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Split the codes into substrings, with one column per hash table."""
        bits = self.substring_bits
        shifts = np.arange(
            CODE_BITS // bits if bits else 1, dtype=np.uint64
        ) * np.uint64(bits)
        return (codes[:, :, None] >> shifts & np.uint64((1 << bits) - 1)).reshape(
            len(codes), -1
        )


def learn_projection(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a PCA projection and an ITQ rotation that moves vectors close to hypercube vertices.

    Starting from a random rotation, alternate between updating the binary codes and the rotation.
    """
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
    projected = centred @ principal_axes
    rotation = np.linalg.qr(rng.standard_normal((CODE_BITS, principal_axes.shape[1])))[
        0
    ].T
    for _ in range(ITQ_PASSES):
        binary_codes = np.where(projected @ rotation > 0, 1.0, -1.0)
        # Regularise towards the previous rotation so directions the sample doesn't span stay random.
        u, _, vt = np.linalg.svd(
            projected.T @ binary_codes + rotation, full_matrices=False
        )
        rotation = u @ vt
    return principal_axes @ rotation


def _links(vectors: DataFrame, index: BinaryIndex, threshold: float) -> DataFrame:
    """Return rows of a vector `id`, a partial link count `n_others` and a local component `root`."""

    def encode(values: pa.Array) -> list[pa.Array]:
        codes = index.codes(list_array_to_matrix(values))
        return [
            matrix_to_list_array(matrix.view(np.int64))
            for matrix in (codes, index.substrings(codes))
        ]

    packed = pack_row_struct(
        vectors, ["id", "group", "vector", "n_copies"], vector=col("vector")
    )
    encoded = materialize_and_clean_shuffle(
        unpack_row_struct(
            map_rows(packed, encode, "codes array<long>, substrings array<long>")
        )
    )
    entries = encoded.select(
        "id", "group", posexplode("substrings").alias("table", "substring")
    )
    entries = entries.select(
        "id", "table", xxhash64("group", "table", "substring").alias("key")
    )
    colliding_keys = entries.groupBy("key").count().filter("count > 1").select("key")
    colliding_entries = materialize_and_clean_shuffle(
        lookup_join(entries, colliding_keys, "key")
    )

    tiles = replicate_into_tiles(
        colliding_entries, colliding_entries, lit(1), TILE_ROWS
    ).filter("left_band <= right_band")
    tiles = tiles.join(encoded.drop("group", "substrings"), "id")
    link_fn = partial(_link_tiles, index, threshold)
    return map_tiles(tiles, link_fn, "id long, n_others long, root long")


def _link_tiles(
    index: BinaryIndex, threshold: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    """Compute link counts and components for a batch of tiles without storing the full edge list."""
    unique_ids, vertex_idx = np.unique(batch["id"].to_numpy(), return_inverse=True)
    vectors = l2_normalize(list_array_to_matrix(batch["vector"]))
    n_copies = batch["n_copies"].to_numpy()
    n_others = np.zeros(len(unique_ids), np.int64)
    vertices = roots = np.arange(len(unique_ids))
    for left, right in _iter_candidate_pairs(
        index, batch, bounds, _SLAB_NUMBERS // vectors.shape[1] + 1
    ):
        is_linked = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= threshold
        left, right = left[is_linked], right[is_linked]
        np.add.at(n_others, vertex_idx[left], n_copies[right])
        np.add.at(n_others, vertex_idx[right], n_copies[left])
        src = np.append(vertices, vertex_idx[left])
        dst = np.append(roots, vertex_idx[right])
        roots = label_components(src, dst, len(unique_ids))
    result = pa.record_batch(
        {"id": unique_ids, "n_others": n_others, "root": unique_ids[roots]}
    )
    yield result.filter(n_others > 0)


def _iter_candidate_pairs(
    index: BinaryIndex, batch: pa.RecordBatch, bounds: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of candidate row pairs, keeping each only in the first table where it collides."""
    ids = batch["id"].to_numpy()
    tables = batch["table"].to_numpy()
    is_off_diagonal = batch["left_band"].to_numpy() != batch["right_band"].to_numpy()
    codes = list_array_to_matrix(batch["codes"]).view(np.uint64)
    substrings = index.substrings(codes).T.copy()

    start, middle, end = bounds.T
    left_idx = concat_ranges(start, middle - start)
    right_start, n_right = np.repeat([middle, end - middle], middle - start, axis=1)
    for chunk in slice_by_weight(n_right, chunk_size):
        right_idx = concat_ranges(right_start[chunk], n_right[chunk])
        pairs = np.stack([np.repeat(left_idx[chunk], n_right[chunk]), right_idx])
        pairs = pairs[:, is_off_diagonal[pairs[0]] | (ids[pairs[0]] < ids[pairs[1]])]
        for table, values in enumerate(substrings):
            pairs = pairs[
                :, (tables[pairs[0]] <= table) | (values[pairs[0]] != values[pairs[1]])
            ]
        yield tuple(pairs)
