"""Embedding validation, normalization and bounded sampling for index training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
    xxhash64,
)


def get_distinct_dimensions(df: DataFrame) -> list[int]:
    """Return the distinct vector dimensions. Only vectors of equal dimension are comparable."""
    return sorted(dim for (dim,) in df.select(size("vector")).distinct().collect())


def sample_matrix(df: DataFrame, sample_size: int) -> np.ndarray:
    """Return the `sample_size` vectors with the lowest hashes as deduplicated matrix rows."""
    sample = (
        df.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(sample_size)
        .toArrow()["vector"]
    )
    values = sample.combine_chunks().flatten().to_numpy().astype(float)
    return (
        np.unique(values.reshape(len(sample), -1), axis=0)
        if len(sample)
        else np.zeros((0, 1))
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit norm in float64, avoiding overflow and underflow. Zero rows stay zero."""
    tiny = np.finfo(float).tiny
    vectors = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True).astype(float), tiny
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


def is_valid_vector() -> Column:
    """Check that `vector` is non-null, nonzero and has no null or non-finite components.

    Spark orders NaN above all other values, so the upper bound check also rejects NaN.
    """
    min_value = array_min("vector")
    max_value = array_max("vector")
    has_no_nulls = size(array_compact("vector")) == size("vector")
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return coalesce(
        has_no_nulls & is_finite & ((min_value != 0) | (max_value != 0)), lit(False)
    )
