"""Quality classifier using regularized quadratic discriminant analysis of document statistics.

Each class is modeled as a Gaussian over the transformed statistics. Its covariance is shrunk toward
the pooled covariance, then toward a spherical one (Friedman 1989), and factorized once. The score
is the posterior probability computed from the difference of the two log densities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.llm.arrays import (
    hash_columns,
    segment_indices,
    runs,
    list_array_to_matrix,
    matrix_to_list_array,
)
from footfall.llm.exchange import Batches
from footfall.llm.rows import (
    pack_row_struct,
    column,
    map_rows,
    coerce_text,
    unpack_row_struct,
)
from footfall.llm.text import map_characters, hash_words

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "newline",
    "space",
    "stop",
    "exclamation",
    "symbol",
)
# Features in the `statistics` vector. Sizes are log-transformed and ratios are stored as log odds.
STATISTICS = (
    "n_characters",
    "word_length",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "top_word_share",
    "repeated_word_share",
    "repeated_triple_share",
)
# Smooths ratios away from 0 and 1, so that a single stray character does not create an outlier.
SHARE_MARGIN = 0.02


def compute_document_statistics(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and a `statistics` feature vector computed over each full text.

    Returns one row per input row, including duplicates; empty input gives empty output. Null text
    is treated as empty, and empty text still has finite statistics. An existing `statistics` column
    is overwritten.
    """
    rows = pack_row_struct(docs, keep, text=coerce_text(text_col))
    stats_df = map_rows(
        rows,
        lambda texts: [matrix_to_list_array(_compute_statistics(texts))],
        "statistics array<double>",
    )
    return unpack_row_struct(stats_df)


@dataclass(frozen=True)
class Gaussian:
    mean: np.ndarray
    # The inverse of the covariance's Cholesky factor.
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant term that depends only on the dimension."""
        mahalanobis = (((features - self.mean) @ self.whitening.T) ** 2).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        label_col: str = "quality",
        to_pooled: float = 0.1,
        to_sphere: float = 0.1,
    ) -> "QualityModel":
        """Fit on the rows of `compute_document_statistics` output labeled 0 (bad) or 1 (good).

        Rows are not deduplicated. A class with no rows uses the other class's distribution, so only
        the smoothed class priors determine the score. With no rows at all, every score is 0.5.
        """
        if not (0 <= to_pooled <= 1 and 0 < to_sphere <= 1):
            raise ValueError(
                "the shrinkage weights must lie within 0 and 1, to_sphere above 0"
            )
        moments = _compute_class_moments(labeled_df, label_col)
        counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        means, covariances = zip(
            *(_mean_and_covariance(m if m[0, 0] else total_moments) for m in moments)
        )
        pooled_cov = np.average(covariances, axis=0, weights=counts + 1)
        # The shrinkage target is spherical after standardizing each feature by its overall variance.
        variances = np.maximum(
            np.diag(_mean_and_covariance(total_moments)[1]), SHARE_MARGIN
        )

        def shrink_covariance(cov: np.ndarray) -> np.ndarray:
            blended_cov = (1 - to_pooled) * cov + to_pooled * pooled_cov
            target_scale = max(np.mean(np.diag(blended_cov) / variances), SHARE_MARGIN)
            return (1 - to_sphere) * blended_cov + to_sphere * target_scale * np.diag(
                variances
            )

        bad, good = (
            Gaussian.of(mean, shrink_covariance(cov))
            for mean, cov in zip(means, covariances)
        )
        return cls(bad, good, float(np.log((counts[1] + 1) / (counts[0] + 1))))

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Replace `statistics` with `score`, the probability that the document is good.

        Expects the output of `compute_document_statistics`. Identical statistics get identical
        scores, and an existing `score` column is overwritten.
        """
        keep = [name for name in stats_df.columns if name != "statistics"]
        rows = pack_row_struct(stats_df, keep, statistics=col("statistics"))
        return unpack_row_struct(
            map_rows(
                rows,
                lambda x: [self.probability(list_array_to_matrix(x))],
                "score double",
            )
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_likelihood_ratio = self.good.log_density(features) - self.bad.log_density(
            features
        )
        log_odds = self.prior_log_odds + log_likelihood_ratio
        return np.exp(-np.logaddexp(0, -log_odds))


def _classify_character(character: str) -> int:
    if character.isalpha():
        kind = "upper" if character.isupper() else "lower"
    elif character.isspace():
        kind = "newline" if character == "\n" else "space"
    elif character.isdigit():
        kind = "digit"
    else:
        kind = (
            "stop"
            if character in ".,;"
            else "exclamation" if character in "!?" else "symbol"
        )
    return CHARACTER_KINDS.index(kind)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    n_texts = len(texts)
    n_kinds = len(CHARACTER_KINDS)
    kinds, lengths = map_characters(texts.to_pylist(), _classify_character)
    kind_counts = np.bincount(
        segment_indices(lengths) * n_kinds + kinds, minlength=n_texts * n_kinds
    )
    word_hashes, n_words = hash_words(texts)
    text_idx = segment_indices(n_words)

    def count_ngram_repeats(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's repeat count for its most frequent word n-gram and for all n-grams."""
        n_ngrams = max(0, len(word_hashes) - n + 1)
        ngram_hashes = hash_columns(
            [word_hashes[i : i + n_ngrams] for i in range(n)], n_ngrams
        )
        keys = text_idx[:n_ngrams] << 40 | (ngram_hashes >> 24).view(np.int64)
        keys = np.sort(keys[text_idx[:n_ngrams] == text_idx[n - 1 :]])
        group_starts, counts = runs(keys)
        max_repeats = np.zeros(n_texts, np.int64)
        np.maximum.at(max_repeats, keys[group_starts] >> 40, counts - 1)
        return max_repeats, np.bincount(keys[group_starts] >> 40, counts - 1, n_texts)

    ratios = np.column_stack(
        [
            kind_counts.reshape(n_texts, n_kinds) / np.maximum(lengths, 1)[:, None],
            np.column_stack([*count_ngram_repeats(1), count_ngram_repeats(3)[1]])
            / np.maximum(n_words, 1)[:, None],
        ]
    )
    log_odds = np.log((ratios + SHARE_MARGIN) / (1 - ratios + SHARE_MARGIN))
    return np.column_stack(
        [np.log1p(lengths), np.log((lengths + 1) / (n_words + 1)), log_odds]
    )


def _compute_class_moments(labeled_df: DataFrame, label_col: str) -> np.ndarray:
    """Return the per-class sum of outer products of the feature vectors, each prefixed with a 1."""
    dim = len(STATISTICS) + 1

    def accumulate_moments(batches: Batches) -> Batches:
        sums = np.zeros((2, dim, dim))
        for batch in batches:
            features = np.column_stack(
                [np.ones(len(batch)), list_array_to_matrix(batch["statistics"])]
            )
            for label, class_sum in enumerate(sums):
                class_features = features[batch["label"].to_numpy() == label]
                class_sum += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    rows = labeled_df.select("statistics", column(label_col).cast("int").alias("label"))
    partial_sums_df = rows.filter("label IN (0, 1)").mapInArrow(
        accumulate_moments, "cell long, value double"
    )
    totals = partial_sums_df.groupBy("cell").sum("value").toArrow()
    flat_moments = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), 2 * dim * dim
    )
    return flat_moments.reshape(2, dim, dim)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from a matrix of summed moments."""
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
