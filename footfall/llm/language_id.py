"""Nearest-centroid language identification, with several centroids per language.

Each text is encoded as a unit TF-IDF vector over hashed character n-grams. Spherical k-means fits a
few centroids per language to cover its scripts, genres or spellings. A text is assigned the language
of the centroid with the highest cosine similarity, and is rejected if that similarity is far below
that of training texts of the same language and a similar length.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    floor,
    log2,
    percentile_approx,
    xxhash64,
)

from footfall.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    segment_indices,
    segment_sums,
    slice_by_weight,
    runs,
    to_list_array,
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
from footfall.llm.text import map_characters

UNDETERMINED = "und"
# Maximum n-gram length in characters, and width of the feature hash in bits.
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
# Fitting fails with more labels than this, which bounds the model size (256 KB per centroid).
MAX_LANGUAGES = 500
K_MEANS_ITERATIONS = 8
# A similarity is an outlier if it is this many interquartile ranges below the lower quartile.
OUTLIER_FENCE = 3.0

_CHARACTERS_PER_BATCH = 1 << 17
_MULTIPLIER = np.uint32(0x9E3779B1)
# The code of a word separator, and the flag bit of a combining mark (not counted as a letter).
_GAP, _MARK = 0, 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    # One column per centroid, and the language of each.
    centroids: np.ndarray
    languages: list[str]
    # Per language: text lengths (log2 of the letter count) and the rejection threshold at each.
    floors: dict[str, tuple[list[float], list[float]]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        sample_per_language: int = 1000,
        reject_below: float = 0.5,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageModel":
        """Fit the model on rows that have a language label and at least one letter.

        Document frequencies and rejection thresholds use all such rows, including duplicates.
        Centroids use at most `sample_per_language` distinct texts per language. A text is rejected
        if its similarity is both an outlier and less than `reject_below` times the median.
        """
        labelled = docs.select(
            column(lang_col).cast("string").alias("lang"),
            coerce_text(text_col).alias("text"),
        ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        idf = _compute_idf(labelled.select("text"))
        centroids = _fit_centroids(
            labelled, idf, centroids_per_language, sample_per_language
        )
        model = cls(idf, *centroids, floors={})
        return replace(
            model,
            floors=_compute_rejection_thresholds(
                model.predict(labelled, keep=["lang"]), reject_below
            ),
        )

    def predict(
        self, docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns plus `lang_pred`, `score` (cosine), `rejected` and `n_letters`.

        Each input row yields one output row, including duplicates, and texts are never truncated.
        Ties go to the first language in sort order. A rejected text still gets its nearest language.
        A text that is null or has no letters gets `und`, scores 0 and is rejected. A model with no
        centroids also predicts `und` for all other texts, but does not reject them. New columns
        overwrite `keep` columns of the same name, and empty input yields no rows.
        """
        schema = "lang_pred string, score double, rejected boolean, n_letters long"
        rows = pack_row_struct(docs, keep, text=coerce_text(text_col))
        return unpack_row_struct(
            map_rows(rows, lambda texts: zip(*self._verdicts(texts)), schema)
        )

    def _verdicts(self, texts: pa.Array) -> Iterator[tuple[str, float, bool, int]]:
        for ngrams in _Grams.of(texts):
            products = (
                self.centroids[ngrams.features] * ngrams.weights(self.idf)[:, None]
            )
            for similarities, n_letters in zip(
                segment_sums(products, ngrams.sizes), ngrams.n_letters
            ):
                if not n_letters or not self.languages:
                    yield UNDETERMINED, 0.0, not n_letters, n_letters
                    continue
                language = self.languages[similarities.argmax()]
                score = min(1.0, float(similarities.max()))
                log_lengths, thresholds = self.floors.get(language, ([0], [0]))
                threshold = np.interp(np.log2(n_letters), log_lengths, thresholds)
                yield language, score, bool(score <= threshold), n_letters


@dataclass(frozen=True)
class _Grams:
    """A sparse matrix of feature counts for a batch of texts."""

    features: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    n_letters: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Iterator["_Grams"]:
        padded = [f"  {text} " for text in texts.to_pylist()]
        for batch_slice in slice_by_weight(
            np.array([len(text) for text in padded]), _CHARACTERS_PER_BATCH
        ):
            yield cls._count(padded[batch_slice])

    @classmethod
    def _count(cls, texts: list[str]) -> "_Grams":
        """Count the character n-grams within each word, including its surrounding separators."""
        char_codes, lengths = map_characters(texts, _normalize_character)
        text_prefixes = segment_indices(lengths).astype(np.uint32) << FEATURE_BITS
        in_word = char_codes != _GAP
        n_letters = segment_sums(
            (in_word & (char_codes < _MARK)).astype(np.int64), lengths
        )

        hashes = (char_codes + 1) * _MULTIPLIER
        interior_in_word = np.ones(len(char_codes), bool)
        keys = [(text_prefixes | hashes >> 32 - FEATURE_BITS)[in_word]]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = ((hashes ^ hashes >> 15)[:-1] + char_codes[offset:]) * _MULTIPLIER
            interior_in_word = interior_in_word[:-1]
            is_ngram = interior_in_word & (
                in_word[:-offset] | in_word[1 : len(hashes) + 1]
            )
            keys.append(
                (text_prefixes[:-offset] | hashes >> 32 - FEATURE_BITS)[is_ngram]
            )
            interior_in_word = interior_in_word & in_word[offset:]
        keys = np.sort(np.concatenate(keys))
        run_starts, counts = runs(keys)
        text_indices, features = np.divmod(
            keys[run_starts].astype(np.int64), N_FEATURES
        )
        return cls(
            features, counts, np.bincount(text_indices, minlength=len(texts)), n_letters
        )

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return L2-normalized TF-IDF weights, using sublinear term frequency."""
        weights = (1 + np.log(self.counts.astype(np.float32))) * idf[self.features]
        return weights / np.repeat(
            np.sqrt(segment_sums(weights**2, self.sizes)), self.sizes
        )


def _normalize_character(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        ord(character) | _MARK
        if unicodedata.category(character).startswith("M")
        else _GAP
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Return the smoothed inverse document frequency of every feature."""

    def count_doc_freqs(batches: Batches) -> Batches:
        """Count documents per feature. An extra, last entry holds the total document count."""
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for ngrams in _Grams.of(batch["text"]):
                counts[:-1] += np.bincount(ngrams.features, minlength=N_FEATURES)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    doc_freqs = (
        texts.mapInArrow(count_doc_freqs, "feature long, n long")
        .groupBy("feature")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        doc_freqs[0].to_numpy(), doc_freqs[1].to_numpy(), N_FEATURES + 1
    )
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample slightly more than `sample_size` distinct texts per language, by lowest `draw` hash."""
    hashed = labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    fraction = (1.25 * sample_size / approx_count_distinct("draw")).alias("share")
    fractions = hashed.groupBy("lang").agg(fraction)
    collected_fractions = fractions.limit(MAX_LANGUAGES + 1).toArrow()
    if len(collected_fractions) > MAX_LANGUAGES:
        raise ValueError(f"the training rows have more than {MAX_LANGUAGES} languages")
    fractions = broadcast(
        labelled.sparkSession.createDataFrame(collected_fractions, fractions.schema)
    )
    return (
        hashed.join(fractions, "lang").filter("draw <= share").drop("share").distinct()
    )


def _fit_centroids(
    labelled: DataFrame, idf: np.ndarray, k: int, sample_size: int
) -> tuple[np.ndarray, list[str]]:
    def vectorize(texts: pa.Array) -> list[pa.Array]:
        chunks = [
            (ngrams.features, ngrams.weights(idf), ngrams.sizes)
            for ngrams in _Grams.of(texts)
        ]
        features, weights, sizes = map(np.concatenate, zip(*chunks))
        return [
            to_list_array(features.astype(np.int32), sizes),
            to_list_array(weights, sizes),
        ]

    rows = pack_row_struct(
        _sample_per_language(labelled, sample_size), ["lang", "draw"], text=col("text")
    )
    vectors = unpack_row_struct(
        map_rows(rows, vectorize, "features array<int>, weights array<float>")
    )
    centroid_table = vectors.groupBy("lang").applyInArrow(
        lambda group: _spherical_k_means(group.sort_by("draw")[:sample_size], k),
        "lang string, no long, centroid array<float>",
    )
    centroid_table = centroid_table.toArrow().sort_by(
        [("lang", "ascending"), ("no", "ascending")]
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    return np.ascontiguousarray(centroids.T), centroid_table["lang"].to_pylist()


def _spherical_k_means(vectors: pa.Table, k: int) -> pa.Table:
    """Fit at most `k` unit centroids for one language, initialized from the first `k` vectors."""
    features, sizes = from_list_array(vectors["features"].combine_chunks())
    weights = from_list_array(vectors["weights"].combine_chunks())[0]

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        assigned_entries = slice(lengths_to_offsets(sizes)[len(assignments)])
        flat_indices = (
            np.repeat(assignments, sizes[: len(assignments)]) * N_FEATURES
            + features[assigned_entries]
        )
        sums = np.bincount(
            flat_indices, weights[assigned_entries], k * N_FEATURES
        ).reshape(k, -1)
        sums = sums[sums.any(axis=1)]
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)

    centroids = compute_centroids(np.arange(min(k, len(sizes))))
    for _ in range(K_MEANS_ITERATIONS):
        similarities = [
            segment_sums(centroid[features] * weights, sizes) for centroid in centroids
        ]
        centroids = compute_centroids(np.argmax(similarities, axis=0))
    centroid_ids = np.arange(len(centroids))
    language = vectors["lang"][: len(centroids)]
    return pa.table(
        {
            "lang": language,
            "no": centroid_ids,
            "centroid": matrix_to_list_array(centroids),
        }
    )


def _compute_rejection_thresholds(
    predictions: DataFrame, reject_below: float
) -> dict[str, tuple[list, list]]:
    """Return the rejection threshold for each language and log2 length bucket.

    Each threshold is anchored at its bucket's upper bound, since longer texts are closer to their
    centroid.
    """
    quartiles = (
        predictions.filter("lang = lang_pred")
        .groupBy("lang", (floor(log2("n_letters")) + 1).alias("length"))
        .agg(percentile_approx("score", [0.25, 0.5, 0.75]))
    )
    thresholds_by_language: dict[str, tuple[list, list]] = {}
    for language, log_length, (q1, median, q3) in sorted(quartiles.collect()):
        log_lengths, thresholds = thresholds_by_language.setdefault(
            language, ([0], [0.0])
        )
        log_lengths.append(log_length)
        thresholds.append(
            max(0.0, min(reject_below * median, q1 - OUTLIER_FENCE * (q3 - q1)))
        )
    return thresholds_by_language
