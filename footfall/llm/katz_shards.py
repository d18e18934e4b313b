"""N-gram table shards and the Katz backoff computations that run on them.

N-grams are stored as lists of columns of word codes; the last column holds the predicted words.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from footfall.llm.arrays import (
    assign_buckets,
    first_occurrence_indices,
    hash_columns,
    mix64,
    lengths_to_offsets,
    pack_arrays,
    segment_sums,
    runs,
    argsort_hashes,
    unpack_arrays,
)
from footfall.llm.exchange import Exchange
from footfall.llm.text import hash_words

NGrams = list[np.ndarray]

# Counts above this are reliable and not discounted.
MAX_DISCOUNTED_COUNT = 5
# Absolute discount used when the Good-Turing estimate is unusable, e.g. on a tiny corpus.
FALLBACK_DISCOUNT = 0.5
# Batch size in bytes for extracting n-grams from texts.
TEXT_BATCH_BYTES = 5 << 20

# Codes of the start-of-text padding and the end-of-text token.
BEGIN, END = range(2)
# Message kinds. A model table has one COUNTS and one WEIGHTS message per shard.
COUNTS, WEIGHTS, REQUESTS, REPLIES = range(4)


class Codebook:
    """Encodes frequent words as small integers, which compress well, and other words as hashes."""

    _LONG = np.int64(1 << 62)

    def __init__(self, frequent_hashes: bytes):
        self._words = np.concatenate(
            [[BEGIN, END], np.frombuffer(frequent_hashes, np.int64)]
        )
        self._mask = (4 << len(self._words).bit_length()) - 1
        self._codes = np.zeros(self._mask + 1, np.int32)
        # On a bucket collision the last write wins, so the most frequent word is written last.
        self._codes[self._words[:END:-1] & self._mask] = np.arange(
            len(self._words) - 1, END, -1
        )

    @classmethod
    def is_short(cls, codes: np.ndarray) -> np.ndarray:
        return codes & cls._LONG == 0

    def grams(self, texts: pa.Array, order: int) -> tuple[NGrams, np.ndarray]:
        """Return the n-gram ending at each token, and the token count of each text."""
        hashes, n_words = hash_words(texts)
        hashes = hashes.view(np.int64)
        codes = self._codes[hashes & self._mask]
        codes = np.where(self._words[codes] == hashes, codes, hashes | self._LONG)
        ngrams = [np.insert(codes, np.cumsum(n_words), END)]
        offsets = lengths_to_offsets(n_words + 1)
        for _ in range(order - 1):
            ngrams.insert(0, np.roll(ngrams[0], 1))
            ngrams[0][offsets[:-1]] = BEGIN
        return ngrams, n_words + 1


def hash_contexts(ngrams: NGrams) -> np.ndarray:
    return hash_columns(ngrams[:-1], len(ngrams[-1]))


def aggregate_ngram_counts(
    ngrams: NGrams, counts: np.ndarray
) -> tuple[NGrams, np.ndarray, np.ndarray]:
    """Return distinct n-grams in first-seen order, their summed counts, and the inverse index."""
    first_indices = first_occurrence_indices(hash_columns(ngrams, len(counts)))
    is_first = first_indices == np.arange(len(first_indices))
    inverse = (np.cumsum(is_first) - 1)[first_indices]
    unique_indices = np.flatnonzero(is_first)
    return (
        [words[unique_indices] for words in ngrams],
        np.bincount(inverse, counts).astype(np.int64),
        inverse,
    )


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the absolute discount for each count from 0 to `MAX_DISCOUNTED_COUNT + 1` (Katz 1987).

    `counts_of_counts` holds the number of n-grams seen 1, 2, ..., `MAX_DISCOUNTED_COUNT + 1` times.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratios = (counts + 1) * counts_of_counts[1:] / (counts * counts_of_counts[:-1])
        correction = (
            (MAX_DISCOUNTED_COUNT + 1) * counts_of_counts[-1] / counts_of_counts[0]
        )
        coefficients = (ratios - correction) / (1 - correction)
    discounts = np.where(
        (coefficients > 0) & (coefficients < 1),
        counts * (1 - coefficients),
        FALLBACK_DISCOUNT,
    )
    return np.concatenate([[0], discounts, [0]])


def context_denominators(totals: np.ndarray, n_discounted: np.ndarray) -> np.ndarray:
    """Return each context's denominator, reserving 1 for backoff if no count is discounted."""
    return totals + (n_discounted == 0)


@dataclass
class NGramLevel:
    """The partitioning of one n-gram order, and the global statistics shared by its shards.

    All n-grams of a context go to the same shard, unless the context is a hot key listed in
    `crowded`. Hot contexts are salted by word across all shards, and their denominators and
    backoff weights are stored here.
    """

    order: int
    n_shards: int
    shards_per_task: int
    # Weighting and lookups run in this many passes over the shards, to limit shuffle disk usage.
    n_turns: int
    crowded: np.ndarray
    crowded_totals: np.ndarray | None = None
    crowded_freed: np.ndarray | None = None
    crowded_weights: np.ndarray | None = None
    taken: np.ndarray | None = None
    # Per shard: the number of distinct n-grams and the sum of their counts.
    sizes: np.ndarray | None = None
    masses: np.ndarray | None = None

    @property
    def to_shards(self) -> Exchange:
        return Exchange(self.n_shards, self.shards_per_task)

    @property
    def to_copies(self) -> Exchange:
        return Exchange(int(self.first_slots[-1]), self.shards_per_task)

    def turns(self, exchange: Exchange) -> list[range]:
        bounds = {exchange.n_slots * i // self.n_turns for i in range(self.n_turns + 1)}
        return [range(start, stop) for start, stop in pairwise(sorted(bounds))]

    def crowded_no(self, keys: np.ndarray) -> np.ndarray:
        """Return each context's index among the hot contexts, or -1 if it is not hot."""
        keys, (bitmap, index) = keys.view(np.int64), self._crowded_index
        candidates = np.flatnonzero(bitmap[keys & len(bitmap) - 1])
        positions = np.full(len(keys), -1)
        positions[candidates] = index.get_indexer(keys[candidates])
        return positions

    @cached_property
    def _crowded_index(self) -> tuple[np.ndarray, pd.Index]:
        """A bitmap prefilter on the low key bits, which avoids most lookups, and the index."""
        size = 64 << len(self.crowded).bit_length()
        bitmap = np.zeros(size, bool)
        bitmap[self.crowded & size - 1] = True
        return bitmap, pd.Index(self.crowded)

    def shard_of(self, ngrams: NGrams) -> np.ndarray:
        keys = hash_contexts(ngrams)
        hot_rows = np.flatnonzero(self.crowded_no(keys) >= 0)
        keys[hot_rows] = mix64(keys[hot_rows] + ngrams[-1][hot_rows].view(np.uint64))
        return assign_buckets(keys, self.n_shards)

    @cached_property
    def copies(self) -> np.ndarray:
        """The replica count of each shard. Shards with very frequent n-grams get more replicas."""
        return np.maximum(1, self.masses // max(1, self.masses.mean())).astype(np.int64)

    @cached_property
    def first_slots(self) -> np.ndarray:
        return lengths_to_offsets(self.copies)

    def slot_of(self, shards: np.ndarray, requester_ids: np.ndarray) -> np.ndarray:
        """Return the slot serving each request, choosing the shard replica by requester id."""
        return self.first_slots[shards] + assign_buckets(
            mix64(requester_ids), self.copies[shards]
        )

    def with_crowded(
        self, keys: np.ndarray, local_values: np.ndarray, hot_values: np.ndarray
    ) -> np.ndarray:
        """Return one value per context: from `hot_values` if it is hot, else `local_values`."""
        hot_indices = self.crowded_no(keys)
        return np.where(
            hot_indices < 0, local_values, np.append(hot_values, 0)[hot_indices]
        )

    def freed(self, counts: np.ndarray) -> np.ndarray:
        return self.taken[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


@dataclass
class Shard:
    """Distinct n-grams with their counts, grouped by context and sorted by context key."""

    contexts: list[np.ndarray]
    fanouts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ngrams: NGrams, counts: np.ndarray) -> tuple["Shard", np.ndarray]:
        """Build a shard from distinct n-grams, and return it with the sort permutation."""
        keys = hash_contexts(ngrams)
        sort_order = argsort_hashes(keys)
        run_starts, fanouts = runs(keys[sort_order])
        contexts = [column[sort_order[run_starts]] for column in ngrams[:-1]]
        return (
            cls(contexts, fanouts, ngrams[-1][sort_order], counts[sort_order]),
            sort_order,
        )

    @classmethod
    def empty(cls, order: int) -> "Shard":
        empty_array = np.zeros(0, np.int64)
        return cls([empty_array] * (order - 1), empty_array, empty_array, empty_array)

    def encode(self) -> bytes:
        return pack_arrays(*self.contexts, self.fanouts, self.words, self.counts)

    @classmethod
    def decode(cls, encoded: bytes) -> "Shard":
        *contexts, fanouts, words, counts = unpack_arrays(encoded)
        return cls(contexts, fanouts, words, counts)

    @cached_property
    def keys(self) -> np.ndarray:
        return hash_columns(self.contexts, len(self.fanouts))

    @cached_property
    def totals(self) -> np.ndarray:
        """The denominator of each context, computed from this shard's counts only."""
        n_discounted = segment_sums(
            (self.counts <= MAX_DISCOUNTED_COUNT).astype(np.int64), self.fanouts
        )
        return context_denominators(
            segment_sums(self.counts, self.fanouts), n_discounted
        )

    def shortened(self) -> tuple[NGrams, np.ndarray, np.ndarray]:
        """Drop the first word of each n-gram and apply `aggregate_ngram_counts`."""
        contexts = [np.repeat(column, self.fanouts) for column in self.contexts[1:]]
        return aggregate_ngram_counts([*contexts, self.words], self.counts)

    def tallies(self, group_ids: np.ndarray) -> np.ndarray:
        """Return a row per context group: id, distinct n-grams, total count and counts of counts.

        `group_ids` holds the group id of each context, or -1 to skip the context.
        """
        unique_ids, inverse = np.unique(group_ids[group_ids >= 0], return_inverse=True)
        inverse = np.repeat(inverse, self.fanouts[group_ids >= 0])
        counts = self.counts[np.repeat(group_ids >= 0, self.fanouts)]
        n_bins = MAX_DISCOUNTED_COUNT + 3
        flat_indices = inverse * n_bins + np.minimum(counts, n_bins - 1)
        histogram = np.bincount(
            flat_indices, minlength=len(unique_ids) * n_bins
        ).reshape(-1, n_bins)
        totals = np.bincount(inverse, counts).astype(np.int64)
        return np.column_stack(
            [unique_ids, histogram.sum(axis=1), totals, histogram[:, 1:-1]]
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(np.repeat(self.keys, self.fanouts) + self.words.view(np.uint64))

    def find(self, keys: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Look up n-grams by context key and word. Return their positions, or -1 if absent."""
        return self._index.get_indexer(keys + words.view(np.uint64))

    def find_contexts(self, keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.keys, keys)
        return np.where(
            np.searchsorted(self.keys, keys, side="right") > positions, positions, -1
        )
