"""Vectorized word- and character-level operations on batches of texts."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    first_occurrence_indices,
    mix64,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)

# Regex for a word: a run of characters delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# `WordCache` capacity: the number of word slots (must be a power of two) and of token ids.
CACHED_WORDS = 1 << 22
CACHED_IDS = 10_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """Word spans in `data` and per-text word counts. Seven padding bytes follow the last word."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        data, offsets = text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        )
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        data, starts, lengths, _ = self
        uint64_view = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))

        def read_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(n_remaining, 8)).view(np.uint64)
            return (uint64_view[offsets] << excess_bits) + n_remaining.view(
                np.uint64
            ) * GOLDEN_GAMMA

        sums = read_chunks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_idx] - 1) >> 3
        word_idx = np.repeat(long_idx, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        sums[long_idx] += segment_sums(
            mix64(
                read_chunks(
                    starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
                )
            ),
            n_extra_chunks,
        )
        return mix64(sums)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the word count of each text."""
    words = Words.between_spaces(pc.ascii_lower(texts.cast(pa.string(), safe=False)))
    return words.hashes(), words.counts


def map_characters(
    texts: list[str], value: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's `value`, computed once per distinct character, and text lengths."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        value(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points], np.array([len(text) for text in texts], np.int64)


def merge_spans(
    spans: Iterable[Sequence[int]], touching: bool = True
) -> list[tuple[int, int]]:
    """Sort `(start, end)` spans and merge overlapping ones, plus adjacent ones if `touching`."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1] + touching:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


class WordCache:
    """Direct-mapped cache of token ids per word, so `encode_word` only runs on cache misses.

    `encode_word` maps a word's bytes to its ids, packed as 32-bit integers. A new word evicts the
    entry in its slot, and the whole cache is cleared once the id buffer exceeds its capacity.
    """

    def __init__(self, encode_word: Callable[[bytes], bytes]):
        self._encode_word = encode_word
        # Each slot holds a word's hash, then the offset and count of its ids, in 32 bits each.
        self._table = np.zeros((CACHED_WORDS, 2), np.int64)
        self._ids = bytearray()

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and the token count of each text."""
        if len(self._ids) // 4 > CACHED_IDS:
            self._table.fill(0)
            self._ids.clear()
        hashes = words.hashes().view(np.int64)
        slots = hashes & (len(self._table) - 1)
        cached_hashes, spans = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        first_occurrences = misses[
            first_occurrence_indices(hashes[misses].view(np.uint64))
        ]
        unique_misses = misses[first_occurrences == misses]

        text = words.data.tobytes()
        starts = words.starts[unique_misses]
        byte_ranges = zip(
            starts.tolist(), (starts + words.lengths[unique_misses]).tolist()
        )
        encoded = [self._encode_word(text[start:end]) for start, end in byte_ranges]
        n_ids = np.fromiter(map(len, encoded), np.int64) // 4
        spans[unique_misses] = (
            len(self._ids) // 4 + lengths_to_offsets(n_ids)[:-1]
        ) << 32 | n_ids
        spans[misses] = spans[first_occurrences]
        self._table[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], spans[unique_misses]]
        )
        self._ids += b"".join(encoded)

        n_ids = spans & 0xFFFFFFFF
        ids = np.frombuffer(self._ids, np.uint32)[concat_ranges(spans >> 32, n_ids)]
        return ids, segment_sums(n_ids, words.counts)
