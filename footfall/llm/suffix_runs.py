"""Sorted runs of suffixes: front coding, k-way merging and repeat detection.

A suffix represents consecutive fixed-length windows of one text that start at or shortly before
it. It is truncated at the end of the last window, and its `lead` holds the bytes from the start of
the first window up to the suffix.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, count, pairwise, repeat
from typing import NamedTuple

import numpy as np
import zstandard

from footfall.llm.arrays import (
    changes,
    is_duplicated,
    mix64,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)

# Loser tree sentinel for an exhausted run. Its common prefix length of -1 loses to any suffix.
_EXHAUSTED = (-1, b"", -1, -1)


class Run(NamedTuple):
    """Suffixes in byte order, with their longest common prefix (LCP) array in `shared`."""

    suffixes: list[bytes]
    shared: np.ndarray
    leads: list[bytes]
    # One row per suffix: its text's id and digest, its offset in that text, and any extra columns.
    places: np.ndarray

    @classmethod
    def of_sorted(
        cls, suffixes: list[bytes], leads: list[bytes], locations: np.ndarray
    ) -> "Run":
        return cls(suffixes, _common_prefix_lengths(suffixes), leads, locations)

    def encode(self) -> bytes:
        """Serialise with front coding: each suffix omits the prefix shared with its predecessor."""
        tails = (suffix[n:] for suffix, n in zip(self.suffixes, self.shared.tolist()))
        header = pack_arrays(
            self.shared,
            _string_lengths(self.suffixes),
            _string_lengths(self.leads),
            *self.places.T,
        )
        text = zstandard.compress(
            b"".join(chain.from_iterable(zip(self.leads, tails))), 3
        )
        return len(header).to_bytes(4) + header + text

    @classmethod
    def decode(cls, encoded: bytes) -> "Run":
        text_start = 4 + int.from_bytes(encoded[:4])
        lcp, lengths, lead_lengths, *locations = unpack_arrays(encoded[4:text_start])
        text = zstandard.decompress(encoded[text_start:])
        bounds = lengths_to_offsets(
            np.column_stack([lead_lengths, lengths - lcp]).ravel()
        ).tolist()
        parts = [text[start:end] for start, end in pairwise(bounds)]
        suffix = b""
        suffixes = [
            suffix := suffix[:n] + tail for n, tail in zip(lcp.tolist(), parts[1::2])
        ]
        return cls(suffixes, lcp, parts[::2], np.column_stack(locations))

    def part(self, indices: np.ndarray) -> "Run":
        """Return the sub-run at `indices`, which must be non-empty and ascending."""
        lcp = np.minimum.reduceat(self.shared[: indices[-1] + 1], indices[:-1] + 1)
        return self._take(indices, np.append(0, lcp))

    def without_copies(self) -> "Run":
        """Deduplicate by (suffix, lead), since such entries represent identical windows."""
        is_equal = self.shared == _string_lengths(self.suffixes)
        keep_mask = np.ones(len(is_equal), bool)
        first_seen: dict[tuple[bytes, bytes], int] = {}
        for i in np.flatnonzero(is_equal | np.roll(is_equal, -1)).tolist():
            keep_mask[i] = (
                first_seen.setdefault((self.suffixes[i], self.leads[i]), i) == i
            )
        return self._take(np.flatnonzero(keep_mask), self.shared[keep_mask])

    def repeats(self, length: int) -> np.ndarray:
        """Return the spans covered by this run's duplicate windows as (id, digest, start, end).

        Two windows that start `shift` bytes before their suffixes are equal if the suffixes have an
        LCP of at least `length - shift` and the reversed leads one of at least `shift`. In sorted
        order, each condition holds within contiguous intervals delimited by the LCP array.
        """
        max_lead_length = int(_string_lengths(self.leads).max(initial=0))
        has_long_lcp = self.shared >= length - max_lead_length
        candidates = np.flatnonzero(has_long_lcp | np.roll(has_long_lcp, -1))
        run = self._take(candidates, self.shared[candidates])
        min_shift = length - _string_lengths(run.suffixes)
        max_shift = _string_lengths(run.leads)
        reversed_leads = [lead[::-1] for lead in run.leads]
        lead_order = sorted(range(len(reversed_leads)), key=reversed_leads.__getitem__)
        lead_lcp = _common_prefix_lengths([reversed_leads[i] for i in lead_order])
        lead_rank = np.argsort(lead_order)

        min_match_shift = np.full(len(candidates), length)
        max_match_shift = np.full(len(candidates), -1)
        for shift in range(max_shift.max(initial=-1) + 1):
            active = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
            suffix_group = np.cumsum(run.shared < length - shift)[active]
            lead_group = np.cumsum(lead_lcp < shift)[lead_rank[active]]
            matches = active[is_duplicated(mix64(suffix_group << 32 | lead_group))]
            min_match_shift[matches], max_match_shift[matches] = (
                np.minimum(min_match_shift[matches], shift),
                shift,
            )
        offsets = run.places[:, 2]
        spans = np.column_stack(
            [
                run.places[:, :2],
                offsets - max_match_shift,
                offsets - min_match_shift + length,
            ]
        )
        return _merge_adjacent_spans(spans[max_match_shift >= 0])

    def _take(self, indices: np.ndarray, lcp: np.ndarray) -> "Run":
        index_list = indices.tolist()
        suffixes = [self.suffixes[i] for i in index_list]
        leads = [self.leads[i] for i in index_list]
        return Run(suffixes, lcp, leads, self.places[indices])


def merge(runs: Sequence[Run]) -> Run:
    """Merge sorted runs with an LCP-aware loser tree (Bingmann, Eberle and Sanders 2017).

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Of two
    candidates, the one with the longer LCP with the last emitted suffix is smaller, so most
    comparisons read no text. Ties are resolved by comparing bytes after the known common prefix.
    """
    sizes = [len(run.suffixes) for run in runs]
    sources: list[Iterator[tuple[int, bytes, int, int]]] = [
        chain(
            zip(run.shared.tolist(), run.suffixes, count(offset), repeat(run_index)),
            repeat(_EXHAUSTED),
        )
        for run_index, (run, offset) in enumerate(
            zip(runs, lengths_to_offsets(sizes).tolist())
        )
    ]
    # Start each run with an empty sentinel suffix, so building the tree needs no comparisons.
    n_runs = len(runs)
    winners = [_EXHAUSTED] * n_runs + [
        (0, b"", -1, run_index) for run_index in range(n_runs)
    ]
    losers = [_EXHAUSTED] * n_runs
    loser_lcps = [0] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]

    order, merged_lcps = [], []
    winner, lcp = winners[1], 0
    while lcp >= 0:
        order.append(winner[2])
        merged_lcps.append(lcp)
        node = (n_runs + winner[3]) >> 1
        winner = next(sources[winner[3]])
        lcp = winner[0]
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                winner, losers[node] = losers[node], winner
                lcp, loser_lcps[node] = other_lcp, lcp
            elif other_lcp == lcp >= 0:
                current, other = winner[1], losers[node][1]
                pos, end = lcp, min(len(current), len(other))
                while pos < end and current[pos] == other[pos]:
                    pos += 1
                loser_lcps[node] = pos
                if other[pos] < current[pos] if pos < end else pos < len(current):
                    winner, losers[node] = losers[node], winner
            node >>= 1

    concatenated = Run(
        [suffix for run in runs for suffix in run.suffixes],
        np.concatenate([run.shared for run in runs]),
        [lead for run in runs for lead in run.leads],
        np.concatenate([run.places for run in runs]),
    )
    non_sentinel = np.array(order) >= 0
    return concatenated._take(
        np.array(order)[non_sentinel], np.array(merged_lcps)[non_sentinel]
    )


def _string_lengths(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def _common_prefix_lengths(strings: list[bytes]) -> np.ndarray:
    """Return the length in bytes of each string's common prefix with the previous string."""
    lengths = _string_lengths(strings)
    width = lengths.max(initial=0) + 1
    byte_matrix = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    return np.concatenate([[0], mismatches.argmax(axis=1)])[: len(strings)]


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans, so a task emits a long repeat as a single span."""
    spans = spans[np.lexsort(spans.T[::-1])]
    is_group_start = changes(spans[:, 0], spans[:, 1]) | (
        spans[:, 2] > np.roll(spans[:, 3], 1)
    )
    group_starts = np.flatnonzero(is_group_start)
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(spans[:, 3], group_starts)]
    )
