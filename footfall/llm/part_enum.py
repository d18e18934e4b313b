"""PartEnum signatures for a Jaccard threshold (Arasu, Ganti and Kaushik 2006).

Sets are bucketed into size bands so that similar sets fall in the same or adjacent bands. Within a
band, the threshold bounds the Hamming distance between two similar sets. The element domain is
hash-partitioned into parts, and each part into `CELLS` cells. Leaving out one cell of a part gives
a signature: the hash of the set's elements in the remaining cells. At least two differing elements
are needed to change all signatures of a part, and there are enough parts that similar sets always
share a signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from footfall.llm.arrays import (
    assign_buckets,
    hash_columns,
    lengths_to_offsets,
    segment_indices,
    concat_ranges,
)

CELLS = 3
# Multiplier on the minimum number of parts needed to guarantee a shared signature. A set may use
# the resulting slack to skip signatures.
SURPLUS = 1.25


@dataclass(frozen=True)
class PartEnum:
    threshold: Fraction

    def allowance(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance of two similar sets, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)

    @cached_property
    def band_limits(self) -> np.ndarray:
        """The maximum set size of each band."""
        growth_factor = max(1 / self.threshold, Fraction(5, 4))
        limits = [0]
        while limits[-1] < 1 << 33:
            limits.append(math.floor((limits[-1] + 1) * growth_factor))
        return np.array(limits)

    def signatures(
        self, elements: np.ndarray, sizes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each `signature` of the given sets of hashes, with its `set`, `band` and `part`.

        Two sets are compared in the band of the larger one. `spare` is a set's slack in that band:
        how many more differing elements its signatures tolerate than the threshold requires.
        """
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        base_band = np.searchsorted(self.band_limits, sizes)
        next_band_sets = np.flatnonzero(max_match_size > self.band_limits[base_band])
        set_indices = np.concatenate([np.arange(len(sizes)), next_band_sets])
        bands = np.concatenate([base_band, base_band[next_band_sets] + 1])

        limits = self.band_limits[bands]
        n_parts = np.ceil(SURPLUS * (self.allowance(2 * limits) + 1) / 2).astype(
            np.int64
        )
        required_diffs = (
            self.allowance(
                sizes[set_indices] + np.minimum(limits, max_match_size[set_indices])
            )
            + 1
        )

        n_cells = CELLS * n_parts
        members = elements[
            concat_ranges(lengths_to_offsets(sizes)[set_indices], sizes[set_indices])
        ]
        entry_idx = segment_indices(sizes[set_indices])
        cell_sums = np.zeros(n_cells.sum(), elements.dtype)
        np.add.at(
            cell_sums,
            lengths_to_offsets(n_cells)[entry_idx]
            + assign_buckets(members, n_cells[entry_idx]),
            members,
        )
        leave_one_out_sums = (
            np.repeat(cell_sums.reshape(-1, CELLS).sum(axis=1), CELLS) - cell_sums
        )

        entry_idx = segment_indices(n_cells)
        omitted_cell = concat_ranges(0, n_cells)
        signatures = hash_columns(
            [bands[entry_idx], omitted_cell, leave_one_out_sums], len(entry_idx)
        )
        return {
            "set": set_indices[entry_idx],
            "band": bands[entry_idx],
            "part": omitted_cell // CELLS,
            "spare": (2 * n_parts - required_diffs)[entry_idx],
            "signature": signatures.view(np.int64),
        }
