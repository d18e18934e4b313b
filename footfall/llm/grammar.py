"""Vectorized Re-Pair (Larsson and Moffat 2000) grammar compression for sequences of ids.

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. In this variant, each
pass replaces every pair that is more frequent than the two pairs it overlaps. Pairs that occur only
once are replaced last, and just reduce the remainder of each sequence to a single symbol.

When counts decrease steadily along a text, as with increasingly long prefixes of one passage, a
pass would replace very few pairs. In that case counts are bucketed by power of two, so that the
pass still shortens the text by a significant fraction.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from footfall.llm.arrays import mix64, segment_indices, concat_ranges, runs

# Fall back to bucketed counts if a pass would replace less than this fraction of the pairs.
MIN_PROGRESS = 1 / 16


class Derivation(NamedTuple):
    """All rule occurrences. Each covers the ids from `start` to `end` and splits at `middle`."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def build_re_pair_grammar(ids: np.ndarray, lengths: np.ndarray) -> Derivation:
    """Return the derivation of concatenated sequences with the given `lengths`, sorted by rule."""
    n_terminals = ids.max(initial=0) + 1
    symbols, sequence_ids = ids.astype(np.int64), segment_indices(lengths)
    bounds = np.arange(len(ids) + 1)
    rules = symbols[:0]
    occurrences = [np.zeros((4, 0), np.int64)]
    while len(positions := np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])):
        pairs = symbols[positions] << 32 | symbols[positions + 1]
        is_selected = _beats_neighbours(pairs, positions)
        if is_selected.mean() < MIN_PROGRESS:
            is_selected = _beats_neighbours(pairs, positions, roughly=True)
        positions = positions[is_selected]
        codes, rules = pd.factorize(np.append(rules, pairs[is_selected]))
        rule_ids = codes[-len(positions) :]
        occurrences.append(
            np.stack(
                [
                    rule_ids,
                    bounds[positions],
                    bounds[positions + 1],
                    bounds[positions + 2],
                ]
            )
        )
        symbols[positions] = n_terminals + rule_ids
        symbols, sequence_ids, bounds = (
            np.delete(a, positions + 1) for a in (symbols, sequence_ids, bounds)
        )
    occurrences = np.hstack(occurrences)
    return Derivation(*occurrences[:, np.argsort(occurrences[0], kind="stable")])


def _beats_neighbours(
    pairs: np.ndarray, at: np.ndarray, roughly: bool = False
) -> np.ndarray:
    """Return a mask of pairs to replace, breaking ties by hash, and by parity in runs like `aaaa`."""
    pair_ids, unique_pairs = pd.factorize(pairs)
    counts = np.bincount(pair_ids)
    pair_ranks = np.argsort(
        np.lexsort([mix64(unique_pairs), np.frexp(counts)[1] if roughly else counts])
    )
    position_ranks = np.full(at[-1] + 3, -1)
    position_ranks[at + 1] = pair_ranks[pair_ids]
    is_even = concat_ranges(0, runs(position_ranks)[1]) % 2 == 0
    return is_even[at + 1] & (
        position_ranks[at + 1] >= np.maximum(position_ranks[at], position_ranks[at + 2])
    )
