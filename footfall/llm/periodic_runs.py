"""Detect and collapse periodic runs in text, such as the repetition loops of a language model.

The words are compressed into a Re-Pair grammar. A run crosses the split point of the lowest rule
that derives all of it, so each rule is searched only once, for runs crossing its split point. The
matches are then mapped to every occurrence of the rule and merged with the longer matches from its
ancestor rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm import arrays
from footfall.llm.grammar import Derivation, build_re_pair_grammar
from footfall.llm.rows import pack_row_struct, map_rows, coerce_text, unpack_row_struct
from footfall.llm.text import Words, text_bytes

# Rules are searched in batches of about this many candidate periods.
_PERIODS_AT_ONCE = 1 << 20

_RUN_FIELDS = ["start", "length", "period"]
_RUNS = "array<struct<start: long, length: long, period: long>>"
_RESULT = f"n_words long, runs {_RUNS}, collapsed string"


def find_runs(
    docs: DataFrame,
    min_length: int = 24,
    min_repeats: int = 3,
    single_spaces: bool = False,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns with each text's `n_words`, `runs` and `collapsed` form.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run has a `start`, a
    `length` and a minimal `period`, all in words. It spans at least `min_length` words and
    `min_repeats` periods, and cannot be extended in either direction. Runs may overlap and are
    sorted by start, then period. `collapsed` is the text with every word after a run's first period
    removed, along with the whitespace preceding it. The rest is unchanged unless `single_spaces` is
    set, which joins the remaining words with single spaces.

    Returns one row per input row, including duplicates; empty input gives empty output. Texts are
    searched in full regardless of length. Null text is treated as empty, and other nulls pass
    through. Output columns overwrite `keep` columns of the same name. No shuffle is required.
    """
    if min_length < 1 or min_repeats < 3:
        raise ValueError("min_length must be at least 1, and min_repeats at least 3")
    rows = pack_row_struct(docs, keep, text=coerce_text(text_col))
    finder = _RunFinder(min_length, min_repeats, single_spaces)
    return unpack_row_struct(map_rows(rows, finder.in_texts, _RESULT))


@dataclass(frozen=True)
class _RunFinder:
    min_length: int
    min_repeats: int
    single_spaces: bool

    def in_texts(self, texts: pa.Array) -> list:
        if self.single_spaces:
            texts = _normalize_whitespace(texts)
        words = Words.between_spaces(texts)
        text_idx = arrays.segment_indices(words.counts)
        hashes = arrays.hash_columns([text_idx, words.hashes()], len(text_idx))
        span_starts, span_lengths = self._compressible(hashes)
        positions = arrays.concat_ranges(span_starts, span_lengths)
        ids = pd.factorize(hashes[positions])[0]

        start, end, period = _merge_intervals(
            *self._in_all_uses(ids, build_re_pair_grammar(ids, span_lengths))
        )
        start, length = positions[start], end - start
        start_in_text = start - arrays.lengths_to_offsets(words.counts)[text_idx[start]]
        runs = pa.StructArray.from_arrays([start_in_text, length, period], _RUN_FIELDS)
        n_runs = np.bincount(text_idx[start], minlength=len(texts))
        collapsed = _remove_word_ranges(
            texts, words, text_idx[start], start + period, start + length
        )
        return [words.counts, arrays.to_list_array(runs, n_runs), collapsed]

    def _compressible(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each word span that needs grammar compression.

        A bigram that occurs only once in its text cannot be part of a repeated rule or a run.
        """
        bigrams = arrays.hash_columns([hashes[:-1], hashes[1:]], len(hashes[1:]))
        is_repeated = arrays.is_duplicated(bigrams)
        starts, n_bigrams = arrays.runs(is_repeated)
        is_candidate = is_repeated[starts] & (n_bigrams + 1 >= self.min_length)
        return starts[is_candidate], n_bigrams[is_candidate] + 1

    def _in_all_uses(self, ids: np.ndarray, occurrences: Derivation) -> np.ndarray:
        """Return `start, end, period` of the runs in all rule occurrences.

        Only the first occurrence of each rule is searched; its runs are shifted to the others.
        """
        first_occurrence, n_occurrences = arrays.runs(occurrences.rule)
        rule_lengths = (occurrences.end - occurrences.start)[first_occurrence]
        long_rules = np.flatnonzero(rule_lengths >= self.min_length)
        matcher = _Matcher(ids, rule_lengths.max(initial=0))
        run_batches = [np.zeros((3, 0), np.int64)]
        for batch in arrays.slice_by_weight(
            rule_lengths[long_rules] // self.min_repeats, _PERIODS_AT_ONCE
        ):
            rules = Derivation(
                *(column[first_occurrence[long_rules[batch]]] for column in occurrences)
            )
            rule, *relative_runs = self._across_middles(matcher, rules)
            start, end, period = np.repeat(relative_runs, n_occurrences[rule], axis=1)
            offset = occurrences.start[
                arrays.concat_ranges(first_occurrence[rule], n_occurrences[rule])
            ]
            run_batches.append(np.stack([offset + start, offset + end, period]))
        return np.hstack(run_batches)

    def _across_middles(self, matcher: "_Matcher", rules: Derivation) -> np.ndarray:
        """Return `rule, start, end, period` of the runs crossing each rule's split point.

        Runs are clipped to the rule, with positions relative to its start. In such a run, the two
        words at the split point recur one period earlier or later. That match is then extended in
        both directions (Main and Lorentz 1984).
        """
        n_periods = (rules.end - rules.start) // self.min_repeats
        rule_idx = np.tile(arrays.segment_indices(n_periods), 2)
        period = np.tile(arrays.concat_ranges(1, n_periods), 2)
        left = rules.middle[rule_idx] - period * (
            np.arange(len(rule_idx)) < n_periods.sum()
        )
        right = left + period
        candidates = np.flatnonzero(
            (left > rules.start[rule_idx]) & (right < rules.end[rule_idx])
        )
        for lag in (0, 1):
            candidates = candidates[
                matcher.ids[left[candidates] - lag]
                == matcher.ids[right[candidates] - lag]
            ]

        rule, rule_start, _, rule_end = (
            column[rule_idx[candidates]] for column in rules
        )
        left = left[candidates]
        right = right[candidates]
        period = period[candidates]
        start = (
            left
            - matcher.extend(left, right, left - rule_start, backwards=True)
            - rule_start
        )
        end = right + matcher.extend(left, right, rule_end - right) - rule_start
        runs = np.stack([rule, start, end, period])
        runs = runs[
            :, end - start >= np.maximum(self.min_length, self.min_repeats * period)
        ]
        # Multiples of a run's period give the same interval, so deduplicate to the smallest period.
        runs = runs[:, np.lexsort(runs[::-1])]
        return runs[:, arrays.changes(*runs[:3])]


class _Matcher:
    """Longest common extension queries, using labels for all 2^k-id spans (Karp et al. 1972)."""

    def __init__(self, ids: np.ndarray, max_length: int):
        self.ids = ids
        self._names = [ids.astype(np.int32)]
        while 2 * (half := 1 << len(self._names) - 1) <= max_length:
            ids = pd.factorize(ids[:-half] << 32 | ids[half:])[0]
            self._names.append(ids.astype(np.int32))

    def extend(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count matching ids, up to `limit`, from both positions on (before them if `backwards`)."""
        length = np.zeros(len(left), np.int64)
        for level, labels in reversed(list(enumerate(self._names))):
            active = np.flatnonzero(length + (1 << level) <= limit)
            shift = -length[active] - (1 << level) if backwards else length[active]
            length[
                active[labels[left[active] + shift] == labels[right[active] + shift]]
            ] += (1 << level)
        return length


def _merge_intervals(
    start: np.ndarray, end: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Return the maximal intervals per period, since a rule may cover only part of a longer run."""
    order = np.lexsort([-end, start, period])
    running_max_end = np.maximum.accumulate((period << 32 | end)[order])
    intervals = np.stack([start, end, period])[
        :, order[arrays.changes(running_max_end)]
    ]
    return intervals[:, np.lexsort([intervals[2], intervals[0]])]


def _normalize_whitespace(texts: pa.Array) -> pa.Array:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.string())))
    return pc.binary_join(words, " ")


def _remove_word_ranges(
    texts: pa.Array,
    words: Words,
    text_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> pa.Array:
    """Remove the given word ranges from the texts. No range may start at a text's first word."""
    if not len(start):
        return texts
    data, offsets = text_bytes(texts)
    padding = (len(words.data) - len(data)) // len(texts) * text_idx
    word_ends = words.starts + words.lengths
    depth_deltas = np.zeros(len(data) + 1, np.int8)
    np.add.at(depth_deltas, word_ends[start - 1] - padding, 1)
    np.add.at(depth_deltas, word_ends[end - 1] - padding, -1)
    keep_mask = np.cumsum(depth_deltas[:-1], dtype=np.int8) == 0
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[keep_mask])
    return pa.StringArray.from_buffers(len(texts), *buffers)
