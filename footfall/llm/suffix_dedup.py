"""Exact substring deduplication with a distributed sparse suffix array.

Each window of `length` bytes is anchored at its minimiser (Roberts et al. 2004), which depends only
on its content, so equal windows get the same anchor. Sorting only the anchored suffixes, about one
in 85, therefore finds exactly the same repeats as sorting all suffixes.

The sort is a string merge sort (Bingmann, Sanders and Schimek 2020) with sampled splitters. Each
task sorts its suffixes, range-partitions them at the splitters, and shuffles the front-coded runs.
Each range is merged with a loser tree, and the resulting longest common prefix (LCP) lengths
identify the repeats. With very many ranges, intermediate stages merge and repartition the runs to
keep them long.

Duplicate suffixes within a run are collapsed before the shuffle. To limit skew, the windows of a
phrase that occurs in many distinct contexts (a hot key) get several anchors with longer keys, which
spread over many ranges.
"""

import math
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    crc32,
    octet_length,
    spark_partition_id,
)

from footfall.llm.arrays import mix64, runs, split_by
from footfall.llm.exchange import (
    PARCEL,
    Batches,
    Exchange,
    ReceivedMessages,
    contents,
    with_deterministic_order,
    to_message_batch,
    slot_count,
    materialize_and_clean_shuffle,
)
from footfall.llm.rows import (
    coerce_bytes,
    pack_row_struct,
    coerce_id,
    map_rows,
    total_bytes,
    unpack_row_struct,
)
from footfall.llm.suffix_runs import Run, merge
from footfall.llm.text import merge_spans, text_bytes
from footfall.workspace import scratch_scope

SpanRemover = Callable[[bytes, list[tuple[int, int]]], bytes]

# Approximate bytes of text whose suffixes one task merges.
RANGE_BYTES = 6 << 20
# Bytes of text sampled per range to choose the splitters.
SAMPLED_BYTES = 24 << 10
# A key is only treated as hot if the sample has more than this many distinct contexts for it.
MIN_CROWD = 32
# Maximum number of suffixes a task sorts at once, and of runs it merges at once.
RUN_SUFFIXES = 1 << 16
FAN_IN = 1024
# Number of windows per chunk when computing anchors.
SCAN_WINDOWS = 1 << 16
# Maximum length of the substring hashed to choose an anchor. Must be a power of two.
SEED_BYTES = 32

_RUN, _SPANS = range(2)
_SPAN_COLUMNS = ["id", "digest", "start", "end"]
_BYTE_HASHES = mix64(np.arange(256)).astype(np.uint32)


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
    cut: SpanRemover | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or be in the same text, but never
    span two texts. All occurrences are removed. With `whole_characters`, partially covered
    characters are removed too, so the output is valid UTF-8.

    Returns one row per input row: its integer id, the `keep` columns, the text's `n_bytes`, the
    maximal `removed` spans as byte offsets, and the `kept` bytes. These replace passthrough columns
    of the same name. An optional `cut` function computes `kept` for texts that have such spans.

    Null texts are treated as empty, and texts shorter than `length` are unchanged. Texts of any
    length are searched in full. Ids may be null or duplicated: each row counts as a separate
    occurrence, so duplicate rows lose their text like any other copy. Empty input returns no rows.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    text = coerce_bytes(text_col)
    keep_cols = list(dict.fromkeys([id_col, *keep]))
    packed_df = pack_row_struct(
        docs, keep_cols, text=text, id=coerce_id(id_col), digest=crc32(text)
    )
    spans_df = _find_repeated_spans(
        packed_df.drop("row").filter(octet_length("text") >= length), length
    )
    joined_df = packed_df.join(spans_df.hint("shuffle_hash"), ["id", "digest"], "left")
    schema = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    remove_spans = partial(
        _remove_spans_from_texts, whole_characters, cut or _remove_spans
    )
    return unpack_row_struct(
        map_rows(joined_df.select("row", "text", "spans"), remove_spans, schema)
    )


@dataclass(frozen=True)
class _SuffixAnchorer:
    """Maps text windows to anchored suffixes. Equal windows get suffixes with equal keys."""

    length: int
    crowded: frozenset[bytes] = frozenset()

    def suffixes(self, texts: pa.Array) -> Iterator[tuple[bytes, bytes, bytes, int]]:
        """Yield (key, suffix, lead, offset) tuples, with offsets into the concatenated texts."""
        data, bounds = text_bytes(texts)
        text, length = data.tobytes(), self.length
        seed = min(SEED_BYTES, 1 << max(0, length.bit_length() - 2))
        for start in range(0, len(data) - length + 1, SCAN_WINDOWS):
            anchors = _find_minimisers(
                data[start : start + SCAN_WINDOWS + length - 1], seed, length
            )
            crosses_boundary = np.zeros(len(anchors), bool)
            bound_range = np.searchsorted(
                bounds, [start, start + len(anchors) + length]
            )
            for bound in (bounds[slice(*bound_range)] - start).tolist():
                crosses_boundary[max(0, bound - length + 1) : bound] = True
            group_starts, sizes = runs(anchors, crosses_boundary)
            groups = (
                np.stack(
                    [anchors[group_starts], group_starts, group_starts + sizes - 1]
                )
                + start
            )
            for pos, first, last in zip(
                *groups[:, ~crosses_boundary[group_starts]].tolist()
            ):
                if (key := text[pos : pos + seed]) in self.crowded:
                    yield from self._split(
                        text, pos, first, last, math.isqrt(length - seed + 1)
                    )
                else:
                    yield key, text[pos : last + length], text[first:pos], pos

    def _split(
        self, text: bytes, anchor: int, first: int, last: int, step: int
    ) -> Iterator[tuple]:
        """Re-anchor a hot key's windows every `step` bytes, keyed by all the bytes they share."""
        for pos in range(anchor, first - 1, -step):
            low = max(first, pos - step + 1)
            high = min(last, pos)
            if low > high:
                continue
            if (key := text[pos : pos + self.length - step + 1]) in self.crowded:
                yield from self._split(text, pos, low, high, 1)
            else:
                yield key, text[pos : high + self.length], text[low:pos], pos


def _find_minimisers(data: np.ndarray, seed: int, length: int) -> np.ndarray:
    """Return the offset of each window's leftmost `seed`-byte substring with the minimum hash."""
    hashes, width = _BYTE_HASHES[data], 1
    while width < seed:
        hashes = hashes[:-width] * (_BYTE_HASHES[width] | 1) + hashes[width:]
        width *= 2
    minima = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    width, n_candidates = 1, length - seed + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & 0xFFFFFFFF


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the `spans` to remove from each text with repeats. They are unsorted and may overlap."""
    spark = texts.sparkSession
    n_bytes = max(1, total_bytes(texts))
    n_ranges = slot_count(spark, n_bytes, RANGE_BYTES)
    sample_df = texts.sample(min(1.0, n_ranges * SAMPLED_BYTES / n_bytes), seed=0)
    with scratch_scope(spark):
        anchoring, splitters = _choose_ranges(
            sample_df, _SuffixAnchorer(length), n_ranges
        )
    ranges = Exchange(len(splitters) + 1)
    sort_runs = partial(_sort_runs, anchoring, splitters, ranges)
    messages_df = with_deterministic_order(texts).mapInArrow(sort_runs, PARCEL)
    schema = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    report = partial(_report_repeats, length)
    forward = partial(_forward_runs, length)
    spans_df = ranges.deliver(messages_df, report, schema, forward=forward)
    spans_agg = collect_set(array("start", "end")).alias("spans")
    return materialize_and_clean_shuffle(
        spans_df.groupBy("id", "digest").agg(spans_agg)
    )


def _choose_ranges(
    sample_df: DataFrame, anchoring: _SuffixAnchorer, n_ranges: int
) -> tuple[_SuffixAnchorer, list[bytes]]:
    """Find hot keys that would fill half a range, then choose at most one splitter per range."""

    def extract_keys(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in _batched(anchoring.suffixes(batch["text"]), RUN_SUFFIXES):
                context_hashes = [
                    zlib.crc32(suffix, zlib.crc32(lead)) for _, suffix, lead, _ in chunk
                ]
                yield pa.record_batch(
                    {"key": [key for key, *_ in chunk], "form": context_hashes}
                )

    contexts_df = sample_df.mapInArrow(extract_keys, "key binary, form long").distinct()
    keys_df = materialize_and_clean_shuffle(contexts_df.select("key"))
    skew_threshold = max(MIN_CROWD, keys_df.count() / n_ranges / 2)
    hot_key_rows = (
        keys_df.groupBy("key").count().filter(col("count") > skew_threshold).collect()
    )
    if hot_key_rows:
        hot_keys = anchoring.crowded | {bytes(row.key) for row in hot_key_rows}
        return _choose_ranges(sample_df, replace(anchoring, crowded=hot_keys), n_ranges)
    by_partition = keys_df.repartitionByRange(n_ranges, "key").groupBy(
        spark_partition_id()
    )
    min_key_rows = by_partition.agg(F.min("key").alias("key")).collect()
    return anchoring, sorted(bytes(row.key) for row in min_key_rows)[1:]


def _sort_runs(
    anchoring: _SuffixAnchorer,
    splitters: list[bytes],
    ranges: Exchange,
    batches: Batches,
) -> Batches:
    for batch in batches:
        bounds = text_bytes(batch["text"])[1]
        resolve_offsets = partial(
            _resolve_offsets, bounds, np.column_stack([batch["id"], batch["digest"]])
        )
        records = anchoring.suffixes(batch["text"])
        for first in records:
            chunk = chain([first], islice(records, RUN_SUFFIXES - 1))
            yield from _send_sorted_runs(chunk, resolve_offsets, splitters, ranges)


def _send_sorted_runs(
    records: Iterator[tuple],
    resolve_offsets: Callable,
    splitters: list[bytes],
    ranges: Exchange,
) -> Batches:
    """Send one sorted run per address. Duplicates within a run are collapsed and sent as spans."""
    by_address: dict[int, dict[tuple[bytes, bytes], tuple[int, int]]] = defaultdict(
        dict
    )
    slots_per_address = ranges.span
    duplicate_spans = set()
    messages = []
    for key, suffix, lead, pos in records:
        slot = bisect_right(splitters, key)
        first_pos, _ = by_address[slot - slot % slots_per_address].setdefault(
            (suffix, lead), (pos, slot)
        )
        if first_pos != pos:
            duplicate_spans.update(
                (x - len(lead), x + len(suffix)) for x in (first_pos, pos)
            )
    while by_address:
        address, distinct = by_address.popitem()
        sorted_records = sorted(
            strings + location for strings, location in distinct.items()
        )
        suffixes, leads, starts, slots = map(list, zip(*sorted_records))
        locations = np.column_stack(
            [resolve_offsets(np.array([starts]).T), np.array(slots) - address]
        )
        messages.append(
            (address, _RUN, Run.of_sorted(suffixes, leads, locations).encode())
        )
    yield to_message_batch(messages)
    if duplicate_spans:
        yield _send_spans(
            ranges,
            resolve_offsets(np.array(merge_spans(duplicate_spans, touching=False))),
        )


def _resolve_offsets(
    bounds: np.ndarray, names: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert rows of batch-level offsets to a text's (id, digest) and offsets within that text."""
    text_indices = np.searchsorted(bounds, offsets[:, 0], side="right") - 1
    return np.column_stack([names[text_indices], offsets - bounds[text_indices, None]])


def _send_spans(ranges: Exchange, spans: np.ndarray) -> pa.RecordBatch:
    """Send repeats found before the final merge to an arbitrary range, which outputs them."""
    slot = zlib.crc32(spans.tobytes()) % ranges.n_slots
    return ranges.send(_SPANS, np.full(len(spans), slot), spans.T)


def _merge_received_runs(
    length: int, received: ReceivedMessages
) -> tuple[list[Run], np.ndarray]:
    """Merge the received runs into at most one, and return it with the repeated spans found so far.

    More than `FAN_IN` runs take several passes. Each pass records repeats, then drops duplicates.
    """
    span_arrays: list[np.ndarray] = []

    def decode_runs() -> Iterator[Run]:
        for kind, payload in received:
            if kind == _RUN:
                yield Run.decode(payload)
            else:
                span_arrays.append(np.column_stack(contents(payload)))

    def merge_pass(inputs: Iterator[Run]) -> Iterator[Run]:
        for group in _batched(inputs, FAN_IN):
            run = merge(group)
            span_arrays.append(run.repeats(length))
            yield run.without_copies()

    merged = merge_pass(decode_runs())
    while len(lookahead := list(islice(merged, 2))) > 1:
        merged = merge_pass(chain(lookahead, merged))
    return lookahead, np.concatenate(span_arrays)


def _forward_runs(
    length: int, onward: Exchange, first_slot: int, received: ReceivedMessages
) -> Batches:
    """Merge and repartition runs. The last `places` column is the slot relative to the address."""
    merged, spans = _merge_received_runs(length, received)
    yield _send_spans(onward, spans)
    for run in merged:
        addresses, run.places[:, -1] = np.divmod(run.places[:, -1], onward.span)
        yield to_message_batch(
            (first_slot + address * onward.span, _RUN, run.part(indices).encode())
            for address, indices in split_by(addresses)
        )


def _report_repeats(length: int, slot: int, received: ReceivedMessages) -> Batches:
    yield pa.record_batch(
        list(_merge_received_runs(length, received)[1].T), _SPAN_COLUMNS
    )


def _remove_spans_from_texts(
    whole_characters: bool, cut: SpanRemover, texts: pa.Array, spans: pa.Array
) -> list[list]:
    sizes, removed, kept = [], [], []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        text_spans = text_spans or []
        if whole_characters:
            text_spans = [
                (
                    _find_char_boundary(text, start, -1),
                    _find_char_boundary(text, end, 1),
                )
                for start, end in text_spans
            ]
        merged_spans = merge_spans(text_spans)
        sizes.append(len(text))
        removed.append(merged_spans)
        kept.append(cut(text, merged_spans) if merged_spans else text)
    return [sizes, removed, kept]


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *chain.from_iterable(spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _find_char_boundary(text: bytes, pos: int, direction: int) -> int:
    """Return the nearest UTF-8 character boundary from `pos` in the given direction."""
    while 0 < pos < len(text) and text[pos] & 0xC0 == 0x80:
        pos += direction
    return pos


def _batched(items: Iterator, size: int) -> Iterator[list]:
    return iter(lambda: list(islice(items, size)), [])
