"""NumPy and Arrow helpers for the code that runs inside tasks."""

import io
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# In a packed array of mostly small numbers, this value stands for one too large for three bytes.
_ESCAPE = 0xFFFFFF
# What comes first: the numbers of all values and of the large ones, and the byte planes.
_HEADER_FORMAT = "<IIB"


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    """One hash for each row of any number of 64-bit columns."""
    hashes = np.zeros(n_rows, np.uint64)
    for column in columns:
        hashes *= _MULTIPLIERS[0]
        hashes += column.view(np.uint64)
    return mix64(hashes)


def assign_buckets(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Deal hashes evenly to buckets, by their low bits."""
    return (hashes & 0xFFFFFFFF).view(np.int64) * n_buckets >> 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each consecutive piece of `values`; pieces may be empty."""
    if values.ndim == 1 and values.dtype.kind in "iu":
        running = np.zeros(len(values) + 1, values.dtype)
        np.cumsum(values, out=running[1:])
        return np.diff(running[lengths_to_offsets(lengths)])
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][filled])
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it, as the first always does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """`np.argsort` for unsigned keys that mostly differ in their high bits, at twice its speed."""
    order = _sort_by_high_bits(hashes)[0]
    return order[np.argsort(hashes[order], kind="stable")]


def first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """For each hash, the first position that has the same."""
    order, high_bits = _sort_by_high_bits(hashes)
    is_new = changes(high_bits)
    suspects = order[~(is_new & np.roll(is_new, -1))]
    suspects = suspects[np.argsort(hashes[suspects], kind="stable")]
    starts, sizes = runs(hashes[suspects])
    firsts = np.arange(len(hashes))
    firsts[suspects] = np.repeat(suspects[starts], sizes)
    return firsts


def is_duplicated(hashes: np.ndarray) -> np.ndarray:
    """Whether each hash occurs more than once."""
    firsts = first_occurrence_indices(hashes)
    return (np.bincount(firsts) > 1)[firsts]


def _sort_by_high_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """NumPy sorts plain values with vector instructions, so positions ride in the low bits."""
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    return (tagged & mask).view(np.int64), tagged & ~mask


def group_by(labels: np.ndarray) -> tuple[list[int], np.ndarray, list[int]]:
    """The distinct non-negative labels, the positions sorted by label, and each one's bounds."""
    sizes = np.bincount(labels)
    present = np.flatnonzero(sizes)
    order = np.argsort(labels.astype(np.min_scalar_type(len(sizes))), kind="stable")
    return present.tolist(), order, lengths_to_offsets(sizes[present]).tolist()


def split_by(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct non-negative label with the positions that have it, both ascending."""
    present, order, bounds = group_by(labels)
    return zip(present, np.split(order, bounds[1:-1]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices of similar weight, each within `limit` but for its last item."""
    bounds = lengths_to_offsets(weights)
    total = max(1, int(bounds[-1]))
    n_portions = -(-total // limit)
    for start, length in zip(*runs(bounds[:-1] * n_portions // total)):
        yield slice(int(start), int(start + length))


def rebatch_columns(
    parts: Iterable[Sequence[np.ndarray]], n_rows: int
) -> Iterator[list[np.ndarray]]:
    """Join parts, each a few columns, until they have `n_rows` or run out."""
    parts = iter(parts)

    def gather() -> list[np.ndarray]:
        waiting, n_waiting = [], 0
        while n_waiting < n_rows and (part := next(parts, None)) is not None:
            waiting.append(part)
            n_waiting += len(part[0])
        return [np.concatenate(column) for column in zip(*waiting)]

    return iter(gather, [])


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of 64-bit numbers, most compactly those that are mostly small."""
    whole = (
        _iter_byte_planes(array, np.arange(len(array)), [0, len(array)])
        for array in arrays
    )
    return _compress_planes(map(next, whole))


def pack_groups(
    columns: list[tuple[np.ndarray, np.ndarray]], bounds: list[int]
) -> Iterator[bytes]:
    """The `pack` of each group of rows. Every column comes with the order in which to read it."""
    return map(
        _compress_planes,
        zip(*(_iter_byte_planes(column, order, bounds) for column, order in columns)),
    )


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """The arrays given to `pack`, as signed integers."""
    raw = io.BytesIO(packed)
    stream = io.BytesIO(zstandard.decompress(raw.read(int.from_bytes(raw.read(4)))))
    arrays = []
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        length, n_large, width = struct.unpack(_HEADER_FORMAT, header)
        values = np.zeros(length, np.min_scalar_type(256**width - 1))
        for shift in range(0, 8 * width, 8):
            values |= (
                np.frombuffer(stream.read(length), np.uint8).astype(values.dtype)
                << shift
            )
        arrays.append(values.astype(np.int64))
        if n_large:
            large = np.frombuffer(raw.read(8 * n_large), np.int64)
            arrays[-1][(values == _ESCAPE).nonzero()] = large
    return arrays


def _iter_byte_planes(
    array: np.ndarray, order: np.ndarray, bounds: list[int]
) -> Iterator[tuple]:
    """For each group of a reordered array: its exceptionally large values, and its byte planes."""
    values = array.view(np.uint64)
    has_exceptions = 0 < np.count_nonzero(values >= _ESCAPE) < len(values) / 2
    if has_exceptions:
        values = np.minimum(values, _ESCAPE)
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    values = values.astype(np.min_scalar_type(256**width - 1))[
        order if width else order[:0]
    ]
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, 8 * width, 8)]
    escaped = np.flatnonzero(values == _ESCAPE) if has_exceptions else order[:0]
    large = array[order[escaped]]
    large_bounds = np.searchsorted(escaped, bounds).tolist()
    for (start, end), (first, last) in zip(pairwise(bounds), pairwise(large_bounds)):
        header = struct.pack(_HEADER_FORMAT, end - start, last - first, width)
        yield large[first:last].tobytes(), [
            header,
            *(plane[start:end] for plane in planes),
        ]


def _compress_planes(arrays: Iterable[tuple]) -> bytes:
    """Each plane is coded on its own, since each has its own distribution of bytes."""
    arrays, parts = list(arrays), []
    size = sum(len(block) for _, blocks in arrays for block in blocks)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size)
    for _, (header, *planes) in arrays:
        parts.append(compressor.compress(header))
        for plane in planes:
            parts += compressor.compress(plane), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    frame = b"".join([*parts, compressor.flush()])
    return b"".join([len(frame).to_bytes(4), frame, *(large for large, _ in arrays)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of the lists, and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(rows: pa.ListArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)
