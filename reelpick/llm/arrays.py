"""Executor-side NumPy helpers for text buffers, hashes, intervals and ranks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelpick.operators.arrays import concat_ranges

EMPTY_ARRAY = np.empty(0, np.int64)
ROW_OVERHEAD_BYTES = 64

# The multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def release_memory() -> None:
    """Release freed memory to the OS. Reused workers would otherwise retain both Arrow's and NumPy's peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, flushing once the size of `column` plus row overhead reaches `max_bytes`."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            np.asarray(pc.binary_length(batch[column]).fill_null(0))
            + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= FIRST_MIXER
    values ^= values >> 27
    values *= SECOND_MIXER
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN + right)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]` slice, of any length."""
    chunks = sliding_uint64(data)
    lengths = ends - starts

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return hash_pairs(
            remaining_bytes.view(np.uint64), mix64(chunks[offsets] << unused_bits)
        )

    hashes = hash_chunks(starts, lengths)
    if len(long_indices := np.flatnonzero(lengths > 8)):
        extra_chunks = (lengths[long_indices] - 1) // 8
        offsets = np.repeat(starts[long_indices], extra_chunks) + 8 * concat_ranges(
            np.ones_like(extra_chunks), extra_chunks
        )
        hashes[long_indices] += np.add.reduceat(
            hash_chunks(offsets, np.repeat(ends[long_indices], extra_chunks) - offsets),
            lengths_to_offsets(extra_chunks)[:-1],
        )
    return hashes


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals into sorted, disjoint intervals."""
    non_empty = starts < ends
    starts = np.sort(starts[non_empty])
    ends = np.sort(ends[non_empty])
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open intervals."""
    boundaries = np.column_stack(
        merge_intervals(starts.clip(0, size), ends.clip(0, size))
    ).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(
            [
                np.ones(min(len(sorted_values), 1), bool),
                sorted_values[1:] != sorted_values[:-1],
            ]
        )
    )


def first_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the count of each distinct value, in ascending index order."""
    order = np.argsort(values)
    starts = group_starts(values[order])
    counts = np.zeros(len(values), np.int64)
    counts[np.minimum.reduceat(order, starts)] = np.diff(starts, append=len(values))
    first_indices = np.flatnonzero(counts)
    return first_indices, counts[first_indices]


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of rows of non-negative integers and, per sorted row, the position of the first equal row.

    Uses a radix sort with the widest digits that fit in 64 bits alongside the row index, because NumPy's `sort` is
    several times faster than `argsort`.
    """
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    digits, order = list(_radix_digits(columns, 63 - index_bits)), None
    for digit in digits:
        packed_keys = (digit if order is None else digit.take(order)) << index_bits
        packed_keys |= indices
        packed_keys.sort()
        permutation = packed_keys & ((1 << index_bits) - 1)
        order = permutation if order is None else order.take(permutation)
    is_group_start = np.zeros(len(indices), bool)
    for sorted_digit in (
        packed_keys >> index_bits,
        *(digit.take(order) for digit in digits[:-1]),
    ):
        is_group_start[1:] |= sorted_digit[1:] != sorted_digit[:-1]
    return order, np.maximum.accumulate(indices * is_group_start)


def _radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Bit-pack each row and yield its digits of `digit_bits` bits, least significant first."""
    digit = np.zeros(len(columns[0]), np.int64)
    used_bits = 0
    for column in reversed(columns):
        column = column - (column.min() if len(column) else 0)
        width = int(column.max(initial=0)).bit_length()
        while width > (free_bits := digit_bits - used_bits):
            yield digit | (column & ((1 << free_bits) - 1)) << used_bits
            digit = 0
            used_bits = 0
            column = column >> free_bits
            width = width - free_bits
        column <<= used_bits
        column |= digit
        digit, used_bits = column, used_bits + width
    yield digit
