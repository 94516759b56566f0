"""Prune the windows of a corpus that can't be repeats, without examining each one.

A *witness* is a substring selected purely by its content, so it is selected wherever that content occurs. If it
occurs once in the corpus, every window that contains it is unique. The filter has no false negatives: a hash
collision, or a window without a witness, only leaves more candidates to check.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelpick.llm.arrays import coverage_mask, first_occurrences
from reelpick.llm.blocks import exchange
from reelpick.llm.packets import SELF, MessageBatch

KEYS_PER_BUCKET = 750_000
COMMON_BLOCKS = 4

# Parallel arrays: each witness's 64-bit hash, the first window that contains it, and the number of windows that do.
Witnesses = tuple[np.ndarray, np.ndarray, np.ndarray]


def bucket_count(blocks: DataFrame, num_keys: float) -> int:
    return max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        int(num_keys // KEYS_PER_BUCKET) + 1,
    )


def ruled_out(
    blocks: DataFrame,
    find_witnesses: Callable[[pa.RecordBatch], Witnesses],
    expected: float,
    with_common: bool = False,
) -> DataFrame:
    """Return (first window, window count) replies for unique witnesses. `expected` estimates the total witness count.

    `with_common` adds (first window, 0) for witnesses that recur in their block, or in at least `COMMON_BLOCKS` blocks.
    """
    num_buckets = bucket_count(blocks, expected)

    def build_requests(rows: pa.RecordBatch) -> Iterator[MessageBatch]:
        keys, window_starts, window_counts = find_witnesses(rows)
        first_indices, frequencies = first_occurrences(keys)
        if with_common:
            recurring = np.delete(window_starts, first_indices[frequencies == 1]).clip(
                0
            )
            yield SELF, [recurring, np.zeros_like(recurring)]
        ends = np.where(
            frequencies == 1,
            window_starts[first_indices] + window_counts[first_indices],
            0,
        )
        keys = keys[first_indices]
        window_starts = window_starts[first_indices].clip(0)
        yield (keys >> 32) % num_buckets, [
            keys.astype(np.uint32),
            window_starts,
            (ends - window_starts).clip(0),
        ]

    def build_replies(
        _,
        senders: np.ndarray,
        keys: np.ndarray,
        window_starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> MessageBatch:
        _, inverse, frequencies = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        window_counts = np.where(frequencies[inverse] == 1, window_counts, 0)
        reply_indices = np.flatnonzero(
            (window_counts > 0)
            | (with_common & (frequencies[inverse] >= COMMON_BLOCKS))
        )
        return senders[reply_indices], [
            window_starts[reply_indices],
            window_counts[reply_indices],
        ]

    return exchange(blocks, build_requests, num_buckets, build_replies)


def candidate_window_mask(
    offsets: np.ndarray,
    width: int,
    pruned_starts: np.ndarray,
    pruned_counts: np.ndarray,
) -> np.ndarray:
    """Return a mask of the positions whose window lies within a single text at `offsets` and has not been pruned."""
    starts = np.concatenate([pruned_starts, offsets - width + 1])
    ends = np.concatenate([pruned_starts + pruned_counts, offsets])
    return ~coverage_mask(offsets[-1], starts, ends)
