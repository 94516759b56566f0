"""A byte-level BPE vocabulary that encodes pre-tokens by merging their bytes into tokens."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelpick.llm.arrays import to_bytes
from reelpick.operators.arrays import from_matrix

# Standard pre-tokenization for byte-level BPE: contractions, letters, digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = np.iinfo(np.int32).max
LONG_WORD_BYTES = 48


class Vocabulary:
    """A BPE vocabulary whose token ids are merge ranks: the merge that produces the lower id is applied first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte, but {len(missing)} have none"
            )
        self.pattern = pattern
        tokens = {rank: token for token, rank in ranks.items()}
        self.token_bytes = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a rank file, which has a base64-encoded token and its rank on each line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. Pre-tokens that are already in the vocabulary skip merging."""
        data, offsets = to_bytes(words)
        word_ids = np.asarray(
            pc.index_in(words.cast(pa.large_binary()), self.token_bytes).fill_null(-1)
        )
        lengths = np.where(word_ids < 0, np.diff(offsets), 0)
        known_rows = np.flatnonzero(word_ids >= 0)
        long_rows = np.flatnonzero(lengths > LONG_WORD_BYTES)
        merges = dict(zip(self._pairs, self._merged.tolist())) if len(long_rows) else {}
        long_ids = [
            _merge_by_heap(
                self._byte_ids[data[offsets[i] : offsets[i + 1]]].tolist(), merges
            )
            for i in long_rows
        ]
        result_rows = [known_rows, long_rows]
        results = [
            from_matrix(word_ids[known_rows, None]),
            pa.array(long_ids, pa.list_(pa.int32())),
        ]

        # Words with the same symbol count apply their next merge as one batch, then join the next shorter batch.
        rows = np.empty(0, np.int64)
        ids = np.empty((0, LONG_WORD_BYTES), np.int32)
        for width in range(LONG_WORD_BYTES, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate(
                [ids, self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]]]
            )
            has_merge, merged_ids = self._merge_once(ids)
            result_rows.append(rows[~has_merge])
            results.append(from_matrix(ids[~has_merge]))
            rows, ids = rows[has_merge], merged_ids
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(result_rows)))

    def _merge_once(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of rows with a mergeable pair, and those rows after merging their leftmost lowest-rank pair."""
        pairs = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
        ranks = np.full(ids.shape, NO_MERGE, np.int32)
        ranks[:, :-1] = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ids)), positions]
        has_merge = min_ranks != NO_MERGE
        ids = ids[has_merge]
        positions = positions[has_merge]
        merged_ids = np.where(
            np.arange(pairs.shape[1]) < positions[:, None], ids[:, :-1], ids[:, 1:]
        )
        merged_ids[np.arange(len(ids)), positions] = min_ranks[has_merge]
        return has_merge, merged_ids


def _merge_by_heap(ids: list[int | None], merges: Mapping[int, int]) -> list[int]:
    """Apply BPE merges to a single long word in O(n log n), using a heap and a linked list."""
    next_index = list(range(1, len(ids) + 1))
    prev_index = list(range(-1, len(ids)))

    def get_pair_rank(left: int) -> int | None:
        has_pair = left >= 0 and ids[left] is not None and next_index[left] < len(ids)
        return merges.get(ids[left] << 32 | ids[next_index[left]]) if has_pair else None

    heap = sorted(
        (rank, left)
        for left in range(len(ids))
        if (rank := get_pair_rank(left)) is not None
    )
    while heap:
        rank, left = heapq.heappop(heap)
        if rank == get_pair_rank(left):
            right = next_index[left]
            ids[left], ids[right] = rank, None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for changed in (prev_index[left], left):
                if (rank := get_pair_rank(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
    return [token for token in ids if token is not None]
