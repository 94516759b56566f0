"""Per-task search kernels that multiply two matrices of bounded size and keep only the matching entries.

`queries` has an `id`, a vector, and optionally the movies to skip (`excluded`). `movies` has a vector and the `mids`
that share it, in ascending order. A vector is dense (`features`), sparse (`terms` and `weights`) or both.

With `both_ways`, the queries are also movies, and the same dot products are reused for the reverse direction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelpick.operators.arrays import flatten, concat_ranges, slice_by_size, to_matrix
from reelpick.operators.search.products import (
    DenseProducts,
    MeanProducts,
    ScoreChunk,
    TermProducts,
)
from reelpick.settings import SCORE_DECIMALS

# Number of scores held in memory at a time.
SLAB_SIZE = 1 << 21

# Chunk shape when k is set. Scoring a few queries against all movies would repeatedly reload the movies from memory.
SLAB_HEIGHT = 512
SLAB_WIDTH = 2_048

# Number of list entries sorted at a time.
SORT_SIZE = 1 << 18

# Number of reverse-direction matches a tile buffers before flushing when k is None.
HELD_SIZE = 1 << 21


@dataclass(frozen=True)
class TopKKernel:
    """Finds each query's top `k` movies (all if None) scoring above `above`, omitting queries with no matches."""

    k: int | None
    above: float

    schema = "id bigint, recs array<struct<mid: bigint, score: double>>"

    def __call__(
        self, queries: pa.Table, movies: pa.Table, both_ways: bool = False
    ) -> Iterator[pa.RecordBatch]:
        k = self.k
        ids = np.asarray(queries["id"])
        members = _GroupMembers(movies["mids"])
        (excluded_rows, excluded), col_top_k = members.excluded_by(
            queries
        ), _ColumnTopK(ids, len(movies), k, self.above)
        query_members = _GroupMembers(queries["mids"]) if both_ways else None
        products = _build_score_matrix(queries, movies, self.above)
        if k is not None and products.takes_columns and len(movies) > SLAB_WIDTH:
            height, width = SLAB_HEIGHT, SLAB_WIDTH
        else:
            height = max(
                1, SLAB_SIZE // (len(members.mids) if k is None else len(movies))
            )
            width = len(movies)
        for start in range(0, len(ids), height):
            rows = slice(start, start + height)
            in_range = slice(*np.searchsorted(excluded_rows, [start, start + height]))
            row_top_k = _RowTopK(
                ids[rows],
                members,
                excluded_rows[in_range] - start,
                excluded[in_range],
                k,
                self.above,
            )
            for col_start in range(0, len(movies), width):
                chunk = (
                    products.slab(rows, slice(col_start, col_start + width))
                    if width < len(movies)
                    else products.slab(rows)
                )
                if both_ways:
                    if k is None and len(col_top_k) > HELD_SIZE:
                        yield from col_top_k.lists(
                            np.asarray(movies["id"]), query_members
                        )
                        col_top_k = _ColumnTopK(ids, len(movies), k, self.above)
                    col_top_k.add(
                        start, chunk, col_start + np.arange(chunk.rough.shape[1])
                    )
                row_top_k.add(col_start, chunk)
            yield row_top_k.lists()
        if both_ways:
            yield from col_top_k.lists(np.asarray(movies["id"]), query_members)

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort concatenated partial results and truncate them to the top `k`, preserving `mids` if present."""
        for batch in batches:
            lengths = np.asarray(pc.list_value_length(batch["recs"]))
            for span in slice_by_size(lengths, SORT_SIZE):
                rows = np.repeat(np.arange(len(lengths[span])), lengths[span])
                entries = batch["recs"][span].flatten()
                mids = np.asarray(entries.field("mid"))
                scores = np.asarray(entries.field("score"))
                order = _top_k_indices(
                    rows, scores, np.unique(mids, return_inverse=True)[1], self.k
                )
                merged = _build_recs_batch(
                    np.asarray(batch["id"])[span],
                    rows[order],
                    mids[order],
                    scores[order],
                )
                if "mids" in batch.column_names:
                    merged = merged.append_column(
                        "mids", batch["mids"][span].filter(lengths[span] > 0)
                    )
                yield merged


@dataclass(frozen=True)
class GroupTopKKernel(TopKKernel):
    """`TopKKernel` over movie groups. Only the diagonal tile, which compares a group with itself, emits its `mids`."""

    schema = f"{TopKKernel.schema}, mids array<bigint>"

    def __call__(
        self, queries: pa.Table, movies: pa.Table, both_ways: bool = False
    ) -> Iterator[pa.RecordBatch]:
        ids = np.asarray(queries["id"])
        mids = queries["mids"].combine_chunks()
        if both_ways:
            for batch in super().__call__(queries, movies, both_ways):
                yield batch.append_column("mids", pa.nulls(len(batch), mids.type))
            return
        indexed_queries = queries.drop_columns("id").append_column(
            "id", [np.arange(len(ids))]
        )
        unmatched = np.ones(len(ids), bool)
        for batch in super().__call__(indexed_queries, movies):
            rows = np.asarray(batch["id"])
            unmatched[rows] = False
            yield pa.record_batch(
                {"id": ids[rows], "recs": batch["recs"], "mids": mids.take(rows)}
            )
        if unmatched.any():
            null_recs = pa.nulls(unmatched.sum(), batch["recs"].type)
            yield pa.record_batch(
                {
                    "id": ids[unmatched],
                    "recs": null_recs,
                    "mids": mids.filter(unmatched),
                }
            )


@dataclass(frozen=True)
class MaskedTopKKernel(TopKKernel):
    """`TopKKernel` for dense vectors that only scores movies whose `slot` is set in the query's `visits` bitmask."""

    def __call__(self, queries: pa.Table, movies: pa.Table) -> Iterator[pa.RecordBatch]:
        movies = movies.sort_by("slot")
        slot_masks = np.frombuffer(
            b"".join(queries["visits"].to_pylist()), np.uint8
        ).reshape(len(queries), -1)
        slots, starts, sizes = np.unique(
            np.asarray(movies["slot"]), return_index=True, return_counts=True
        )
        vectors = to_matrix(movies["features"])
        members = _GroupMembers(movies["mids"])
        step = SORT_SIZE // self.k + 1
        for offset in range(0, len(queries), step):
            query_batch = queries.slice(offset, step)
            products = DenseProducts(vectors, to_matrix(query_batch["features"]))
            col_top_k = _ColumnTopK(
                np.asarray(movies["id"]), len(query_batch), self.k, self.above
            )
            for slot, begin, end in zip(slots.tolist(), starts, starts + sizes):
                query_idx = np.flatnonzero(
                    slot_masks[offset : offset + step, slot // 8] & (128 >> slot % 8)
                )
                if len(query_idx):
                    height = max(1, SLAB_SIZE // len(query_idx))
                    for start in range(begin, end, height):
                        col_top_k.add(
                            start,
                            products.slab(
                                slice(start, min(start + height, end)), query_idx
                            ),
                            query_idx,
                        )
            yield from col_top_k.lists(np.asarray(query_batch["id"]), members)


@dataclass(frozen=True)
class MatchCountKernel:
    """Counts the movies scoring above `above` for each query."""

    above: float

    schema = "id bigint, count bigint"

    def __call__(
        self, queries: pa.Table, movies: pa.Table, both_ways: bool = False
    ) -> Iterator[pa.RecordBatch]:
        ids = np.asarray(queries["id"])
        sizes = _GroupMembers(movies["mids"]).sizes
        query_sizes = _GroupMembers(queries["mids"]).sizes if both_ways else None
        reverse_counts = np.zeros(len(movies), np.int64)
        for start, chunk in _iter_score_chunks(queries, movies, self.above):
            rows, columns = np.divmod(
                chunk.reaching(self.above, self.above)[0], len(movies)
            )
            counts = np.bincount(rows, sizes[columns], len(chunk.rough)).astype(
                np.int64
            )
            yield pa.record_batch(
                {"id": ids[start : start + len(counts)], "count": counts}
            )
            if both_ways:
                np.add.at(reverse_counts, columns, query_sizes[start + rows])
        if both_ways:
            yield pa.record_batch(
                {"id": np.asarray(movies["id"]), "count": reverse_counts}
            )


Kernel = TopKKernel | MatchCountKernel


class _GroupMembers:
    """The member movies of all vector groups, flattened and indexed consecutively."""

    def __init__(self, mids: pa.ChunkedArray):
        self.vectors, self.mids = flatten(mids)
        self.ranks = self.mids.argsort().argsort()
        self.sizes = np.bincount(self.vectors)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def excluded_by(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the query row and member index of each excluded movie found among the members."""
        if "excluded" not in queries.column_names:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        rows, mids = flatten(queries["excluded"])
        member_idx = np.asarray(
            pc.index_in(mids, pa.array(self.mids)).fill_null(-1), dtype=np.int64
        )
        return rows[member_idx >= 0], member_idx[member_idx >= 0]


class _RowTopK:
    """Accumulates each row's top `k` non-excluded members (all matches if None) across column chunks of scores."""

    def __init__(
        self,
        ids: np.ndarray,
        members: _GroupMembers,
        rows: np.ndarray,
        excluded: np.ndarray,
        k: int | None,
        threshold: float,
    ):
        self._ids = ids
        self._members = members
        self._k = k
        self._above = threshold
        order = excluded.argsort()
        self._excluded_rows = rows[order]
        self._excluded_vectors = members.vectors[excluded[order]]
        self._excluded = np.sort(rows * len(members.mids) + excluded)
        self._floors = np.full((len(ids), 1), float(threshold))
        self._held = []
        self._is_due = False

    def add(self, col_start: int, chunk: ScoreChunk) -> None:
        """Add a chunk of scores for the vectors starting at `col_start`."""
        if self._is_due:
            rows, _, values = self._cut()
            is_kth = _positions_within_group(rows) == self._k - 1
            self._floors[rows[is_kth], 0] = values[is_kth]
        k = self._k
        width = chunk.rough.shape[1]
        sizes = self._members.sizes[col_start:]
        # Flat index into the chunk for each excluded member. A vector is masked only if all its members are excluded.
        in_range = slice(
            *np.searchsorted(self._excluded_vectors, [col_start, col_start + width])
        )
        excluded_idx = np.sort(
            self._excluded_rows[in_range] * width
            + self._excluded_vectors[in_range]
            - col_start
        )
        chunk.rough.flat[
            excluded_idx[
                _count_occurrences(excluded_idx, excluded_idx)
                == sizes[excluded_idx % width]
            ]
        ] = -np.inf

        match_idx, scores = chunk.reaching(
            (
                self._floors
                if col_start
                else _top_k_lower_bound(chunk.rough, k, self._above)
            ),
            self._above,
        )
        rows, vectors = np.divmod(match_idx, width)
        counts = (
            sizes[vectors]
            if k is None
            else np.minimum(
                sizes[vectors], k + _count_occurrences(excluded_idx, match_idx)
            )
        )
        member_idx = concat_ranges(self._members.starts[col_start + vectors], counts)
        rows, values = np.repeat(rows, counts), np.repeat(scores, counts)
        allowed = (
            _count_occurrences(
                self._excluded, rows * len(self._members.mids) + member_idx
            )
            == 0
        )
        self._held.append((rows[allowed], member_idx[allowed], values[allowed]))
        self._is_due = not col_start or sum(
            len(rows) for rows, *_ in self._held
        ) > 2 * k * len(self._ids)

    def lists(self) -> pa.RecordBatch:
        rows, member_idx, values = self._cut()
        return _build_recs_batch(
            self._ids, rows, self._members.mids[member_idx], values
        )

    def _cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, member_idx, values = (
            self._held[0]
            if len(self._held) == 1
            else map(np.concatenate, zip(*self._held))
        )
        order = _top_k_indices(rows, values, self._members.ranks[member_idx], self._k)
        self._held = [(rows[order], member_idx[order], values[order])]
        return self._held[0]


class _ColumnTopK:
    """Accumulates each column's top `k` rows (all matches if None) across row chunks of a score matrix."""

    def __init__(
        self, row_ids: np.ndarray, width: int, k: int | None, threshold: float
    ):
        self._ranks = row_ids.argsort().argsort()
        self._k = k
        self._above = threshold
        self._floors = np.full(width, float(threshold))
        self._is_new = np.ones(width, bool)
        self._held = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))]

    def __len__(self) -> int:
        return sum(len(columns) for columns, *_ in self._held)

    def add(self, start: int, chunk: ScoreChunk, columns: np.ndarray) -> None:
        """Add a chunk of scores for the given `columns`, starting at row `start`."""
        lower_bounds = self._floors[columns]
        if self._is_new[columns].any():
            self._is_new[columns] = False
            lower_bounds = np.fmax(
                lower_bounds,
                np.ravel(_top_k_lower_bound(chunk.rough.T, self._k, self._above)),
            )
        match_idx, scores = chunk.reaching(lower_bounds, self._above)
        rows, local_columns = np.divmod(match_idx, len(columns))
        self._held.append(
            (
                columns[local_columns].astype(np.int32),
                (start + rows).astype(np.int32),
                scores,
            )
        )
        if self._k is not None and len(self) > 2 * self._k * len(self._floors):
            columns, _, values = self._cut()
            is_kth = _positions_within_group(columns) == self._k - 1
            self._floors[columns[is_kth]] = values[is_kth]

    def lists(
        self, ids: np.ndarray, members: _GroupMembers
    ) -> Iterator[pa.RecordBatch]:
        columns, vectors, values = self._cut()
        counts = members.sizes[vectors].clip(max=self._k)
        batch_ids = (np.cumsum(counts) - counts)[
            np.searchsorted(columns, columns)
        ] // min(SLAB_SIZE, SORT_SIZE)
        for part in np.split(
            np.arange(len(columns)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            member_idx = concat_ranges(members.starts[vectors[part]], counts[part])
            entry = np.repeat(part, counts[part])
            order = _top_k_indices(
                columns[entry].astype(np.int64),
                values[entry],
                members.ranks[member_idx],
                self._k,
            )
            yield _build_recs_batch(
                ids,
                columns[entry[order]],
                members.mids[member_idx[order]],
                values[entry[order]],
            )

    def _cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns, rows, values = map(np.concatenate, zip(*self._held))
        self._held.clear()
        by_column = columns.argsort(kind="stable")
        counts = np.bincount(columns, minlength=1)
        parts, ends = [], np.cumsum(counts)
        for span in slice_by_size(counts, SORT_SIZE):
            part = by_column[
                ends[span.start] - counts[span.start] : ends[span.stop - 1]
            ]
            local_columns = columns[part].astype(np.int64) - span.start
            parts.append(
                part[
                    _top_k_indices(
                        local_columns, values[part], self._ranks[rows[part]], self._k
                    )
                ]
            )
        order = np.concatenate(parts)
        self._held = [(columns[order], rows[order], values[order])]
        return self._held[0]


def _build_score_matrix(
    queries: pa.Table, movies: pa.Table, threshold: float
) -> DenseProducts | TermProducts | MeanProducts:
    """Build the score matrix. Hybrid vectors average their dense and sparse scores; both must exceed `threshold`."""
    components = []
    if "features" in movies.column_names:
        components.append(
            DenseProducts(to_matrix(queries["features"]), to_matrix(movies["features"]))
        )
    if "terms" in movies.column_names:
        components.append(TermProducts(queries, movies))
    return (
        components[0] if len(components) == 1 else MeanProducts(*components, threshold)
    )


def _iter_score_chunks(
    queries: pa.Table, movies: pa.Table, threshold: float
) -> Iterator[tuple[int, ScoreChunk]]:
    """Yield the score matrix in row chunks, each with its starting row."""
    products = _build_score_matrix(queries, movies, threshold)
    height = max(1, SLAB_SIZE // len(movies))
    for start in range(0, len(queries), height):
        yield start, products.slab(slice(start, start + height))


def _top_k_lower_bound(
    scores: np.ndarray, k: int | None, threshold: float
) -> np.ndarray | float:
    """Return a lower bound on each row's top `k` scores. Using per-bucket maxima is much faster than sorting."""
    height, width = scores.shape
    if k is None or width <= k:
        return threshold
    n_buckets = min(width, 8 * k)
    maxima = (
        scores[:, : width - width % n_buckets]
        .reshape(height, -1, n_buckets)
        .max(axis=1)
    )
    return np.fmax(np.partition(maxima, -k, axis=1)[:, [-k]], threshold)


def _top_k_indices(
    rows: np.ndarray, scores: np.ndarray, ranks: np.ndarray, k: int | None
) -> np.ndarray:
    """Return the indices of each row's top `k` entries (all if None), ordered by descending score and then rank.

    Sort keys are packed into a single integer when they fit, which is much faster to sort.
    """
    levels = -np.rint(scores * 10.0**SCORE_DECIMALS)
    n_rows = rows.max(initial=0) + 1
    n_levels = 4 * np.abs(levels).max(initial=1)
    n_ranks = ranks.max(initial=0) + 1
    if n_rows * n_levels * n_ranks > 2**62:
        order = np.lexsort((ranks, levels, rows))
    else:
        order = (
            (rows * int(n_levels) + levels.astype(np.int64)) * n_ranks + ranks
        ).argsort()
    return order if k is None else order[_positions_within_group(rows[order]) < k]


def _positions_within_group(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    counts = np.bincount(sorted_values)
    return concat_ranges(np.zeros_like(counts), counts)


def _build_recs_batch(
    ids: np.ndarray, rows: np.ndarray, mids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    entries = pa.StructArray.from_arrays([mids, scores], ["mid", "score"])
    recs = pa.ListArray.from_arrays(
        np.append(starts, len(entries)).astype(np.int32), entries
    )
    return pa.record_batch({"id": ids[rows[starts]], "recs": recs})


def _count_occurrences(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, targets, "right") - np.searchsorted(
        sorted_values, targets
    )
