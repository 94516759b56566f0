"""A distributed suffix sort by the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix
Array Construction").

1. Sort the triples at positions 1 and 2 modulo 3 across the cluster, and use their ranks as lexicographic names.
2. Build a reduced string of two thirds the length from the names, and rank its suffixes recursively.
3. Merge all suffixes: any two align on sampled positions after a shift of at most two symbols.

Suffixes are sorted only by their first `depth` symbols, so the recursion ends after log3(depth) levels regardless of
corpus size. Ranks are equal if and only if those prefixes are equal; no hashing is involved.

The string is stored as blocks of (symbols, wanted, extra). `wanted` is a mask of the suffixes to sort, each of which
must have its entire prefix inside its block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from reelpick.llm.arrays import EMPTY_ARRAY, sort_rows
from reelpick.llm.blocks import exchange, transform_blocks
from reelpick.llm.packets import SELF, MessageBatch, concat_packet_columns
from reelpick.llm.scratch import ScratchStorage
from reelpick.sources.scratch import broadcast

SUFFIXES_PER_RANGE = 500_000
SAMPLES_PER_RANGE = 32
MAX_SAMPLES = 4_000_000
DIRECT_DEPTH = 6
RANGE_SHIFT = 32

Columns = list[np.ndarray]


@dataclass(frozen=True)
class Level:
    """Sort parameters for one recursion level, whose string has at most `size` symbols."""

    size: float
    depth: int
    symbol_bits: int = 8
    range_size: int = SUFFIXES_PER_RANGE

    def below(self) -> "Level":
        return replace(
            self,
            size=self.size * 2 / 3,
            depth=(self.depth - 2) // 3,
            symbol_bits=3 * self.symbol_bits,
        )


def find_repeated_prefixes(
    blocks: DataFrame, level: Level, scratch: ScratchStorage
) -> DataFrame:
    """Return (positions) replies for the `wanted` suffixes whose prefix matches a neighbour in the suffix array."""
    return _sort_suffixes(blocks, level, scratch, only_repeats=True)


def _sort_suffixes(
    blocks: DataFrame, level: Level, scratch: ScratchStorage, only_repeats: bool = False
) -> DataFrame:
    if level.depth <= DIRECT_DEPTH:
        return _sample_sort(blocks, _PrefixOrder(level.depth), level, only_repeats)
    child_level = level.below()
    with ScratchStorage(blocks.sparkSession) as child_scratch:
        if child_level.symbol_bits < 63:
            reduced_blocks = transform_blocks(
                blocks,
                lambda symbols, wanted, _: _encode_triples(
                    symbols, wanted, level.symbol_bits
                ),
            )
        else:
            reduced_blocks = transform_blocks(
                blocks,
                _build_reduced_string,
                _sample_sort(blocks, _SampledTripleOrder(3), child_level),
            )
        ranks = _sort_suffixes(
            child_scratch.blocks(reduced_blocks), child_level, child_scratch
        )
        ranked_blocks = scratch.blocks(transform_blocks(blocks, _attach_ranks, ranks))
    scratch.release(blocks)
    return _sample_sort(
        ranked_blocks,
        _SampleRankOrder(level.depth, 3 * child_level.depth),
        level,
        only_repeats,
    )


def _select_sampled(values: np.ndarray) -> np.ndarray:
    """Given one value per triple, select those of the sampled triples in reduced-string order."""
    return np.concatenate([values[1::3], values[2::3]])


def _required_sample_mask(wanted: np.ndarray) -> np.ndarray:
    """Return a mask of the sampled suffixes whose ranks are needed to merge the `wanted` suffixes."""
    padded = np.concatenate([[False, False], wanted])
    return _select_sampled(padded[:-4] | padded[1:-3] | padded[2:-2])


def _mod3(positions: np.ndarray) -> np.ndarray:
    return (positions - positions // 3 * 3).astype(np.int8)


def _encode_triples(
    symbols: np.ndarray, wanted: np.ndarray, symbol_bits: int
) -> Columns:
    """Bit-pack each sampled triple into an order-preserving integer. Requires a small alphabet."""
    first, second, third = map(
        _select_sampled, (symbols[:-2], symbols[1:-1], symbols[2:])
    )
    return [
        (first << symbol_bits | second) << symbol_bits | third,
        _required_sample_mask(wanted),
        EMPTY_ARRAY,
    ]


def _build_reduced_string(
    symbols: np.ndarray, wanted: np.ndarray, _, positions=EMPTY_ARRAY, names=EMPTY_ARRAY
) -> Columns:
    triple_names = np.zeros_like(symbols[2:])
    triple_names[positions] = names
    return [_select_sampled(triple_names), _required_sample_mask(wanted), EMPTY_ARRAY]


def _attach_ranks(
    symbols: np.ndarray, wanted: np.ndarray, _, positions=EMPTY_ARRAY, ranks=EMPTY_ARRAY
) -> Columns:
    sample_ranks = np.zeros(2 * len(symbols) // 3, np.int64)
    sample_ranks[positions] = ranks
    return [symbols, wanted, sample_ranks]


@dataclass(frozen=True)
class _PrefixOrder:
    """Orders the `wanted` suffixes lexicographically by their first `depth` symbols."""

    depth: int
    splitter_stride = 1

    def positions(self, wanted: np.ndarray) -> np.ndarray:
        return np.flatnonzero(wanted)

    def describe(self, positions: np.ndarray, symbols: np.ndarray, _) -> Columns:
        return [symbols[shift:][positions] for shift in range(self.depth)]

    def count_smaller(self, _, columns: Columns) -> np.ndarray:
        order, sorted_ranks = sort_rows(columns)
        smaller_counts = np.empty_like(sorted_ranks)
        smaller_counts[order] = sorted_ranks
        return smaller_counts

    def locate(
        self, _, columns: Columns, splitters: Columns
    ) -> tuple[np.ndarray, np.ndarray]:
        return _search_bounds(splitters, columns)


class _SampledTripleOrder(_PrefixOrder):
    def positions(self, wanted: np.ndarray) -> np.ndarray:
        indices = np.arange(2 * max(len(wanted) - 2, 0) // 3)
        return indices + (indices >> 1) + 1


@dataclass(frozen=True)
class _SampleRankOrder(_PrefixOrder):
    """Orders suffixes by sampled suffix ranks, each covering `ranked` symbols, and by the surrounding symbols.

    Two suffixes are compared at the shift (0, 1 or 2) that aligns both on sampled positions. Each suffix has two such
    shifts, and stores the ranks at its next positions congruent to 1 and 2 modulo 3.
    """

    ranked: int
    splitter_stride = 3

    def describe(
        self, positions: np.ndarray, symbols: np.ndarray, sample_ranks: np.ndarray
    ) -> Columns:
        context_symbols = (
            symbols[shift:][positions]
            for shift in (0, 1, *range(self.ranked, self.depth))
        )
        return [
            sample_ranks[(positions + 1) // 3],
            sample_ranks[len(symbols[1:-2:3]) + positions // 3],
            *context_symbols,
        ]

    def count_smaller(self, positions: np.ndarray, columns: Columns) -> np.ndarray:
        smaller_counts = np.zeros(len(positions), np.int64)
        residues = _mod3(positions)
        for shift in range(3):
            indices = np.flatnonzero(residues != -shift % 3)
            order, sorted_ranks = sort_rows(
                self._key(shift, indices, residues, columns)
            )
            indices = indices[order]
            # Each residue class is primary at one of its two shifts. Count smaller same-class suffixes only there.
            is_primary = residues[indices] == (1 - shift) % 3
            smaller_counts[indices] += np.maximum(
                is_primary * sorted_ranks,
                (np.cumsum(is_primary) - is_primary)[sorted_ranks],
            )
        return smaller_counts

    def locate(
        self, positions: np.ndarray, columns: Columns, splitters: Columns
    ) -> tuple[np.ndarray, np.ndarray]:
        range_ids = np.zeros(len(positions), np.int64)
        is_splitter = np.zeros(len(positions), bool)
        residues = _mod3(positions)
        splitter_indices = np.arange(len(splitters[0]))
        for shift, indices in (
            (1, np.flatnonzero(residues != 2)),
            (2, np.flatnonzero(residues == 2)),
        ):
            bounds = self._key(
                shift, splitter_indices, np.zeros_like(splitter_indices), splitters
            )
            range_ids[indices], is_splitter[indices] = _search_bounds(
                bounds, self._key(shift, indices, residues, columns)
            )
        return range_ids, is_splitter

    @staticmethod
    def _key(
        shift: int, indices: np.ndarray, residues: np.ndarray, columns: Columns
    ) -> Columns:
        mod1_ranks, mod2_ranks, *symbols = columns
        rank = np.where(residues == (1 - shift) % 3, mod1_ranks, mod2_ranks)
        return [
            column[indices]
            for column in (*symbols[:shift], rank, *symbols[2 + shift :])
        ]


def _sample_sort(
    blocks: DataFrame, ordering: _PrefixOrder, level: Level, only_repeats: bool = False
) -> DataFrame:
    """Run a sample sort and return (positions, ranks) replies, or (positions) of duplicate keys if `only_repeats`.

    A rank packs the range id and the position within that range. A key sampled more than once may be a hot key. If it
    is also a splitter, its rank is known without sorting, so it is not shuffled to any range.
    """
    splitter_keys, hot_key_mask = _choose_splitters(blocks, ordering, level)
    splitters_broadcast = broadcast(blocks.sparkSession, (splitter_keys, hot_key_mask))

    def partition_by_range(
        symbols: np.ndarray, wanted: np.ndarray, extra
    ) -> Iterator[MessageBatch]:
        (splitters, is_hot_key), positions = (
            splitters_broadcast.value,
            ordering.positions(wanted),
        )
        columns = ordering.describe(positions, symbols, extra)
        range_ids, is_splitter = ordering.locate(positions, columns, splitters)
        if (
            is_resolved := is_splitter
            & np.concatenate([[False], is_hot_key])[range_ids]
        ).any():
            yield SELF, (
                [positions[is_resolved]]
                if only_repeats
                else [positions[is_resolved], range_ids[is_resolved] << RANGE_SHIFT]
            )
            range_ids, positions, *columns = (
                column[~is_resolved] for column in (range_ids, positions, *columns)
            )
        yield range_ids, [positions, *columns]

    def rank_within_range(
        range_id: int, senders: np.ndarray, positions: np.ndarray, *columns: np.ndarray
    ) -> MessageBatch:
        local_ranks = ordering.count_smaller(positions, list(columns))
        if not only_repeats:
            return senders, [positions, (range_id << RANGE_SHIFT) + 1 + local_ranks]
        # Suffixes with equal prefixes share their lowest rank, so a gap after a rank indicates duplicates.
        is_rank_used = np.zeros(len(positions) + 1, bool)
        is_rank_used[local_ranks] = is_rank_used[-1] = True
        duplicate_indices = np.flatnonzero(~is_rank_used[1:][local_ranks])
        return senders[duplicate_indices], [positions[duplicate_indices]]

    return exchange(
        blocks, partition_by_range, len(hot_key_mask) + 1, rank_within_range
    )


def _choose_splitters(
    blocks: DataFrame, ordering: _PrefixOrder, level: Level
) -> tuple[Columns, np.ndarray]:
    """Choose distinct range boundaries from up to about `MAX_SAMPLES` keys, flagging those sampled more than once."""
    sample_rate = (
        min(SAMPLES_PER_RANGE / level.range_size, MAX_SAMPLES / max(level.size, 1))
        * ordering.splitter_stride
    )

    def sample_keys(symbols: np.ndarray, wanted: np.ndarray, extra) -> Columns:
        positions = ordering.positions(wanted)
        positions = positions[
            np.random.default_rng(len(symbols)).random(len(positions)) < sample_rate
        ]
        positions = positions[positions % ordering.splitter_stride == 0]
        return [positions, *ordering.describe(positions, symbols, extra)]

    positions, *columns = concat_packet_columns(
        transform_blocks(blocks, sample_keys).toArrow()
    )
    ranks = ordering.count_smaller(positions, columns)
    splitter_indices = np.argsort(ranks)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    splitter_indices = splitter_indices[
        np.unique(ranks[splitter_indices], return_index=True)[1]
    ]
    return [column[splitter_indices] for column in columns], np.bincount(ranks)[
        ranks[splitter_indices]
    ] > 1


def _search_bounds(
    bounds: Sequence[np.ndarray], keys: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's right insertion point in the sorted, distinct `bounds`, and whether it equals a bound."""
    insertion_points = np.searchsorted(bounds[0], keys[0], "right")
    is_match = np.zeros(len(keys[0]), bool)
    if len(
        tie_indices := np.flatnonzero(
            np.concatenate([[-1], bounds[0]])[insertion_points] == keys[0]
        )
    ):
        bounds, keys = _to_byte_keys(bounds), _to_byte_keys(
            [column[tie_indices] for column in keys]
        )
        insertion_points[tie_indices] = np.searchsorted(bounds, keys, "right")
        is_match[tie_indices] = bounds[insertion_points[tie_indices] - 1] == keys
    return insertion_points, is_match


def _to_byte_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(columns, axis=1, dtype=">i8").view(f"S{8 * len(columns)}").ravel()
