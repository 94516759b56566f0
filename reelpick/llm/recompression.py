"""Recompression: iteratively replace runs and pairs of symbols with new symbols (Jeż, "Recompression: a simple and
powerful technique for word equations").

Whether adjacent symbols merge depends only on their ids (`names`), and a merged symbol's id is a hash of its parts.
Ids are therefore consistent across the corpus without a shuffle per round, and identical passages get the same parse
except at their boundaries. Symbols stop merging once they reach `HIGH_LEVEL_WORDS`, which keeps those regions narrow.
"""

from typing import NamedTuple

import numpy as np

from reelpick.llm.arrays import hash_pairs

HIGH_LEVEL_WORDS = 3
ROUNDS = 3


class Symbols(NamedTuple):
    """A parsed string. A symbol is produced wherever its context, the tokens from `first` to `last`, occurs."""

    names: np.ndarray
    words: np.ndarray
    first: np.ndarray
    last: np.ndarray


def high_level_symbols(tokens: np.ndarray, max_context: int) -> Symbols:
    """Return symbols of at least `HIGH_LEVEL_WORDS` tokens whose context is in bounds and at most `max_context` long."""
    positions = np.arange(len(tokens), dtype=np.int32)
    symbols = Symbols(tokens, np.ones_like(positions), positions, positions)
    for round_idx in range(ROUNDS if len(tokens) else 0):
        symbols = _compress_pairs(_compress_runs(symbols), round_idx)
    has_valid_context = (
        (symbols.first >= 0)
        & (symbols.last < len(tokens))
        & (symbols.last - symbols.first < max_context)
    )
    indices = np.flatnonzero(has_valid_context & (symbols.words >= HIGH_LEVEL_WORDS))
    return Symbols(*(column[indices] for column in symbols))


def _compress_runs(symbols: Symbols) -> Symbols:
    is_active = symbols.words < HIGH_LEVEL_WORDS
    return _merge(
        symbols,
        is_active[1:] & (symbols.names[1:] == symbols.names[:-1]),
        is_active,
        is_active,
    )


def _compress_pairs(symbols: Symbols, round_idx: int) -> Symbols:
    """Partition symbols into left and right sets by this round's bit of their id, and merge adjacent left-right pairs."""
    is_active = symbols.words < HIGH_LEVEL_WORDS
    is_bit_set = symbols.names & np.uint64(1 << round_idx) > 0
    is_left = is_active & is_bit_set
    is_right = is_active & ~is_bit_set
    return _merge(symbols, is_left[:-1] & is_right[1:], is_right, is_left)


def _merge(
    symbols: Symbols,
    merge_mask: np.ndarray,
    depends_on_prev: np.ndarray,
    depends_on_next: np.ndarray,
) -> Symbols:
    """Merge each symbol with the next where `merge_mask` is set.

    Contexts are extended to cover any neighbour that could have changed the merge decision.
    """
    ids, lengths, first, last = symbols
    first = np.where(
        depends_on_prev, np.concatenate([first[:1] - 1, first[:-1]]), first
    )
    last = np.where(depends_on_next, np.concatenate([last[1:], last[-1:] + 1]), last)
    tails = np.flatnonzero(np.append(~merge_mask, True))
    heads = np.concatenate([[0], tails[:-1] + 1])
    merged = np.flatnonzero(heads != tails)
    starts = heads[merged]
    ends = tails[merged]
    new_ids = ids[heads]
    new_lengths = lengths[heads]
    new_lengths[merged] = lengths[starts] * (ends - starts) + lengths[ends]
    new_ids[merged] = hash_pairs(
        ids[starts] + new_lengths[merged].astype(np.uint64), ids[ends]
    )
    return Symbols(new_ids, new_lengths, first[heads], last[tails])
