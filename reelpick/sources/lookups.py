"""Key filters that read only the rows of a large table needed by a small batch."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelpick.sources.store import RowFilter

MAX_LISTED_KEYS = 2_000
MAX_BROADCAST_KEYS = 2_000_000
MAX_RANGES = 128

# For large key sets, a gap is only worth skipping if it exceeds this multiple of the median gap.
WIDE_GAP_THRESHOLD = 64


def build_key_filter(
    df: DataFrame,
    key: str,
    max_listed: int = MAX_LISTED_KEYS,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> RowFilter:
    """Build a filter that keeps the rows whose integer `key` occurs in `df`.

    Range predicates are pushed down to the scan, so only matching pages are read from a table sorted by that key.
    Within those ranges, up to `max_listed` keys are matched with an IN list and larger sets with a broadcast join,
    so the table is not shuffled. Above `max_broadcast` keys, the filter falls back to a regular semi-join.
    """
    keys_df = df.select(key).distinct()
    keys = np.sort(keys_df.limit(max_broadcast + 1).toArrow()[key])
    if len(keys) > max_broadcast:
        return lambda table: table.join(keys_df, key, "left_semi").select(table.columns)
    if not len(keys):
        return lambda table: table.limit(0)
    if len(keys) <= max_listed:
        condition = f"{_build_range_predicate(key, keys, 1)} AND {key} IN ({', '.join(map(str, keys))})"
        return lambda table: table.filter(condition)
    condition = _build_range_predicate(
        key,
        keys,
        WIDE_GAP_THRESHOLD * np.median(_compute_gaps(keys)) if len(keys) > 1 else 1,
    )
    return (
        lambda table: table.filter(condition)
        .join(broadcast(keys_df), key, "left_semi")
        .select(table.columns)
    )


def _compute_gaps(sorted_keys: np.ndarray) -> np.ndarray:
    return np.diff(sorted_keys.astype(np.uint64))


def _build_range_predicate(
    key: str, sorted_keys: np.ndarray, gap_threshold: float
) -> str:
    """Build a SQL predicate of ranges covering `sorted_keys`, split at the largest gaps that exceed `gap_threshold`."""
    gaps = _compute_gaps(sorted_keys)
    largest_gap_indices = np.sort(np.argsort(gaps)[1 - MAX_RANGES :])
    segments = np.split(
        sorted_keys, largest_gap_indices[gaps[largest_gap_indices] > gap_threshold] + 1
    )
    return f"({' OR '.join(f'{key} >= {segment[0]} AND {key} <= {segment[-1]}' for segment in segments)})"
