"""Vectorized aggregation of candidate hits. Spark would interpret a function per candidate and recent rating."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelpick.operators.arrays import flatten
from reelpick.settings import LIKE_THRESHOLD

# A candidate's distinct neighbors and their similarity scores, then its user's rated movies and ratings, newest first.
LIST_COLUMNS = ["rec_mids", "scores", "rated", "ratings"]
TOTALS_SCHEMA = "mean double, n_high int, n_low int, high_ages bigint, oldest_low int"


def total_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each candidate's `LIST_COLUMNS` with its hit aggregates. Candidates without a hit are dropped."""
    for batch in batches:
        if len(pc.list_flatten(batch["rated"])):
            yield _compute_batch_totals(batch)


def _compute_batch_totals(batch: pa.RecordBatch) -> pa.RecordBatch:
    (row_indices, rec_mids), rated_mids = flatten(batch["rec_mids"]), pc.list_flatten(
        batch["rated"]
    )
    rated_mids, is_valid = np.asarray(rated_mids.fill_null(0)), np.asarray(
        rated_mids.is_valid()
    )
    scores, ratings = (
        np.asarray(pc.list_flatten(batch[name])) for name in ("scores", "ratings")
    )
    n_recs, n_rated = (
        np.asarray(pc.list_value_length(batch[name]).fill_null(0))
        for name in ("rec_mids", "rated")
    )
    rated_offsets = np.cumsum(n_rated) - n_rated

    weighted_sum = np.zeros(len(batch))
    high_ages = np.zeros(len(batch), np.int64)
    n_high, n_low, oldest_low = np.zeros((3, len(batch)), np.int32)
    for age in range(n_rated.max()):
        rated_indices = np.minimum(rated_offsets + age, len(rated_mids) - 1)
        matches = np.flatnonzero(
            rec_mids == np.repeat(rated_mids[rated_indices], n_recs)
        )
        matches = matches[
            ((age < n_rated) & is_valid[rated_indices])[row_indices[matches]]
        ]
        hit_rows = row_indices[matches]
        hit_ratings = ratings[rated_indices[row_indices[matches]]]
        high_rows = hit_rows[hit_ratings > LIKE_THRESHOLD]
        low_rows = hit_rows[hit_ratings <= LIKE_THRESHOLD]
        weighted_sum[hit_rows] += scores[matches] * hit_ratings
        n_high[high_rows] += 1
        high_ages[high_rows] |= 1 << age
        n_low[low_rows] += 1
        oldest_low[low_rows] = age

    passthrough = batch.drop_columns(LIST_COLUMNS)
    n_hits = n_high + n_low
    totals = {
        "mean": weighted_sum / np.maximum(n_hits, 1),
        "n_high": n_high,
        "n_low": n_low,
        "high_ages": high_ages,
        "oldest_low": pa.array(oldest_low, mask=n_low == 0),
    }
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns)) | totals
    ).filter(n_hits > 0)
