"""Chunked dot products between two bounded sets of vectors.

Most products are only compared against a threshold. Single precision is much cheaper for this and has a known error
bound. The few candidates that could pass are recomputed in double precision, so results are unaffected.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelpick.operators.arrays import flatten, concat_ranges, slice_by_size
from reelpick.settings import SCORE_DECIMALS

# Scores closer than this may compare as equal.
TIE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS

# Use double precision if a norm is too large, or if outlier norms would make the error bound too loose for typical vectors.
MAX_APPROX_NORM = 1e15
MAX_NORM_RATIO = 256

# Above this fraction of a chunk, a full matrix multiplication is cheaper than computing selected pairs.
MAX_SELECTED_FRACTION = 1 / 64

# For large vocabularies, cap the number of dense term columns and require each term to be shared by this fraction of pairs.
MAX_TERM_COLUMNS = 256
COMMON_TERM_FRACTION = 1 / 200

# Maximum number of term weight products held in memory at once.
MAX_TERM_PRODUCTS = 1 << 19


@dataclass(frozen=True)
class ScoreChunk:
    """A matrix of approximate scores (`rough`), each within `error` of the value `exact` returns for its flat index.

    `zero_rows` marks rows known to score exactly zero, which approximate scores cannot distinguish from small positives.
    """

    rough: np.ndarray
    error: float
    exact: Callable[[np.ndarray], np.ndarray]
    zero_rows: np.ndarray | None = None

    def reaching(
        self, lower_bound: np.ndarray | float, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat indices and exact scores that exceed `threshold` and may reach the possibly approximate `lower_bound`."""
        is_candidate = self.rough >= np.asarray(
            lower_bound - (2 * self.error + TIE_TOLERANCE), self.rough.dtype
        )
        if self.zero_rows is not None and not exceeds_threshold(0.0, threshold):
            is_candidate[self.zero_rows] = False
        indices = np.flatnonzero(is_candidate)
        scores = self.exact(indices)
        above_threshold = exceeds_threshold(scores, threshold)
        return indices[above_threshold], scores[above_threshold]


class DenseProducts:
    """Pairwise dot products between the rows of two dense matrices."""

    takes_columns = True

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._left, self._right = self._rough = left, right
        self._error = 0.0
        self._is_zero = ~left.any(axis=1)
        left_norms, right_norms = (
            np.sqrt(np.einsum("ij,ij->i", matrix, matrix)) for matrix in (left, right)
        )
        if np.maximum(left_norms.max(), right_norms.max()) < MAX_APPROX_NORM:
            max_norm_product = float(left_norms.max() * right_norms.max())
            if max_norm_product <= MAX_NORM_RATIO * np.median(left_norms) * np.median(
                right_norms
            ):
                self._rough = left.astype(np.float32), right.astype(np.float32)
                self._error = (left.shape[1] + 4) * 2.0**-23 * max_norm_product

    def slab(
        self, rows: slice, columns: np.ndarray | slice = slice(None)
    ) -> ScoreChunk:
        left, right = self._rough
        approx_scores = left[rows] @ right[columns].T
        return ScoreChunk(
            approx_scores,
            self._error,
            partial(_compute_selected_products, self._left[rows], self._right, columns),
            self._is_zero[rows],
        )


class TermProducts:
    """Sparse dot products, using matrix multiplication for common terms and an inverted index for rare terms."""

    takes_columns = False

    def __init__(self, queries: pa.Table, movies: pa.Table):
        vocabulary = pc.unique(pc.list_flatten(movies["terms"]))
        query_entries = _Entries.of(queries, vocabulary)
        movie_entries = _Entries.of(movies, vocabulary)
        pair_counts = np.bincount(
            query_entries.terms, minlength=len(vocabulary)
        ) * np.bincount(movie_entries.terms, minlength=len(vocabulary))
        common_terms = np.flatnonzero(pair_counts)
        if len(common_terms) > MAX_TERM_COLUMNS:
            common_terms = np.argsort(-pair_counts)[:MAX_TERM_COLUMNS]
            common_terms = common_terms[
                pair_counts[common_terms]
                >= COMMON_TERM_FRACTION * len(queries) * len(movies)
            ]
        term_to_column = np.full(len(vocabulary), -1)
        term_to_column[common_terms] = np.arange(len(common_terms))
        self._left = query_entries.matrix(len(queries), term_to_column)
        self._right = movie_entries.matrix(len(movies), term_to_column)

        is_rare = (term_to_column < 0) & (pair_counts > 0)
        self._own = query_entries.take(is_rare[query_entries.terms])
        movie_entries = movie_entries.take(is_rare[movie_entries.terms])
        self._postings = movie_entries.take(movie_entries.terms.argsort())
        self._counts = np.bincount(movie_entries.terms, minlength=len(vocabulary))
        self._starts = np.cumsum(self._counts) - self._counts

    def slab(self, rows: slice) -> ScoreChunk:
        scores = self._left[rows] @ self._right.T
        entries = self._own.take(
            slice(*np.searchsorted(self._own.rows, [rows.start, rows.stop]))
        )
        for batch in map(
            entries.take, slice_by_size(self._counts[entries.terms], MAX_TERM_PRODUCTS)
        ):
            counts = self._counts[batch.terms]
            posting_indices = concat_ranges(self._starts[batch.terms], counts)
            flat_indices = (
                np.repeat((batch.rows - rows.start) * len(self._right), counts)
                + self._postings.rows[posting_indices]
            )
            np.add.at(
                scores.ravel(),
                flat_indices,
                np.repeat(batch.weights, counts)
                * self._postings.weights[posting_indices],
            )
        return ScoreChunk(scores, 0.0, scores.take)

    @property
    def has_rare_terms(self) -> bool:
        return len(self._own.rows) > 0

    def exact(self, rows: slice, columns: slice, kept: np.ndarray) -> np.ndarray:
        """Return exact scores at the flat indices `kept`, without computing the full chunk where possible."""
        if self.has_rare_terms:
            return self.slab(rows).rough[:, columns].take(kept)
        return _compute_selected_products(self._left[rows], self._right, columns, kept)


@dataclass(frozen=True)
class MeanProducts:
    """The mean of the dense and sparse dot products, for pairs where both exceed the threshold `above`."""

    dense: DenseProducts
    sparse: TermProducts
    above: float

    @property
    def takes_columns(self) -> bool:
        return not self.sparse.has_rare_terms

    def slab(self, rows: slice, columns: slice = slice(None)) -> ScoreChunk:
        dense_chunk = self.dense.slab(rows, columns)
        indices, dense_scores = dense_chunk.reaching(self.above, self.above)
        sparse_scores = self.sparse.exact(rows, columns, indices)
        above_threshold = exceeds_threshold(sparse_scores, self.above)
        indices, mean_scores, approx_scores = (
            indices[above_threshold],
            (dense_scores + sparse_scores)[above_threshold] / 2,
            dense_chunk.rough,
        )
        approx_scores.fill(-np.inf)
        approx_scores.put(indices, mean_scores)
        error = float(
            np.finfo(approx_scores.dtype).eps * np.abs(mean_scores).max(initial=0)
        )
        return ScoreChunk(
            approx_scores,
            error,
            lambda selected_indices: mean_scores[
                np.searchsorted(indices, selected_indices)
            ],
        )


def exceeds_threshold(scores: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the scores that exceed `threshold` when rounded to `SCORE_DECIMALS`."""
    return scores >= threshold + 0.5 * 10.0**-SCORE_DECIMALS


@dataclass(frozen=True)
class _Entries:
    """Sparse vectors in coordinate (COO) format: a row index, term index and weight per entry."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(vectors: pa.Table, vocabulary: pa.Array) -> "_Entries":
        rows, weights = flatten(vectors["weights"])
        term_indices = np.asarray(
            pc.index_in(pc.list_flatten(vectors["terms"]), vocabulary).fill_null(-1)
        )
        return _Entries(rows, term_indices, weights).take(term_indices >= 0)

    def take(self, selection: np.ndarray | slice) -> "_Entries":
        return _Entries(
            self.rows[selection], self.terms[selection], self.weights[selection]
        )

    def matrix(self, n_rows: int, term_to_column: np.ndarray) -> np.ndarray:
        matrix = np.zeros((n_rows, term_to_column.max(initial=-1) + 1))
        mapped_entries = self.take(term_to_column[self.terms] >= 0)
        matrix[mapped_entries.rows, term_to_column[mapped_entries.terms]] = (
            mapped_entries.weights
        )
        return matrix


def _compute_selected_products(
    left: np.ndarray, right: np.ndarray, columns: np.ndarray | slice, kept: np.ndarray
) -> np.ndarray:
    """Compute the entries of `left @ right[columns].T` at the flat indices `kept`."""
    right_indices = (
        np.arange(*columns.indices(len(right)))
        if isinstance(columns, slice)
        else columns
    )
    if len(kept) > MAX_SELECTED_FRACTION * len(left) * len(right_indices):
        return (left @ right[columns].T).take(kept)
    row_indices, column_indices = np.divmod(kept, len(right_indices))
    return np.einsum(
        "ij,ij->i", left[row_indices], right[right_indices[column_indices]]
    )
