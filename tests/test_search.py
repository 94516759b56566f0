import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from reelpick.operators.search import tiles
from reelpick.operators.search.index import MovieIndex
from reelpick.operators.search.kernel import TopKKernel
from reelpick.operators.search.limits import SearchLimits
from tests import brute_force
from tests.comparing import assert_same_rows

BROADCAST_LIMITS = SearchLimits()
TILED_LIMITS = SearchLimits(broadcast_bytes=0, block_size=16, copies_per_row=4)
PREFIX_FILTER_LIMITS = SearchLimits(
    dense_terms=0, block_size=640, copies_per_row=4, partners_per_term=5
)


def make_vectors_with_duplicates(vectors: np.ndarray) -> dict[int, np.ndarray]:
    """Overwrite every third vector with the first, in place, and return the vectors keyed by ID."""
    vectors[::3] = vectors[0]
    return {2**32 + 5 * i: vector for i, vector in enumerate(vectors)}


def make_clustered_vectors(count: int, seed: int, noise_std: float = 0.5) -> np.ndarray:
    centers = np.random.default_rng(0).normal(size=(60, 24))
    return centers[np.arange(count) % 60] + np.random.default_rng(seed).normal(
        0, noise_std, (count, 24)
    )


def dense(spark, vectors: dict, id_col: str):
    return spark.createDataFrame(
        pa.table({id_col: list(vectors), "features": list(vectors.values())})
    )


def sparse(spark, vectors: dict, id_col: str):
    terms = [
        [f"t{term}" for term in np.flatnonzero(vector)] for vector in vectors.values()
    ]
    weights = [vector[vector != 0] for vector in vectors.values()]
    return spark.createDataFrame(
        pa.table({id_col: list(vectors), "terms": terms, "weights": weights})
    )


def make_exclusions(queries: dict, movies: dict) -> set[tuple]:
    """Sample movies to exclude, from none for the first query to all for the last, including one unindexed ID."""
    rng = np.random.default_rng(3)
    exclusion_rates = np.linspace(0, 1, len(queries))
    return {
        (query_id, mid)
        for query_id, rate in zip(queries, exclusion_rates)
        for mid in [*movies, -1]
        if rng.random() < rate
    }


def assert_same_lists(actual, expected: dict) -> None:
    assert any(expected.values())
    assert_same_rows(
        actual,
        [(query_id, matches) for query_id, matches in expected.items() if matches],
    )


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return (
        len({row[:2] for row in actual} & {row[:2] for row in expected}) / len(expected)
        if expected
        else 1.0
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 120),
    st.none() | st.integers(1, 6),
    st.sampled_from([1.0, 1e-4, 2.0**40]),
)
def test_kernel_handles_ties_duplicates_and_exclusions(seed, n_vectors, k, scale):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-2, 3, (n_vectors, 3)) * scale
    vector_indices = rng.permutation(3 * n_vectors) % n_vectors
    movies = dict(enumerate(vectors[vector_indices]))
    queries = dict(enumerate(rng.integers(-2, 3, (7, 3)) * 1.0))
    exclusions = make_exclusions(queries, movies)
    excluded_mids = pa.array(
        [[mid for key, mid in exclusions if key == query_id] for query_id in queries],
        pa.list_(pa.int64()),
    )
    batches = TopKKernel(k, 0.0)(
        pa.table(
            {
                "id": list(queries),
                "features": list(queries.values()),
                "excluded": excluded_mids,
            }
        ),
        pa.table(
            {
                "mids": [np.flatnonzero(vector_indices == i) for i in range(n_vectors)],
                "features": list(vectors),
            }
        ),
    )
    expected = brute_force.best(queries, movies, k, 0.0, exclusions)
    actual = [row for batch in batches for row in batch.to_pylist()]
    assert_same_rows(
        actual,
        [(query_id, matches) for query_id, matches in expected.items() if matches],
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 60), st.none() | st.integers(1, 4))
def test_bidirectional_kernel_matches_two_one_way_calls(seed, n_vectors, k):
    rng = np.random.default_rng(seed)

    def make_vector_table(first_mid: int) -> pa.Table:
        vector_indices = rng.permutation(2 * n_vectors) % n_vectors
        mids = [
            first_mid + np.flatnonzero(vector_indices == i) for i in range(n_vectors)
        ]
        vectors = list(rng.integers(-2, 3, (n_vectors, 3)) * 1.0)
        return pa.table(
            {"id": [group[0] for group in mids], "mids": mids, "features": vectors}
        )

    left = make_vector_table(0)
    right = make_vector_table(1000)
    kernel = TopKKernel(k, 0.0)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("reelpick.operators.search.kernel.SLAB_SIZE", 100)
        actual = pa.Table.from_batches(kernel(left, right, both_ways=True))
    assert_same_rows(
        actual, pa.Table.from_batches([*kernel(left, right), *kernel(right, left)])
    )


def test_tiled_search_shuffles_vectors_and_lists_but_not_pairs(spark, executed):
    movies = brute_force.normalize_vectors(
        dict(enumerate(np.random.default_rng(5).normal(1, 0.5, (300, 8))))
    )
    index = MovieIndex(
        dense(spark, movies, "mid"), SearchLimits(broadcast_bytes=0, block_size=100)
    )
    executed.forget()
    assert_same_lists(index.neighbors(None, 0.6), brute_force.neighbors(movies))
    assert max(map(sum, executed.shuffled_rows())) <= 3 * len(movies)


@pytest.mark.parametrize(
    "limits", [BROADCAST_LIMITS, TILED_LIMITS], ids=["broadcast", "tiles"]
)
def test_dense_search_is_exact(spark, executed, limits):
    rng = np.random.default_rng(1)
    movies = brute_force.normalize_vectors(
        make_vectors_with_duplicates(rng.integers(-1, 3, (90, 4)) * 1.0)
    )
    queries = dict(enumerate(rng.integers(-2, 3, (40, 4)) * 1.0))
    exclusions = make_exclusions(queries, movies)
    index = MovieIndex(dense(spark, movies, "mid"), limits)
    queries_df = dense(spark, queries, "id")

    actual_df = index.best(
        queries_df,
        5,
        0.0,
        spark.createDataFrame([*exclusions, *exclusions], "id long, mid long"),
    )
    assert_same_lists(actual_df, brute_force.best(queries, movies, 5, 0.0, exclusions))
    assert_same_lists(index.neighbors(5, 0.6), brute_force.neighbors(movies, 5))
    assert_same_lists(index.neighbors(None, 0.6), brute_force.neighbors(movies))
    expected_counts = [
        (mid, len(neighbors))
        for mid, neighbors in brute_force.neighbors(movies).items()
    ]
    assert_same_rows(index.neighbor_counts(0.6), expected_counts)
    assert executed.unscalable_steps() == []


@pytest.mark.parametrize(
    "limits",
    [BROADCAST_LIMITS, TILED_LIMITS, PREFIX_FILTER_LIMITS],
    ids=["broadcast", "tiles", "prefixes"],
)
def test_sparse_search_is_exact(spark, executed, limits):
    rng = np.random.default_rng(2)
    weights = (
        rng.integers(1, 4, (140, 16))
        * (rng.random((140, 16)) < np.geomspace(0.03, 0.7, 16))
        * 1.0
    )
    movies = brute_force.normalize_vectors(make_vectors_with_duplicates(weights[:110]))
    queries = brute_force.normalize_vectors(dict(enumerate(weights[110:])))
    exclusions = make_exclusions(queries, movies)
    index = MovieIndex(sparse(spark, movies, "mid"), limits)

    actual_df = index.best(
        sparse(spark, queries, "id"),
        5,
        0.0,
        spark.createDataFrame(list(exclusions), "id long, mid long"),
    )
    assert_same_lists(actual_df, brute_force.best(queries, movies, 5, 0.0, exclusions))
    assert_same_lists(index.neighbors(5, 0.6), brute_force.neighbors(movies, 5))
    assert_same_lists(index.neighbors(None, 0.6), brute_force.neighbors(movies))
    assert executed.unscalable_steps() == []


def test_hybrid_search_requires_both_sparse_and_dense_similarity(spark):
    rng = np.random.default_rng(4)
    term_vectors = brute_force.normalize_vectors(
        make_vectors_with_duplicates(
            rng.integers(0, 3, (80, 8)) * (rng.random((80, 8)) < 0.5) * 1.0
        )
    )
    factors = brute_force.normalize_vectors(
        {mid: rng.normal(size=3) for mid in term_vectors}
    )
    vectors_df = sparse(spark, term_vectors, "mid").join(
        dense(spark, factors, "mid"), "mid"
    )
    dissimilar_pairs = {
        (a, b)
        for a in term_vectors
        for b in term_vectors
        if round(min(term_vectors[a] @ term_vectors[b], factors[a] @ factors[b]), 9)
        <= 0.6
    }
    hybrid_vectors = brute_force.normalize_vectors(
        {mid: np.concatenate([term_vectors[mid], factors[mid]]) for mid in term_vectors}
    )
    expected = brute_force.best(
        hybrid_vectors,
        hybrid_vectors,
        4,
        0.6,
        dissimilar_pairs | {(mid, mid) for mid in term_vectors},
    )
    assert_same_lists(
        MovieIndex(vectors_df, PREFIX_FILTER_LIMITS).neighbors(4, 0.6), expected
    )


def assert_pair_recall(actual: list[tuple], movies: dict) -> None:
    expected = brute_force.flatten_lists(brute_force.neighbors(movies))
    actual_pairs = {row[:2] for row in actual}
    assert_same_rows(
        actual, [row for row in expected if (row[1], row[0]) in actual_pairs]
    )
    assert recall(actual, expected) >= 0.9
    assert recall(actual, [row for row in expected if row[2] > 0.9]) >= 0.98


def assert_top_k_recall(actual: list[tuple], users: dict, movies: dict) -> None:
    expected = brute_force.flatten_lists(brute_force.best(users, movies, 20, 0.0))
    assert_same_rows(
        actual,
        [
            (uid, mid, float(users[uid] @ movies[mid]))
            for uid, mid in {row[:2] for row in actual}
        ],
    )
    assert sorted(row[0] for row in actual) == sorted(row[0] for row in expected)
    assert recall(actual, expected) >= 0.9
