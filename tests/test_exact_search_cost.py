"""Tests that exact search bounds memory and work per task, and that its optimizations don't change the results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelpick.operators.arrays import to_matrix
from reelpick.operators.search import bands, broadcast, kernel, tiles
from reelpick.operators.search.index import MovieIndex
from reelpick.operators.search.kernel import TopKKernel
from reelpick.operators.search.limits import SearchLimits
from reelpick.operators.search.products import DenseProducts
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.test_search import (
    assert_same_lists,
    make_clustered_vectors,
    dense,
    make_exclusions,
)


def to_movie_table(vectors: np.ndarray, first_id: int = 0) -> pa.Table:
    ids = first_id + np.arange(len(vectors))
    return pa.table({"id": ids, "mids": list(ids[:, None]), "features": list(vectors)})


@pytest.mark.parametrize("scale", [1e-3, 1.0, 2.0**10])
def test_ranking_is_exact_for_score_differences_below_float32_precision(scale):
    rng = np.random.default_rng(0)
    movies = scale * (1 + rng.normal(0, 3e-8, (3000, 50)))
    queries = rng.random((20, 50))
    actual = pa.Table.from_batches(
        TopKKernel(5, 0.0)(to_movie_table(queries), to_movie_table(movies))
    )
    assert_same_lists(
        actual,
        brute_force.best(dict(enumerate(queries)), dict(enumerate(movies)), 5, 0.0),
    )


def test_task_count_scales_with_tile_count(spark, executed, monkeypatch):
    monkeypatch.setattr(tiles, "ROOM_PER_TASK", 100, raising=False)
    movies = brute_force.normalize_vectors(
        dict(enumerate(make_clustered_vectors(300, 1)))
    )
    index = MovieIndex(
        dense(spark, movies, "mid"), SearchLimits(broadcast_bytes=0, block_size=40)
    )
    executed.forget()
    assert_same_lists(index.neighbors(3, 0.6), brute_force.neighbors(movies, 3))
    assert max(max(executed.shuffled_rows(), key=sum)) < 200


def test_low_norm_vector_finds_neighbors_in_other_tiles(spark):
    movies = {mid: np.array([0.1 + mid // 2 / 1000]) for mid in range(20)} | {
        20: np.array([10.0])
    }
    index = MovieIndex(
        dense(spark, movies, "mid"), SearchLimits(broadcast_bytes=0, block_size=3)
    )
    expected = {mid: [(20, 10 * movies[mid].item())] for mid in range(20)} | {
        20: [(18, 1.09)]
    }
    assert_same_lists(index.neighbors(1, 0.6), expected)


def test_merging_long_partial_lists_uses_bounded_memory():
    n_queries, list_length = 4_000, 1_000
    mids = np.tile(np.arange(list_length), n_queries)
    scores = np.tile(np.linspace(0.1, 1, list_length), n_queries)
    entries = pa.StructArray.from_arrays([mids, scores], ["mid", "score"])
    recs = pa.ListArray.from_arrays(
        np.arange(n_queries + 1, dtype=np.int32) * list_length, entries
    )
    tracemalloc.start()
    try:
        merged = list(
            TopKKernel(1, 0.0).merge(
                [pa.record_batch({"id": np.arange(n_queries), "recs": recs})]
            )
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert_same_lists(
        pa.Table.from_batches(merged),
        dict.fromkeys(range(n_queries), [(list_length - 1, 1.0)]),
    )
    assert peak_bytes < scores.nbytes


def test_unlimited_neighbor_lists_are_shuffled_once(spark, executed):
    movies = brute_force.normalize_vectors(
        dict(enumerate(1 + np.random.default_rng(0).random((400, 4))))
    )
    index = MovieIndex(
        dense(spark, movies, "mid"), SearchLimits(broadcast_bytes=0, block_size=200)
    )
    executed.forget()
    assert_same_lists(index.neighbors(None, 0.6), brute_force.neighbors(movies, None))
    assert executed.shuffled_bytes() < 20 * len(movies) ** 2


def test_search_limits_bands_per_pass(spark, executed, monkeypatch):
    rng = np.random.default_rng(0)
    queries, movies = dict(enumerate(rng.normal(size=(60, 8)))), dict(
        enumerate(rng.normal(size=(420, 8)))
    )
    movies = {
        mid: vector * (1 + mid / 10_000)
        for mid, vector in brute_force.normalize_vectors(movies).items()
    }
    monkeypatch.setattr(bands, "NUMBERS_PER_PASS", 2 * 8 * len(queries), raising=False)
    index = MovieIndex(
        dense(spark, movies, "mid"), SearchLimits(broadcast_bytes=0, block_size=60)
    )
    top_recs = brute_force.best(queries, movies, 4, 0.0)
    exclusions_df = spark.createDataFrame(
        [(uid, recs[0][0]) for uid, recs in top_recs.items()], "id bigint, mid bigint"
    )
    executed.forget()
    actual = index.best(dense(spark, queries, "id"), 3, 0.0, exclusions_df)
    assert_same_lists(actual, {uid: recs[1:] for uid, recs in top_recs.items()})
    search_steps = [step for step in executed.steps() if "search_tile" in step]
    assert len(search_steps) == 4


def test_exclusions_do_not_reshuffle_vectors(spark, executed):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    queries, movies = rng.normal(size=(2, 100, 200))
    dfs = [
        session.createDataFrame(to_movie_table(side)).selectExpr(
            "*", "int(id < 0) cell"
        )
        for side in (queries, movies)
    ]
    top_recs = brute_force.best(
        dict(enumerate(queries)), dict(enumerate(movies)), 4, 0.0
    )
    exclusions_df = session.createDataFrame(
        [(uid, top_recs[uid][0][0]) for uid in (1, 1, 2)] + [(-1, 0)], "id int, mid int"
    )
    top_k, shuffle_bytes = TopKKernel(3, 0.0), []
    for exclusions, affected_uids in ((None, ()), (exclusions_df, (1, 2))):
        executed.forget()
        actual = tiles.merge_lists(
            top_k,
            tiles.run_in_tiles(top_k, dfs[0].drop("mids"), dfs[1], exclusions, 25),
        )
        assert_same_lists(
            actual,
            {
                uid: recs[1:] if uid in affected_uids else recs[:3]
                for uid, recs in top_recs.items()
            },
        )
        shuffle_bytes.append(executed.shuffled_bytes())
    assert shuffle_bytes[1] < shuffle_bytes[0] + queries.nbytes


def test_tile_yields_unlimited_lists_incrementally(monkeypatch):
    for setting in ("SLAB_SIZE", "SORT_SIZE", "HELD_SIZE"):
        monkeypatch.setattr(kernel, setting, 20_000, raising=False)
    block_size = 1_500
    left, right = np.random.default_rng(0).random((2, block_size, 4)) + 1
    counts = np.zeros(2 * block_size, int)
    sums = np.zeros(2 * block_size)
    tracemalloc.start()
    try:
        for batch in TopKKernel(None, 0.0)(
            to_movie_table(left), to_movie_table(right, block_size), both_ways=True
        ):
            query_ids = np.asarray(
                batch["id"].take(batch["recs"].value_parent_indices())
            )
            np.add.at(counts, query_ids, 1)
            np.add.at(
                sums, query_ids, np.asarray(batch["recs"].flatten().field("score"))
            )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    scores = left @ right.T
    assert (counts == block_size).all()
    assert sums == pytest.approx(np.append(scores.sum(axis=1), scores.sum(axis=0)))
    assert peak_bytes < scores.nbytes


def test_large_query_movie_tiles_run_in_separate_tasks(spark, executed, monkeypatch):
    block_size = 20
    monkeypatch.setattr(tiles, "PAIRS_PER_TASK", block_size**2 // 4, raising=False)
    queries, movies = np.random.default_rng(0).normal(size=(2, 4 * block_size, 8))
    dfs = [
        spark.createDataFrame(to_movie_table(side)).selectExpr("*", "int(id < 0) cell")
        for side in (queries, movies)
    ]
    top_k = TopKKernel(3, 0.0)
    actual = tiles.merge_lists(
        top_k, tiles.run_in_tiles(top_k, dfs[0].drop("mids"), dfs[1], None, block_size)
    )
    executed.forget()
    assert_same_lists(
        actual,
        brute_force.best(dict(enumerate(queries)), dict(enumerate(movies)), 3, 0.0),
    )
    assert np.count_nonzero(max(executed.shuffled_rows(), key=sum)) == 4 * 4


def test_worker_releases_arrow_memory_after_large_tile(spark, tmp_path):
    class MemoryPoolSpy:
        def __init__(self):
            self.original, pa.default_memory_pool = pa.default_memory_pool, lambda: self

        def release_unused(self):
            pa.default_memory_pool = self.original
            (tmp_path / "released").touch()

    def count_rows(queries, movies, both_ways=False):
        MemoryPoolSpy()
        yield pa.record_batch({"count": [len(queries)]})

    count_rows.schema = "count bigint"
    movies_df = spark.range(2_000).selectExpr(
        "id", "array(id) AS mids", "array_repeat(double(id), 200) AS features"
    )
    assert tiles.run_symmetric_tiles(count_rows, movies_df, 2_000, 2_000).collect() == [
        (2_000,)
    ]
    assert (tmp_path / "released").exists()


@pytest.fixture
def slab_shapes(monkeypatch):
    shapes, original_slab = [], DenseProducts.slab

    def record_slab_shape(*args):
        slab = original_slab(*args)
        shapes.append(slab.rough.shape)
        return slab

    monkeypatch.setattr(DenseProducts, "slab", record_slab_shape)
    return shapes


def test_batched_queries_scan_movies_once(slab_shapes):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(200, 8))
    movies = rng.normal(size=(30_000, 8))
    actual = pa.Table.from_batches(
        TopKKernel(1, 0.0)(to_movie_table(queries), to_movie_table(movies))
    )
    assert [recs[0]["mid"] for recs in actual["recs"].to_pylist()] == (
        queries @ movies.T
    ).argmax(axis=1).tolist()
    assert sum(width for _, width in slab_shapes) == len(movies)


@pytest.mark.parametrize("k", [1, 4, 30])
@pytest.mark.parametrize("width", [1, 7, 50])
def test_narrow_slabs_handle_ties_duplicates_and_exclusions(monkeypatch, k, width):
    rng = np.random.default_rng(k + width)
    vectors = rng.integers(-2, 3, (120, 3)) * 1.0
    vector_indices = rng.permutation(360) % 120
    mids = [1_000 + np.flatnonzero(vector_indices == i) for i in range(120)]
    groups = pa.table(
        {"id": [group[0] for group in mids], "mids": mids, "features": list(vectors)}
    )
    movies = dict(enumerate(vectors[vector_indices], 1_000))
    queries = rng.integers(-2, 3, (12, 3)) * 1.0
    exclusions = make_exclusions(dict(enumerate(queries)), movies)
    query_table = to_movie_table(queries)
    top_k = TopKKernel(k, 0.0)
    baseline = pa.Table.from_batches(top_k(query_table, groups, both_ways=True))

    monkeypatch.setattr(kernel, "SLAB_HEIGHT", 5, raising=False)
    monkeypatch.setattr(kernel, "SLAB_WIDTH", width, raising=False)
    assert_same_rows(
        pa.Table.from_batches(top_k(query_table, groups, both_ways=True)), baseline
    )
    excluded_mids = pa.array(
        [[mid for query_id, mid in exclusions if query_id == i] for i in range(12)],
        pa.list_(pa.int64()),
    )
    actual = pa.Table.from_batches(
        top_k(query_table.append_column("excluded", excluded_mids), groups)
    )
    assert_same_lists(
        actual, brute_force.best(dict(enumerate(queries)), movies, k, 0.0, exclusions)
    )


def test_large_symmetric_tiles_run_in_separate_tasks(spark, executed, monkeypatch):
    monkeypatch.setattr(tiles, "PAIRS_PER_TASK", 100, raising=False)
    movies = brute_force.normalize_vectors(
        dict(enumerate(make_clustered_vectors(100, 1)))
    )
    index = MovieIndex(
        dense(spark, movies, "mid"), SearchLimits(broadcast_bytes=0, block_size=20)
    )
    executed.forget()
    assert_same_lists(index.neighbors(3, 0.6), brute_force.neighbors(movies, 3))
    assert np.count_nonzero(max(executed.shuffled_rows(), key=sum)) == 5 * 6 // 2


def test_hybrid_queries_scan_movies_once(slab_shapes):
    rng, n_queries = np.random.default_rng(0), 200
    factors = rng.normal(size=(15_200, 4))
    term_weights = rng.random((15_200, 3))
    table = to_movie_table(factors).append_column(
        "terms", [[["a", "b", "c"]] * len(term_weights)]
    )
    table = table.append_column("weights", [list(term_weights)])
    actual = pa.Table.from_batches(
        TopKKernel(1, 0.6)(table[:n_queries], table[n_queries:])
    )
    factor_scores, term_scores = (
        matrix[:n_queries] @ matrix[n_queries:].T for matrix in (factors, term_weights)
    )
    mean_scores = np.where(
        np.minimum(factor_scores, term_scores) > 0.6,
        (factor_scores + term_scores) / 2,
        0,
    )
    expected = {
        i: [(n_queries + int(row.argmax()), float(row.max()))]
        for i, row in enumerate(mean_scores)
        if row.any()
    }
    assert_same_lists(actual, expected)
    assert sum(width for _, width in slab_shapes) == len(table) - n_queries


def test_broadcast_search_task_count_scales_with_query_count(
    spark, executed, monkeypatch
):
    queries = dict(enumerate(make_clustered_vectors(400, 2)))
    movies = dict(enumerate(make_clustered_vectors(50, 1)))
    monkeypatch.setattr(broadcast, "FEW_MOVIES", 10, raising=False)
    monkeypatch.setattr(
        tiles, "PAIRS_PER_TASK", len(queries) * len(movies) // 16, raising=False
    )
    actual = MovieIndex(dense(spark, movies, "mid")).best(
        dense(spark, queries, "id"), 3, 0.0
    )
    executed.forget()
    assert_same_lists(actual, brute_force.best(queries, movies, 3, 0.0))
    assert len(max(executed.shuffled_rows(), key=sum)) == 16


def test_tile_with_exclusions_does_not_duplicate_vectors_in_memory(spark):
    def measure_memory(queries, movies):
        matrices = [to_matrix(side["features"]) for side in (queries, movies)]
        yield pa.record_batch(
            {
                "held": [pa.total_allocated_bytes()],
                "needed": [sum(matrix.nbytes for matrix in matrices)],
            }
        )

    measure_memory.schema = "held bigint, needed bigint"
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    queries_df = session.range(1_000).selectExpr(
        "id", "int(id < 0) cell", "array_repeat(double(id), 1000) features"
    )
    movies_df = queries_df.selectExpr("*", "array(id) mids")
    exclusions_df = queries_df.selectExpr("id", "id AS mid")
    [(allocated_bytes, required_bytes)] = tiles.run_in_tiles(
        measure_memory, queries_df, movies_df, exclusions_df, 1_000
    ).collect()
    assert required_bytes == 2 * 1_000 * 1_000 * 8
    assert allocated_bytes < 1.4 * required_bytes
