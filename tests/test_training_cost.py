"""Check that ALS shuffle volume scales with the factor vectors rather than with ratings times rank."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelpick import session
from reelpick.operators import als
from reelpick.operators.als import AlsParams, BlockLimits
from reelpick.operators.factors import FactorModel
from reelpick.operators.ratings import hold_out_latest, aggregate_rating_pairs
from reelpick.sources import tables
from reelpick.sources.scratch import materialize, new_scratch_path
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.test_search import dense

IDS, RANK = 200, 64
MANY_USERS = 600
WIDE_MODEL = AlsParams(rank=128, iterations=3)
SMALL_BLOCK_LIMITS = BlockLimits(numbers=20_000, min_pairs=100)


@pytest.fixture(scope="module")
def pairs(spark):
    ratings_df = spark.range(IDS**2).selectExpr(
        f"id % {IDS} AS uid", f"id DIV {IDS} AS mid", "id % 7 / 2 AS score"
    )
    return materialize(aggregate_rating_pairs(ratings_df))


def test_fit_avoids_replicating_vectors_to_every_block_and_cleans_up_shuffle_files(
    spark, pairs, executed
):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    original_conf = spark.conf.getAll
    with als.trainer(pairs, RANK, SMALL_BLOCK_LIMITS) as trainer:
        trainer.fit(AlsParams(rank=RANK, iterations=1))
        existing_files = list_shuffle_files()
        executed.forget()
        trainer.fit(AlsParams(rank=RANK, iterations=2))
        assert max(map(sum, executed.shuffled_rows())) <= 2 * IDS
        assert list_shuffle_files() <= existing_files
    assert original_conf.items() <= spark.conf.getAll.items()


@pytest.mark.parametrize("whole_pairs", [1_000, 1], ids=["whole", "parts"])
def test_large_fit_avoids_shuffling_vectors_and_keeps_only_final_user_factors(
    spark, executed, whole_pairs
):
    rng = np.random.default_rng(0)
    n_users = 600
    rank = 8
    user_movie_pairs = [
        (uid, int(mid))
        for uid in range(n_users)
        for mid in (0, *rng.integers(1, 30, 3))
    ]
    ratings = [(*pair, float(rng.integers(1, 6))) for pair in user_movie_pairs]
    initial_factors = dict(enumerate(rng.normal(size=(30, rank))))
    pairs_df = materialize(
        aggregate_rating_pairs(
            spark.createDataFrame(ratings, "uid bigint, mid bigint, score double")
        )
    )
    scratch_dir = Path(new_scratch_path(spark)).parent
    with als.trainer(
        pairs_df, rank, BlockLimits(min_pairs=10, whole_pairs=whole_pairs)
    ) as trainer:
        assert trainer.is_large and trainer.movies.has_parts == (whole_pairs == 1)
        existing_dirs = set(scratch_dir.iterdir())
        executed.forget()
        model = trainer.fit(
            AlsParams(rank=rank, iterations=2), dense(spark, initial_factors, "mid")
        )
        assert executed.shuffled_bytes() < n_users * rank * 8

    new_datasets = [
        pq.ParquetDataset(path) for path in set(scratch_dir.iterdir()) - existing_dirs
    ]
    [user_factors] = (
        dataset for dataset in new_datasets if len(dataset.read()) == n_users
    )
    assert len(user_factors.files) == trainer.users.tasks > 1
    for actual_df, expected in zip(
        (model.users, model.movies), brute_force.fit_als(ratings, initial_factors, 2)
    ):
        assert_same_rows(
            actual_df.drop("n_ratings"),
            [(key, vector.tolist()) for key, vector in expected.items()],
            1e-7,
        )


@pytest.fixture
def many_users(store_with, monkeypatch):
    """Force the large-fit code path and return a store whose ratings are small relative to the user factors."""
    monkeypatch.setattr(
        als, "trainer", partial(als.trainer, limits=BlockLimits(min_pairs=10))
    )
    ratings = [
        (uid, (uid + 3 * ts) % 20, 1.0 + (uid + ts) % 5, ts)
        for uid in range(MANY_USERS)
        for ts in range(6)
    ]
    return store_with(ratings=ratings)


def test_partitioning_skewed_keys_shuffles_pairs_about_once_per_side(spark, executed):
    uid_expr = "if(id % 5 = 0, 0L, pmod(hash(id), 400)) AS uid"
    mid_expr = "if(id % 5 = 1, 0L, pmod(hash(-id), 400)) AS mid"
    pairs_df = materialize(
        aggregate_rating_pairs(
            spark.range(60_000).selectExpr(uid_expr, mid_expr, "id % 7 / 2 AS score")
        )
    )
    executed.forget()
    materialize(pairs_df.repartition(8, "uid", "mid"))
    baseline_bytes = executed.shuffled_bytes()
    executed.forget()
    with als.trainer(
        pairs_df, 2, BlockLimits(numbers=1_000, min_pairs=100, whole_pairs=1)
    ) as trainer:
        assert (
            trainer.users.has_parts
            and trainer.movies.has_parts
            and trainer.users.reads_scratch
        )
    assert executed.shuffled_bytes() < 2.4 * baseline_bytes


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower and return the target rows per task, so the `many_users` ratings need more than one task per core."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    return 200


def test_holdout_split_bounds_rows_per_task(many_users, small_tasks, executed):
    ratings_df = many_users.read(tables.RATINGS)
    holdout = hold_out_latest(ratings_df)
    assert max(map(max, executed.shuffled_rows())) < 1.5 * small_tasks
    assert_same_rows(holdout.test, ratings_df.filter("ts = 5").drop("ts"))
    assert_same_rows(
        holdout.training, aggregate_rating_pairs(ratings_df.filter("ts < 5"))
    )


def test_fitted_model_gives_same_predictions_without_shuffling_upcast_vectors(
    many_users, executed
):
    pairs_df = materialize(aggregate_rating_pairs(many_users.read(tables.RATINGS)))
    fitted_model = als.fit(pairs_df, AlsParams(rank=WIDE_MODEL.rank, iterations=1))
    predictions = []
    shuffled_bytes = []
    for model in (fitted_model, FactorModel(fitted_model.users, fitted_model.movies)):
        executed.forget()
        predictions.append(sorted(model.predict(pairs_df).collect()))
        shuffled_bytes.append(executed.shuffled_bytes())
    assert predictions[0] == predictions[1] and len(predictions[0]) == 6 * MANY_USERS
    assert shuffled_bytes[0] < 0.85 * shuffled_bytes[1]
