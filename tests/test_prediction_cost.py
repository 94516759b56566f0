"""Tests that prediction avoids shuffling a factor vector for every user-movie pair."""

import numpy as np

from reelpick.operators.factors import FactorModel
from tests.comparing import assert_same_rows
from tests.test_search import dense

USERS, MOVIES, RANK = 300, 100, 100


def test_predict_shuffles_pairs_without_factor_vectors(spark, executed):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "100")
    users, movies = (
        dict(enumerate(rng.normal(size=(count, RANK)))) for count in (USERS, MOVIES)
    )
    model = FactorModel(dense(session, users, "uid"), dense(session, movies, "mid"))
    matched_rows = [
        (uid, mid, float(users[uid] @ movies[mid]))
        for uid in users
        for mid in [*movies, 0]
    ]
    unmatched_rows = [(0, -1, None), (-1, 0, None)]
    pairs_df = session.createDataFrame(
        [row[:2] for row in matched_rows + unmatched_rows], "uid int, mid int"
    )

    assert_same_rows(model.predict(pairs_df), matched_rows + unmatched_rows)
    assert executed.shuffled_bytes() < len(matched_rows) * RANK * 8 / 10
    assert_same_rows(model.predict(pairs_df, "inner"), matched_rows)
