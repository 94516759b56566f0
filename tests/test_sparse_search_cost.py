"""Check that vectors sharing fairly rare terms are compared in tiles rather than shuffled as candidate pairs."""

import numpy as np
import pytest

from reelpick.operators.search import prefixes
from reelpick.operators.search.index import MovieIndex
from reelpick.operators.search.limits import SearchLimits
from tests import brute_force
from tests.test_search import assert_same_lists, sparse

MOVIES, TERMS = 800, 400


@pytest.mark.parametrize(
    "limits",
    [SearchLimits(), SearchLimits(block_size=512)],
    ids=["whole cells", "cut cells"],
)
def test_shuffle_size_scales_with_nonzero_terms_not_candidate_pairs(
    spark, executed, monkeypatch, limits
):
    monkeypatch.setattr(prefixes, "MIN_CELLS_PER_VECTOR", 20, raising=False)
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    term_probabilities = np.where(np.arange(TERMS) < TERMS - 5, 0.05, 0.7)
    weights = (
        rng.integers(1, 4, (MOVIES, TERMS))
        * (rng.random((MOVIES, TERMS)) < term_probabilities)
        * 1.0
    )
    weights[:5] = rng.integers(1, 4, (5, TERMS)) + 20 * weights[9:29:4]
    weights[::4] += weights[1::4]
    movies = brute_force.normalize_vectors(dict(enumerate(weights)))
    index = MovieIndex(sparse(session, movies, "mid"), limits)
    executed.forget()
    assert_same_lists(index.neighbors(3, 0.6), brute_force.neighbors(movies, 3))
    assert max(map(sum, executed.shuffled_rows())) < 2 * np.count_nonzero(weights)
