"""Small test cases with manually computed expected results."""

import math

import pytest

from reelpick.plans import audit, history
from tests import samples
from tests.comparing import assert_same_rows

JANUARY = 1704067200
FEBRUARY = 1706745600
APRIL = 1711929600


def factors(*leading_values: float) -> list[float]:
    return [*leading_values, *[0.0] * (50 - len(leading_values))]


@pytest.fixture
def store(store_with):
    """Build a store where predictions for movies 10-40 are (3, 2, 0, -1) for user 1 and (0, 2, 1, 0) for user 2.

    User 3 has no factors and gets no predictions.
    """
    return store_with(
        movies=[
            samples.movie(mid, genres)
            for mid, genres in [(10, "a"), (20, "a|b"), (30, "b"), (40, "")]
        ],
        ratings=[
            (1, 10, 5.0, 1),
            (3, 40, 1.0, 1),
            (3, 40, None, None),
            (3, 30, 2.0, 1),
            (3, 99, 4.0, 1),
        ],
        user_tags=[(1, 10, "x", 1), (1, 98, "y", 1)],
        user_factors=[(1, factors(1, 0)), (2, factors(0, 1))],
        movie_factors=[
            (10, factors(3)),
            (20, factors(2, 2)),
            (30, factors(0, 1)),
            (40, factors(-1)),
        ],
        movie_neighbors=[
            (10, [(20, 0.9), (30, 0.7), (40, 0.6)]),
            (20, [(10, 0.8)]),
            (30, [(10, 0.9)]),
        ],
        rating_messages=samples.make_messages(
            ["2|10|5|1", "2|20|2|2", "1|10|5|3", "1|30|4|4"]
        ),
        genre_names=[("A",), ("B",)],
    )


def test_audit_counts_violations_per_check(store, out):
    rating_violations = {"score": 1, "ts": 1, "movie": 1, "repeat": 1, "neighbors": 3}
    expected = [
        (f"rating_{check}", count, 5) for check, count in rating_violations.items()
    ]
    expected += [("tag_movie", 1, 2), ("movie_genres", 1, 4), ("movie_unrated", 1, 4)]
    assert_same_rows(audit.audit_store(store, out), expected)


def test_live_uptake(store, out):
    # After rating movie 10, both users are recommended [30, 20]. User 2 rates 20 low and user 1 rates 30 high.
    assert_same_rows(
        history.measure_live_uptake(store, out), [(1, 2, 1, 1), (2, 2, 1, 0)]
    )
