"""Selecting, condensing and splitting ratings."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, isnotnull, var_pop, when

from reelpick.functions.numbers import hashed_fraction, is_finite
from reelpick.operators.ranking import top_per_group
from reelpick.operators.skew import explode_range
from reelpick.session import sized_for
from reelpick.sources.scratch import materialize

TEST_FRACTION = 0.2

# Many ratings of a user share a second, so mid and score complete the order of time.
TIME_ORDER = ("ts", "mid", "score")


class Holdout(NamedTuple):
    """`rating_pairs` to train on, and one (uid, mid, score) per user to test on."""

    training: DataFrame
    test: DataFrame


def filter_finite_scores(ratings: DataFrame) -> DataFrame:
    """The ratings that have a finite score."""
    return ratings.filter(is_finite("score"))


def distinct_rated_pairs(ratings: DataFrame) -> DataFrame:
    """The distinct (uid, mid), whatever their scores."""
    # A join would add this filter by itself. With it, all uses within a query look alike and share one scan.
    return (
        ratings.select("uid", "mid")
        .filter("uid IS NOT NULL AND mid IS NOT NULL")
        .distinct()
    )


def aggregate_rating_pairs(ratings: DataFrame, *within: str) -> DataFrame:
    """(uid, mid, n, mean, variance) of the finite scores.

    That is all that a squared error needs to know of a pair's ratings, so repeats keep their full weight while a hot
    pair shrinks to one row before it is shuffled.
    """
    pairs = filter_finite_scores(ratings).groupBy(*within, "uid", "mid")
    return pairs.agg(
        F.count("*").alias("n"),
        avg("score").alias("mean"),
        var_pop("score").alias("variance"),
    )


def get_latest_ratings(ratings: DataFrame, count: int) -> DataFrame:
    """Each user's `count` newest ratings among those with a finite score and a time, with `pos` from 1."""
    dated = (
        filter_finite_scores(ratings).filter(isnotnull("ts")).select("uid", *TIME_ORDER)
    )
    return top_per_group(dated, ["uid"], [desc(column) for column in TIME_ORDER], count)


def hold_out_latest(ratings: DataFrame) -> Holdout:
    """Test on each user's latest rating. Earlier ratings of that same movie would give it away, so they go too."""
    with sized_for(ratings):
        test = materialize(get_latest_ratings(ratings, 1).select("uid", "mid", "score"))
        return Holdout(
            materialize(
                aggregate_rating_pairs(ratings).join(test, ["uid", "mid"], "left_anti")
            ),
            test,
        )


def random_split(
    ratings: DataFrame, seed: int, test_share: float = TEST_FRACTION
) -> DataFrame:
    """The ratings with a finite score, each with a `split` of 'train' or 'test'.

    A hash of the row decides, so neither the layout of the files nor a retried task changes the split. Equal rows are
    numbered first and so fall independently.
    """
    columns = ["uid", "mid", "score", "ts"]
    copies = explode_range(
        filter_finite_scores(ratings).groupBy(*columns).count(), "count", "copy"
    )
    draw = hashed_fraction(seed, *columns, "copy")
    return copies.select(
        *columns, when(draw < test_share, "test").otherwise("train").alias("split")
    )
