"""Tests for the operators' large-input code paths, triggered by setting low thresholds."""

import random

import pytest
from pyspark.sql.functions import col, desc
from reelpick.operators.ranking import build_ranked_lists, explode_ranked, with_position
from reelpick.operators.recents import with_recents
from reelpick.operators.skew import explode_range
from reelpick.sources.lookups import build_key_filter
from tests.comparing import as_tuples, assert_same_rows


def test_ties_within_rounding_error_are_broken_by_lowest_mid(spark):
    scores = [
        (1, 9, 0.1 + 0.2),
        (1, 4, 0.3),
        (1, 7, 0.30001),
        (1, 2, 0.1),
        (2, 5, -1.0),
    ]
    ranked_df = build_ranked_lists(
        spark.createDataFrame(scores, "uid long, mid long, score double"), "uid", 3
    )
    assert_same_rows(
        explode_ranked(ranked_df, "uid").drop("score"),
        [(1, 1, 7), (1, 2, 4), (1, 3, 9), (2, 1, 5)],
    )


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(500).select("id", (col("id") * 37 % 11).alias("count"))
    sorted_rows = sorted(as_tuples(df), key=lambda row: (-row[1], row[0]))
    expected = [(*row, pos) for pos, row in enumerate(sorted_rows, 1)]
    assert_same_rows(with_position(df, [desc("count"), "id"], slices=7), expected)


def test_explode_range_spans_multiple_pages(spark):
    df = spark.createDataFrame(
        [(n, n) for n in (1, 4, 5, 8, 13)], "key long, last long"
    )
    expected = [(key, n) for key in (1, 4, 5, 8, 13) for n in range(1, key + 1)]
    assert_same_rows(explode_range(df, "last", "n", page_size=4), expected)


@pytest.mark.parametrize("slices", [3, 40])
def test_recent_ratings_span_partition_boundaries(spark, slices):
    rng = random.Random(slices)
    events = [
        (seq, rng.choice([7, 7, 7, 1, 9]), rng.randrange(20), rng.random())
        for seq in range(120)
    ]
    expected = [
        (
            seq,
            [(event[0], *event[2:]) for event in events[seq::-1] if event[1] == uid][
                :8
            ],
        )
        for seq, uid, *_ in events
    ]
    events_df = spark.createDataFrame(
        events, "seq long, uid long, mid long, score double"
    )
    assert_same_rows(
        with_recents(events_df, 8, slices).select("seq", "recents"), expected
    )


@pytest.mark.parametrize("limits", [(3, 3), (2, 3), (1, 2)])
def test_key_filter_strategies_return_same_rows(spark, limits):
    ids = [-(2**63), 5, 2**63 - 1]
    keys_df = spark.createDataFrame([(key,) for key in ids * 2], "uid long")
    df = spark.createDataFrame(
        [("x", key) for key in [*ids, 5, 6]], "value string, uid long"
    )
    assert_same_rows(
        build_key_filter(keys_df, "uid", *limits)(df), [("x", key) for key in [*ids, 5]]
    )
    assert build_key_filter(keys_df.limit(0), "uid", *limits)(df).isEmpty()
