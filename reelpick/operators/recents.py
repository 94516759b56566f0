"""Build bounded lists of each user's recent ratings, ordered newest first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from reelpick.operators.ranking import sort_into_slices, collect_ranked, top_per_group
from reelpick.session import get_parallelism

ARRIVAL_ORDER = ("seq", "mid", "score")

_MIN_SEQ = -(2**63)


def recent_lists(
    ratings: DataFrame, order_cols: Sequence[str], max_length: int
) -> DataFrame:
    """Return (uid, recents) with each user's latest `max_length` ratings by `order_cols`, keeping only those columns."""
    latest = top_per_group(
        ratings.select("uid", *order_cols),
        ["uid"],
        [desc(c) for c in order_cols],
        max_length,
    )
    return collect_ranked(latest, ["uid"], order_cols, "recents")


def merge_recents(
    updates: DataFrame, existing: DataFrame, max_length: int
) -> DataFrame:
    """Merge each list in `updates` with that user's `existing` list. The result is independent of merge order."""
    joined = updates.join(
        existing.withColumnRenamed("recents", "earlier"), "uid", "left"
    )
    return joined.select(
        "uid",
        _merge_latest(col("recents"), col("earlier"), max_length).alias("recents"),
    )


def to_initial_recents(recent_lists: DataFrame) -> DataFrame:
    """Convert stored rating lists to the message schema, with a `seq` that keeps order and precedes any real message."""

    def to_message(rating: Column, index: Column) -> Column:
        seq = lit(_MIN_SEQ) + (size("recents") - index)
        return struct(
            seq.alias("seq"), rating["mid"].alias("mid"), rating["score"].alias("score")
        )

    return recent_lists.withColumn("recents", transform("recents", to_message))


def with_recents(
    events: DataFrame, max_length: int, n_slices: int | None = None
) -> DataFrame:
    """Add the user's point-in-time `recents` and the event's `slice` (partition ID) to each event.

    A window partitioned only by user would put the most active user on a single task. To avoid that skew, events are
    split into equal slices in (uid, seq) order, and only the tail of each slice is carried over to later slices.
    """
    n_slices = n_slices or get_parallelism(events.sparkSession)
    sliced = sort_into_slices(events, ["uid", "seq"], n_slices)
    slice_tails = top_per_group(sliced, ["uid", "slice"], [desc("seq")], max_length)
    prior_slices_window = (
        Window.partitionBy("uid").orderBy("slice").rowsBetween(-max_length, -1)
    )
    carryover = collect_ranked(
        slice_tails, ["uid", "slice"], ARRIVAL_ORDER, "last"
    ).select(
        "uid",
        "slice",
        flatten(collect_list("last").over(prior_slices_window)).alias("earlier"),
    )
    carryover = carryover.filter(size("earlier") > 0).withColumn(
        "earlier", _merge_latest(col("earlier"), None, max_length)
    )

    trailing_window = (
        Window.partitionBy("uid", "slice").orderBy("seq").rowsBetween(1 - max_length, 0)
    )
    partitioned = sliced.repartitionById(n_slices, "slice")
    slice_recents = partitioned.withColumn(
        "recents", collect_list(struct(*ARRIVAL_ORDER)).over(trailing_window)
    )
    joined = slice_recents.join(carryover, ["uid", "slice"], "left")
    return joined.select(
        *events.columns,
        "slice",
        _merge_latest(col("recents"), col("earlier"), max_length).alias("recents")
    )


def _merge_latest(
    ratings: Column, other_ratings: Column | None, max_length: int
) -> Column:
    combined = (
        ratings
        if other_ratings is None
        else coalesce(concat(ratings, other_ratings), ratings)
    )
    return F.slice(sort_array(combined, asc=False), 1, max_length)
