"""Statistics and charts updated incrementally from the rating topic.

Late messages are always counted, so there are no watermarks. State is one small row per result row, or a sketch.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from reelpick.functions.dates import year_month_day
from reelpick.functions.numbers import round_score
from reelpick.operators.catalog import genre_members
from reelpick.operators.ranking import (
    score_order,
    count_order,
    collect_ranked,
    top_per_group,
    explode_ranked,
)
from reelpick.operators.records import rating_events
from reelpick.operators.statistics import genre_charts, movie_totals
from reelpick.plans.statistics import genre_names
from reelpick.settings import CHART_LENGTH
from reelpick.sources import tables
from reelpick.sources.lookups import build_key_filter
from reelpick.sources.scratch import materialize
from reelpick.sources.store import Store
from reelpick.streaming.runner import ApplyBatch, claim_checkpoint, start_batches

# The frequent-items sketch overcounts by less than 3.5 * total / counters. Allocating this many counters per movie
# that can reach the `share` threshold keeps the error below a tenth of that threshold.
COUNTERS_PER_REPORTED_MOVIE = 50


def track_movie_statistics(
    messages: DataFrame, store: Store, out: Store, *, drain: bool = False
) -> StreamingQuery:
    """Maintain each movie's running rating count and mean score, initialized from the stored ratings."""
    return _track_totals(
        "track_movie_statistics",
        messages,
        store,
        out,
        drain,
        lambda updates, sink: None,
    )


def track_genre_charts(
    messages: DataFrame,
    store: Store,
    out: Store,
    *,
    length: int = CHART_LENGTH,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the movie statistics and update the genre charts from them after each micro-batch.

    Each chart is updated incrementally from its previous entries and the movies changed by the batch. Other movies can
    enter only if the cutoff (the last entry) drops, so only then is the chart recomputed from all the genre's movies.
    """
    if not out.was_written(tables.GENRE_MEMBERS):
        out.replace(
            tables.GENRE_MEMBERS,
            genre_members(store.read(tables.MOVIES), genre_names(store)),
        )

    def get_cutoffs(charts: DataFrame, alias: str) -> DataFrame:
        sort_key = struct(
            round_score("score").alias("score"), bitwise_not("mid").alias("tie")
        )
        return charts.filter(col("pos") == length).select(
            "genre", sort_key.alias(alias)
        )

    def update_charts(updates: DataFrame, sink: Store) -> None:
        previous_charts = explode_ranked(
            sink.read_or_empty(tables.LIVE_GENRE_CHARTS), "genre"
        )
        members = sink.read(tables.GENRE_MEMBERS, build_key_filter(updates, "mid"))
        unchanged_entries = previous_charts.join(updates, "mid", "left_anti")
        candidates = genre_charts(members, updates["mid", "avg"], length).unionByName(
            unchanged_entries
        )
        charts = materialize(
            top_per_group(candidates, ["genre"], score_order(), length)
        )
        stale_genres = (
            get_cutoffs(charts, "now")
            .join(get_cutoffs(previous_charts, "before"), "genre")
            .filter("now < before")
        )
        if not stale_genres.isEmpty():
            members = sink.read(tables.GENRE_MEMBERS).join(
                stale_genres, "genre", "left_semi"
            )
            recomputed_charts = genre_charts(
                members, sink.read(tables.LIVE_MOVIE_STATISTICS)["mid", "avg"], length
            )
            charts = charts.join(stale_genres, "genre", "left_anti").unionByName(
                recomputed_charts
            )
        sink.replace(tables.LIVE_GENRE_CHARTS, collect_ranked(charts, ["genre"]))

    return _track_totals(
        "track_genre_charts", messages, store, out, drain, update_charts
    )


def track_daily_charts(
    messages: DataFrame, out: Store, *, length: int = CHART_LENGTH, drain: bool = False
) -> StreamingQuery:
    """Rank each day's most rated movies, using event time.

    Counts only increase, so a day's chart can be computed from its previous entries and the batch's updated counts.
    """
    counts = (
        rating_events(messages)
        .groupBy(year_month_day(col("ts")).alias("day"), "mid")
        .count()
    )

    def process_batch(updates: DataFrame, sink: Store) -> None:
        candidates = top_per_group(updates, ["day"], count_order(), length)
        previous_charts = sink.read_or_empty(
            tables.DAILY_CHARTS, build_key_filter(updates, "day")
        )
        latest_counts = (
            previous_charts.unionByName(candidates)
            .groupBy("day", "mid")
            .agg(F.max("count").alias("count"))
        )
        sink.upsert(
            tables.DAILY_CHARTS,
            top_per_group(latest_counts, ["day"], count_order(), length),
        )

    return start_batches(
        "track_daily_charts", counts, process_batch, out, drain, mode="update"
    )


def track_most_rated(
    messages: DataFrame, out: Store, *, share: float = 0.005, drain: bool = False
) -> StreamingQuery:
    """Track the movies with at least `share` of all live ratings, using state that doesn't grow with the catalog.

    Counts are overestimated by at most a tenth of that threshold, so a movie just below it may also be included.
    """
    top_k = math.ceil(1.25 / share)
    heavy_hitters = expr(
        f"approx_top_k(mid, {top_k}, {math.ceil(COUNTERS_PER_REPORTED_MOVIE / share)})"
    )
    sketch = rating_events(messages).agg(
        heavy_hitters.alias("leaders"), count("*").alias("total")
    )

    def process_batch(summary: DataFrame, sink: Store) -> None:
        movies = summary.select(inline("leaders").alias("mid", "count"), "total")
        sink.replace(
            tables.MOST_RATED_LIVE,
            movies.filter(col("count") >= 0.95 * share * col("total")),
        )

    return start_batches(
        "track_most_rated", sketch, process_batch, out, drain, mode="complete"
    )


def _track_totals(
    job: str,
    messages: DataFrame,
    store: Store,
    out: Store,
    drain: bool,
    after_upsert: ApplyBatch,
) -> StreamingQuery:
    """Maintain running movie totals. Stored totals seed the state in the first batch, avoiding per-batch lookups."""
    claim_checkpoint("track_movie_totals", job, out)
    if not out.was_written(tables.STORED_TOTALS):
        out.replace(tables.STORED_TOTALS, movie_totals(store.read(tables.RATINGS)))
    increments = dict.fromkeys(["count", "n_scores", "n_live"], lit(1))
    live_df = (
        rating_events(messages)
        .select("mid", col("score").alias("total"))
        .withColumns(increments)
    )
    combined_df = live_df.unionByName(
        out.read_as_stream(tables.STORED_TOTALS).withColumn("n_live", lit(0))
    )
    totals = combined_df.groupBy("mid").agg(
        F.sum("count").alias("count"),
        F.sum("n_live").alias("n_live"),
        try_divide(F.sum("total"), F.sum("n_scores")).alias("avg"),
    )

    def process_batch(updates: DataFrame, sink: Store) -> None:
        after_upsert(sink.upsert(tables.LIVE_MOVIE_STATISTICS, updates), sink)

    return start_batches(
        "track_movie_totals", totals, process_batch, out, drain, mode="update"
    )
