"""Batch jobs that support live recommendations: lookup tables, the initial backfill and replays of recorded messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    size,
    sort_array,
    transform,
)

from reelpick.operators.live_scoring import (
    PrecomputedSimilarity,
    ScoringRule,
    flatten_neighbors,
    build_live_recommendations,
    score_candidates,
)
from reelpick.operators.ranking import score_order, collect_ranked, top_per_group
from reelpick.operators.ratings import (
    TIME_ORDER,
    get_latest_ratings,
    distinct_rated_pairs,
)
from reelpick.operators.recents import to_initial_recents, with_recents
from reelpick.operators.records import rating_events
from reelpick.session import SHUFFLE_CLEANUP_SETTINGS, run_concurrently, configured
from reelpick.settings import LIKE_THRESHOLD, MAX_RECENT_RATINGS
from reelpick.sources import tables
from reelpick.sources.scratch import materialize, scratch_scope
from reelpick.sources.store import Store


def publish_live_neighbors(store: Store, out: Store) -> DataFrame:
    """Flatten the store's similarity lists into the lookup table used by a live recommender that writes to `out`.

    A running recommender picks up the new table in its next micro-batch and retains its users' recent ratings.
    """
    return out.replace(
        tables.LIVE_NEIGHBORS, flatten_neighbors(store.read(tables.MOVIE_NEIGHBORS))
    )


def publish_live_seen(store: Store, out: Store) -> DataFrame:
    """Deduplicate the store's ratings into the sorted (uid, mid) pairs a live recommender uses to look up seen movies.

    A running recommender that writes to `out` picks up the new table in its next micro-batch.
    """
    return out.replace(
        tables.LIVE_SEEN, distinct_rated_pairs(store.read(tables.RATINGS))
    )


def publish_seen_movies(store: Store, out: Store) -> DataFrame:
    """Write each user's list of rated movies. Duplicates are aggregated first, so the movie count bounds the list size."""
    pair_counts = store.read(tables.RATINGS).groupBy("uid", "mid").count()
    seen = pair_counts.groupBy("uid").agg(
        sort_array(collect_list("mid")).alias("mids"),
        count("*").alias("n_movies"),
        F.sum("count").alias("n_ratings"),
    )
    return out.replace(tables.SEEN_MOVIES, seen)


def publish_recent_lists(
    store: Store, out: Store, *, length: int = MAX_RECENT_RATINGS
) -> DataFrame:
    """Export each user's latest ratings for a key-value store, as 'mid:score' items under the key 'uid:<uid>'."""
    recent_lists = load_recent_ratings(store, length).select(
        concat(lit("uid:"), col("uid").cast("string")).alias("key"),
        transform(
            "recents", lambda rating: concat_ws(":", rating.mid, rating.score)
        ).alias("items"),
        col("recents.ts").alias("times"),
    )
    return out.replace(tables.RECENT_LISTS, recent_lists)


@scratch_scope()
def bootstrap_live_recs(
    store: Store, out: Store, *, rule: ScoringRule = ScoringRule()
) -> DataFrame:
    """Backfill live recommendations from the stored history, as if each user had just submitted their latest rating.

    A live recommender that later writes to `out` uses these users' recent ratings as its initial state.
    """
    recents = to_initial_recents(load_recent_ratings(store, rule.recents))
    user_state, similarity = run_concurrently(
        out.spark,
        lambda: out.replace(tables.LIVE_RECENTS, recents),
        lambda: _load_similarity(store),
    )
    recommendations = build_live_recommendations(
        user_state, distinct_rated_pairs(store.read(tables.RATINGS)), similarity, rule
    )
    return out.replace(
        tables.LIVE_RECS, recommendations.withColumn("seq", lit(None).cast("bigint"))
    )


@scratch_scope()
def replay_live_recs(
    store: Store, out: Store, *, rule: ScoringRule = ScoringRule()
) -> DataFrame:
    """Replay the store's recorded rating topic to reproduce the live recommendations after each valid message."""
    # Duplicate requests are evaluated once per slice. Including the slice in the key spreads a hot (uid, mid) pair across tasks.
    request_key = ["uid", "mid", "slice"]
    messages = rating_events(store.read(tables.RATING_MESSAGES))
    with configured(out.spark, SHUFFLE_CLEANUP_SETTINGS):
        events, similarity = run_concurrently(
            out.spark,
            lambda: materialize(
                with_recents(messages, rule.recents).select(
                    "seq", *request_key, "recents"
                )
            ),
            lambda: _load_similarity(store),
        )
        scores = score_candidates(
            events,
            request_key,
            distinct_rated_pairs(store.read(tables.RATINGS)),
            similarity,
            rule,
        )
        return out.replace(
            tables.REPLAYED_RECS, scores.withColumn("mid", col("rec_mid"))
        )


@scratch_scope()
def measure_live_uptake(
    store: Store, out: Store, *, rule: ScoringRule = ScoringRule()
) -> DataFrame:
    """Backtest a scoring rule on the recorded topic, counting how often the movie at each rank was rated next.

    A recommendation list only counts as offered if the same user has a later message.
    """
    ranked_recs = top_per_group(
        replay_live_recs(store, out, rule=rule), ["seq"], score_order(), None
    )
    events = with_recents(rating_events(store.read(tables.RATING_MESSAGES)), 2).filter(
        size("recents") == 2
    )
    next_ratings = events.select(get("recents", 1)["seq"], "mid", "score").toDF(
        "seq", "next_mid", "next_score"
    )
    is_rated_next = col("mid") == col("next_mid")
    by_rank = ranked_recs.join(next_ratings.hint("merge"), "seq").groupBy("pos")
    counts = by_rank.agg(
        count("*").alias("n_offered"),
        count_if(is_rated_next).alias("n_rated"),
        count_if(is_rated_next & (col("next_score") > LIKE_THRESHOLD)).alias("n_liked"),
    )
    return out.replace(tables.LIVE_UPTAKE, counts)


def load_recent_ratings(store: Store, length: int) -> DataFrame:
    """Return (uid, recents) with each user's latest stored ratings."""
    return collect_ranked(
        get_latest_ratings(store.read(tables.RATINGS), length),
        ["uid"],
        TIME_ORDER,
        "recents",
    )


def _load_similarity(store: Store) -> PrecomputedSimilarity:
    return PrecomputedSimilarity(
        materialize(flatten_neighbors(store.read(tables.MOVIE_NEIGHBORS)))
    )
