"""The live recommender, which updates a user's recommendations as their ratings arrive."""

from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, transform
from pyspark.sql.streaming import StreamingQuery

from reelpick.operators import records
from reelpick.operators.live_scoring import (
    PrecomputedSimilarity,
    ScoringRule,
    SimilarityProvider,
    VectorSimilarity,
    explode_candidates,
    build_live_recommendations,
)
from reelpick.operators.ratings import TIME_ORDER
from reelpick.operators.recents import ARRIVAL_ORDER, merge_recents, recent_lists
from reelpick.operators.tfidf import genre_corpus
from reelpick.plans.history import (
    publish_live_neighbors,
    publish_live_seen,
    load_recent_ratings,
)
from reelpick.session import cached, run_concurrently
from reelpick.settings import LIST_LENGTH, MAX_RECENT_RATINGS
from reelpick.sources import tables
from reelpick.sources.lookups import build_key_filter
from reelpick.sources.store import Store
from reelpick.sources.topics import Options, read_source
from reelpick.streaming.runner import claim_checkpoint, start_batches

# Up to this many rows, a full scan of the similarity table per batch is cheaper than looking up the required keys.
MAX_NEIGHBORS_READ_WHOLE = 200_000

# Takes a stream's input and output stores, prepares the similarity data and returns a getter for the current provider.
SimilaritySource = Callable[[Store, Store], Callable[[], SimilarityProvider]]


def recommend_live(
    messages: DataFrame,
    store: Store,
    out: Store,
    *,
    rule: ScoringRule = ScoringRule(),
    drain: bool = False,
) -> StreamingQuery:
    """Update each user's live recommendations from the rating topic, using the store's movie similarity table.

    That table and the users' seen movies are snapshotted on first start. The snapshots are reused across restarts until
    `publish_live_neighbors` or `publish_live_seen` is run again.
    """
    return _start(
        "recommend_live", messages, _load_published_similarity, store, out, rule, drain
    )


def serve_live(
    store: Store,
    out: Store,
    source_format: str,
    source_options: Options,
    sink_format: str,
    sink_options: Options,
    *,
    rule: ScoringRule = ScoringRule(),
    drain: bool = False,
) -> StreamingQuery:
    """Run the live recommender with any Spark source and sink, publishing recommendations after each micro-batch.

    Writes one (uid, seq, recs) record per user in the batch, even if `recs` is empty; Kafka records are JSON keyed by
    user. Delivery is at least once: a restart may resend an identical record. Serve each user's highest `seq`.
    """

    def publish(recommendations: DataFrame) -> None:
        recs = transform("recs", lambda rec: rec.dropFields("n_high", "n_low"))
        output_df = recommendations.select("uid", "seq", recs.alias("recs"))
        if sink_format == "kafka":
            output_df = output_df.select(
                col("uid").cast("string").alias("key"),
                to_json(struct("*")).alias("value"),
            )
        output_df.write.format(sink_format).options(**sink_options).mode(
            "append"
        ).save()

    messages = read_source(
        out.spark, source_format, source_options, tables.RATING_MESSAGES
    )
    return _start(
        "serve_live",
        messages,
        _load_published_similarity,
        store,
        out,
        rule,
        drain,
        publish,
    )


def recommend_live_from_log(
    log: DataFrame,
    store: Store,
    out: Store,
    *,
    rule: ScoringRule = ScoringRule(),
    drain: bool = False,
) -> StreamingQuery:
    """Run the log filter and the live recommender as a single query, without an intermediate topic."""
    messages = records.extract_forwarded_messages(log)
    return _start(
        "recommend_live_from_log",
        messages,
        _load_published_similarity,
        store,
        out,
        rule,
        drain,
    )


def recommend_live_by_content(
    messages: DataFrame,
    store: Store,
    out: Store,
    *,
    rule: ScoringRule = ScoringRule(),
    drain: bool = False,
) -> StreamingQuery:
    """Update live recommendations using genre similarity, so that cold-start movies can be recommended."""
    return _start(
        "recommend_live_by_content",
        messages,
        _build_genre_similarity,
        store,
        out,
        rule,
        drain,
    )


def emit_candidates(
    messages: DataFrame,
    store: Store,
    out: Store,
    *,
    length: int = LIST_LENGTH,
    drain: bool = False,
) -> StreamingQuery:
    """For each valid message, append the rated movie's nearest neighbors, excluding movies the user has rated."""
    get_similarity = _prepare_live_inputs(_load_published_similarity, store, out)

    def process_batch(requests: DataFrame, sink: Store) -> None:
        similarity = get_similarity()
        with cached(
            similarity.on_offer(requests)(
                sink.read(tables.LIVE_SEEN, build_key_filter(requests, "uid"))
            )
        ) as seen:
            sink.append(
                tables.LIVE_CANDIDATES,
                explode_candidates(similarity.candidates(requests, seen, length)),
            )

    return start_batches(
        "emit_candidates",
        records.rating_events(messages).drop("score", "ts"),
        process_batch,
        out,
        drain,
    )


def track_latest_ratings(
    messages: DataFrame,
    store: Store,
    out: Store,
    *,
    length: int = MAX_RECENT_RATINGS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain each user's latest ratings, initialized from stored history. Late messages are ordered by event time."""
    if not out.was_written(tables.LATEST_RATINGS):
        out.replace(tables.LATEST_RATINGS, load_recent_ratings(store, length))

    def process_batch(events: DataFrame, sink: Store) -> None:
        previous_recents = sink.read(
            tables.LATEST_RATINGS, build_key_filter(events, "uid")
        )
        sink.upsert(
            tables.LATEST_RATINGS,
            merge_recents(
                recent_lists(events, TIME_ORDER, length), previous_recents, length
            ),
        )

    return start_batches(
        "track_latest_ratings",
        records.rating_events(messages),
        process_batch,
        out,
        drain,
    )


def _load_published_similarity(
    store: Store, out: Store
) -> Callable[[], SimilarityProvider]:
    """Return a getter for the latest similarities in `out`, publishing them from `store` on first start."""
    if not out.was_written(tables.LIVE_NEIGHBORS):
        publish_live_neighbors(store, out)

    @lru_cache(maxsize=1)
    def build_similarity(neighbors: DataFrame) -> SimilarityProvider:
        return PrecomputedSimilarity(
            neighbors,
            selective=not neighbors.offset(MAX_NEIGHBORS_READ_WHOLE).isEmpty(),
        )

    return lambda: build_similarity(out.read(tables.LIVE_NEIGHBORS))


def _build_genre_similarity(store: Store, _: Store) -> Callable[[], SimilarityProvider]:
    similarity = VectorSimilarity(
        genre_corpus(store.read(tables.MOVIES)).unit_vectors()
    )
    return lambda: similarity


def _prepare_live_inputs(
    source: SimilaritySource, store: Store, out: Store
) -> Callable[[], SimilarityProvider]:
    pending_steps = [] if out.was_written(tables.LIVE_SEEN) else [publish_live_seen]
    return run_concurrently(
        out.spark, *(partial(step, store, out) for step in (source, *pending_steps))
    )[0]


def _start(
    job: str,
    messages: DataFrame,
    source: SimilaritySource,
    store: Store,
    out: Store,
    rule: ScoringRule,
    drain: bool,
    publish: Callable[[DataFrame], None] = lambda recommendations: None,
) -> StreamingQuery:
    """Start the live recommendation query.

    Each micro-batch scores only the latest message per user and reads seen movies once, filtered to the candidates.
    """
    claim_checkpoint("recommend_live", job, out)
    get_similarity = _prepare_live_inputs(source, store, out)

    def update_recommendations(parsed_df: DataFrame, sink: Store) -> None:
        events = records.filter_valid_records(parsed_df)
        similarity = get_similarity()
        latest_rating = col("recents")[0]
        user_filter = build_key_filter(events, "uid")
        batch_recents = recent_lists(events, ARRIVAL_ORDER, rule.recents)
        previous_recents = sink.read_or_empty(tables.LIVE_RECENTS, user_filter)
        user_recents = sink.upsert(
            tables.LIVE_RECENTS,
            merge_recents(batch_recents, previous_recents, rule.recents),
        )
        candidate_filter = similarity.on_offer(
            user_recents.select(latest_rating["mid"].alias("mid"))
        )
        with cached(candidate_filter(sink.read(tables.LIVE_SEEN, user_filter))) as seen:
            recommendations = build_live_recommendations(
                user_recents, seen, similarity, rule
            )
            publish(
                sink.upsert(
                    tables.LIVE_RECS,
                    recommendations.withColumn("seq", latest_rating["seq"]),
                )
            )

    def process_batch(parsed_df: DataFrame, sink: Store) -> None:
        run_concurrently(
            out.spark,
            lambda: update_recommendations(parsed_df, sink),
            lambda: sink.append(
                tables.REJECTED_LIVE_MESSAGES,
                records.filter_rejected_records(parsed_df),
            ),
        )

    return start_batches(
        "recommend_live", records.parse_messages(messages), process_batch, out, drain
    )
