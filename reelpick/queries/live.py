"""Queries for live recommendations and their supporting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    lit,
    max_by,
    posexplode_outer,
    substring_index,
)

from reelpick.operators.live_scoring import ScoringRule
from reelpick.operators.ranking import explode_ranked
from reelpick.plans import history
from reelpick.queries import shared_sql as sql
from reelpick.queries.workspace import drain, create_workspace
from reelpick.sources import tables
from reelpick.sources.store import Store
from reelpick.sources.topics import locate
from reelpick.streaming import live

_POSITIONAL_PENALTY = "1 + count(*) FILTER (rating > 3 AND age < oldest_low)"


def _last_messages_sql(count: int) -> str:
    latest_events = sql.top_k_per_group(sql.EVENTS, "uid", "seq DESC", count)
    return f"(SELECT uid, max(seq) OVER (PARTITION BY uid) AS seq, pos AS age, mid, score AS rating FROM {latest_events})"


def _live_scores_sql(
    recent_ratings: str,
    pairs: str = sql.NEIGHBOR_PAIRS,
    penalty: str = _POSITIONAL_PENALTY,
) -> str:
    """Build a subquery that scores the candidate movies for each event.

    `recent_ratings` has columns (uid, seq, age, mid, rating): the user's ratings as of event `seq`, latest at age 1.
    """
    return f"""(
        WITH recents AS MATERIALIZED {recent_ratings}, sim AS MATERIALIZED {pairs},
        offers AS (
            SELECT uid, seq, rec_mid, sim.score FROM recents e JOIN sim USING (mid)
            WHERE age = 1 AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = e.uid AND r.mid = rec_mid)
        ), hits AS (
            SELECT c.uid, c.seq, c.rec_mid AS mid, age, rating, sim.score AS similarity,
                   max(age) FILTER (rating <= 3) OVER (PARTITION BY c.uid, c.seq, c.rec_mid) AS oldest_low
            FROM {sql.top_k_per_group("offers", "uid, seq", "score DESC, rec_mid", 20)} c
            JOIN recents r USING (uid, seq) JOIN sim ON sim.mid = c.rec_mid AND sim.rec_mid = r.mid
            WHERE sim.score > 0.6
        )
        SELECT uid, seq, mid, count(*) FILTER (rating > 3)::INT AS n_high, count(*) FILTER (rating <= 3)::INT AS n_low,
               avg(similarity * rating) + log10(greatest(n_high, 1)) - log10({penalty}) AS score
        FROM hits GROUP BY uid, seq, mid)"""


def streaming_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's live recommendations after the last rating message."""
    data, out = create_workspace(spark, data_dir)
    drain(live.recommend_live, data, tables.RATING_MESSAGES, data, out)
    return read_live_entries(out)


LIVE_RECS_SQL = (
    f"SELECT uid, mid, score, seq FROM {_live_scores_sql(_last_messages_sql(21))}"
)


def live_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked recommendations served after the last message. A Parquet sink simulates the serving system."""
    data, out = create_workspace(spark, data_dir)
    source = locate(spark, data.export_path(tables.RATING_MESSAGES))
    sink = "parquet", {"path": out.export_path(tables.SERVED_LISTS)}
    live.serve_live(data, out, *source, *sink, drain=True).awaitTermination()
    return get_latest_served_entries(out.read_or_empty(tables.SERVED_LISTS))


SERVED_LISTS_SQL = f"""
    WITH scores AS {_live_scores_sql(_last_messages_sql(21))}
    SELECT uid, coalesce(pos, 0) AS pos, mid, score, seq
    FROM (SELECT uid, max(seq) AS seq FROM {sql.EVENTS} GROUP BY uid)
    LEFT JOIN {sql.top_k_per_group("scores", "uid", "round(score, 9) DESC, mid", 20)} USING (uid, seq)
"""


def live_recs_counted_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked live recommendations based on 20 recent ratings, penalized by the count of low ratings."""
    data, out = create_workspace(spark, data_dir)
    drain(
        live.recommend_live,
        data,
        tables.RATING_MESSAGES,
        data,
        out,
        rule=ScoringRule(recents=20, penalty="count"),
    )
    return explode_ranked(out.read_or_empty(tables.LIVE_RECS), "uid")


COUNTED_PENALTY_RECS_SQL = f"""
    WITH scores AS {_live_scores_sql(_last_messages_sql(20), penalty="greatest(n_low, 1)")}
    SELECT uid, pos, mid, score, n_high, n_low FROM {sql.top_k_per_group("scores", "uid", "round(score, 9) DESC, mid", 20)}
"""


def live_recs_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's final live recommendations based on genre similarity."""
    data, out = create_workspace(spark, data_dir)
    drain(live.recommend_live_by_content, data, tables.RATING_MESSAGES, data, out)
    return read_live_entries(out)


CONTENT_LIVE_RECS_SQL = f"""
    WITH cosines AS (SELECT mid, rec_mid, round(score, 9) AS score FROM {sql.GENRE_PAIRS})
    SELECT uid, mid, score, seq FROM {_live_scores_sql(_last_messages_sql(21), "(SELECT * FROM cosines)")}
"""


def log_to_live_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's final live recommendations, computed directly from the application log."""
    data, out = create_workspace(spark, data_dir)
    drain(live.recommend_live_from_log, data, tables.APP_LOG, data, out)
    return read_live_entries(out)


def live_recs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rating messages and return the live recommendations generated after each one."""
    return history.replay_live_recs(*create_workspace(spark, data_dir))


REPLAYED_RECS_SQL = f"""
    WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq) AS n FROM {sql.EVENTS}),
    so_far AS (
        SELECT e.uid, e.seq, e.n - r.n + 1 AS age, r.mid, r.score AS rating
        FROM numbered e JOIN numbered r ON r.uid = e.uid AND r.n BETWEEN e.n - 20 AND e.n
    )
    SELECT seq, uid, mid, score FROM {_live_scores_sql("(SELECT * FROM so_far)")}
"""


def live_recs_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per rank, how often the user rated and liked the recommended movie in their next message."""
    return history.measure_live_uptake(*create_workspace(spark, data_dir))


LIVE_UPTAKE_SQL = f"""
    WITH following AS (
        SELECT seq, lead(mid) OVER own AS next_mid, lead(score) OVER own AS next_score
        FROM {sql.EVENTS} WINDOW own AS (PARTITION BY uid ORDER BY seq) QUALIFY next_mid IS NOT NULL
    )
    SELECT pos, count(*) AS n_offered, count(*) FILTER (mid = next_mid) AS n_rated,
           count(*) FILTER (mid = next_mid AND next_score > 3) AS n_liked
    FROM {sql.top_k_per_group(f"({REPLAYED_RECS_SQL})", "seq", "round(score, 9) DESC, mid", 20)} JOIN following USING (seq)
    GROUP BY pos
"""


def live_recs_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each user's live recommendations from their stored rating history."""
    return explode_ranked(
        history.bootstrap_live_recs(*create_workspace(spark, data_dir)), "uid"
    ).select("uid", "mid", "score")


BOOTSTRAP_RECS_SQL = f"""
    WITH newest AS {sql.latest_ratings("ratings")}
    SELECT uid, mid, score FROM {_live_scores_sql("(SELECT uid, 0 AS seq, pos AS age, mid, score AS rating FROM newest)")}
"""


def live_recs_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final live recommendations of a stream whose recent ratings were seeded from stored history."""
    data, out = create_workspace(spark, data_dir)
    history.bootstrap_live_recs(data, out)
    drain(live.recommend_live, data, tables.RATING_MESSAGES, data, out)
    return read_live_entries(out)


CONTINUED_RECS_SQL = f"""
    WITH everything AS (
        SELECT * FROM {sql.EVENTS} UNION ALL BY NAME SELECT * FROM {sql.SCORED_RATINGS} WHERE ts IS NOT NULL
    ), newest AS {sql.top_k_per_group("everything", "uid", "seq DESC NULLS LAST, ts DESC, mid DESC, score DESC", 21)}
    SELECT uid, mid, score, (SELECT max(seq) FROM newest WHERE uid = scores.uid) AS seq
    FROM {_live_scores_sql("(SELECT uid, 0 AS seq, pos AS age, mid, score AS rating FROM newest)")} scores
"""


def live_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating message, return the 20 most similar movies that the user hasn't rated."""
    data, out = create_workspace(spark, data_dir)
    drain(live.emit_candidates, data, tables.RATING_MESSAGES, data, out)
    return out.read_or_empty(tables.LIVE_CANDIDATES)


LIVE_CANDIDATES_SQL = f"""
    WITH offers AS (
        SELECT seq, uid, mid, rec_mid, sim.score FROM {sql.EVENTS} e JOIN {sql.NEIGHBOR_PAIRS} sim USING (mid)
        WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = e.uid AND r.mid = rec_mid)
    )
    SELECT seq, pos, uid, mid, rec_mid, score FROM {sql.top_k_per_group("offers", "seq", "score DESC, rec_mid", 20)}
"""


def flatten_movie_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the movie neighbor lists into a ranked lookup table."""
    return history.publish_live_neighbors(*create_workspace(spark, data_dir))


FLAT_NEIGHBORS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY score DESC, rec_mid)::INT AS pos FROM {sql.NEIGHBOR_PAIRS}
"""


def user_seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that each user has rated."""
    return history.publish_seen_movies(*create_workspace(spark, data_dir))


SEEN_MOVIES_SQL = """
    SELECT uid, list(DISTINCT mid ORDER BY mid) AS mids, count(DISTINCT mid) AS n_movies, count(*) AS n_ratings
    FROM ratings GROUP BY uid
"""


def recent_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 21 latest stored ratings, parsed from the published key-value lists."""
    lists_df = history.publish_recent_lists(*create_workspace(spark, data_dir))
    entries_df = explode_ranked(
        lists_df.select("key", arrays_zip("items", "times").alias("entries")),
        "key",
        name="entries",
    )
    return entries_df.select(
        substring_index("key", ":", -1).cast("bigint").alias("uid"),
        "pos",
        substring_index("items", ":", 1).cast("bigint").alias("mid"),
        substring_index("items", ":", -1).cast("double").alias("score"),
        col("times").alias("ts"),
    )


RECENT_RATINGS_SQL = (
    f"SELECT uid, pos, mid, score, ts FROM {sql.latest_ratings('ratings')}"
)


def stream_recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 21 latest ratings across stored and streamed ratings."""
    data, out = create_workspace(spark, data_dir)
    drain(live.track_latest_ratings, data, tables.RATING_MESSAGES, data, out)
    return explode_ranked(
        out.read(tables.LATEST_RATINGS), "uid", name="recents"
    ).select("uid", "pos", "mid", "score", "ts")


LATEST_RATINGS_SQL = (
    f"SELECT uid, pos, mid, score, ts FROM {sql.latest_ratings(sql.RATINGS_AND_EVENTS)}"
)


def get_latest_served_entries(served_df: DataFrame) -> DataFrame:
    """Explode each user's latest recommendation list in `served_df`. An empty list yields one row with `pos` 0."""
    latest_df = served_df.groupBy("uid").agg(
        F.max("seq").alias("seq"), max_by("recs", "seq").alias("recs")
    )
    entries_df = latest_df.select(
        "uid", "seq", posexplode_outer("recs").alias("index", "rec")
    )
    return entries_df.select(
        "uid",
        coalesce(col("index") + 1, lit(0)).alias("pos"),
        "rec.mid",
        "rec.score",
        "seq",
    )


def read_live_entries(out: Store) -> DataFrame:
    """Read one row per live recommendation from `out`, with the `seq` of the message that triggered it."""
    return explode_ranked(out.read_or_empty(tables.LIVE_RECS), "uid", "seq").select(
        "uid", "mid", "score", "seq"
    )
