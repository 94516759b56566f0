"""Ingestion, statistics and monitoring over the application log and the rating topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, zeroifnull

from reelpick.operators.ranking import explode_ranked
from reelpick.queries import shared_sql as sql
from reelpick.queries.workspace import drain, create_workspace
from reelpick.sources import tables
from reelpick.streaming import charts, ingest, monitoring, search_index

_DAY = sql.utc_date_key("ts", "%Y%m%d")


def log_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the log filter forwards to the rating topic."""
    data, out = create_workspace(spark, data_dir)
    drain(
        ingest.filter_log,
        data,
        tables.APP_LOG,
        out.export_path(tables.FORWARDED_MESSAGES),
        out,
    )
    return out.read(tables.FORWARDED_MESSAGES).select(
        "seq", "msg_key", col("payload").alias("message")
    )


def parse_rating_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid rating messages into typed events."""
    data, out = create_workspace(spark, data_dir)
    drain(ingest.parse_rating_topic, data, tables.RATING_MESSAGES, out)
    return out.read_or_empty(tables.RATING_EVENTS)


RATING_EVENTS_SQL = f"SELECT * FROM {sql.EVENTS}"


def log_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the ratings in the application log, keeping the first occurrence of each."""
    data, out = create_workspace(spark, data_dir)
    drain(ingest.ingest_logged_ratings, data, tables.APP_LOG, out)
    return out.read_or_empty(tables.LOGGED_RATINGS)


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and valid message counts and the maximum delay per two-second window."""
    data, out = create_workspace(spark, data_dir)
    drain(monitoring.monitor_throughput, data, tables.RATING_MESSAGES, out)
    return out.read_or_empty(tables.THROUGHPUT)


THROUGHPUT_SQL = f"""
    WITH timed AS (
        SELECT *, floor(epoch(received_at))::BIGINT AS t FROM {sql.parse_ratings("rating_messages", "payload", "|")}
    )
    SELECT floor(t / 2)::BIGINT * 2 AS slot, count(*) AS n_messages, count(*) FILTER (reason IS NULL) AS n_valid,
           max(t - ts) FILTER (reason IS NULL) AS max_delay
    FROM timed GROUP BY slot
"""


def stream_movie_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean score across stored and streamed ratings."""
    data, out = create_workspace(spark, data_dir)
    drain(charts.track_movie_statistics, data, tables.RATING_MESSAGES, data, out)
    return out.read(tables.LIVE_MOVIE_STATISTICS)


LIVE_MOVIE_STATISTICS_SQL = f"""
    SELECT mid, count(*) AS count, count(seq) AS n_live, avg(score) FILTER (isfinite(score)) AS avg
    FROM (SELECT mid, score, seq FROM {sql.EVENTS} UNION ALL SELECT mid, score, NULL FROM ratings) GROUP BY mid
"""


def stream_genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 10 movies by mean score across stored and streamed ratings."""
    data, out = create_workspace(spark, data_dir)
    drain(charts.track_genre_charts, data, tables.RATING_MESSAGES, data, out)
    return explode_ranked(out.read(tables.LIVE_GENRE_CHARTS), "genre")


LIVE_GENRE_CHARTS_SQL = f"SELECT genre, pos, mid, score FROM {sql.genre_charts(sql.CATALOG, sql.RATINGS_AND_EVENTS)}"


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 movies by streamed rating count."""
    data, out = create_workspace(spark, data_dir)
    drain(charts.track_daily_charts, data, tables.RATING_MESSAGES, out)
    return out.read_or_empty(tables.DAILY_CHARTS)


DAILY_CHARTS_SQL = f"""
    WITH counts AS (SELECT {_DAY} AS day, mid, count(*) AS count FROM {sql.EVENTS} GROUP BY ALL)
    SELECT day, pos, mid, count FROM {sql.top_k_per_group("counts", "day", "count DESC, mid", 10)}
"""


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that account for at least 0.5% of the messages, with approximate counts."""
    data, out = create_workspace(spark, data_dir)
    drain(charts.track_most_rated, data, tables.RATING_MESSAGES, out)
    return out.read_or_empty(tables.MOST_RATED_LIVE)


def stream_search_index_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored tags into the search index and return its documents."""
    data, out = create_workspace(spark, data_dir)
    drain(search_index.index_new_tags, data, tables.USER_TAGS, data, out)
    n_tags = zeroifnull(array_size("tag_set")).cast("bigint")
    return out.read(tables.SEARCH_INDEX).select(
        "mid", "title", "tags", n_tags.alias("n_tags")
    )


INDEXED_TAGS_SQL = f"""
    SELECT mid, title, tags, coalesce(n, 0) AS n_tags FROM {sql.CATALOG} LEFT JOIN (
        SELECT mid, coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '') AS tags, count(DISTINCT tag) AS n
        FROM user_tags GROUP BY mid
    ) USING (mid)
"""


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's daily RMSE on the rating messages."""
    data, out = create_workspace(spark, data_dir)
    drain(monitoring.monitor_model_error, data, tables.RATING_MESSAGES, data, out)
    return out.read_or_empty(tables.DAILY_MODEL_ERROR).drop("squared_error")


DAILY_MODEL_ERROR_SQL = f"""
    SELECT {_DAY} AS day, count(*) AS n_ratings, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
    FROM (
        SELECT ts, score - {sql.dot("u", "m")} AS error
        FROM {sql.EVENTS} LEFT JOIN {sql.VALID_USER_FACTORS} u USING (uid) LEFT JOIN {sql.VALID_MOVIE_FACTORS} m USING (mid)
    ) GROUP BY day
"""
