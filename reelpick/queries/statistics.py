"""Queries for counts, mean scores and top-N charts over the stored ratings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelpick.operators.ranking import explode_ranked
from reelpick.plans import analysis, rebuild, statistics
from reelpick.queries import shared_sql as sql
from reelpick.queries.workspace import create_workspace
from reelpick.sources import tables
from reelpick.sources.store import Store

_MONTH = sql.utc_date_key("ts", "%Y%m")


def rate_more_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by rating count."""
    return statistics.publish_popularity(*create_workspace(spark, data_dir))


POPULARITY_SQL = """
    SELECT mid, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, mid) AS pos FROM ratings GROUP BY mid
"""


def rate_more_recently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie and month."""
    return statistics.publish_monthly_counts(*create_workspace(spark, data_dir)).select(
        "mid", "count", "yearmonth"
    )


MONTHLY_COUNTS_SQL = f"""
    SELECT mid, count(*) AS count, {_MONTH} AS yearmonth FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
"""


def average_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score of each rated movie."""
    return statistics.publish_mean_scores(*create_workspace(spark, data_dir))


MEAN_SCORES_SQL = (
    "SELECT mid, avg(score) FILTER (isfinite(score)) AS avg FROM ratings GROUP BY mid"
)


def genres_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by mean score for each genre in the genre list."""
    return explode_ranked(
        statistics.publish_genre_charts(*create_workspace(spark, data_dir)), "genre"
    )


GENRE_CHARTS_SQL = (
    f"SELECT genre, pos, mid, score FROM {sql.genre_charts(sql.CATALOG, 'ratings')}"
)


def damped_genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies for each listed genre by damped mean score, which shrinks toward the global mean."""
    return explode_ranked(
        statistics.publish_damped_genre_charts(*create_workspace(spark, data_dir)),
        "genre",
    )


DAMPED_GENRE_CHARTS_SQL = f"""
    WITH padded AS (
        SELECT mid, score FROM ratings
        UNION ALL SELECT mid, (SELECT avg(score) FROM {sql.SCORED_RATINGS})
        FROM (SELECT DISTINCT mid FROM {sql.SCORED_RATINGS}), range(25)
    )
    SELECT genre, pos, mid, score FROM {sql.genre_charts(sql.CATALOG, "padded")}
"""


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four statistics tables, with a `stat` column identifying the source of each row."""
    data, out = create_workspace(spark, data_dir)
    statistics.publish_statistics(data, out)

    def to_common_schema(
        df: DataFrame, stat: str, label: Column, value_col: str
    ) -> DataFrame:
        pos = col("pos") if stat == "genre" else lit(None)
        columns = (
            lit(stat),
            label.cast("string"),
            "mid",
            col(value_col).cast("double"),
            pos.cast("int"),
        )
        return df.select(*columns).toDF("stat", "label", "mid", "value", "pos")

    stat_dfs = (
        to_common_schema(out.read(tables.POPULARITY), "count", lit(""), "count"),
        to_common_schema(
            out.read(tables.MONTHLY_COUNTS), "month", col("yearmonth"), "count"
        ),
        to_common_schema(out.read(tables.MEAN_SCORES), "average", lit(""), "avg"),
        to_common_schema(
            explode_ranked(out.read(tables.GENRE_CHARTS), "genre"),
            "genre",
            col("genre"),
            "score",
        ),
    )
    return reduce(DataFrame.unionByName, stat_dfs)


ALL_STATISTICS_SQL = f"""
    SELECT 'count' AS stat, '' AS label, mid, count::DOUBLE AS value, NULL::INT AS pos FROM ({POPULARITY_SQL})
    UNION ALL SELECT 'month', yearmonth::VARCHAR, mid, count, NULL FROM ({MONTHLY_COUNTS_SQL})
    UNION ALL SELECT 'average', '', mid, avg, NULL FROM ({MEAN_SCORES_SQL})
    UNION ALL SELECT 'genre', genre, mid, score, pos FROM ({GENRE_CHARTS_SQL})
"""


def genre_token_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by mean score for each genre in the catalog, matching on the full genre name."""
    return statistics.publish_catalog_genre_charts(*create_workspace(spark, data_dir))


CATALOG_GENRE_CHARTS_SQL = f"""
    WITH members AS (
        SELECT DISTINCT mid, lower({sql.trim("piece")}) AS genre
        FROM (SELECT mid, unnest(string_split(genres, '|')) AS piece FROM movies)
    ), rated AS (SELECT * FROM members JOIN {sql.mean_scores("ratings")} USING (mid) WHERE genre <> '')
    SELECT genre, pos, mid, score, n_ratings FROM {sql.top_k_per_group("rated", "genre", "round(score, 9) DESC, mid", 10)}
"""


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 movies by rating count, with their titles and previous month's counts."""
    return statistics.publish_monthly_charts(*create_workspace(spark, data_dir))


MONTHLY_CHARTS_SQL = f"""
    WITH counts AS (SELECT *, yearmonth // 100 * 12 + yearmonth % 100 AS month FROM ({MONTHLY_COUNTS_SQL}))
    SELECT c.yearmonth, c.pos, c.mid, m.title, c.count, coalesce(p.count, 0) AS prev_count
    FROM {sql.top_k_per_group("counts", "yearmonth", "count DESC, mid", 10)} c
    LEFT JOIN counts p ON p.mid = c.mid AND p.month = c.month - 1
    LEFT JOIN {sql.CATALOG} m ON m.mid = c.mid
"""


def sql_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating, user and movie counts and the mean score per month using Spark SQL."""
    return analysis.run_sql(Store(spark, data_dir))


MONTHLY_ACTIVITY_SQL = f"""
    SELECT {_MONTH} AS yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_users,
           count(DISTINCT mid) AS n_movies, avg(score) FILTER (isfinite(score)) AS avg_score
    FROM ratings WHERE ts IS NOT NULL GROUP BY ALL
"""


def statistics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly counts from the stored ratings, then update them incrementally from the delivered rating file."""
    data, out = create_workspace(spark, data_dir)
    statistics.publish_monthly_counts(data, out)
    return statistics.add_to_monthly_counts(data, out)


UPDATED_MONTHLY_COUNTS_SQL = f"""
    SELECT {_MONTH} AS yearmonth, mid, count(*) AS count, count(line_no) AS added
    FROM (SELECT mid, ts, line_no FROM {sql.DELIVERED_RATINGS} UNION ALL SELECT mid, ts, NULL FROM ratings)
    WHERE ts IS NOT NULL GROUP BY ALL
"""


def files_to_genre_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre charts from the delivered files and join in the movie titles."""
    data, out = create_workspace(spark, data_dir)
    charts_df = explode_ranked(rebuild.rebuild_genre_charts(data, out), "genre")
    return charts_df.join(out.read(tables.MOVIES), "mid").select(
        "genre", "pos", "mid", "title", "score"
    )


DELIVERED_GENRE_CHARTS_SQL = f"""
    SELECT genre, pos, mid, title, score FROM {sql.genre_charts(sql.DELIVERED_MOVIES, sql.DELIVERED_RATINGS)}
"""


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and approximate distinct user count."""
    return statistics.estimate_audiences(*create_workspace(spark, data_dir))
