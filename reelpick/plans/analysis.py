"""SQL access to the store, for analysts."""

from pyspark.sql import DataFrame

from reelpick.functions.dates import register_year_month
from reelpick.sources import tables
from reelpick.sources.store import Store

MONTHLY_ACTIVITY = """
    SELECT year_month(ts) AS yearmonth,
           count(*) AS n_ratings,
           count(DISTINCT uid) AS n_users,
           count(DISTINCT mid) AS n_movies,
           avg(CASE WHEN abs(score) < double('infinity') THEN score END) AS avg_score
    FROM ratings
    WHERE ts IS NOT NULL
    GROUP BY yearmonth
"""


def run_sql(store: Store, *, text: str = MONTHLY_ACTIVITY) -> DataFrame:
    """Run a SQL query against `ratings`, `movies` and `user_tags`. Defaults to a monthly activity report.

    The query can call `year_month(seconds)`. The temp views and the function remain registered for later queries.
    """
    register_year_month(store.spark)
    for table in (tables.RATINGS, tables.MOVIES, tables.USER_TAGS):
        if store.has(table):
            store.read(table).createOrReplaceTempView(table.name)
    return store.spark.sql(text)
