"""Latent-factor model operations: prediction, error metrics, top-k recommendation and factor normalization."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, sqrt, try_divide, when

from reelpick.functions.vectors import dot, is_nonzero, is_valid_vector, unit
from reelpick.operators.pair_joins import join_users_and_movies
from reelpick.operators.search.index import MovieIndex
from reelpick.settings import LIST_LENGTH


@dataclass(frozen=True)
class FactorModel:
    """A `features` vector per `uid` and per `mid`. Their dot product predicts the user's score for the movie.

    `exact_type` is a data type that holds all `features` losslessly. `predict` casts to it before shuffling.
    """

    users: DataFrame
    movies: DataFrame
    exact_type: str = "array<double>"

    def within(self, catalog: DataFrame) -> "FactorModel":
        """Return the model restricted to the movies in the catalog."""
        return replace(
            self, movies=self.movies.join(catalog.select("mid"), "mid", "left_semi")
        )

    def for_users(self, users: DataFrame) -> "FactorModel":
        return replace(
            self,
            users=self.users.join(users.select("uid").distinct(), "uid", "left_semi"),
        )

    def predict(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Add a `prediction` to (uid, mid) rows. Rows with an unknown id get null, or are dropped with 'inner'."""
        users = self.users.select(
            "uid", col("features").cast(self.exact_type).alias("user_features")
        )
        movies = self.movies.select(
            "mid", col("features").cast(self.exact_type).alias("movie_features")
        )
        joined = join_users_and_movies(pairs, users, movies, how)
        vectors = (
            col(column).cast("array<double>")
            for column in ("user_features", "movie_features")
        )
        return joined.select(*pairs.columns, dot(*vectors).alias("prediction"))

    def recommend(
        self, k: int = LIST_LENGTH, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top `k` positive predictions as (uid, recs), excluding the (uid, mid) pairs in `seen`."""
        queries = self.users.select(col("uid").alias("id"), "features")
        exclude = None if seen is None else seen.select(col("uid").alias("id"), "mid")
        recs = MovieIndex(self.movies.select("mid", "features")).best(
            queries, k, 0.0, exclude
        )
        return recs.withColumnRenamed("id", "uid")


def filter_valid_factors(factors: DataFrame, rank: int) -> DataFrame:
    """Keep the rows whose `features` consist of exactly `rank` finite values."""
    return factors.filter(is_valid_vector("features", rank))


def normalize_factors(movies: DataFrame) -> DataFrame:
    """Return (mid, features) scaled to unit length. Zero vectors can't be normalized and are dropped."""
    return movies.filter(is_nonzero("features")).select(
        "mid", unit("features").alias("features")
    )


def error_aggregates() -> list[Column]:
    """Return aggregate expressions for `n_ratings`, `n_scored` and the total `squared_error`.

    They apply to the output of `ratings.aggregate_rating_pairs` with a `prediction` column added.
    """
    squared_error = col("n") * (
        (col("mean") - col("prediction")) ** 2 + col("variance")
    )
    return [
        coalesce(F.sum("n"), lit(0)).alias("n_ratings"),
        coalesce(F.sum(when(isnotnull("prediction"), col("n"))), lit(0)).alias(
            "n_scored"
        ),
        F.sum(squared_error).alias("squared_error"),
    ]


def rmse() -> Column:
    """Compute the root mean squared error from the `error_aggregates` columns; null if nothing was scored."""
    return sqrt(try_divide("squared_error", "n_scored"))


def model_error(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Return one row with the model's `error_aggregates` and `rmse` on `ratings.aggregate_rating_pairs` output."""
    return model.predict(pairs).agg(*error_aggregates()).withColumn("rmse", rmse())
