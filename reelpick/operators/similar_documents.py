"""Document similarity search for an open-vocabulary corpus, such as tags or plots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, sqrt, stack

from reelpick.functions.numbers import round_score
from reelpick.operators.ranking import build_ranked_lists
from reelpick.operators.search.index import MovieIndex
from reelpick.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_skewed_with_aggregate,
)
from reelpick.operators.tfidf import Corpus, gather_vectors
from reelpick.sources.scratch import materialize

MAX_TERMS_PER_VECTOR = 100_000


def find_similar_documents(
    corpus: Corpus, k: int, threshold: float, max_terms: int = MAX_TERMS_PER_VECTOR
) -> DataFrame:
    """Return (mid, recs) with each movie's top `k` neighbors with cosine similarity above `threshold`, omitting empty lists.

    A movie with more than `max_terms` terms, such as a popular title with a large share of all tags, is never collected
    into a single row. Its similarities are computed by joining on term and aggregating instead.
    """
    weights = corpus.weights().filter("weight > 0")
    oversized_movies = find_hot_keys(corpus.counts, "mid", max_terms)
    if oversized_movies.isEmpty():
        return _search_shared_terms(weights, k, threshold)
    weights = materialize(weights)
    oversized_movies = broadcast_if_small(materialize(oversized_movies))
    neighbors = _search_shared_terms(
        weights.join(oversized_movies, "mid", "left_anti"), k, threshold
    )
    candidates = neighbors.select(col("mid").alias("id"), inline("recs")).unionByName(
        _find_pairs_for_movies(oversized_movies, weights, threshold)
    )
    pairs = candidates.groupBy("id", "mid").agg(F.max("score").alias("score"))
    return build_ranked_lists(pairs, "id", k).withColumnRenamed("id", "mid")


def _search_shared_terms(weights: DataFrame, k: int, threshold: float) -> DataFrame:
    """Find neighbors using only shared terms. A term unique to one movie affects its norm but no dot product."""
    return MovieIndex(materialize(gather_vectors(weights, "mid", min_df=2))).neighbors(
        k, threshold
    )


def _find_pairs_for_movies(
    movies: DataFrame, weights: DataFrame, threshold: float
) -> DataFrame:
    """Return (id, mid, score) in both directions for each similar pair that includes one of `movies`."""
    norms = weights.groupBy("mid").agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    normalized = join_skewed_with_aggregate(
        weights.filter("df > 1"), norms, "mid"
    ).selectExpr("mid", "term", "weight / length AS weight")
    shared_terms = (
        normalized.join(movies, "mid", "left_semi")
        .toDF("id", "term", "own_weight")
        .join(normalized, "term")
    )
    similarities = (
        shared_terms.filter("id != mid")
        .groupBy("id", "mid")
        .agg(expr("sum(own_weight * weight) AS score"))
    )
    similar_pairs = similarities.filter(round_score("score") > threshold)
    return similar_pairs.select(
        stack(lit(2), "id", "mid", "mid", "id").alias("id", "mid"), "score"
    )
