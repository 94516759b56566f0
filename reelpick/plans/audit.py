"""Data quality and maintenance reports for the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from reelpick.functions.numbers import is_finite
from reelpick.sources import tables
from reelpick.sources.store import Store


def audit_store(store: Store, out: Store) -> DataFrame:
    """Count the stored rows that the recommendation jobs would skip, duplicate or fail on, scanning each table once."""
    n_ratings = col("ratings")
    n_tags = col("tags")
    n_catalog_entries = col("entries")
    # Map each check to its per-movie counts: (bad rows, checked rows).
    checks = {
        "rating_score": (col("without_score"), n_ratings),
        "rating_ts": (col("without_ts"), n_ratings),
        "rating_movie": (when(n_catalog_entries.isNull(), n_ratings), n_ratings),
        "rating_repeat": (n_ratings - col("raters"), n_ratings),
        "rating_neighbors": (when(isnull("lists"), n_ratings), n_ratings),
        "tag_movie": (when(n_catalog_entries.isNull(), n_tags), n_tags),
        "movie_genres": (
            when(col("without_genres"), n_catalog_entries),
            n_catalog_entries,
        ),
        "movie_unrated": (
            when(n_ratings.isNull(), n_catalog_entries),
            n_catalog_entries,
        ),
    }
    check_results = [
        struct(
            lit(check_name).alias("problem"),
            _sum_or_zero(n_bad).alias("n_bad"),
            _sum_or_zero(n_checked).alias("n_checked"),
        )
        for check_name, (n_bad, n_checked) in checks.items()
    ]
    return out.replace(
        tables.STORE_AUDIT,
        _collect_movie_stats(store).select(inline(array(*check_results))),
    )


def list_obsolete_folders(store: Store) -> list[str]:
    """List the folders and markers of old table versions. Jobs do not remove them; delete them once they have no readers."""
    return [
        path
        for table in tables.BY_NAME.values()
        for path in store.obsolete_paths(table)
    ]


def _collect_movie_stats(store: Store) -> DataFrame:
    ratings = store.read(tables.RATINGS)
    movies = store.read(tables.MOVIES)
    rating_stats = ratings.groupBy("mid").agg(
        count("*").alias("ratings"),
        count_distinct("uid").alias("raters"),
        count_if(~is_finite("score")).alias("without_score"),
        count_if(isnull("ts")).alias("without_ts"),
    )
    catalog_stats = movies.groupBy("mid").agg(
        lit(1).alias("entries"),
        bool_or(coalesce("genres", lit("")) == "").alias("without_genres"),
    )
    tag_stats = (
        store.read(tables.USER_TAGS).groupBy("mid").agg(count("*").alias("tags"))
    )
    neighbor_stats = (
        store.read(tables.MOVIE_NEIGHBORS).groupBy("mid").agg(count("*").alias("lists"))
    )
    return (
        rating_stats.join(catalog_stats, "mid", "full")
        .join(tag_stats, "mid", "full")
        .join(neighbor_stats, "mid", "left")
    )


def _sum_or_zero(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))
