"""Incrementally merge an input file into a table, avoiding a full reload.

Only the incoming keys are read and upserted. The first merge starts from the existing table in `out`, falling back to
the one in `store`. Merges are idempotent and return the full merged table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from reelpick.operators.catalog import latest_entries
from reelpick.operators.ranking import first_per_group
from reelpick.operators.ratings import filter_finite_scores
from reelpick.plans.loading import MOVIE_FILE, RATING_FILE
from reelpick.plans.models import exclude_incomplete_saves
from reelpick.sources import tables
from reelpick.sources.lookups import build_key_filter
from reelpick.sources.store import Store

_RATING_KEY = ["uid", "mid"]

# Idempotency label for the overwrite that deduplicates a rating table by (uid, mid). A full reload resets it.
_LATEST_ONLY = "latest-only"


def merge_movies(delivery: Store, store: Store, out: Store) -> DataFrame:
    """Upsert movies from an input file.

    The `action` column records whether this merge 'inserted', 'updated' or 'kept' each movie. Movies are never deleted.
    """
    incoming = latest_entries(MOVIE_FILE.admit(delivery, out)).drop("line_no")
    if not out.was_written(tables.MOVIES):
        out.replace(tables.MOVIES, store.read(tables.MOVIES).distinct())
    existing = out.read(tables.MOVIES, build_key_filter(incoming, "mid")).select(
        "mid", lit("updated").alias("action")
    )
    changes = incoming.join(existing.distinct(), "mid", "left").fillna(
        {"action": "inserted"}
    )
    changes = out.upsert(tables.MERGED_MOVIES, changes)
    unchanged = out.read(tables.MOVIES).distinct().join(changes, "mid", "left_anti")
    return changes.unionByName(unchanged.withColumn("action", lit("kept")))


def merge_ratings(delivery: Store, store: Store, out: Store) -> DataFrame:
    """Upsert ratings from an input file, keeping only the latest rating with a valid score for each (uid, mid) pair.

    The `source` column records whether a rating came from this 'file' or from the 'store'.
    """
    incoming = (
        RATING_FILE.admit(delivery, out)
        .drop("line_no")
        .withColumn("source", lit("file"))
    )
    has_ratings_by_movie = out.was_written(tables.RATINGS_BY_MOVIE)
    null_line_no = lit(None).cast("bigint")
    existing = (out if out.was_written(tables.RATINGS) else store).read(tables.RATINGS)
    idempotent_out = out.once(_LATEST_ONLY)
    if not idempotent_out.was_applied(tables.RATINGS):
        idempotent_out.replace(
            tables.RATINGS, _merge_latest_ratings(existing, incoming.limit(0))
        )
    if has_ratings_by_movie and not idempotent_out.was_applied(tables.RATINGS_BY_MOVIE):
        idempotent_out.replace(
            tables.RATINGS_BY_MOVIE,
            out.read(tables.RATINGS).withColumn("line_no", null_line_no),
        )

    incoming_keys = incoming.select(*_RATING_KEY).distinct()
    matched = out.read(tables.RATINGS, build_key_filter(incoming, "uid")).join(
        incoming_keys, _RATING_KEY, "left_semi"
    )
    changes = out.upsert(
        tables.MERGED_RATINGS, _merge_latest_ratings(matched, incoming)
    )
    if has_ratings_by_movie:
        out.upsert(tables.RATINGS_BY_MOVIE, changes.withColumn("line_no", null_line_no))
    unchanged = out.read(tables.RATINGS).join(changes, _RATING_KEY, "left_anti")
    return changes.unionByName(unchanged.withColumn("source", lit("store")))


def consolidate(store: Store) -> None:
    """Compact each table that has upserts or appends into a single sorted folder to restore read performance.

    This is safe to run while streams write to the store, and should be run every few hundred micro-batches.
    """
    committed_store = exclude_incomplete_saves(store)
    for table in tables.WIDEST_BY_NAME.values():
        committed_store.rewrite(table)


def _merge_latest_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the latest rating per key, treating a null ts as oldest. Ties prefer the incoming row, then the higher score."""
    combined = (
        filter_finite_scores(existing)
        .withColumn("source", lit("store"))
        .unionByName(incoming)
    )
    return first_per_group(
        combined,
        _RATING_KEY,
        [desc_nulls_last("ts"), (col("source") == "file").desc(), desc("score")],
    )
