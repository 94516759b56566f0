"""Live recommendation scoring, implemented as joins over many ratings at once. Shared by batch and streaming jobs.

For each rating, the candidates are the unseen movies most similar to the rated one. Each candidate is then scored by
its hits, which are the user's recent ratings of movies similar to it:

    mean(similarity * rating) + log10(number of liked hits) - log10(penalty for the other hits)
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    arrays_overlap,
    avg,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log10,
    log2,
    map_from_arrays,
    max_by,
    posexplode,
    sequence,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelpick.functions.numbers import round_score, is_finite
from reelpick.functions.vectors import sparse_dot
from reelpick.operators.hit_totals import LIST_COLUMNS, TOTALS_SCHEMA, total_hits
from reelpick.operators.pair_joins import NUMBERS_PER_BLOCK, join_users_and_movies
from reelpick.operators.ranking import (
    score_order,
    collect_ranked,
    top_per_group,
    explode_ranked,
    attach_recs,
)
from reelpick.operators.search.index import MovieIndex
from reelpick.operators.skew import (
    broadcast_if_small,
    hash_bucket,
    find_hot_keys,
    join_skewed_with_aggregate,
)
from reelpick.session import get_parallelism
from reelpick.settings import (
    LIKE_THRESHOLD,
    LIST_LENGTH,
    MAX_RECENT_RATINGS,
    SIMILARITY_THRESHOLD,
)
from reelpick.sources.lookups import build_key_filter
from reelpick.sources.scratch import materialize
from reelpick.sources.store import RowFilter, all_rows

# The ages of a candidate's liked hits are stored in a 64-bit bitmask.
MAX_RECENTS = 63

# Each neighbor list is replicated to at least this many tasks, which split the events with its movie as a candidate.
MIN_LIST_COPIES = 4

_FIRST_TIER = 6


@dataclass(frozen=True)
class ScoringRule:
    """How many recent ratings and candidates to use, and how to penalize hits that weren't liked.

    With 'count', the penalty is the number of non-liked hits. With 'positional', it is one plus the number of liked
    hits newer than the oldest non-liked hit. If every hit is liked, it is 1 in both modes.
    """

    recents: int = MAX_RECENT_RATINGS
    candidates: int = LIST_LENGTH
    penalty: Literal["positional", "count"] = "positional"

    def __post_init__(self):
        if (
            not 1 <= self.recents <= MAX_RECENTS
            or self.candidates < 1
            or self.penalty not in ("positional", "count")
        ):
            raise ValueError(f"not a valid rule: {self}")


@dataclass(frozen=True)
class LookupLimits:
    """Size thresholds at which `PrecomputedSimilarity` switches strategy. They don't affect its results."""

    # Up to this many events, exploding to one row per movie pair is cheaper than the extra steps that avoid it.
    few_events: int = 10_000
    # Limits for array-based processing: seen movies plus requests per user, and entries per neighbor list.
    user_rows: int = 2_000
    list_entries: int = 512
    # Entries in one task's lookup table. Each entry holds two values.
    block_entries: int = NUMBERS_PER_BLOCK // 2


class SimilarityProvider(Protocol):
    """Interface for the movie similarity lookups used by live scoring."""

    def on_offer(self, requests: DataFrame) -> RowFilter:
        """Return a filter on `mid` that keeps at least the movies that `candidates` could return for the requests."""

    def candidates(self, requests: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        """Add the `k` most similar movies not in `seen`, as `rec_mids` and `scores`, to rows with a `uid` and a `mid`.

        Rows without candidates may be dropped.
        """

    def hits(self, events: DataFrame, proposals: DataFrame) -> DataFrame:
        """Aggregate each event's hits, as in `_aggregate_hits`, for its request's `rec_mids` in `proposals`."""


@dataclass(frozen=True)
class PrecomputedSimilarity:
    """Looks up similarities in a table built by `flatten_neighbors`.

    If `selective` is set, the table is prefiltered to the required lists, which is faster when a batch needs few.
    """

    neighbors: DataFrame
    selective: bool = False
    limits: LookupLimits = LookupLimits()

    def on_offer(self, requests: DataFrame) -> RowFilter:
        if not self.selective:
            return all_rows
        return build_key_filter(
            self._lists_of(requests).select(col("rec_mid").alias("mid")), "mid"
        )

    def candidates(self, requests: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        if requests.count() <= self.limits.few_events:
            return self._candidates_by_rows(requests, seen, k)
        # Nearly all users' seen movies fit in an array, so subtract them from the top neighbors without exploding.
        requests = materialize(requests)
        max_rows = self.limits.user_rows
        hot_users = materialize(
            find_hot_keys(
                seen.select("uid").union(requests.select("uid")), "uid", max_rows
            )
        )
        hot_users = broadcast_if_small(hot_users)
        # collect_set ignores duplicates, so Spark skips the shuffle that would only deduplicate the pairs.
        histories = (
            seen.join(hot_users, "uid", "left_anti")
            .groupBy("uid")
            .agg(collect_set("mid").alias("seen"))
        )
        top_neighbors = _unzip_recs(
            collect_ranked(
                self._lists_of(requests).filter(col("pos") <= k + max_rows),
                ["mid"],
                _rec_fields(),
            )
        )
        joined = join_users_and_movies(
            requests.join(hot_users, "uid", "left_anti"),
            materialize(histories),
            top_neighbors,
            "left",
        )
        unseen = F.slice(array_except("rec_mids", coalesce("seen", array())), 1, k)
        scores = transform("unseen", lambda mid: _lookup_score(mid, "rec_mids"))
        candidates = joined.withColumn("unseen", unseen).withColumn("scores", scores)
        candidates = candidates.select(
            *requests.columns, col("unseen").alias("rec_mids"), "scores"
        )
        if hot_users.isEmpty():
            return candidates
        hot_requests = requests.join(hot_users, "uid", "left_semi")
        hot_seen = seen.join(hot_users, "uid", "left_semi")
        hot_pairs = hot_requests.select("uid", "mid").distinct()
        hot_candidates = replace(self, selective=True)._candidates_by_rows(
            hot_pairs, hot_seen, k
        )
        return candidates.unionByName(
            join_skewed_with_aggregate(hot_requests, hot_candidates, ["uid", "mid"])
        )

    def hits(self, events: DataFrame, proposals: DataFrame) -> DataFrame:
        if events.count() <= self.limits.few_events:
            neighbors = self._lists_of(
                proposals.select(explode("rec_mids").alias("mid"))
            )
            return _hits_by_rows(_explode_proposals(events, proposals), neighbors)
        neighbors = self.neighbors.filter(col("score") > SIMILARITY_THRESHOLD)
        hot_mids = broadcast_if_small(
            materialize(find_hot_keys(neighbors, "mid", self.limits.list_entries))
        )
        short_lists = neighbors.join(hot_mids, "mid", "left_anti")
        n_blocks = max(1, math.ceil(short_lists.count() / self.limits.block_entries))
        totals = _hits_by_arrays(
            _join_proposals(events, proposals),
            _unzip_recs(collect_ranked(short_lists, ["mid"], _rec_fields())),
            n_blocks,
        )
        if hot_mids.isEmpty():
            return totals
        hot_candidates = _explode_proposals(events, proposals).join(
            hot_mids.toDF("rec_mid", "parts"), "rec_mid", "left_semi"
        )
        return totals.unionByName(
            _hits_by_rows(hot_candidates, neighbors.join(hot_mids, "mid", "left_semi"))
        )

    def _candidates_by_rows(
        self, requests: DataFrame, seen: DataFrame, k: int
    ) -> DataFrame:
        # A user who has seen n movies needs at most the first k + n entries of a neighbor list.
        n_seen = seen.groupBy("uid").agg(count("*").alias("n_seen"))
        max_pos = k + zeroifnull("n_seen")
        tiers = explode(sequence(lit(_FIRST_TIER), _position_tier(max_pos)))
        neighbors = (
            self._lists_of(requests)
            .withColumn("tier", _position_tier(col("pos")))
            .withColumnRenamed("pos", "listed")
        )
        candidates = (
            join_skewed_with_aggregate(requests, n_seen, "uid", "left")
            .withColumn("tier", tiers)
            .join(neighbors, ["mid", "tier"])
        )
        candidates = candidates.filter(col("listed") <= max_pos).select(
            *requests.columns, "rec_mid", "score", "listed"
        )
        unseen = candidates.join(
            seen.withColumnRenamed("mid", "rec_mid"), ["uid", "rec_mid"], "left_anti"
        )
        return _unzip_recs(
            collect_ranked(
                top_per_group(unseen, requests.columns, ["listed"], k),
                requests.columns,
                _rec_fields(),
            )
        )

    def _lists_of(self, movies: DataFrame) -> DataFrame:
        return (
            build_key_filter(movies, "mid")(self.neighbors)
            if self.selective
            else self.neighbors
        )


class VectorSimilarity:
    """Computes cosine similarity of `Corpus.unit_vectors` on demand, since a precomputed table grows quadratically."""

    def __init__(self, vectors: DataFrame):
        self._vectors = vectors
        self._index = MovieIndex(vectors)

    def on_offer(self, requests: DataFrame) -> RowFilter:
        return all_rows

    def candidates(self, requests: DataFrame, seen: DataFrame, k: int) -> DataFrame:
        """See `SimilarityProvider.candidates`. Expects one request per user."""
        queries = requests.join(self._vectors, "mid").select(
            col("uid").alias("id"), "terms", "weights"
        )
        exclude = seen.unionByName(requests.select("uid", "mid")).withColumnRenamed(
            "uid", "id"
        )
        recs = self._index.best(
            queries, k, SIMILARITY_THRESHOLD, exclude
        ).withColumnRenamed("id", "uid")
        return _unzip_recs(requests.join(recs, "uid"))

    def hits(self, events: DataFrame, proposals: DataFrame) -> DataFrame:
        pairs = _explode_recents(_explode_proposals(events, proposals))
        vectors = self._vectors.select(
            "mid", "terms", map_from_arrays("terms", "weights")
        )
        joined = pairs.join(
            vectors.toDF("rec_mid", "rec_terms", "rec_vector"), "rec_mid"
        ).join(vectors.toDF("rated_mid", "rated_terms", "rated_vector"), "rated_mid")
        related = joined.filter(
            (col("rec_mid") != col("rated_mid"))
            & arrays_overlap("rec_terms", "rated_terms")
        )
        similarity = round_score(sparse_dot("rec_vector", "rated_vector"))
        return _aggregate_hits(
            related.select(*pairs.columns, similarity.alias("similarity"))
        )


def flatten_neighbors(lists: DataFrame) -> DataFrame:
    """Explode neighbor lists to (mid, rec_mid, score, pos), keeping the last valid entry for duplicates in a list.

    The lists are range-partitioned by mid before exploding, so one shuffle covers grouping, ranking and a sorted write.
    """
    entries = explode_ranked(
        lists.repartitionByRange(get_parallelism(lists.sparkSession), "mid"), "mid"
    )
    valid = entries.filter(isnotnull("rec_mid") & is_finite("score"))
    deduplicated = valid.groupBy("mid", "rec_mid").agg(
        max_by("score", "pos").alias("score")
    )
    return top_per_group(deduplicated, ["mid"], [desc("score"), "rec_mid"], None)


def explode_candidates(candidates: DataFrame) -> DataFrame:
    """Explode the output of `SimilarityProvider.candidates` to one row per candidate, with pos, rec_mid and score."""
    request_cols = candidates.drop("rec_mids", "scores").columns
    entries = candidates.select(
        *request_cols, posexplode(map_from_arrays("rec_mids", "scores"))
    )
    return entries.toDF(*request_cols, "pos", "rec_mid", "score").withColumn(
        "pos", col("pos") + 1
    )


def score_candidates(
    events: DataFrame,
    request_cols: Sequence[str],
    seen: DataFrame,
    similarity: SimilarityProvider,
    rule: ScoringRule,
) -> DataFrame:
    """Replace each event's `recents` with a row of (rec_mid, score, n_high, n_low) for every candidate with a hit.

    An event has a `uid` and the `mid` just rated. Candidates are generated once per distinct value of `request_cols`,
    which must include both. The events are read several times, so they should be materialized.
    """
    candidates = similarity.candidates(
        events.select(*request_cols).distinct(), seen, rule.candidates
    )
    totals = similarity.hits(
        events, materialize(candidates.select(*request_cols, "rec_mids"))
    )
    event_cols = events.drop("recents").columns
    score = (
        col("mean")
        + log10(greatest("n_high", lit(1)))
        - log10(greatest(_penalty(rule), lit(1)))
    )
    return totals.select(
        *event_cols, "rec_mid", score.alias("score"), "n_high", "n_low"
    )


def build_live_recommendations(
    users: DataFrame, seen: DataFrame, similarity: SimilarityProvider, rule: ScoringRule
) -> DataFrame:
    """Add ranked, possibly empty `recs` to rows of (uid, recents). Candidates come from the latest rating."""
    request_cols = ["uid", "mid"]
    scores = score_candidates(
        users.withColumn("mid", col("recents")[0]["mid"]),
        request_cols,
        seen,
        similarity,
        rule,
    )
    # Partition by uid only, so the ranking, the aggregation and the join share one shuffle.
    ranked = top_per_group(scores, ["uid"], score_order("rec_mid"), None)
    recs = collect_ranked(
        ranked, ["uid"], [col("rec_mid").alias("mid"), "score", "n_high", "n_low"]
    )
    return attach_recs(users, recs, "uid")


def _rec_fields() -> list[Column]:
    return [col("rec_mid").alias("mid"), col("score")]


def _unzip_recs(df: DataFrame) -> DataFrame:
    """Split `recs` into `rec_mids` and `scores`, which take half the space and can be pruned independently."""
    return df.withColumns(
        {"rec_mids": col("recs.mid"), "scores": col("recs.score")}
    ).drop("recs")


def _lookup_score(mid: Column, mids_col: str) -> Column:
    return element_at("scores", array_position(mids_col, mid).cast("int"))


def _join_proposals(events: DataFrame, proposals: DataFrame) -> DataFrame:
    return events.join(proposals.hint("merge"), proposals.drop("rec_mids").columns)


def _explode_proposals(events: DataFrame, proposals: DataFrame) -> DataFrame:
    return _join_proposals(events, proposals).select(
        *events.columns, explode("rec_mids").alias("rec_mid")
    )


def _explode_recents(candidates: DataFrame) -> DataFrame:
    pairs = candidates.select(
        *candidates.drop("recents").columns,
        posexplode("recents").alias("age", "recent"),
    )
    return pairs.withColumns(
        {"rated_mid": col("recent.mid"), "rating": col("recent.score")}
    ).drop("recent")


def _aggregate_hits(pairs: DataFrame) -> DataFrame:
    """Aggregate each candidate's hits for scoring, given `_explode_recents` rows with a `similarity` column."""
    hits = pairs.filter(col("similarity") > SIMILARITY_THRESHOLD)
    is_liked = col("rating") > LIKE_THRESHOLD
    return hits.groupBy(
        hits.drop("age", "rated_mid", "rating", "similarity").columns
    ).agg(
        avg(col("similarity") * col("rating")).alias("mean"),
        count_if(is_liked).cast("int").alias("n_high"),
        count_if(~is_liked).cast("int").alias("n_low"),
        bit_or(when(is_liked, expr("shiftleft(1L, age)"))).alias("high_ages"),
        F.max(when(~is_liked, col("age"))).alias("oldest_low"),
    )


def _hits_by_rows(candidates: DataFrame, neighbors: DataFrame) -> DataFrame:
    similarities = neighbors.select("mid", "rec_mid", "score").toDF(
        "rec_mid", "rated_mid", "similarity"
    )
    return _aggregate_hits(
        _explode_recents(candidates).join(similarities, ["rec_mid", "rated_mid"])
    )


def _hits_by_arrays(
    events: DataFrame, neighbors: DataFrame, n_blocks: int
) -> DataFrame:
    """Aggregate hits as in `_aggregate_hits`, without exploding to one row per candidate and recent rating.

    The neighbor lists, already filtered by similarity, are hash-partitioned into blocks. Each event is sent once to
    every block that holds one of its `rec_mids` and is scored there, with no sort and no further shuffle.
    """
    event_cols = events.drop("recents", "rec_mids").columns
    n_replicas = max(
        MIN_LIST_COPIES,
        math.ceil(events.sparkSession.sparkContext.defaultParallelism / n_blocks),
    )
    block_ids = array_distinct(
        transform("rec_mids", lambda mid: hash_bucket([mid], n_blocks))
    )
    tiled_events = events.withColumn("block", explode(block_ids)).select(
        (col("block") * n_replicas + hash_bucket(event_cols, n_replicas)).alias("tile"),
        *event_cols,
        col("recents.mid").alias("rated"),
        col("recents.score").alias("ratings"),
        F.filter(
            "rec_mids", lambda mid: hash_bucket([mid], n_blocks) == col("block")
        ).alias("rec_mid"),
    )
    first_tile = hash_bucket(["mid"], n_blocks) * n_replicas
    neighbors = neighbors.withColumn(
        "tile", explode(sequence(first_tile, first_tile + (n_replicas - 1)))
    )
    tiled_events, neighbors = (
        df.repartitionById(n_blocks * n_replicas, "tile")
        for df in (tiled_events, neighbors)
    )
    neighbors = neighbors.withColumnRenamed("mid", "rec_mid").hint("shuffle_hash")
    joined = tiled_events.withColumn("rec_mid", explode("rec_mid")).join(
        neighbors, ["tile", "rec_mid"]
    )
    passthrough = joined.select(*event_cols, "rec_mid")
    schema = StructType([*passthrough.schema, *StructType.fromDDL(TOTALS_SCHEMA)])
    return joined.select(*passthrough.columns, *LIST_COLUMNS).mapInArrow(
        total_hits, schema
    )


def _position_tier(position: Column) -> Column:
    """Bucket list positions into tiers that double in size, so a join can fetch only a prefix of the list."""
    return greatest(ceil(log2(position)).cast("int"), lit(_FIRST_TIER))


def _penalty(rule: ScoringRule) -> Column:
    if rule.penalty == "count":
        return col("n_low")
    return expr("1 + bit_count(high_ages & (shiftleft(1L, oldest_low) - 1))")
