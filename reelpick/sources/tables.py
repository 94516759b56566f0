"""Schema, key and sort order of every table that a job reads or writes.

`uid` is a user id and `mid` a movie id; `ts` is in epoch seconds; `seq` is a message's sequence number in its topic.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition.

    Upserted rows replace all existing rows with the same `key`. Files are sorted by `order`, so a filter on the first
    sort column reads only the matching row groups; the remaining sort columns let a skewed value span many files.
    `repeats_lists` optimizes compression for tables whose consecutive rows often hold nearly identical long `recs`.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    repeats_lists: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def plus(self, columns: str, **overrides) -> "Table":
        """Return a copy with additional columns, which are not visible to readers of the base definition."""
        return replace(self, columns=f"{self.columns}, {columns}", **overrides)


MOVIE_TEXT_COLUMNS = (
    "title",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "lang",
    "genres",
    "actors",
    "director",
)
RECS_COLUMN = "recs array<struct<mid: bigint, score: double>>"

_MOVIE_SCHEMA = ", ".join(
    ["mid bigint", *(f"{column} string" for column in MOVIE_TEXT_COLUMNS)]
)
_RATING_SCHEMA = "uid bigint, mid bigint, score double, ts int"
_LINE_SCHEMA = "line_no bigint, line string"
_BY_USER = {"key": ("uid",), "order": ("uid",)}
_BY_MOVIE = {"key": ("mid",), "order": ("mid",)}

# Core tables. Rows of `movies` with the same mid are exact duplicates; ratings and tags may also contain duplicates.
GENRE_NAMES = Table("genre_names", "genre string")
MOVIES = Table("movies", _MOVIE_SCHEMA, **_BY_MOVIE)
RATINGS = Table("ratings", _RATING_SCHEMA, key=("uid", "mid"), order=("uid", "mid"))
USER_TAGS = Table("user_tags", "uid bigint, mid bigint, tag string, ts int")

# Raw deliveries, and the outputs of loading or merging them.
MOVIE_LINES = Table("movie_lines", _LINE_SCHEMA)
RATING_LINES = Table("rating_lines", _LINE_SCHEMA)
TAG_LINES = Table("tag_lines", _LINE_SCHEMA)
REJECTED_LINES = Table(
    "rejected_lines", f"source string, {_LINE_SCHEMA}, reason string"
)
REJECTED_MOVIE_LINES = replace(REJECTED_LINES, name="rejected_movie_lines")
REJECTED_RATING_LINES = replace(REJECTED_LINES, name="rejected_rating_lines")
REJECTED_TAG_LINES = replace(REJECTED_LINES, name="rejected_tag_lines")
MOVIE_RECORDS = MOVIES.plus(
    "line_no bigint", name="movie_records", order=("mid", "line_no")
)
RATINGS_BY_USER = RATINGS.plus("line_no bigint", order=("uid", "mid", "line_no"))
RATINGS_BY_MOVIE = RATINGS.plus(
    "line_no bigint", name="ratings_by_movie", order=("mid", "uid", "line_no")
)
TAGS_BY_USER = USER_TAGS.plus("line_no bigint", order=("uid", "mid", "line_no"))
TAGS_BY_MOVIE = USER_TAGS.plus(
    "line_no bigint", name="user_tags_by_movie", order=("mid", "uid", "line_no")
)
MERGED_MOVIES = MOVIES.plus("action string")
MERGED_RATINGS = RATINGS.plus("source string")
SEARCH_INDEX = MOVIES.plus("tags string, tag_set array<string>", name="search_index")
STORE_AUDIT = Table("store_audit", "problem string, n_bad bigint, n_checked bigint")
REBUILD_LOG = Table(
    "rebuild_log",
    "run int, inputs string, step int, stage string, table_name string, n_rows bigint",
)

# Statistics.
POPULARITY = Table("popularity", "mid bigint, count bigint, pos bigint", order=("pos",))
MONTHLY_COUNTS = Table(
    "monthly_counts",
    "yearmonth int, mid bigint, count bigint, added bigint",
    key=("yearmonth", "mid"),
    order=("yearmonth", "count", "mid"),
)
MEAN_SCORES = Table("mean_scores", "mid bigint, avg double")
GENRE_CHARTS = Table("genre_charts", f"genre string, {RECS_COLUMN}")
DAMPED_GENRE_CHARTS = replace(GENRE_CHARTS, name="damped_genre_charts")
CATALOG_GENRE_CHARTS = Table(
    "catalog_genre_charts",
    "genre string, pos int, mid bigint, score double, n_ratings bigint",
)
MONTHLY_CHARTS = Table(
    "monthly_charts",
    "yearmonth int, pos int, mid bigint, title string, count bigint, prev_count bigint",
)
AUDIENCES = Table("audiences", "mid bigint, n_ratings bigint, n_users bigint")

# Content similarity.
HASHED_GENRE_VECTORS = Table(
    "hashed_genre_vectors",
    "mid bigint, vector array<struct<bucket: int, tf: int, df: bigint, weight: double>>",
)
GENRE_VECTORS = Table(
    "genre_vectors",
    "mid bigint, vector array<struct<term: string, tf: int, df: bigint, weight: double>>",
)
GENRE_VOCABULARY = Table(
    "genre_vocabulary", "term string, df bigint, n_documents bigint"
)
HASH_COLLISIONS = Table(
    "hash_collisions", "bucket int, term string, df bigint, bucket_df bigint"
)
CONTENT_NEIGHBORS = Table(
    "content_neighbors", f"mid bigint, {RECS_COLUMN}", repeats_lists=True
)
GENRE_NEIGHBORS = Table("genre_neighbors", f"mid bigint, {RECS_COLUMN}")
TAG_NEIGHBORS = replace(GENRE_NEIGHBORS, name="tag_neighbors")
PLOT_NEIGHBORS = replace(GENRE_NEIGHBORS, name="plot_neighbors")
NEW_MOVIE_NEIGHBORS = replace(GENRE_NEIGHBORS, name="new_movie_neighbors")
HYBRID_NEIGHBORS = Table(
    "hybrid_neighbors",
    "mid bigint, pos int, rec_mid bigint, content_sim double, factor_sim double, score double",
)
CONTENT_USER_RECS = Table("content_user_recs", f"uid bigint, {RECS_COLUMN}")

# The latent-factor model, its recommendations and its evaluations.
USER_FACTORS = Table("user_factors", "uid bigint, features array<double>", **_BY_USER)
MOVIE_FACTORS = Table(
    "movie_factors", "mid bigint, features array<double>", **_BY_MOVIE
)
FITTED_USERS = USER_FACTORS.plus("n_ratings bigint")
FITTED_MOVIES = MOVIE_FACTORS.plus("n_ratings bigint")
MODEL_PARAMS = Table(
    "model_params", "rank int, iterations int, reg double, seed bigint"
)
USER_RECS = Table("user_recs", f"uid bigint, {RECS_COLUMN}")
MOVIE_NEIGHBORS = Table("movie_neighbors", f"mid bigint, {RECS_COLUMN}")
SERVING_RECS = Table(
    "serving_recs",
    "uid bigint, recs array<struct<mid: bigint, source: string, score: double>>",
)
PREDICTIONS = Table("predictions", "uid bigint, mid bigint, prediction double")
TRAINING_RATINGS = Table("training_ratings", _RATING_SCHEMA)
TEST_RATINGS = Table("test_ratings", _RATING_SCHEMA)
TUNING_RESULTS = Table(
    "tuning_results",
    "rank int, reg double, rmse double, n_train bigint, n_test bigint, n_scored bigint, best boolean",
)
CONVERGENCE = Table(
    "convergence", "iteration int, n_ratings bigint, rmse double, loss double"
)
MODEL_ERROR = Table("model_error", "n_ratings bigint, n_scored bigint, rmse double")
HOLDOUT_PREDICTIONS = Table(
    "holdout_predictions", "uid bigint, mid bigint, score double, prediction double"
)
HOLDOUT_ERROR = Table("holdout_error", "n_test bigint, n_scored bigint, rmse double")
BASELINE_ERRORS = Table("baseline_errors", f"predictor string, {HOLDOUT_ERROR.columns}")
HOLDOUT_PLACES = Table("holdout_places", "uid bigint, mid bigint, pos int")
HOLDOUT_HIT_RATE = Table(
    "holdout_hit_rate", "n_users bigint, n_hits bigint, hit_rate double"
)
HIT_RATES = Table(
    "hit_rates",
    "strategy string, n_users bigint, n_liked bigint, n_hits bigint, hit_rate double",
)
TRIAL_PREDICTIONS = Table(
    "trial_predictions",
    "seq bigint, uid bigint, mid bigint, score double, old_prediction double, new_prediction double",
)
PROMOTIONS = Table(
    "promotions", "n_test bigint, old_rmse double, new_rmse double, promoted boolean"
)
COVERAGE = Table(
    "coverage", "mid bigint, n_lists bigint, best_pos int, n_ratings bigint"
)
NEIGHBOR_DRIFT = Table(
    "neighbor_drift",
    "mid bigint, n_old bigint, n_new bigint, n_common bigint, jaccard double",
)

# Topics and streaming job tables.
APP_LOG = Table("app_log", "seq bigint, received_at timestamp_ntz, payload binary")
RATING_MESSAGES = Table(
    "rating_messages", "seq bigint, received_at timestamp_ntz, payload string"
)
FORWARDED_MESSAGES = RATING_MESSAGES.plus("msg_key string")
REJECTED_MESSAGES = Table(
    "rejected_messages", "seq bigint, payload string, reason string"
)
REJECTED_LOG_RECORDS = replace(REJECTED_MESSAGES, name="rejected_log_records")
REJECTED_LIVE_MESSAGES = replace(REJECTED_MESSAGES, name="rejected_live_messages")
RATING_EVENTS = Table("rating_events", f"seq bigint, {_RATING_SCHEMA}")
LOGGED_RATINGS = replace(
    RATING_EVENTS,
    name="logged_ratings",
    key=("uid", "mid", "score", "ts"),
    order=("ts",),
)
SEEN_MOVIES = Table(
    "seen_movies",
    "uid bigint, mids array<bigint>, n_movies bigint, n_ratings bigint",
    **_BY_USER,
)
RECENT_LISTS = Table(
    "recent_lists", "key string, items array<string>, times array<int>", order=("key",)
)
LATEST_RATINGS = Table(
    "latest_ratings",
    "uid bigint, recents array<struct<ts: int, mid: bigint, score: double>>",
    **_BY_USER,
)
LIVE_RECENTS = Table(
    "live_recents",
    "uid bigint, recents array<struct<seq: bigint, mid: bigint, score: double>>",
    **_BY_USER,
)
LIVE_NEIGHBORS = Table(
    "live_neighbors",
    "mid bigint, rec_mid bigint, score double, pos int",
    order=("mid", "pos"),
)
LIVE_SEEN = Table("live_seen", "uid bigint, mid bigint", order=("uid", "mid"))
SERVED_LISTS = Table("served_lists", f"uid bigint, seq bigint, {RECS_COLUMN}")
LIVE_RECS = Table(
    "live_recs",
    "uid bigint, seq bigint, recs array<struct<mid: bigint, score: double, n_high: int, n_low: int>>",
    **_BY_USER,
)
LIVE_CANDIDATES = Table(
    "live_candidates",
    "seq bigint, pos int, uid bigint, mid bigint, rec_mid bigint, score double",
)
REPLAYED_RECS = Table(
    "replayed_recs", "seq bigint, uid bigint, mid bigint, score double"
)
LIVE_UPTAKE = Table(
    "live_uptake", "pos int, n_offered bigint, n_rated bigint, n_liked bigint"
)
THROUGHPUT = Table(
    "throughput",
    "slot bigint, n_messages bigint, n_valid bigint, max_delay bigint",
    key=("slot",),
    order=("slot",),
)
STORED_TOTALS = Table(
    "stored_totals", "mid bigint, count bigint, n_scores bigint, total double"
)
LIVE_MOVIE_STATISTICS = Table(
    "live_movie_statistics",
    "mid bigint, count bigint, n_live bigint, avg double",
    **_BY_MOVIE,
)
GENRE_MEMBERS = Table("genre_members", "genre string, mid bigint", order=("mid",))
LIVE_GENRE_CHARTS = replace(GENRE_CHARTS, name="live_genre_charts")
DAILY_CHARTS = Table(
    "daily_charts", "day int, pos int, mid bigint, count bigint", key=("day",)
)
DAILY_MODEL_ERROR = Table(
    "daily_model_error",
    "day int, n_ratings bigint, n_scored bigint, rmse double, squared_error double",
    key=("day",),
)
MOST_RATED_LIVE = Table("most_rated_live", "mid bigint, count bigint, total bigint")

# When a table also has an extended definition, its name resolves to the base definition, which is declared first.
BY_NAME = {
    table.name: table
    for table in reversed(list(globals().values()))
    if isinstance(table, Table)
}

# Compaction must use these definitions to preserve the line numbers and the factors' rating counts.
WIDEST_BY_NAME = BY_NAME | {
    table.name: table
    for table in (RATINGS_BY_USER, TAGS_BY_USER, FITTED_USERS, FITTED_MOVIES)
}
