"""DuckDB subqueries shared across the query modules."""

MOVIE_TEXT_COLUMNS = (
    "title, descri, timelong, issue, shoot, lang, genres, actors, director"
)


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def utc_date_key(epoch_seconds: str, date_format: str) -> str:
    return f"strftime(make_timestamp({epoch_seconds}::BIGINT * 1000000), '{date_format}')::INT"


def top_k_per_group(table: str, partition_by: str, order_by: str, k: int) -> str:
    """Build a subquery that selects the top `k` rows per group, with their rank as `pos`."""
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"(SELECT *, {rank_expr}::INT AS pos FROM {table} QUALIFY pos <= {k})"


def _split_fields(table: str, column: str, separator: str) -> str:
    fields = f"string_split(rtrim({column}, '{separator}'), '{separator}')"
    return (
        f"(SELECT *, list_transform({fields}, lambda x: {trim('x')}) AS f FROM {table})"
    )


def _parse_integer(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def _parse_decimal(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_ratings(table: str, column: str, separator: str) -> str:
    return f"""(
        SELECT *, {_parse_integer("f[1]", "BIGINT")} AS uid, {_parse_integer("f[2]", "BIGINT")} AS mid,
               {_parse_decimal("f[3]")} AS score, {_parse_integer("f[4]", "INT")} AS ts,
               CASE WHEN f[4] IS NULL THEN 'fields' WHEN uid IS NULL OR mid IS NULL THEN 'id'
                    WHEN score IS NULL THEN 'score' WHEN ts IS NULL THEN 'ts' END AS reason
        FROM {_split_fields(table, column, separator)})"""


def parse_events(messages: str) -> str:
    return f"(SELECT seq, uid, mid, score, ts FROM {parse_ratings(messages, 'payload', '|')} WHERE reason IS NULL)"


PARSED_MOVIE_LINES = f"""(
    SELECT line_no, line, {_parse_integer("f[1]", "BIGINT")} AS mid, f[2] AS title, f[3] AS descri, f[4] AS timelong,
           f[5] AS issue, f[6] AS shoot, f[7] AS lang, f[8] AS genres, f[9] AS actors, f[10] AS director,
           CASE WHEN len(f) < 10 THEN 'fields' WHEN mid IS NULL THEN 'id' END AS reason
    FROM {_split_fields("movie_lines", "line", "^")})"""
PARSED_RATING_LINES = parse_ratings("rating_lines", "line", ",")
PARSED_TAG_LINES = f"""(
    SELECT line_no, line, {_parse_integer("f[1]", "BIGINT")} AS uid, {_parse_integer("f[2]", "BIGINT")} AS mid, f[3] AS tag,
           {_parse_integer("f[4]", "INT")} AS ts,
           CASE WHEN len(f) < 4 THEN 'fields' WHEN uid IS NULL OR mid IS NULL THEN 'id'
                WHEN ts IS NULL THEN 'ts' END AS reason
    FROM {_split_fields("tag_lines", "line", ",")})"""

DELIVERED_MOVIES = f"""(
    SELECT mid, {MOVIE_TEXT_COLUMNS} FROM {PARSED_MOVIE_LINES} WHERE reason IS NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY mid))"""
DELIVERED_RATINGS = f"(SELECT line_no, uid, mid, score, ts FROM {PARSED_RATING_LINES} WHERE reason IS NULL)"
DELIVERED_TAGS = (
    f"(SELECT line_no, uid, mid, tag, ts FROM {PARSED_TAG_LINES} WHERE reason IS NULL)"
)

EVENTS = parse_events("rating_messages")
CATALOG = "(SELECT DISTINCT * FROM movies)"
SCORED_RATINGS = "(SELECT * FROM ratings WHERE isfinite(score))"
RATINGS_AND_EVENTS = f"(SELECT uid, mid, score, ts FROM ratings UNION ALL SELECT uid, mid, score, ts FROM {EVENTS})"

_VALID_FACTORS_CONDITION = (
    "len(features) = 50 AND len(list_filter(features, lambda x: isfinite(x))) = 50"
)
VALID_USER_FACTORS = f"(SELECT * FROM user_factors WHERE {_VALID_FACTORS_CONDITION})"
VALID_MOVIE_FACTORS = f"(SELECT * FROM movie_factors WHERE {_VALID_FACTORS_CONDITION})"


def dot(left: str, right: str) -> str:
    return f"list_sum(list_transform(list_zip({left}.features, {right}.features), lambda p: p[1] * p[2]))"


FACTOR_PAIRS = f"""(
    WITH sized AS MATERIALIZED (SELECT *, sqrt({dot("m", "m")}) AS length FROM {VALID_MOVIE_FACTORS} m)
    SELECT a.mid, b.mid AS rec_mid, {dot("a", "b")} / (a.length * b.length) AS score
    FROM sized a JOIN sized b ON a.mid <> b.mid
    WHERE a.length > 0 AND b.length > 0 AND round(score, 9) > 0.6)"""

NEIGHBOR_PAIRS = """(
    SELECT mid, rec.mid AS rec_mid, arg_max(rec.score, place) AS score
    FROM (SELECT mid, unnest(recs) AS rec, generate_subscripts(recs, 1) AS place FROM movie_neighbors)
    WHERE rec.mid IS NOT NULL AND isfinite(rec.score) GROUP BY 1, 2)"""


def mean_scores(ratings: str) -> str:
    return f"(SELECT mid, avg(score) AS score, count(*) AS n_ratings FROM {ratings} WHERE isfinite(score) GROUP BY mid)"


def genre_charts(movies: str, ratings: str) -> str:
    genre_matches = f"""(
        SELECT genre, mid, title, score
        FROM {movies} JOIN {mean_scores(ratings)} USING (mid)
        JOIN genre_names ON contains(lower(genres), lower(genre)))"""
    return top_k_per_group(genre_matches, "genre", "round(score, 9) DESC, mid", 10)


def latest_ratings(ratings: str) -> str:
    valid_ratings = (
        f"(SELECT * FROM {ratings} WHERE isfinite(score) AND ts IS NOT NULL)"
    )
    return top_k_per_group(valid_ratings, "uid", "ts DESC, mid DESC, score DESC", 21)


def term_counts(documents: str, terms: str) -> str:
    occurrences = f"(SELECT mid, unnest({terms}) AS term FROM {documents})"
    return f"(SELECT mid, term, count(*)::INT AS tf FROM {occurrences} WHERE term <> '' GROUP BY mid, term)"


def tfidf_weights(counts: str, corpus: str, n_documents: str) -> str:
    return f"""(
        SELECT mid, term, tf, coalesce(known, 0) AS df, tf * ln((({n_documents}) + 1) / (df + 1)) AS weight
        FROM {counts} LEFT JOIN (SELECT term, count(*) AS known FROM {corpus} GROUP BY term) USING (term))"""


def normalize_weights(weights: str, id_col: str = "mid") -> str:
    l2_norm = f"sqrt(sum(weight * weight) OVER (PARTITION BY {id_col}))"
    return f"(SELECT {id_col}, term, weight / {l2_norm} AS weight FROM (SELECT * FROM {weights} WHERE weight > 0))"


def similar_pairs(left_weights: str, right_weights: str) -> str:
    return f"""(
        SELECT a.mid, b.mid AS rec_mid, sum(a.weight * b.weight) AS score
        FROM {normalize_weights(left_weights)} a JOIN {normalize_weights(right_weights)} b ON a.term = b.term AND a.mid <> b.mid
        GROUP BY 1, 2 HAVING round(score, 9) > 0.6)"""


GENRE_TOKENS = r"regexp_split_to_array(lower(genres), '[|\s\x0B]')"
GENRE_COUNTS = term_counts(CATALOG, GENRE_TOKENS)
GENRE_DOCUMENT_COUNT = f"SELECT count(genres) FROM {CATALOG}"
GENRE_WEIGHTS = tfidf_weights(GENRE_COUNTS, GENRE_COUNTS, GENRE_DOCUMENT_COUNT)
GENRE_PAIRS = similar_pairs(GENRE_WEIGHTS, GENRE_WEIGHTS)
