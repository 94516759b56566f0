"""Brute-force reference implementations of computations that can't be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

TRIM_CHARS = "".join(map(chr, range(33)))
MARKER = "MOVIE_RATING_PREFIX:"


def finite(number) -> bool:
    return number is not None and math.isfinite(number)


def parse_integer(text: str, bits: int) -> int | None:
    match = re.fullmatch(r"[+-]?[0-9]+", text.strip(TRIM_CHARS))
    return (
        int(match[0])
        if match and -(2 ** (bits - 1)) <= int(match[0]) < 2 ** (bits - 1)
        else None
    )


def parse_decimal(text: str) -> float | None:
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(TRIM_CHARS)
    )
    return float(match[0]) if match and finite(float(match[0])) else None


def rating(message: str | None) -> tuple | None:
    uid, mid, score, ts, *_ = (message or "").split("|") + [""] * 3
    values = (
        parse_integer(uid, 64),
        parse_integer(mid, 64),
        parse_decimal(score),
        parse_integer(ts, 32),
    )
    return None if None in values else values


def parse_events(messages: list[tuple]) -> list[tuple]:
    """(seq, uid, mid, score, ts) of the valid messages, which start with their seq and end with their text."""
    return sorted((seq, *rating(text)) for seq, *_, text in messages if rating(text))


def filter_marked_records(log: list[tuple]) -> list[tuple]:
    texts = (
        (seq, (payload or b"").decode(errors="replace")) for seq, _, payload in log
    )
    return [(seq, text) for seq, text in texts if MARKER in text]


def extract_forwarded_messages(log: list[tuple]) -> list[tuple]:
    segments = (
        (seq, text.split(":")[1].strip(TRIM_CHARS))
        for seq, text in filter_marked_records(log)
    )
    return [(seq, segment) for seq, segment in segments if segment]


def build_similarity_lookup(rows: list[tuple]) -> dict[int, dict[int, float]]:
    return {
        mid: dict(rec for rec in recs if rec and rec[0] is not None and finite(rec[1]))
        for mid, recs in rows
    }


def compute_live_entries(
    events: list[tuple], similarities: dict, ratings: list[tuple]
) -> list[tuple]:
    """Return the final live recommendations as (uid, mid, score, seq) rows."""
    rated = {row[:2] for row in ratings}
    history_by_user = defaultdict(list)
    entries = []
    for seq, uid, mid, score, _ in reversed(events):
        history_by_user[uid].append((seq, mid, score))
    for uid, history in history_by_user.items():
        seq, latest_mid, _ = history[0]
        candidates = sorted(
            (-score, mid)
            for mid, score in similarities.get(latest_mid, {}).items()
            if (uid, mid) not in rated
        )
        for _, candidate in candidates[:20]:
            sims = similarities.get(candidate, {})
            if matches := [
                (sims[mid], score)
                for _, mid, score in history[:21]
                if sims.get(mid, 0) > 0.6
            ]:
                rating_signs = "".join(
                    "+" if score > 3 else "-" for _, score in matches
                )
                ratio = max(rating_signs.count("+"), 1) / (
                    1 + rating_signs.rstrip("+").count("+")
                )
                entries.append(
                    (
                        uid,
                        candidate,
                        float(np.prod(matches, axis=1).mean()) + math.log10(ratio),
                        seq,
                    )
                )
    return entries


def murmur3(data: bytes, state: int = 42) -> int:
    """Compute the signed 32-bit MurmurHash3 (x86 variant)."""

    def rotate_left(word: int, bits: int) -> int:
        word %= 2**32
        return (word << bits | word >> (32 - bits)) % 2**32

    for start in range(0, len(data), 4):
        state ^= (
            rotate_left(
                int.from_bytes(data[start : start + 4], "little") * 0xCC9E2D51, 15
            )
            * 0x1B873593
            % 2**32
        )
        if start + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 if state >= 2**31 else state


def tokenize_genres(movies: list[tuple]) -> dict[int, list[str]]:
    def tokenize(genres: str) -> list[str]:
        normalized = re.sub(r"[|\s]", " ", genres.lower(), flags=re.ASCII).rstrip(" ")
        return normalized.split(" ") if normalized or not genres else []

    return {row[0]: tokenize(row[7]) for row in movies if row[7] is not None}


def compute_hashed_tfidf(movies: list[tuple]) -> list[tuple]:
    """Return the hashed TF-IDF of each movie's genres as (mid, bucket, tf, df, weight) rows."""
    documents = tokenize_genres(movies).items()
    term_freqs = {
        mid: Counter(murmur3(token.encode()) % 25 for token in tokens)
        for mid, tokens in documents
    }
    doc_freqs = Counter(bucket for buckets in term_freqs.values() for bucket in buckets)
    return [
        (
            mid,
            bucket,
            tf,
            doc_freqs[bucket],
            tf * math.log((len(term_freqs) + 1) / (doc_freqs[bucket] + 1)),
        )
        for mid, buckets in term_freqs.items()
        for bucket, tf in buckets.items()
    ]


def filter_valid_factors(factors: list[tuple]) -> dict[int, np.ndarray]:
    return {
        key: np.array(vector)
        for key, vector, *_ in factors
        if len(vector) == 50 and all(map(finite, vector))
    }


def normalize_vectors(vectors: dict) -> dict[int, np.ndarray]:
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if np.any(vector)
    }


def best(
    queries: dict, movies: dict, k: int | None, threshold: float, excluded=frozenset()
) -> dict[int, list[tuple]]:
    """Return each query's top-k (mid, dot product) pairs scoring above `threshold`. A list may be empty."""
    top_k = {}
    for key, query in queries.items():
        scores = (
            (mid, float(query @ vector))
            for mid, vector in movies.items()
            if (key, mid) not in excluded
        )
        candidates = (entry for entry in scores if round(entry[1], 9) > threshold)
        top_k[key] = sorted(
            candidates, key=lambda entry: (-round(entry[1], 9), entry[0])
        )[:k]
    return top_k


def neighbors(
    vectors: dict, k: int | None = None, threshold: float = 0.6
) -> dict[int, list[tuple]]:
    return best(
        vectors | normalize_vectors(vectors),
        normalize_vectors(vectors),
        k,
        threshold,
        {(mid, mid) for mid in vectors},
    )


def flatten_lists(lists: dict) -> list[tuple]:
    return [(key, *entry) for key, entries in lists.items() for entry in entries]


def solve(
    ratings: list[tuple], fixed_factors: dict, reg: float = 0.01
) -> dict[int, np.ndarray]:
    """Fit each id's factors by ridge regression on (id, fixed_id, score) rows, holding `fixed_factors` constant."""
    rows_by_id = defaultdict(list)
    for entity_id, fixed_id, score in ratings:
        rows_by_id[entity_id].append([*fixed_factors[fixed_id], score])
    factors = {}
    for entity_id, rows in rows_by_id.items():
        design = np.array(rows)[:, :-1]
        target = np.array(rows)[:, -1]
        penalty = reg * len(target) * np.eye(design.shape[1])
        factors[entity_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ target
        )
    return factors


def fit_als(
    ratings: list[tuple], movie_factors: dict, iterations: int = 5, reg: float = 0.01
) -> tuple[dict, dict]:
    """Fit ALS on (uid, mid, score) rows, starting from `movie_factors`, and return the user and movie factors."""
    for _ in range(iterations):
        user_factors = solve(ratings, movie_factors, reg)
        movie_factors = solve(
            [(mid, uid, score) for uid, mid, score in ratings], user_factors, reg
        )
    return user_factors, movie_factors


def rmse(ratings: list[tuple], user_factors: dict, movie_factors: dict) -> float:
    return math.sqrt(
        np.mean(
            [
                (score - user_factors[uid] @ movie_factors[mid]) ** 2
                for uid, mid, score in ratings
            ]
        )
    )


def loss(
    ratings: list[tuple], user_factors: dict, movie_factors: dict, reg: float = 0.01
) -> float:
    penalty = sum(
        user_factors[uid] @ user_factors[uid] + movie_factors[mid] @ movie_factors[mid]
        for uid, mid, _ in ratings
    )
    return len(ratings) * rmse(ratings, user_factors, movie_factors) ** 2 + reg * float(
        penalty
    )


def movie_mean_rmse(ratings: list[tuple]) -> float:
    scores_by_movie = defaultdict(list)
    for _, mid, score in ratings:
        scores_by_movie[mid].append(score)
    return math.sqrt(
        sum(len(scores) * np.var(scores) for scores in scores_by_movie.values())
        / len(ratings)
    )
