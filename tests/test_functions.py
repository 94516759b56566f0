import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelpick.functions import numbers, text, vectors


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a Column function on lists of values, one list per input column."""

    def run(column_fn, *columns):
        df = spark.createDataFrame(
            pa.table(list(columns), [f"c{i}" for i in range(len(columns))])
        )
        return df.select(column_fn(*map(col, df.columns))).toArrow()[0].to_pylist()

    return run


def test_trimming_strips_control_characters_but_preserves_unicode_whitespace(evaluate):
    texts = [" \t\x00a b\r\n", "\xa0a\x7f", "", " ", None]
    assert evaluate(text.trimmed, texts) == ["a b", "\xa0a\x7f", "", "", None]


def test_invalid_bytes_become_replacement_characters(evaluate):
    # Synthetic payloads with intentionally invalid UTF-8.
    payloads = [
        b"caf\xc3\xa9",
        b"a\xffb",
        b"\xe2\x82:",
        b"\xf0\x9f\x8e",
        b"\xc0\xaf",
        b"\xfe\xff",
    ]
    assert evaluate(text.decode_utf8, payloads) == [
        payload.decode(errors="replace") for payload in payloads
    ]


def test_genres_split_into_words_or_full_names(evaluate):
    genres = ["|Science Fiction | WAR||war", "A\xa0B", "", None]
    assert evaluate(text.genre_words, genres) == [
        ["science", "fiction", "war", "war"],
        ["a\xa0b"],
        [],
        None,
    ]
    assert evaluate(text.whole_genres, genres) == [
        ["science fiction", "war"],
        ["a\xa0b"],
        [],
        None,
    ]


def test_prose_words_extracts_unicode_alphanumeric_tokens(evaluate):
    assert evaluate(text.prose_words, ["L'ÉTÉ_2001: 東京, ½ ٣!"]) == [
        ["l", "été", "2001", "東京", "٣"]
    ]


def test_null_nan_and_infinity_are_not_finite(evaluate):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate(numbers.is_finite, values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(numbers.finite_or_null, values) == [
        0.0,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_dot_product_supports_any_dimension(evaluate):
    pairs = [
        np.random.default_rng(dim).normal(size=(2, dim))
        for dim in (0, 1, 49, 50, 51, 200)
    ]
    left, right = ([pair[side].tolist() for pair in pairs] for side in (0, 1))
    actual = evaluate(vectors.dot, [*left, None], [*right, [1.0]])
    assert actual == [*(pytest.approx(a @ b) for a, b in pairs), None]


def test_normalization_handles_extreme_magnitudes(evaluate):
    actual = evaluate(
        vectors.unit, [[3.0, 4.0], [3e300, 4e300], [3e-300, 4e-300], [0.0, 0.0]]
    )
    assert actual == [pytest.approx([0.6, 0.8])] * 3 + [None]
