"""Trimming, splitting and tokenizing text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    expr,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    split,
    transform,
)

# Space and all control characters below it. Spark's built-in `trim` removes only spaces.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020. Non-breaking spaces are preserved."""
    return btrim(text, lit(TRIM_CHARS))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def split_fields(line: str, separator: str, num_fields: int) -> Column:
    """Split a line into `num_fields` unquoted fields plus the unsplit remainder. Trailing empty fields are dropped."""
    return split(
        expr(f"trim(TRAILING '{separator}' FROM {line})"),
        re.escape(separator),
        num_fields + 1,
    )


def genre_words(genres: Column | str) -> Column:
    """Split genres into lowercase words, keeping duplicates: 'Science fiction|War' yields three."""
    return array_remove(split(lower(genres), r"[|\s]"), "")


def whole_genres(genres: Column | str) -> Column:
    """Split genres into distinct lowercase names: 'Science fiction|War' yields two."""
    names = transform(split(lower(genres), r"\|"), trimmed)
    return array_distinct(array_remove(names, ""))


def prose_words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)
