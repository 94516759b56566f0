"""Strict number parsing, deterministic pseudorandom numbers, and score validation and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, when, xxhash64

from reelpick.settings import SCORE_DECIMALS

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column | str) -> Column:
    """Return true unless the number is null, NaN or infinite. Never returns null. Spark sorts NaN above infinity."""
    return (F.abs(number) < float("inf")) & isnotnull(number)


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(F.abs(number) < float("inf"), number)


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking and threshold comparisons."""
    return F.round(score, SCORE_DECIMALS)


def hashed_fraction(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1] that is stable across task retries."""
    return xxhash64(lit(seed), *columns) / 2.0**64 + 0.5


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed and padded ASCII digits as `data_type`. Return null on invalid input or overflow."""
    return when(_matches_number(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double. Return null otherwise, even for 'NaN' or '4d', which a cast accepts."""
    return when(
        _matches_number(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def _matches_number(text: Column, number: str) -> Column:
    return text.rlike(rf"\A[\x00-\x20]*+{number}[\x00-\x20]*+\z")
