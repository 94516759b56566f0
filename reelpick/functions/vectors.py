"""Row-wise vector arithmetic. See `operators.search` for many-to-many search."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exists,
    forall,
    hypot,
    lit,
    map_values,
    map_zip_with,
    size,
    transform,
    when,
    zip_with,
)

from reelpick.functions.numbers import is_finite


def is_valid_vector(vector: Column | str, length: int) -> Column:
    """Return true for an array of exactly `length` finite numbers."""
    return (size(vector) == length) & forall(vector, is_finite)


def is_nonzero(vector: Column | str) -> Column:
    return exists(vector, lambda component: component != 0)


def dot(left: Column | str, right: Column | str) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def sparse_dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two term-to-weight maps."""
    products = map_zip_with(left, right, lambda _, a, b: coalesce(a * b, lit(0.0)))
    return _array_sum(map_values(products))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm, using `hypot` to avoid overflow and underflow from squaring."""
    return aggregate(vector, lit(0.0), _accumulate_norm)


def unit(vector: Column | str) -> Column:
    """L2-normalize a vector (null if all zeros). The dot product of two unit vectors is their cosine similarity."""

    def normalize(length: Column) -> Column:
        return when(length > 0, transform(vector, lambda component: component / length))

    return aggregate(vector, lit(0.0), _accumulate_norm, normalize)


def _accumulate_norm(length: Column, component: Column) -> Column:
    return hypot(length, component)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
