"""Data skew helpers that spread a hot key, such as a shared guest account or a popular movie, across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_PAGE = 100_000
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if within `MAX_BROADCAST_ROWS`. Assumes a few numeric columns per row."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_skewed_with_aggregate(
    skewed_df: DataFrame,
    aggregate_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df` with an aggregate that was grouped by the join key.

    Adaptive query execution (AQE) only splits a skewed partition when both sides read directly from a shuffle. The
    aggregate would reuse its own partitioning and prevent this, so it is rebalanced, which shuffles one row per key.
    """
    return skewed_df.join(aggregate_df.hint("rebalance"), on, how)


def find_hot_keys(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return (key, parts) for each key with more than `max_rows` rows, where `parts` is the number of splits needed."""
    counts = df.groupBy(key).count().filter(col("count") > max_rows)
    return counts.select(key, ceil(col("count") / max_rows).alias("parts"))


def hash_bucket(columns: Sequence[Column | str], n_buckets: Column | int) -> Column:
    """Hash `columns` to a bucket in [0, n_buckets). The result is deterministic, so task retries are safe."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def explode_range(
    df: DataFrame, end_col: str, output_col: str, page_size: int = ROWS_PER_PAGE
) -> DataFrame:
    """Repeat each row with `output_col` from 1 to `end_col`, which must be positive. Large ranges are split across tasks."""
    small_ranges = df.filter(col(end_col) <= page_size).withColumn(
        "page", lit(1).cast("bigint")
    )
    page_starts = explode(sequence(lit(1).cast("bigint"), col(end_col), lit(page_size)))
    large_ranges = df.filter(col(end_col) > page_size).withColumn("page", page_starts)
    large_ranges = large_ranges.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *large_ranges.columns
    )
    page_values = sequence("page", least(col(end_col), col("page") + (page_size - 1)))
    return (
        small_ranges.unionByName(large_ranges)
        .withColumn(output_col, explode(page_values))
        .drop("page", end_col)
    )
