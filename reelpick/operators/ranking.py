"""Per-group and global ranking, and conversions between ranked rows and array columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from reelpick.functions.numbers import round_score
from reelpick.sources.scratch import materialize


def score_order(movie_col: str = "mid") -> list[Column]:
    """Return the sort order for scored lists: `score` descending, then movie id ascending."""
    return [round_score("score").desc(), asc(movie_col)]


def count_order() -> list[Column]:
    """Return the sort order for count-based charts: `count` descending, then movie id ascending."""
    return [desc("count"), asc("mid")]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int | None,
) -> DataFrame:
    """Return each group's top `k` rows (all if `k` is None), with their 1-based rank as `pos`.

    Spark applies the limit before and after the shuffle, so a hot group sends only `k` rows from each task.
    """
    ranked = df.withColumn(
        "pos", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked if k is None else ranked.filter(col("pos") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, group_cols, order, 1).drop("pos")


def collect_ranked(
    ranked: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[Column | str] = ("mid", "score"),
    name: str = "recs",
) -> DataFrame:
    """Collect each group's `fields` into an array of structs ordered by `pos`."""
    entries = sort_array(collect_list(struct("pos", struct(*fields).alias("entry"))))
    return ranked.groupBy(*group_cols).agg(entries.getField("entry").alias(name))


def build_ranked_lists(
    scores: DataFrame, key_col: str, k: int | None = None
) -> DataFrame:
    """Collect the non-key columns of each key's top `k` rows (all if None) into `recs`, sorted by `score_order`."""
    return collect_ranked(
        top_per_group(scores, [key_col], score_order(), k),
        [key_col],
        scores.drop(key_col).columns,
    )


def explode_ranked(df: DataFrame, *group_cols: str, name: str = "recs") -> DataFrame:
    """Invert `collect_ranked`. Fields that collide with a group column are prefixed, e.g. `mid` becomes `rec_mid`."""
    fields = df.schema[name].dataType.elementType.names
    entries = df.select(*group_cols, posexplode(name).alias("index", "entry"))
    columns = [
        col("entry")[field].alias(f"rec_{field}" if field in group_cols else field)
        for field in fields
    ]
    return entries.select(*group_cols, (col("index") + 1).alias("pos"), *columns)


def attach_recs(df: DataFrame, recs: DataFrame, join_key: str) -> DataFrame:
    """Left join `recs` onto `df`, defaulting to an empty array for unmatched rows."""
    empty = array().cast(recs.schema["recs"].dataType.simpleString())
    return df.join(recs, join_key, "left").withColumn("recs", coalesce("recs", empty))


def sort_into_slices(
    df: DataFrame, order: Sequence[Column | str], slices: int | None = None
) -> DataFrame:
    """Sort the rows into range partitions of similar size, with the partition id as `slice`.

    Within a partition, `serial` increases by one per row. `order` must have no ties.
    """
    partitioned = (
        df.repartitionByRange(slices, *order)
        if slices
        else df.repartitionByRange(*order)
    )
    index_cols = {
        "slice": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(partitioned.sortWithinPartitions(*order).withColumns(index_cols))


def with_position(
    df: DataFrame, order: Sequence[Column | str], slices: int | None = None
) -> DataFrame:
    """Add a global 1-based row number as `pos`, avoiding the single-task bottleneck of an unpartitioned window."""
    return assign_global_positions(sort_into_slices(df, order, slices), ["slice"])


def assign_global_positions(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Replace `serial`, which is consecutive within each partition, with a global 1-based `pos`."""
    # Each partition corresponds to one task, so the stats are small enough to collect and broadcast.
    stats = (
        df.groupBy(*partition_cols)
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .toArrow()
    )
    stats = stats.sort_by([(column, "ascending") for column in partition_cols])
    sizes = np.asarray(stats["size"])
    offsets = stats.select(partition_cols).append_column(
        "shift", [np.cumsum(sizes) - sizes + 1 - np.asarray(stats["first"])]
    )
    with_offsets = df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), list(partition_cols)
    )
    return with_offsets.withColumn("pos", col("serial") + col("shift")).drop(
        *partition_cols, "serial", "shift"
    )
