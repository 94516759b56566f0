"""Partition each cell's queries and movies into tiles of bounded size, so search scales to any catalog size.

Each side of a cell is hash-partitioned into blocks according to its size. A tile pairs one query block with one movie
block, so a skewed cell is split into many evenly sized tasks. Only vectors are shuffled, never vector pairs.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
)

from reelpick.operators.memory import with_memory_release
from reelpick.operators.search.kernel import TopKKernel, GroupTopKKernel, Kernel
from reelpick.operators.skew import broadcast_if_small, hash_bucket
from reelpick.session import get_parallelism
from reelpick.sources.scratch import materialize

# Shrink tiles to give each task this many, but not so far that shuffle cost outweighs the matrix multiplication.
TILES_PER_TASK = 2
MIN_BLOCK_SIZE = 2_048

# Target number of block slots per task. More tiles then produce more tasks rather than larger tasks that spill.
ROOM_PER_TASK = 1 << 17

# Target number of pairs scored per task. A larger tile is still processed by a single task.
PAIRS_PER_TASK = 1 << 29


def run_in_tiles(
    kernel: Kernel,
    queries: DataFrame,
    movies: DataFrame,
    exclusions: DataFrame | None,
    block_size: int,
    slots_per_row: Column | int = 1,
) -> DataFrame:
    """Apply `kernel` to every tile, skipping the (id, mid) pairs in `exclusions`.

    Each query and movie row has an integer `cell` and counts as `slots_per_row` slots toward the block size.
    """

    def sum_slots_by_cell(rows: DataFrame, output_col: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.sum(lit(slots_per_row)).cast("double").alias(output_col)
        )

    cell_sizes = materialize(
        sum_slots_by_cell(queries, "query").join(
            sum_slots_by_cell(movies, "movie"), "cell"
        )
    )
    n_pairs, n_slots = cell_sizes.agg(
        expr("sum(query * movie)"), expr("sum(query + movie)")
    ).first()
    tile_size = _choose_tile_size(cell_sizes, n_pairs or 0, block_size)
    block_counts = (
        ceil(col(name) / tile_size).alias(f"{name}_blocks")
        for name in ("query", "movie")
    )
    grid = cell_sizes.select("cell", *block_counts)
    n_tasks = _estimate_task_count(
        cell_sizes, max(n_slots or 0, 2 * (n_pairs or 0) / tile_size)
    )
    if (n_pairs or 0) > n_tasks * PAIRS_PER_TASK:
        n_tasks = _scale_task_count(
            n_tasks,
            n_pairs,
            grid.agg(expr("sum(query_blocks * movie_blocks)")).first()[0],
        )
    grid = broadcast_if_small(grid)
    queries = queries.join(grid, "cell").withColumn(
        "query_block", hash_bucket(["id"], col("query_blocks"))
    )
    movies = movies.join(grid, "cell").withColumn(
        "movie_block", hash_bucket(["id"], col("movie_blocks"))
    )
    queries = queries.withColumn("movie_block", _explode_block_ids("movie_blocks"))
    if exclusions is not None:
        # Union exclusions as separate rows, since a join would shuffle and sort every replica of a vector.
        query_tiles = queries.select(
            "id", "cell", "query_block", "movie_block", "query_blocks", "movie_blocks"
        )
        tile_exclusions = query_tiles.join(
            _group_exclusions_by_block(exclusions, movies),
            ["id", "cell", "movie_block"],
        )
        queries = queries.unionByName(tile_exclusions, allowMissingColumns=True)
    movies = movies.withColumn("query_block", _explode_block_ids("query_blocks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_queries, tile_movies = _split_tile(
            batches, lambda rows: pc.is_null(rows["mids"])
        )
        if len(tile_queries) and len(tile_movies):
            tile_queries = _attach_exclusions(tile_queries)
            yield from kernel(tile_queries, tile_movies)

    partitioned = _assign_tiles_round_robin(
        queries.unionByName(movies, allowMissingColumns=True), n_tasks
    )
    return _apply_per_tile(
        partitioned.groupBy("task", "cell", "query_block", "movie_block"),
        search,
        kernel.schema,
    )


def run_symmetric_tiles(
    kernel: Kernel, movies: DataFrame, n_movies: int, block_size: int
) -> DataFrame:
    """Apply `kernel` to all movie pairs. Scores are symmetric, so each block pair is computed once for both directions."""
    n_blocks = max(
        1, math.ceil(n_movies / _choose_tile_size(movies, n_movies**2 / 2, block_size))
    )
    single_cell_movies = movies.withColumns({"cell": lit(0), "blocks": lit(n_blocks)})
    n_tasks = _scale_task_count(
        _estimate_task_count(movies, n_movies * n_blocks),
        n_movies**2 / 2,
        n_blocks * (n_blocks + 1) // 2,
    )
    return _execute_symmetric_tiles(kernel, single_cell_movies, n_tasks)


def run_symmetric_tiles_by_cell(
    kernel: Kernel, movies: DataFrame, cell_sizes: DataFrame, block_size: int
) -> DataFrame:
    """Like `run_symmetric_tiles`, but within each `cell`. `cell_sizes` holds each cell's total slot count in `room`."""
    n_pairs, n_slots = cell_sizes.agg(F.sum(col("room") ** 2), F.sum("room")).first()
    tile_size = _choose_tile_size(cell_sizes, (n_pairs or 0) / 2, block_size)
    grid = broadcast_if_small(
        cell_sizes.select("cell", ceil(col("room") / tile_size).alias("blocks"))
    )
    return _execute_symmetric_tiles(
        kernel,
        movies.join(grid, "cell"),
        _estimate_task_count(cell_sizes, max(n_slots or 0, (n_pairs or 0) / tile_size)),
    )


def merge_lists(kernel: TopKKernel, partial_lists: DataFrame) -> DataFrame:
    """Merge per-tile results into one list per query. Lists are shuffled as arrays rather than exploded into rows."""
    combined = partial_lists.groupBy("id").agg(
        flatten(collect_list("recs")).alias("recs")
    )
    return combined.mapInArrow(kernel.merge, kernel.schema)


def merge_member_lists(kernel: GroupTopKKernel, partial_lists: DataFrame) -> DataFrame:
    """Merge per-tile results and return (mid, recs) for each group member. Shuffling `mids` with the lists avoids a join's extra shuffle."""
    aggregations = (
        flatten(collect_list(name)).alias(name) for name in ("recs", "mids")
    )
    merged = (
        partial_lists.groupBy("id")
        .agg(*aggregations)
        .mapInArrow(kernel.merge, kernel.schema)
    )
    return merged.select(explode("mids").alias("mid"), "recs")


def _execute_symmetric_tiles(
    kernel: Kernel, movies: DataFrame, n_tasks: int
) -> DataFrame:
    replicated = movies.withColumn(
        "block", hash_bucket(["id"], col("blocks"))
    ).withColumn("other", _explode_block_ids("blocks"))
    min_block = least("block", "other")
    max_block = greatest("block", "other").cast("bigint")
    replicated = replicated.withColumn(
        "tile", shiftright(max_block * (max_block + 1), 1) + min_block
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower, upper = _split_tile(
            batches, lambda rows: pc.less_equal(rows["block"], rows["other"])
        )
        if len(lower) and lower["block"][0].as_py() == lower["other"][0].as_py():
            yield from kernel(lower, lower)
        elif len(lower) and len(upper):
            yield from kernel(lower, upper, both_ways=True)

    assigned = replicated.withColumn(
        "task", ((pmod("cell", lit(n_tasks)) + col("tile")) % n_tasks).cast("int")
    )
    return _apply_per_tile(
        assigned.repartitionById(n_tasks, "task").groupBy("task", "cell", "tile"),
        search,
        kernel.schema,
    )


def _apply_per_tile(
    tiles: GroupedData, search: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from with_memory_release(search(batches))

    return tiles.applyInArrow(search_tile, schema)


def _split_tile(
    batches: Iterator[pa.RecordBatch], predicate: Callable[[pa.RecordBatch], pa.Array]
) -> tuple[pa.Table, pa.Table]:
    """Split a tile by `predicate` without retaining extra copies. Each side is contiguous for zero-copy NumPy access."""
    split_batches = (
        (batch.filter(mask := predicate(batch)), batch.filter(pc.invert(mask)))
        for batch in batches
    )
    sides = list(map(pa.Table.from_batches, zip(*split_batches)))
    return sides.pop(0).combine_chunks(), sides.pop().combine_chunks()


def _estimate_task_count(rows: DataFrame, n_slots: float) -> int:
    """Estimate the task count as a multiple of the parallelism, so no cores are idle during the last wave."""
    parallelism = get_parallelism(rows.sparkSession)
    return parallelism * max(1, round(n_slots / ROOM_PER_TASK / parallelism))


def _scale_task_count(min_tasks: int, n_pairs: float, n_tiles: int) -> int:
    """Return at least `min_tasks`, scaling up so that no task processes several large tiles."""
    return max(min_tasks, min(n_tiles, math.ceil(n_pairs / PAIRS_PER_TASK)))


def _choose_tile_size(rows: DataFrame, n_pairs: float, block_size: int) -> float:
    target_size = math.sqrt(
        n_pairs / (TILES_PER_TASK * get_parallelism(rows.sparkSession))
    )
    return min(block_size, max(target_size, MIN_BLOCK_SIZE))


def _group_exclusions_by_block(exclusions: DataFrame, movies: DataFrame) -> DataFrame:
    """Group each query's exclusions by movie block, which bounds the list size even for the most active users."""
    block_assignments = movies.select(
        "cell", "movie_block", explode("mids").alias("mid")
    )
    per_block = (
        exclusions.distinct()
        .join(block_assignments, "mid")
        .groupBy("id", "cell", "movie_block")
    )
    return per_block.agg(collect_list("mid").alias("excluded"))


def _attach_exclusions(rows: pa.Table) -> pa.Table:
    """Return the query rows, with `excluded` populated from the exclusion row that has the same id."""
    if "excluded" not in rows.column_names:
        return rows
    queries = rows.drop_columns("excluded").filter(pc.is_null(rows["excluded"]))
    exclusions = rows.select(["id", "excluded"]).drop_null()
    return queries.append_column(
        "excluded",
        exclusions["excluded"].take(pc.index_in(queries["id"], exclusions["id"])),
    )


def _assign_tiles_round_robin(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Assign tiles to tasks round-robin. Hash partitioning would be unbalanced when there are few tiles."""
    grid_row = pmod("cell", lit(n_tasks)) * col("query_blocks") + col("query_block")
    tile_index = grid_row * col("movie_blocks") + col("movie_block")
    assigned = rows.withColumn("task", (tile_index % n_tasks).cast("int")).drop(
        "query_blocks", "movie_blocks"
    )
    return assigned.repartitionById(n_tasks, "task")


def _explode_block_ids(blocks: str) -> Column:
    return explode(sequence(lit(0), col(blocks).cast("int") - 1))
