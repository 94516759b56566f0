"""Alternating least squares (ALS) matrix factorization for explicit ratings, implemented as grouped regressions.

The objective is that of Zhou et al., "Large-scale Parallel Collaborative Filtering for the Netflix Prize" (2008), and
of `pyspark.ml.recommendation.ALS`. That class isn't used because it supports only 32-bit ids, has no warm start or
per-iteration metrics, and keeps all ratings of a hot user or movie in one task.

Users and movies are hash-partitioned into blocks, and hot ids are split across blocks. Since most tasks need most
vectors, the blocks are assigned to a small number of multithreaded tasks. In a large fit, each step materializes the
new vectors once, and the next step's tasks read the ones they need. With many tasks or few ratings, each step is
instead a single shuffle that replicates every vector to the tasks that need it.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    lit,
    sequence,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from reelpick.functions.numbers import hashed_fraction
from reelpick.operators.als_packets import (
    PACKET_SCHEMA,
    pack_ratings,
    pack_vectors,
    solve_packets,
    solve_rows,
    unpack_routes,
)
from reelpick.operators.factors import FactorModel
from reelpick.operators.least_squares import solve_parts
from reelpick.operators.skew import broadcast_if_small, hash_bucket
from reelpick.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    cached,
    configured,
    get_parallelism,
)
from reelpick.settings import MODEL_RANK
from reelpick.sources.scratch import materialize, scratch_scope

# Roughly the square root of a typical score, so user and movie vectors start with similar norms. With smaller movie
# norms, regularization shrinks the predictions for users with few ratings towards zero.
INITIAL_NORM = 2.0

# Iterations between checkpoints to scratch space. Checkpointing bounds recomputation after an executor loss and frees
# earlier shuffle files. A fit that is large enough to occupy all cores checkpoints after every iteration.
CHECKPOINT_INTERVAL = 5

# Maximum cores per solver task, and approximate number of blocks sorted by each task that gathers ratings.
CORES_PER_TASK = 4
BLOCKS_PER_GATHER_TASK = 8

# Above this task count, each task needs too small a fraction of the materialized vectors to justify scanning them.
MAX_READERS = 8

TRAINING_CONF = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # A union of single-partition DataFrames must keep one task per input.
    "spark.sql.unionOutputPartitioning": "false",
}

_OTHER_SIDE = {"uid": "mid", "mid": "uid"}


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. `reg` is the L2 penalty, scaled by each user's or movie's rating count."""

    rank: int = MODEL_RANK
    iterations: int = 5
    reg: float = 0.01
    seed: int = 42

    def __post_init__(self):
        if min(self.rank, self.iterations, self.reg) <= 0:
            raise ValueError(f"rank, iterations and reg must be positive: {self}")


@dataclass(frozen=True)
class BlockLimits:
    """Size thresholds that control how ratings are partitioned. They don't affect the fitted model."""

    # Maximum total elements in the vectors that one block needs.
    numbers: int = 8_000_000
    # Use one block per core, unless a block would then have fewer pairs than this.
    min_pairs: int = 80_000
    # An id that would fill more than half a block is split into parts, unless it has at most this many pairs.
    whole_pairs: int = 20_000
    # Maximum pairs processed by one task.
    task_pairs: int = 100_000_000


@dataclass(frozen=True)
class RatingBlocks:
    """Ratings for the user or movie side, grouped by block and id and encoded as packets.

    If `reads_scratch` is set, `rows` and the vectors passed to `solve` must be materialized, and are not shuffled.
    """

    rows: DataFrame
    tasks: int
    threads: int
    has_parts: bool
    reads_scratch: bool = False

    def routes(self) -> DataFrame:
        """Return (id, routes), where `routes` lists the other side's tasks that need the id's vector."""
        return self.rows.mapInArrow(unpack_routes, "id bigint, routes array<int>")

    def with_vectors(self, factors: DataFrame, own: str) -> DataFrame:
        """Join this side's factors with their routes, producing the input for the other side's `solve`."""
        return self.routes().join(
            factors.select(col(own).alias("id"), "features"), "id"
        )

    def written(self, solved: DataFrame) -> DataFrame:
        """Materialize a result of `solve`, unless `solve` has already done so."""
        return solved if self.has_parts or self.reads_scratch else materialize(solved)

    def solve(self, fixed: DataFrame, reg: float) -> DataFrame:
        """Solve for this side's vectors given the other side's (id, routes, features), preserving their precision."""
        schema = (
            f"id bigint, routes array<int>, n_ratings bigint, features {dict(fixed.dtypes)['features']}, "
            "squared_error double, loss double, moments array<double>"
        )
        if self.reads_scratch:
            solve = partial(solve_rows, reg=reg, threads=self.threads)
            task_results = (
                self._share(task, fixed).mapInArrow(solve, schema)
                for task in range(self.tasks)
            )
            solved = reduce(DataFrame.unionByName, task_results)
        else:
            vectors = fixed.select("id", "routes", "features").mapInArrow(
                pack_vectors, PACKET_SCHEMA
            )
            packets = vectors.unionByName(self.rows).repartitionById(self.tasks, "task")
            solved = packets.mapInArrow(
                partial(solve_packets, reg=reg, threads=self.threads), schema
            )
        if not self.has_parts:
            return materialize(solved) if self.reads_scratch else solved

        def merge_parts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from solve_parts(parts, reg).to_batches()

        solved = materialize(solved)
        merged = (
            solved.filter(isnotnull("moments"))
            .groupBy("id")
            .applyInArrow(merge_parts, schema)
        )
        return solved.filter(isnull("moments")).unionByName(materialize(merged))

    def _share(self, task: int, fixed: DataFrame) -> DataFrame:
        """Return one task's ratings and the fixed vectors they reference, as a single partition."""
        vectors = fixed.filter(array_contains("routes", task)).select("id", "features")
        return (
            self.rows.filter(col("task") == task)
            .unionByName(vectors, allowMissingColumns=True)
            .coalesce(1)
        )


@dataclass(frozen=True)
class Trainer:
    """Fits any number of models on ratings that are already partitioned by user and by movie."""

    users: RatingBlocks
    movies: RatingBlocks
    is_large: bool

    def fit(self, params: AlsParams, start: DataFrame | None = None) -> FactorModel:
        """Fit a model from random movie vectors, or warm-start from `start`, which must cover every rated movie."""
        return self._iterate(
            params, start, 1 if self.is_large else CHECKPOINT_INTERVAL
        )[0]

    def trace(
        self, params: AlsParams, start: DataFrame | None = None
    ) -> tuple[FactorModel, DataFrame]:
        """Like `fit`, but also return per-iteration training metrics as (iteration, n_ratings, rmse, loss)."""
        model, solutions = self._iterate(params, start, 1)
        metrics = (
            zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
            sqrt(F.sum("squared_error") / F.sum("n_ratings")).alias("rmse"),
            F.sum("loss").alias("loss"),
        )
        history = (
            movies.agg(lit(n).alias("iteration"), *metrics)
            for n, movies in enumerate(solutions, 1)
        )
        return model, reduce(DataFrame.unionByName, history)

    def _iterate(
        self, params: AlsParams, start: DataFrame | None, checkpoint_interval: int
    ) -> tuple[FactorModel, list[DataFrame]]:
        """Run ALS and return the final model and the movie solutions from every iteration."""
        if start is None:
            movies = self.movies.routes().withColumn("features", _random_vector(params))
        else:
            movies = self.movies.with_vectors(start, "mid")
        if self.users.reads_scratch:
            movies = materialize(movies)
        solutions = []
        for iteration in range(1, params.iterations):
            movies = self._next_movies(movies, params.reg)
            if iteration % checkpoint_interval == 0:
                movies = self.movies.written(movies)
            solutions.append(movies)
        users = self.users.written(self.users.solve(movies, params.reg))
        movies = self.movies.written(self.movies.solve(users, params.reg))
        model = FactorModel(
            _to_factors(users, "uid"),
            _to_factors(movies, "mid"),
            dict(movies.dtypes)["features"],
        )
        return model, [*solutions, movies]

    def _next_movies(self, movies: DataFrame, reg: float) -> DataFrame:
        """Run one iteration. With `reads_scratch`, delete the user vectors once the movie vectors are materialized."""
        if not self.movies.reads_scratch:
            return self.movies.solve(self.users.solve(movies, reg), reg)
        outer_scope = copy_context()
        with scratch_scope():
            return outer_scope.run(
                self.movies.solve, self.users.solve(movies, reg), reg
            )


@contextmanager
def trainer(
    pairs: DataFrame, rank: int, limits: BlockLimits = BlockLimits(), fits: int = 1
) -> Iterator[Trainer]:
    """Yield a `Trainer` sized for `fits` concurrent fits of up to `rank` factors, valid within the `with` block.

    Throughout this module, `pairs` is the output of `ratings.aggregate_rating_pairs`. It is read several times, so it
    should be materialized.
    """
    spark = pairs.sparkSession
    sides, count = _partition_ratings(pairs, rank, limits, fits)
    users, movies = sides["uid"], sides["mid"]
    is_large = count >= spark.sparkContext.defaultParallelism * limits.min_pairs
    with configured(spark, TRAINING_CONF):
        if is_large and users.tasks <= MAX_READERS:
            users, movies = (
                replace(side, rows=materialize(side.rows), reads_scratch=True)
                for side in (users, movies)
            )
            yield Trainer(users, movies, is_large)
        else:
            with cached(users.rows), cached(movies.rows):
                yield Trainer(users, movies, is_large)


def fit(
    pairs: DataFrame, params: AlsParams = AlsParams(), start: DataFrame | None = None
) -> FactorModel:
    """Fit a single model. See `Trainer.fit`."""
    with trainer(pairs, params.rank) as als_trainer:
        return als_trainer.fit(params, start)


def solve_side(
    pairs: DataFrame, own: str, fixed: DataFrame, params: AlsParams = AlsParams()
) -> DataFrame:
    """Solve for the user (`own` is 'uid') or movie ('mid') factors, given the other side's `fixed` factors."""
    (sides, _), other = (
        _partition_ratings(pairs, params.rank, BlockLimits()),
        _OTHER_SIDE[own],
    )
    return _to_factors(
        sides[own].solve(sides[other].with_vectors(fixed, other), params.reg), own
    )


def _partition_ratings(
    pairs: DataFrame, rank: int, limits: BlockLimits, fits: int = 1
) -> tuple[dict[str, RatingBlocks], int]:
    """Return both sides' `RatingBlocks`, keyed by id column, and the total pair count."""
    sc = pairs.sparkSession.sparkContext
    id_counts = materialize(
        pairs.unpivot([], list(_OTHER_SIDE), "side", "id").groupBy("side", "id").count()
    )
    count, max_pairs = _count_pairs(id_counts)
    active_cores = min(sc.defaultParallelism, math.ceil(count / limits.min_pairs))
    blocks = max(active_cores, math.ceil(count * rank / limits.numbers), 2)
    part_size = max(count // blocks // 2, limits.whole_pairs)
    task_cores = min(
        CORES_PER_TASK,
        int(sc.getConf().get("spark.executor.cores", str(CORES_PER_TASK))),
    )
    tasks = min(
        blocks,
        max(
            math.ceil(active_cores / task_cores),
            math.ceil(count / limits.task_pairs),
            2,
        ),
    )
    # Oversubscribe the cores by 2x so they stay utilized after the faster fits finish.
    threads = min(task_cores, math.ceil(2 * max(active_cores, 1) / (tasks * fits)))

    with_parts = pairs
    for own in _OTHER_SIDE:
        if max_pairs[own] > part_size:
            hot_ids = id_counts.filter(
                (col("side") == own) & (col("count") > part_size)
            )
            parts = hot_ids.select(
                col("id").alias(own),
                ceil(col("count") / part_size).alias(f"{own}_parts"),
            )
            with_parts = with_parts.join(broadcast_if_small(parts), own, "left").fillna(
                {f"{own}_parts": 1}
            )
        else:
            with_parts = with_parts.withColumn(f"{own}_parts", lit(1))
    packets = {
        own: _collect_block_rows(with_parts, own, blocks, tasks) for own in _OTHER_SIDE
    }
    return {
        own: RatingBlocks(rows, tasks, threads, max_pairs[own] > part_size)
        for own, rows in packets.items()
    }, count


def _count_pairs(id_counts: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the total pair count and the maximum pairs per uid and per mid, given (side, id, count) rows."""
    max_pairs = (
        F.max(when(col("side") == side, col("count"))).alias(side)
        for side in _OTHER_SIDE
    )
    stats = (
        id_counts.agg(F.sum("count").alias("both_sides"), *max_pairs)
        .fillna(0)
        .first()
        .asDict()
    )
    return stats.pop("both_sides") // 2, stats


def _block_id(own: str, blocks: int) -> Column:
    """Return a pair's block id on the `own` side. Hot ids are salted with the other side's id."""
    return (
        hash_bucket([own], blocks)
        + hash_bucket([_OTHER_SIDE[own]], col(f"{own}_parts"))
    ) % blocks


def _collect_block_rows(
    with_parts: DataFrame, own: str, blocks: int, tasks: int
) -> DataFrame:
    """Build `RatingBlocks.rows`. The three lists hold at most one part, and align because one pass collects them."""
    other = _OTHER_SIDE[own]
    # Block ids are hashes and compress poorly, so compute them after the shuffle instead of shuffling them.
    block = _block_id(own, blocks)
    route = _block_id(other, blocks) % tasks
    n_partitions = max(
        min(blocks, get_parallelism(with_parts.sparkSession)),
        blocks // BLOCKS_PER_GATHER_TASK,
    )
    return (
        with_parts.repartitionById(n_partitions, block)
        .withColumns(
            {"block": block, "route": route, "is_part": col(f"{own}_parts") > 1}
        )
        .withColumnsRenamed({own: "id", other: "other"})
        .groupBy("block", "id", "is_part")
        .agg(
            *(collect_list(column).alias(column) for column in ("other", "n", "mean")),
            collect_set("route").alias("routes"),
            F.sum("n").alias("n_ratings"),
            F.sum(col("n") * col("variance")).alias("scatter"),
        )
        .withColumn("task", col("block") % tasks)
        .mapInArrow(pack_ratings, PACKET_SCHEMA)
    )


def _random_vector(params: AlsParams) -> Column:
    """Generate a single-precision vector for each `id` by adding noise to a shared direction.

    The shared direction lets the first step learn each user's mean score.
    """

    def component(dimension: Column) -> Column:
        noise = hashed_fraction(params.seed, "id", dimension) - 0.5
        return ((INITIAL_NORM + noise) / math.sqrt(params.rank)).cast("float")

    return transform(sequence(lit(1), lit(params.rank)), component)


def _to_factors(solved: DataFrame, own: str) -> DataFrame:
    return solved.select(
        col("id").alias(own), col("features").cast("array<double>"), "n_ratings"
    )
