"""Join (user, movie) pairs with wide user and movie rows, such as vectors or lists."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from reelpick.operators.skew import hash_bucket
from reelpick.sources.scratch import materialize

# Target number of array elements in one task's join hash table.
NUMBERS_PER_BLOCK = 20_000_000


def join_users_and_movies(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, how: str
) -> DataFrame:
    """Join (uid, mid) rows with `movies` on mid and `users` on uid. `users` must have only uid and one array column.

    Two plain joins would shuffle the first join's wide row with every pair. Instead, the narrow pairs are partitioned
    by user block, and each movie row is replicated once to every block that needs it.
    """
    [array_col] = users.drop("uid").columns
    n_elements = users.agg(F.sum(array_size(array_col))).first()[0] or 0
    n_blocks = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_elements / NUMBERS_PER_BLOCK),
    )
    block_id = hash_bucket([col("uid").cast("bigint")], n_blocks)
    pairs, users = (
        df.withColumn("user_block", block_id) for df in (materialize(pairs), users)
    )
    movies = pairs.select("user_block", "mid").distinct().join(movies, "mid")
    pairs, users, movies = (
        df.repartitionById(n_blocks, "user_block") for df in (pairs, users, movies)
    )
    with_movies = pairs.join(movies.hint("merge"), ["user_block", "mid"], how)
    return with_movies.join(
        users.hint("shuffle_hash"), ["user_block", "uid"], how
    ).drop("user_block")
