"""Search a small catalog by broadcasting it to every task and scoring the queries batch by batch."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode

from reelpick.operators.search import tiles
from reelpick.operators.search.kernel import Kernel
from reelpick.session import get_parallelism
from reelpick.sources.scratch import broadcast, materialize

# Above this catalog size, counting queries is far cheaper than scoring them, so the count is used to size the tasks.
FEW_MOVIES = 1 << 15


class BroadcastCatalog:
    """A broadcast table of (mids, vector) rows already known to fit within `SearchLimits.broadcast_bytes`."""

    def __init__(self, movies: DataFrame):
        self._mids = F.broadcast(movies.select(explode("mids").alias("mid")))
        table = movies.toArrow().combine_chunks()
        self._movies = broadcast(movies.sparkSession, table)
        self._n_movies = len(table)

    def run(
        self, kernel: Kernel, queries: DataFrame, exclude: DataFrame | None
    ) -> DataFrame:
        """Score each query against all movies in one `kernel` call, skipping the (id, mid) pairs in `exclude`."""
        n_partitions = get_parallelism(queries.sparkSession)
        if self._n_movies > FEW_MOVIES:
            queries = materialize(queries)
            n_partitions = max(
                n_partitions,
                math.ceil(queries.count() * self._n_movies / tiles.PAIRS_PER_TASK),
            )
        if exclude is not None:
            # Restricting exclusions to catalog movies bounds the list size, even for the most active user.
            per_query = exclude.join(self._mids, "mid", "left_semi").groupBy("id")
            queries = queries.join(
                per_query.agg(collect_set("mid").alias("excluded")), "id", "left"
            )
        movies = self._movies

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch) and len(movies.value):
                    yield from kernel(pa.table(batch), movies.value)

        return queries.repartition(n_partitions, "id").mapInArrow(
            search_batches, kernel.schema
        )
