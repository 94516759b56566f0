"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    try_divide,
)

from reelpick.llm.arrays import group_starts, lengths_to_offsets, to_list_array
from reelpick.llm.hnsw import BATCH_SIZE, NO_NODE, Graph
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.vectors import is_valid_vector, normalize_rows
from reelpick.operators.arrays import concat_ranges, to_matrix
from reelpick.operators.ranking import top_per_group
from reelpick.operators.skew import hash_bucket
from reelpick.session import get_parallelism

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 16_384
MAX_CONNECTIONS = 16
EF_CONSTRUCTION = 100
EF_SEARCH = 256

INDEX_SCHEMA = (
    "shard int, length int, links int, "
    "vectors array<double>, neighbours array<int>, copies array<long>, ids array<long>"
)

# Takes a shard's (vectors, links, neighbours) and returns a function mapping normalized queries to their top nodes.
SearcherFactory = Callable[
    [np.ndarray, int, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


def build_index(
    embeddings: DataFrame,
    shard_size: int = VECTORS_PER_SHARD,
    links: int = MAX_CONNECTIONS,
    beam: int = EF_CONSTRUCTION,
) -> DataFrame:
    """Build an index over (vec_id, embedding). The result has one row of flat arrays per shard and can be saved.

    `links` and `beam` are the HNSW parameters M and efConstruction.

    Rows are hash-partitioned into shards, so clusters of similar vectors do not cause skew. Identical vectors in a
    shard share one node, which stores all their ids. Rows are skipped if the id is null, or if the vector is null,
    empty, zero, or has a null or non-finite component. Duplicate rows are dropped. Other columns are ignored.
    """
    if not 2 <= links <= beam:
        raise ValueError("links must be at least 2 and at most beam")
    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = max(1, math.ceil(valid_df.count() / shard_size))

    def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
        ids = np.asarray(shard["vec_id"])
        vectors, nodes = np.unique(
            to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(len(vectors)).permutation(len(vectors))
        vectors = vectors[permutation].astype(np.float64)
        nodes = np.argsort(permutation)[nodes]
        graph = Graph.build(vectors, links, beam)
        flat_arrays = (
            vectors.ravel(),
            graph.flat(),
            np.bincount(nodes),
            ids[np.lexsort((ids, nodes))],
        )
        metadata = (
            pa.array([value], pa.int32())
            for value in (*(part.as_py() for part in key), links)
        )
        columns = [
            *metadata,
            *(
                to_list_array(values, np.array([0, len(values)]))
                for values in flat_arrays
            ),
        ]
        return pa.table(
            columns,
            ["shard", "length", "links", "vectors", "neighbours", "copies", "ids"],
        )

    sharded_df = valid_df.distinct().withColumn(
        "shard", hash_bucket(["vec_id", "embedding"], num_shards)
    )
    index = _repartition_and_group(
        sharded_df, num_shards, "shard", "length"
    ).applyInArrow(build_shard, INDEX_SCHEMA)
    return ScratchStorage(embeddings.sparkSession).table(index, large_rows=True)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = EF_SEARCH,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the approximate top `k` neighbours of each valid (vec_id, embedding) as (query_id, rank, vec_id, score).

    Each query block is searched against every shard's graph, and the per-shard results are merged. `score` is the
    double-precision inner product of the original vectors, with ties broken by the smaller id. Results exclude the
    query's own id and vectors of a different dimension. Distinct queries with the same id share one result list;
    distinct vectors with the same id can both appear in a list. An empty index returns no rows.
    """

    def make_hnsw_searcher(
        vectors: np.ndarray, links: int, neighbours: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        graph = Graph.from_flat(vectors, links, neighbours)
        return lambda unit_queries: graph.search(unit_queries, max(beam, k + 1))

    return _search_shards(index, queries, k, make_hnsw_searcher, block_size)


def exact_search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact top `k` neighbours by brute force, with the same schema and rules as `search`."""

    def make_exact_searcher(
        vectors: np.ndarray, *_
    ) -> Callable[[np.ndarray], np.ndarray]:
        top_n = min(max(EF_SEARCH, k + 1), len(vectors))
        return lambda unit_queries: np.argpartition(
            unit_queries @ vectors.T, -top_n, axis=1
        )[:, -top_n:]

    return _search_shards(index, queries, k, make_exact_searcher, QUERIES_PER_BLOCK)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approx_df`, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.join(
        approx_df.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return joined_df.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("length")
    )
    return df.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str):
    """Group by `keys` with a high partition count, since each group is compute-heavy relative to its size."""
    return df.repartition(
        max(4 * get_parallelism(df.sparkSession), min(num_groups, 100_000)), *keys
    ).groupBy(*keys)


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    make_searcher: SearcherFactory,
    block_size: int,
) -> DataFrame:
    queries = _filter_valid_embeddings(queries).distinct()
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            pa.table(
                {
                    "query_id": np.empty(0, np.int64),
                    "vec_id": np.empty(0, np.int64),
                    "score": np.empty(0),
                }
            )
        ]
        if len(shard) and len(block):
            flat_arrays = (
                np.asarray(shard[name][0].values)
                for name in ("vectors", "neighbours", "copies", "ids")
            )
            vectors, neighbours, id_counts, ids = flat_arrays
            vectors = vectors.reshape(len(id_counts), -1)
            searcher = make_searcher(vectors, shard["links"][0].as_py(), neighbours)
            for start in range(0, len(block), BATCH_SIZE):
                batch = block.slice(start, BATCH_SIZE)
                query_vectors = to_matrix(batch["embedding"]).astype(np.float64)
                nodes = searcher(normalize_rows(query_vectors))
                results.append(
                    _rerank_top_k(
                        np.asarray(batch["vec_id"]),
                        query_vectors,
                        nodes,
                        vectors,
                        id_counts,
                        ids,
                        k,
                    )
                )
        return pa.concat_tables(results)

    def explode_range(count: int, name: str):
        return explode(sequence(lit(0), lit(count - 1))).alias(name)

    keys = ("shard", "length", "block")
    grouped_index = _repartition_and_group(
        index.select("*", explode_range(num_blocks, "block")),
        num_blocks * num_shards,
        *keys,
    )
    probe_df = queries.select(
        "*",
        hash_bucket(["vec_id", "embedding"], num_blocks).alias("block"),
        explode_range(num_shards, "shard"),
    )
    candidates = grouped_index.cogroup(
        _repartition_and_group(probe_df, num_blocks * num_shards, *keys)
    )
    candidates = candidates.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k_df = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", col("pos").alias("rank"), "vec_id", "score")


def _rerank_top_k(
    query_ids, queries, nodes, vectors, id_counts, ids, k: int
) -> pa.Table:
    """Rescore candidate nodes using the original vectors and return the top `k` ids per query."""
    # Sum the products in a fixed order so that identical vectors get exactly the same score in every shard.
    scores = np.array(
        [
            (vectors[candidates] * query).cumsum(axis=1)[:, -1]
            for candidates, query in zip(nodes, queries)
        ]
    )
    rows, cols = np.nonzero(nodes != NO_NODE)
    nodes, scores = nodes[rows, cols], scores[rows, cols]
    capped_counts = np.minimum(id_counts[nodes], k + 1)
    candidate_ids = ids[
        concat_ranges(lengths_to_offsets(id_counts)[nodes], capped_counts)
    ]
    rows = np.repeat(rows, capped_counts)
    scores = np.repeat(scores, capped_counts)
    order = np.lexsort((candidate_ids, -scores, rows))
    order = order[candidate_ids[order] != query_ids[rows[order]]]
    starts = group_starts(rows[order])
    top_k = order[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": candidate_ids[top_k],
            "score": scores[top_k],
        }
    )
