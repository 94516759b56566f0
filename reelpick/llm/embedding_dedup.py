"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, "Similarity Estimation Techniques from
Rounding Algorithms")."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from reelpick.llm import tiles
from reelpick.llm.components import assign_component_ids
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.vectors import is_valid_vector, normalize_rows
from reelpick.operators.arrays import from_matrix, to_matrix
from reelpick.operators.skew import join_skewed_with_aggregate

MIN_COSINE = 0.98
MISS_PROBABILITY = 1e-6
SPARE_BITS = 3
VECTORS_PER_PART = 1024
VECTORS_PER_BATCH = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    miss_probability: float = MISS_PROBABILITY,
    part_size: int = VECTORS_PER_PART,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Vectors that share a bucket in any LSH table are linked if their cosine similarity, in double precision, is at
    least `min_cosine`. The false negative rate for a pair exactly at that threshold is at most `miss_probability`.
    If `within` is set, only rows with the same non-null value in that column are compared. `n_links` is the number of
    other rows linked directly, `component_id` is the smallest id in the connected component, and `kept` is true when
    that is the row's own id.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked; neither are vectors of
    different dimensions. Duplicate rows are linked to each other. `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    spark = embeddings.sparkSession
    scope = col(within) if within else lit(0)
    rows = embeddings.select(
        col("vec_id").cast("long"), "embedding", scope.alias("scope")
    )
    is_valid = is_valid_vector("embedding") & col("scope").isNotNull()
    dedup_keys = ["scope", "embedding"]

    with ScratchStorage(spark) as scratch:
        grouped = rows.filter(is_valid).groupBy(*dedup_keys)
        nodes = grouped.agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
        nodes = scratch.table(nodes.withColumn("node", monotonically_increasing_id()))
        scratch.size_for(num_nodes := nodes.count())
        keys = _hyperplane_lsh_keys(
            *choose_lsh_params(num_nodes, min_cosine, miss_probability), seed
        )
        hashed = scratch.table(nodes.select("node", "scope", keys.alias("keys")))
        bucketed = hashed.select(
            "node", "scope", posexplode("keys").alias("table", "key")
        ).select(
            "node",
            xxhash64("scope", "table", "key").alias("bucket"),
            tiles.centrality(lit(0)).alias("centrality"),
        )
        matches = _verify_candidates(
            nodes,
            tiles.find_bucket_collisions(bucketed, scratch),
            min_cosine,
            part_size,
            scratch,
        )

        edges = matches.filter(col("node") != col("other")).select("node", "other")
        labels = assign_component_ids(
            nodes.select("node", "first"), edges, "first", scratch
        )
        labels = labels.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
        labels = nodes.join(labels, "node").select(*dedup_keys, n_links, "component_id")
        labelled = ScratchStorage(spark).table(
            rows.filter(is_valid).join(labels, dedup_keys).drop(*dedup_keys)
        )

    result = labelled.union(rows.filter(~is_valid).select("vec_id", lit(0), "vec_id"))
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def choose_lsh_params(
    num_vectors: int, min_cosine: float, miss_probability: float
) -> tuple[int, int]:
    """Return (num_tables, num_bits) for the LSH index.

    Uses enough bits that unrelated vectors rarely collide, and enough tables to stay within `miss_probability`.
    """
    num_bits = num_vectors.bit_length() + SPARE_BITS
    table_miss_rate = 1 - (1 - math.acos(min_cosine) / math.pi) ** num_bits
    return (
        math.ceil(math.log(miss_probability, table_miss_rate)) if table_miss_rate else 1
    ), num_bits


def _batch_by_dimension(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of row indices whose vectors have the same dimension."""
    dims = np.asarray(pc.list_value_length(vectors))
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield from np.split(
            rows, range(VECTORS_PER_BATCH, len(rows), VECTORS_PER_BATCH)
        )


def _hyperplane_lsh_keys(num_tables: int, num_bits: int, seed: int) -> Column:
    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), num_tables), np.int64)
        for rows in _batch_by_dimension(vectors):
            unit_vectors = normalize_rows(to_matrix(vectors.take(rows)))
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (unit_vectors.shape[1], num_tables * num_bits)
            )
            keys[rows] = (unit_vectors @ hyperplanes > 0).reshape(
                -1, num_tables, num_bits
            ) @ (1 << np.arange(num_bits))
        return from_matrix(keys)

    return hash_vectors("embedding")


def _cosine(left_col: str, right_col: str) -> Column:
    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        result = np.full(len(left), -1.0)
        same_dim = np.asarray(
            pc.equal(pc.list_value_length(left), pc.list_value_length(right))
        )
        for rows in _batch_by_dimension(left):
            if len(rows := rows[same_dim[rows]]):
                result[rows] = np.vecdot(
                    *(
                        normalize_rows(to_matrix(vectors.take(rows)))
                        for vectors in (left, right)
                    )
                )
        return pa.array(result)

    return cosine(left_col, right_col)


def _verify_candidates(
    nodes: DataFrame,
    collisions: DataFrame,
    min_cosine: float,
    part_size: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Verify LSH candidates by exact cosine similarity and return (node, other, links).

    Summing `links` per node gives the number of rows linked to it. `other` is in the same connected component.
    """
    leader_vectors = nodes.select("node", "scope", "embedding").toDF(
        "leader", "their_scope", "theirs"
    )
    with_leaders = (
        tiles.assign_leaders(collisions)
        .join(nodes, "node")
        .join(leader_vectors, "leader")
    )
    # Any two vectors within half the threshold angle of the same leader are linked, so the links in a dense cluster
    # can be counted without pairwise comparisons.
    is_close = (
        _cosine("embedding", "theirs") > math.cos(math.acos(min_cosine) / 2) + 1e-12
    )
    is_close &= col("scope") == col("their_scope")
    assignments = scratch.table(
        with_leaders.select(
            "node", "leader", "copies", is_close.alias("close"), lit(1).alias("weight")
        )
    )
    clusters = assignments.filter("close")
    clusters = join_skewed_with_aggregate(
        clusters,
        clusters.groupBy("leader").agg(F.sum("copies").alias("crowd")),
        "leader",
    )

    tile_rows = tiles.plan_tiles(collisions, assignments, part_size, scratch).join(
        nodes, "node"
    )
    tile_rows = tile_rows.withColumn("length", size("embedding")).groupBy(
        "tile", "length"
    )
    cross_cluster_edges = tile_rows.applyInArrow(
        lambda tile: _compare_tile(tile, min_cosine),
        "node long, other long, links long",
    )
    return scratch.table(
        cross_cluster_edges.union(
            clusters.select("node", "leader", col("crowd") - col("copies"))
        )
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the link count and connected component root for each node that has links in the tile."""
    nodes, sides, clusters, copies = (
        np.asarray(tile[name]) for name in ("node", "side", "circle", "copies")
    )
    scopes = np.asarray(tile["scope"].combine_chunks().dictionary_encode().indices)
    unit_vectors = normalize_rows(to_matrix(tile["embedding"]))
    left = np.flatnonzero(sides != 2)
    right = np.flatnonzero(sides != 1)
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        clusters[left, None] != clusters[right]
    )
    is_match &= scopes[left, None] == scopes[right]
    rows, columns = np.nonzero(is_match if sides[0] else np.triu(is_match))
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])

    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
