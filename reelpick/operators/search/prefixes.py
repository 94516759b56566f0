"""Prefix filtering to find all pairs of sparse vectors scoring above a threshold without a cross join.

With terms ordered by ascending frequency, a vector's prefix ends where the suffix norm no longer exceeds the threshold.
Two vectors with norm at most 1 can only exceed the threshold if their prefixes share a term. This keeps frequent terms,
which would cause a quadratic blowup, out of the join. See Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
Search" (2007), and Anastasiu and Karypis, "L2AP" (2014).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    hypot,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelpick.functions.numbers import round_score
from reelpick.functions.vectors import dot, sparse_dot
from reelpick.operators.search.kernel import TopKKernel
from reelpick.operators.search.limits import SearchLimits
from reelpick.operators.search.tiles import run_in_tiles, run_symmetric_tiles_by_cell
from reelpick.operators.skew import broadcast_if_small, hash_bucket
from reelpick.sources.scratch import materialize

# Absolute tolerance on the bounds, so floating-point error can retain an extra pair but never prune a match.
BOUND_TOLERANCE = 1e-6

# Terms in fewer vectors than this are pooled into cells of about this size to amortize the fixed cost per tile.
POOL_SIZE = 512

# A sparse vector occupies one block slot per this many terms.
TERMS_PER_SLOT = 16

# A vector may always be replicated to this many cells, even if the total block count is lower.
MIN_CELLS_PER_VECTOR = 64


def find_prefix_matches(
    kernel: TopKKernel,
    queries: DataFrame | None,
    movies: DataFrame,
    exclude: DataFrame | None,
    limits: SearchLimits,
) -> DataFrame:
    """Return a superset of the `kernel` matches as distinct (id, mid, score), minus the (id, mid) pairs in `exclude`.

    If `queries` is None, this is a self-join on `movies`. Rare prefix terms yield few pairs and are joined directly.
    Frequent terms would blow up the join, so they use tiles, which shuffle a vector about once per prefix term.
    """
    movie_postings = materialize(_postings(movies, kernel.above))
    is_self_join = queries is None
    queries = movies.drop("mids") if is_self_join else queries
    query_postings = (
        movie_postings
        if is_self_join
        else materialize(_postings(queries, kernel.above))
    )
    frequent_terms = broadcast_if_small(
        _find_frequent_terms(movie_postings, limits.partners_per_term)
    )

    pairs = _find_candidate_pairs(
        query_postings,
        movie_postings.join(frequent_terms, "term", "left_anti"),
        kernel.above,
    )
    matches = _score_pairs(pairs, queries, movies, kernel.above).select(
        "id", explode("mids").alias("mid"), "score"
    )
    if exclude is not None:
        matches = matches.join(exclude.distinct(), ["id", "mid"], "left_anti")
    if frequent_terms.isEmpty():
        return matches

    def assign_cells(vectors: DataFrame, postings: DataFrame) -> DataFrame:
        cells = (
            postings.join(frequent_terms, "term")
            .groupBy("id")
            .agg(collect_set("cell").alias("cell"))
        )
        return materialize(vectors.join(cells, "id"))

    movies_with_cells = assign_cells(movies, movie_postings)
    queries_with_cells = (
        None
        if is_self_join and exclude is None
        else assign_cells(queries, query_postings)
    )
    partial_lists = _search_cells(
        kernel, queries_with_cells, movies_with_cells, exclude, limits.block_size
    )
    matches = matches.unionByName(partial_lists.select("id", inline("recs")))
    return matches.groupBy("id", "mid").agg(F.max("score").alias("score"))


def _search_cells(
    kernel: TopKKernel,
    queries: DataFrame | None,
    movies: DataFrame,
    exclude: DataFrame | None,
    block_size: int,
) -> DataFrame:
    """Return partial lists covering all pairs whose `cell` arrays overlap. If `queries` is None, self-join `movies`.

    A vector with very many terms can have more cells than there are movie blocks, which makes a full scan cheaper.
    """
    n_slots = ceil(size("terms") / TERMS_PER_SLOT)
    n_blocks = (movies.agg(F.sum(n_slots)).first()[0] or 0) / block_size
    needs_full_scan = size("cell") > max(n_blocks, MIN_CELLS_PER_VECTOR)

    def explode_cells(vectors: DataFrame) -> DataFrame:
        return vectors.filter(~needs_full_scan).withColumn("cell", explode("cell"))

    if queries is None:
        cell_sizes = materialize(
            explode_cells(movies).groupBy("cell").agg(F.sum(n_slots).alias("room"))
        )
        partial_lists = run_symmetric_tiles_by_cell(
            kernel, explode_cells(movies), cell_sizes, block_size
        )
        queries = movies.drop("mids")
    else:
        partial_lists = run_in_tiles(
            kernel,
            explode_cells(queries),
            explode_cells(movies),
            exclude,
            block_size,
            n_slots,
        )
    if (
        queries.select("cell")
        .union(movies.select("cell"))
        .filter(needs_full_scan)
        .isEmpty()
    ):
        return partial_lists
    # Cell 0 pairs full-scan queries with all movies. Cell 1 pairs the remaining queries with full-scan movies.
    queries = queries.withColumn("cell", when(needs_full_scan, 0).otherwise(1))
    movies = movies.withColumn(
        "cell", explode(when(needs_full_scan, lit([0, 1])).otherwise(lit([0])))
    )
    return partial_lists.unionByName(
        run_in_tiles(kernel, queries, movies, exclude, block_size, n_slots)
    )


def _postings(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return one posting per vector and prefix term, with the suffix norms after that term and after the prefix."""
    entries = vectors.select(
        "id", posexplode(arrays_zip("terms", "weights")).alias("place", "entry")
    )
    entries = entries.select("id", "place", "entry.*").toDF(
        "id", "place", "term", "weight"
    )
    vector_window = Window.partitionBy("id")
    suffix_window = vector_window.orderBy(desc("place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_norm = sqrt(zeroifnull(F.sum(col("weight") ** 2).over(suffix_window)))
    prefix = entries.withColumn("after_term", suffix_norm).filter(
        hypot("weight", "after_term") > threshold - BOUND_TOLERANCE
    )
    return prefix.withColumn(
        "after_prefix", F.min("after_term").over(vector_window)
    ).drop("place")


def _find_frequent_terms(postings: DataFrame, limit: int) -> DataFrame:
    """Return (term, cell) for terms with more than `limit` postings.

    The cell ID is derived from the minimum and maximum hash of the term's vector IDs. Terms that usually co-occur, such
    as boilerplate words, therefore share a cell, and their vectors are compared once instead of once per term.
    """
    cell_id = xxhash64(F.min(xxhash64("id")), F.max(xxhash64("id")))
    term_stats = postings.groupBy("term").agg(
        count("*").alias("count"), cell_id.alias("cell")
    )
    frequent_terms = materialize(term_stats.filter(col("count") > limit))
    is_pooled = col("count") < POOL_SIZE
    n_pools = math.ceil(
        (frequent_terms.filter(is_pooled).agg(F.sum("count")).first()[0] or 1)
        / POOL_SIZE
    )
    return frequent_terms.select(
        "term",
        when(is_pooled, hash_bucket(["cell"], n_pools))
        .otherwise(col("cell"))
        .alias("cell"),
    )


def _find_candidate_pairs(
    query_postings: DataFrame, movie_postings: DataFrame, threshold: float
) -> DataFrame:
    """Return (id, partner) pairs whose shared prefix score plus an upper bound on the suffixes exceeds `threshold`."""
    joined = query_postings.alias("q").join(movie_postings.alias("m"), "term")
    suffix_bound = greatest(
        col("q.after_prefix") * col("m.after_term"),
        col("m.after_prefix") * col("q.after_term"),
    )
    upper_bound = F.sum(col("q.weight") * col("m.weight")) + F.min(suffix_bound)
    pairs = joined.groupBy(col("q.id").alias("id"), col("m.id").alias("partner")).agg(
        upper_bound.alias("bound")
    )
    return pairs.filter(col("bound") > threshold - BOUND_TOLERANCE).drop("bound")


def _score_pairs(
    pairs: DataFrame, queries: DataFrame, movies: DataFrame, threshold: float
) -> DataFrame:
    """Score the (id, partner) candidate pairs exactly and return (id, mids, score) for those above `threshold`."""
    joined = pairs.join(queries.select("id", _vector(queries).alias("q")), "id").join(
        movies.select(col("id").alias("partner"), "mids", _vector(movies).alias("m")),
        "partner",
    )
    products = [sparse_dot("q.sparse", "m.sparse")]
    if "features" in movies.columns:
        products.append(dot("q.features", "m.features"))
    # The generator blocks predicate pushdown into the join, which would recompute the dot products.
    scored = joined.select(
        "id", "mids", explode(array(array(*products))).alias("products")
    )
    matches = scored.filter(round_score(array_min("products")) > threshold)
    return matches.select(
        "id",
        "mids",
        ((array_min("products") + array_max("products")) / 2).alias("score"),
    )


def _vector(rows: DataFrame) -> Column:
    dense_cols = ["features"] if "features" in rows.columns else []
    return struct(map_from_arrays("terms", "weights").alias("sparse"), *dense_cols)
