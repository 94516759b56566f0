"""Exact top-k search with norm-based pruning.

Movies are partitioned into bands by vector norm. Each query is first scored against the highest-norm band to get a
score threshold. A dot product is at most the product of the norms (Cauchy-Schwarz), so the query is then routed only to
bands that could reach that threshold. Large query sets are processed a few bands per pass, so the disk space used by
replicated queries doesn't grow with the catalog.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    size,
    transform,
    when,
)

from reelpick.functions.vectors import norm
from reelpick.operators.ranking import sort_into_slices
from reelpick.operators.search.kernel import TopKKernel
from reelpick.operators.search.products import TIE_TOLERANCE
from reelpick.operators.search.tiles import merge_lists, run_in_tiles
from reelpick.session import SHUFFLE_CLEANUP_SETTINGS, configured
from reelpick.sources.scratch import materialize

# A band may span many blocks, so this only limits the granularity of pruning by norm.
MAX_BANDS = 1_024

# Relative tolerance on the bounds, so floating-point error can retain an extra band but never prune a required one.
BOUND_TOLERANCE = 1e-9

# Target number of query vector elements shuffled per pass, which determines how many bands a pass covers.
NUMBERS_PER_PASS = 1 << 28


def search_top_k_by_bands(
    kernel: TopKKernel,
    queries: DataFrame,
    movies: DataFrame,
    exclude: DataFrame | None,
    block_size: int,
) -> DataFrame:
    """Return each query's top-k matches as (id, recs). Requires dense `features` and a finite `kernel.k`."""
    n_bands = min(max(math.ceil(movies.count() / block_size), 2), MAX_BANDS)
    banded = sort_into_slices(
        movies.withColumn("length", norm("features")), [desc("length"), "id"], n_bands
    )
    max_norms = np.zeros(n_bands)
    for band, max_norm in banded.groupBy("slice").max("length").collect():
        max_norms[band] = max_norm * (1 + BOUND_TOLERANCE)
    banded = banded.select(*movies.columns, col("slice").alias("cell"))
    if exclude is not None:
        exclude = materialize(
            exclude.distinct().join(
                banded.select("cell", explode("mids").alias("mid")), "mid"
            )
        )

    def search_bands(routed_queries: DataFrame, band_range: range) -> DataFrame:
        in_range = col("cell").between(band_range[0], band_range[-1])
        band_queries = routed_queries.select(
            "id", "features", explode("bands").alias("cell")
        ).filter(in_range)
        band_exclusions = (
            None if exclude is None else exclude.filter(in_range).select("id", "mid")
        )
        return run_in_tiles(
            kernel, band_queries, banded.filter(in_range), band_exclusions, block_size
        )

    with configured(queries.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        top_k = materialize(
            merge_lists(
                kernel, search_bands(queries.withColumn("bands", lit([0])), range(1))
            )
        )
        threshold = (
            coalesce(get("recs.score", kernel.k - 1), lit(kernel.above)) - TIE_TOLERANCE
        )
        routed = queries.join(top_k, "id", "left").withColumns(
            {"own": norm("features"), "to_beat": threshold}
        )
        routed = materialize(routed.drop("recs"))
        query_norm, threshold = col("own"), col("to_beat")
        candidate_bands = transform(
            lit(max_norms[1:]), lambda x, i: when(x * query_norm >= threshold, i + 1)
        )
        routed = routed.withColumn("bands", array_compact(candidate_bands))
        n_elements, max_band = routed.agg(
            F.sum(size("features")), F.max(array_max("bands"))
        ).first()
        step = math.ceil(NUMBERS_PER_PASS / (n_elements or 1))
        *initial_ranges, final_range = (
            range(start, start + step) for start in range(1, (max_band or 1) + 1, step)
        )
        for band_range in initial_ranges:
            top_k = materialize(
                merge_lists(kernel, top_k.unionByName(search_bands(routed, band_range)))
            )
    return merge_lists(kernel, top_k.unionByName(search_bands(routed, final_range)))
