"""Exact dot product search over movie vectors, equivalent to cosine similarity for unit vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from reelpick.operators.ranking import build_ranked_lists, top_per_group
from reelpick.operators.search.bands import search_top_k_by_bands
from reelpick.operators.search.broadcast import BroadcastCatalog
from reelpick.operators.search.kernel import (
    TopKKernel,
    GroupTopKKernel,
    MatchCountKernel,
)
from reelpick.operators.search.limits import SearchLimits
from reelpick.operators.search.prefixes import find_prefix_matches
from reelpick.operators.search.tiles import (
    merge_lists,
    merge_member_lists,
    run_in_tiles,
    run_symmetric_tiles,
)
from reelpick.sources.scratch import materialize


class MovieIndex:
    """An index of movie vectors, deduplicated into `groups` so that each group of identical vectors is scored once.

    `vectors` has a `mid` and dense `features`, sparse `terms` and `weights` as produced by `Corpus.unit_vectors`, or
    both. Queries have an `id` and the same vector columns.

    The strategy depends on the measured catalog size. Small catalogs are broadcast. Larger ones are searched in tiles
    or, if the vocabulary is large, with prefix filtering.
    """

    def __init__(self, vectors: DataFrame, limits: SearchLimits = SearchLimits()):
        self._limits = limits
        self._vector = vectors.drop("mid").columns
        self.groups = materialize(self._fold_copies(vectors))
        self.n_groups, n_terms, size_bytes = self._measure()
        self._is_sparse = n_terms > limits.dense_terms
        can_broadcast = size_bytes <= limits.broadcast_bytes and not self._is_sparse
        self._broadcast = BroadcastCatalog(self.groups) if can_broadcast else None

    def best(
        self,
        queries: DataFrame,
        k: int | None,
        threshold: float,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Return (id, recs) with each query's top `k` movies (all if None) scoring above `threshold`.

        The (id, mid) pairs in `exclude` are removed before the limit is applied. Queries with no matches are omitted.
        """
        return self._best(
            queries if self._broadcast else materialize(queries),
            TopKKernel(k, threshold),
            exclude,
        )

    def neighbors(self, k: int | None, threshold: float) -> DataFrame:
        """Return (mid, recs) with each movie's `k` most similar other movies (all if None), omitting empty lists."""
        kernel_with_self = TopKKernel(None if k is None else k + 1, threshold)
        if self._is_sparse:
            pairs = find_prefix_matches(
                kernel_with_self, None, self.groups, None, self._limits
            )
            return self.neighbors_from(
                build_ranked_lists(pairs, "id", kernel_with_self.k), k
            )
        if self._broadcast:
            return self.neighbors_from(
                self._best(self.groups.drop("mids"), kernel_with_self), k
            )
        group_kernel = GroupTopKKernel(kernel_with_self.k, threshold)
        partial_lists = run_symmetric_tiles(
            group_kernel, self.groups, self.n_groups, self._limits.block_size
        )
        return _exclude_self_matches(merge_member_lists(group_kernel, partial_lists), k)

    def neighbors_from(self, group_lists: DataFrame, k: int | None = None) -> DataFrame:
        """Expand each group's list of up to `k` + 1 movies into (mid, recs) per member, removing self-matches."""
        return _exclude_self_matches(self.for_each_member(group_lists), k)

    def neighbor_counts(self, threshold: float) -> DataFrame:
        """Return (mid, count) of other similar movies without building their lists. Requires dense unit vectors."""
        if self._broadcast:
            counts = self._broadcast.run(
                MatchCountKernel(threshold), self.groups.drop("mids"), None
            )
        else:
            counts = run_symmetric_tiles(
                MatchCountKernel(threshold),
                self.groups,
                self.n_groups,
                self._limits.block_size,
            )
        return self.for_each_member(
            counts.groupBy("id").agg((F.sum("count") - 1).alias("count"))
        )

    def contenders(self, k: int) -> DataFrame:
        """Return the groups, pruning duplicates that can't reach the top `k` because ties are broken by lowest mid."""
        lowest_id_groups = top_per_group(self.groups, self._vector, ["id"], k).drop(
            "pos"
        )
        return lowest_id_groups.withColumn("mids", F.slice("mids", 1, k))

    def for_each_member(self, results: DataFrame, group_col: str = "id") -> DataFrame:
        """Explode each result into one row per `mid` in the group identified by `group_col`."""
        # The planner can't estimate the size of search results, so the join hint stops it from broadcasting them.
        members = self.groups.select(col("id").alias(group_col), "mids").hint(
            "broadcast" if self._broadcast else "merge"
        )
        return results.join(members, group_col).select(
            explode("mids").alias("mid"), *results.drop(group_col).columns
        )

    def _fold_copies(self, vectors: DataFrame) -> DataFrame:
        """Deduplicate into (id, mids, vector): about one row per distinct vector, or several if heavily duplicated.

        Sorting colocates duplicates while still allowing a large group to span multiple tasks.
        """
        hashed = vectors.withColumn("hash", xxhash64(*self._vector))
        ordered = hashed.repartitionByRange("hash", "mid").sortWithinPartitions(
            "hash", "mid"
        )
        row_id = col("serial")
        numbered = ordered.withColumn("serial", monotonically_increasing_id())
        groups = numbered.groupBy(
            "hash", *self._vector, row_id - row_id % self._limits.copies_per_row
        ).agg(F.min("mid").alias("id"), sort_array(collect_list("mid")).alias("mids"))
        return groups.select("id", "mids", *self._vector)

    def _measure(self) -> tuple[int, int, int]:
        """Return the group count, approximate vocabulary size, and estimated bytes (stored plus matrix form)."""
        n_elements = size("mids") + (
            size("features") if "features" in self._vector else 0
        )
        terms = (
            col("terms") if "terms" in self._vector else array().cast("array<string>")
        )
        entries = self.groups.select(
            n_elements.alias("numbers"), posexplode_outer(terms).alias("place", "term")
        )
        is_first_entry = zeroifnull("place") == 0
        stats = entries.agg(
            count_if(is_first_entry).alias("rows"),
            zeroifnull(F.sum(when(is_first_entry, col("numbers")))).alias("numbers"),
            zeroifnull(F.sum(octet_length("term") + 8)).alias("sparse_bytes"),
            approx_count_distinct("term", 0.1).alias("terms"),
        ).first()
        return (
            stats.rows,
            stats.terms,
            8 * (stats.numbers + stats.rows * stats.terms) + stats.sparse_bytes,
        )

    def _best(
        self, queries: DataFrame, kernel: TopKKernel, exclude: DataFrame | None = None
    ) -> DataFrame:
        if self._broadcast:
            return self._broadcast.run(kernel, queries, exclude)
        # With exclusions, any duplicate could reach the top k, so none can be pruned.
        movies = (
            self.groups
            if kernel.k is None or exclude is not None
            else materialize(self.contenders(kernel.k))
        )
        if self._is_sparse:
            return build_ranked_lists(
                find_prefix_matches(kernel, queries, movies, exclude, self._limits),
                "id",
                kernel.k,
            )
        if self._vector == ["features"] and kernel.k is not None:
            return search_top_k_by_bands(
                kernel, queries, movies, exclude, self._limits.block_size
            )
        single_cell_inputs = (
            df.withColumn("cell", explode(lit([0]))) for df in (queries, movies)
        )
        return merge_lists(
            kernel,
            run_in_tiles(kernel, *single_cell_inputs, exclude, self._limits.block_size),
        )


def _exclude_self_matches(rec_lists: DataFrame, k: int | None) -> DataFrame:
    rec_lists = rec_lists.withColumn("own", array_position("recs.mid", col("mid")))
    without_self = concat(
        F.slice("recs", 1, col("own") - 1),
        F.slice("recs", col("own") + 1, size("recs")),
    )
    neighbors = when(col("own") > 0, without_self).otherwise(
        col("recs") if k is None else F.slice("recs", 1, k)
    )
    return rec_lists.filter("size(recs) > 1 OR own = 0").select(
        "mid", neighbors.alias("recs")
    )
