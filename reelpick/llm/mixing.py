"""Mix data sources according to target weights, where a document may belong to several sources."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from reelpick.llm.quotas import (
    Source,
    min_cost_max_flow,
    sort_sources,
    allocate_by_weight,
)
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.words import word_count
from reelpick.session import get_parallelism

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

MAX_PATTERNS = 1_000_000
SLICES_PER_TASK = 8

_SHARE_FIELDS = {
    "source": pa.string(),
    "size": pa.int64(),
    "target": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_PLAN_FIELDS = {
    "pattern": pa.list_(pa.string()),
    "pattern_size": pa.int64(),
    "shares": pa.list_(pa.struct(_SHARE_FIELDS)),
}


def round_robin_weights(*weights: float) -> Weights:
    """Return a function that assigns `weights` round-robin to the sources in name order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_samples(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each (doc_id, text, source) row is sampled, and for which source.

    `source` is a name or a list of names. A total of `budget` times the corpus word count is split across sources by
    `weights`, with each source capped at `max_passes` times its own word count. Documents are aggregated by membership
    pattern (their set of sources), and a minimum-cost flow fills the quotas from these patterns with minimal
    repetition. Each pattern's documents are then concatenated in a seeded order, once per pass, and its sources are
    assigned consecutive ranges of word offsets. A document belongs to the range containing its midpoint, so it is
    never split and is sampled at most `max_passes` times across all sources.

    Adds or replaces the columns `size` (word count), `copies` and `shares`, an array of (source, source_size, target,
    copies) for each of the document's sources. Null is treated as a regular source, and a source without a weight gets
    no samples. Documents with no words or no sources are never sampled. Duplicate rows and rows with a null id are
    treated as regular documents. The result is independent of input partitioning. More than `MAX_PATTERNS` patterns
    raise a ValueError, because the flow is solved on the driver. Empty input produces empty output.
    """
    spark = docs.sparkSession
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    # Range-partition the seeded order into slices so that the running sum for a skewed source is spread over all tasks.
    slice_bits = (SLICES_PER_TASK * get_parallelism(spark)).bit_length()
    rows = docs.select(
        struct("*").alias("row"),
        _membership_pattern(docs).alias("pattern"),
        word_count("text").alias("size"),
        sort_key.alias("lot"),
        shiftright(sort_key, 64 - slice_bits).alias("slice"),
    )
    slices = ScratchStorage(spark).table(
        rows.groupBy("pattern", "slice").agg(F.sum("size").alias("size"))
    )
    plan = spark.createDataFrame(_plan_allocation(slices, weights, budget, max_passes))
    slice_offsets = slices.select(
        "pattern", "slice", _words_before(["pattern"], ["slice"]).alias("slice_start")
    )

    doc_offset = col("slice_start") + _words_before(
        ["pattern", "slice"], ["lot", "size"]
    )
    with_midpoints = rows.join(slice_offsets, ["pattern", "slice"]).withColumn(
        "middle", doc_offset + shiftright("size", 1)
    )
    shares = transform("shares", lambda share: _share(share, max_passes))
    allocated = with_midpoints.join(broadcast(plan), "pattern").withColumn(
        "shares", shares
    )
    copies = aggregate("shares.copies", lit(0), lambda acc, x: acc + x)
    passthrough_names = [
        name
        for name in docs.columns
        if name.lower() not in ("size", "copies", "shares")
    ]
    passthrough_cols = (col("row")[name].alias(name) for name in passthrough_names)
    return allocated.select(*passthrough_cols, "size", copies.alias("copies"), "shares")


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, with all columns unchanged, as many times as `allocate_samples` samples it."""
    wrapped = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("rest")
    )
    allocated = allocate_samples(wrapped, weights, budget, max_passes, seed)
    repeated = allocated.select("text", "rest", explode(array_repeat(lit(0), "copies")))
    return repeated.select(
        *(
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def _membership_pattern(docs: DataFrame) -> Column:
    if not isinstance(docs.schema["source"].dataType, ArrayType):
        return array(col("source").cast("string"))
    source_names = array_sort(array_distinct(col("source").cast("array<string>")))
    return coalesce(source_names, array(lit(None).cast("string")))


def _plan_allocation(
    slices: DataFrame, weights: Weights, budget: float, max_passes: int
) -> pa.Table:
    """Compute the range of word offsets allocated to each source within each membership pattern."""
    pattern_rows = (
        slices.groupBy("pattern").agg(F.sum("size")).limit(MAX_PATTERNS + 1).collect()
    )
    if len(pattern_rows) > MAX_PATTERNS:
        raise ValueError(
            f"the documents have more than {MAX_PATTERNS} different sets of sources"
        )
    pattern_sizes = dict(
        sorted(((tuple(pattern), size) for pattern, size in pattern_rows), key=repr)
    )
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))

    weights = weights(sort_sources(source_sizes)) if callable(weights) else weights
    limits = {source: max_passes * size for source, size in source_sizes.items()}
    targets = allocate_by_weight(budget * sum(pattern_sizes.values()), weights, limits)
    flows = min_cost_max_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )

    def build_source_ranges(flow: Mapping[Source, int]) -> list[tuple]:
        ends = zip(flow, accumulate(flow.values()))
        return [
            (source, source_sizes[source], targets[source], end - flow[source], end)
            for source, end in ends
        ]

    columns = (
        list(pattern_sizes),
        list(pattern_sizes.values()),
        [build_source_ranges(flows[pattern]) for pattern in pattern_sizes],
    )
    return pa.table(dict(zip(_PLAN_FIELDS, columns)), schema=pa.schema(_PLAN_FIELDS))


def _words_before(partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _share(share: Column, max_passes: int) -> Column:
    midpoints = array(
        *(
            col("middle") + pass_index * col("pattern_size")
            for pass_index in range(max_passes)
        )
    )
    midpoints_in_range = F.filter(
        midpoints,
        lambda midpoint: (col("size") > 0)
        & (share["start"] <= midpoint)
        & (midpoint < share["end"]),
    )
    fields = {
        "source": share["source"],
        "source_size": share["size"],
        "target": share["target"],
    }
    return struct(
        *(value.alias(name) for name, value in fields.items()),
        F.size(midpoints_in_range).alias("copies"),
    )
