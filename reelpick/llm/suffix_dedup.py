"""Remove every long byte string that occurs more than once in a corpus, using a distributed suffix array.

The texts are stored once, in blocks, and are never shuffled. A substring is referenced by its *span*: the `address`
of its block, and its `start` and `end` byte offsets within that block's concatenated texts.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from reelpick.llm import arrays
from reelpick.llm.arrays import (
    EMPTY_ARRAY,
    coverage_mask,
    from_bytes,
    lengths_to_offsets,
    find_true_runs,
    to_bytes,
)
from reelpick.llm.blocks import (
    split_into_blocks,
    finalize_blocks,
    flat_map_blocks,
    cogroup_with_rows,
    transform_blocks,
    total_size,
)
from reelpick.llm.difference_cover import (
    SUFFIXES_PER_RANGE,
    Level,
    find_repeated_prefixes,
)
from reelpick.llm.packets import PACKET_SCHEMA, serialize_packets
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.witnesses import Witnesses, candidate_window_mask, ruled_out

MIN_BYTES = 200
BLOCK_BYTES = 4 << 20
WINDOWS_PER_PASSAGE = 1 << 16
STRINGS_PER_BATCH = 1 << 15
QUAD_MULTIPLIER = np.uint32(0x85EBCA6B)
SPAN_SCHEMA = "address long, start long, end long"

# Witness length as a fraction of the window width. Longer witnesses prune more windows, but more of them are needed.
TEXT_WITNESS_SHARE = 2 / 3
PASSAGE_WITNESS_SHARE = 15 / 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    range_size: int = SUFFIXES_PER_RANGE,
) -> DataFrame:
    """Remove repeated substrings, returning (doc_id, n_bytes, spans, kept) for every (doc_id, text) row.

    A byte is removed if it is covered by a substring of `min_bytes` that also occurs elsewhere in the input: in another
    document, or in the same one, overlapping or not. All occurrences are removed. `spans` lists the maximal removed
    ranges as half-open (start, end), and `kept` holds the remaining UTF-8 bytes, which may be cut mid-character.

    Two exact reductions keep the suffix array small. Identical texts are deduplicated, and so are identical passages.
    Suffixes proved unique (see `witnesses`), first among the texts and then among the passages, are pruned. The rest
    are sorted by `difference_cover`.

    Null text is treated as empty. Every row is a separate document regardless of its id, so duplicate rows count as
    repeats. Other columns are ignored, and empty input returns an empty DataFrame. Long texts are never truncated.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    spark = docs.sparkSession
    data = coalesce(col("text").cast("binary"), lit(b"")).alias("data")
    texts = docs.select(col("doc_id").cast("long"), data).withColumn(
        "digest", _digest("data")
    )
    corpus = ScratchStorage(spark).blocks(split_into_blocks(texts, "data", block_bytes))

    with ScratchStorage(spark) as scratch:
        long_texts = scratch.table(
            _digest_texts(corpus).filter(col("end") - col("start") >= min_bytes)
        )
        distinct_texts = scratch.table(_deduplicate_by_digest(long_texts))
        with ScratchStorage(spark) as filter_scratch:
            blocks = filter_scratch.blocks(
                _build_excerpt_blocks(corpus, distinct_texts, min_bytes, block_bytes)
            )
            passages = _find_candidate_passages(blocks, min_bytes).withColumn(
                "digest", _digest("data")
            )
            passages = scratch.table(passages.drop("data"))
        distinct_passages = scratch.table(_deduplicate_by_digest(passages))
        excerpts = _build_excerpt_blocks(
            corpus, distinct_passages, min_bytes, block_bytes // 2
        )
        repeats = _find_repeated_spans(excerpts, min_bytes, range_size, scratch)
        duplicates = _find_duplicate_spans(long_texts, distinct_texts).union(
            _find_duplicate_spans(passages, distinct_passages)
        )
        spans = ScratchStorage(spark).table(repeats.union(duplicates))

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return cogroup_with_rows(corpus, spans, _cut, schema)


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256))


def _digest_texts(corpus: DataFrame) -> DataFrame:
    """Return the span and `digest` of every text."""

    def extract_spans(address: int, rows: pa.RecordBatch) -> pa.Table:
        offsets = to_bytes(rows["data"])[1]
        addresses = np.full(len(rows), address)
        return pa.table(
            {
                "address": addresses,
                "start": offsets[:-1],
                "end": offsets[1:],
                "digest": rows["digest"],
            }
        )

    return flat_map_blocks(corpus, extract_spans, f"{SPAN_SCHEMA}, digest binary")


def _deduplicate_by_digest(spans: DataFrame) -> DataFrame:
    """Return each `digest` with its `count` and first span, so that passages that recur together stay adjacent."""
    first_span = F.min(struct("address", "start", "end")).alias("first")
    return (
        spans.groupBy("digest")
        .agg(first_span, F.count("*").alias("count"))
        .select("digest", "count", "first.*")
    )


def _find_duplicate_spans(spans: DataFrame, digest_counts: DataFrame) -> DataFrame:
    """Return every span whose digest occurs more than once, as counted by `_deduplicate_by_digest`."""
    return spans.join(
        digest_counts.filter(col("count") > 1), "digest", "left_semi"
    ).select("address", "start", "end")


def _build_excerpt_blocks(
    corpus: DataFrame, places: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    """Build (origin, offset, data) blocks with exactly the windows in the `places` spans. Materialize them before use.

    Spans with consecutive windows are merged into one excerpt, so their overlapping bytes are sorted only once.
    """

    def extract_excerpts(rows: pa.RecordBatch, spans: pa.Table) -> pa.Table:
        data = to_bytes(rows["data"])[0]
        starts, ends = arrays.merge_intervals(
            np.asarray(spans["start"]), np.asarray(spans["end"]) - width + 1
        )
        origins = spans["address"][: len(starts)].combine_chunks()
        excerpts = pa.record_batch(
            {
                "origin": origins,
                "offset": starts,
                "data": _slice_bytes(data, starts, ends + width - 1),
            }
        )
        return serialize_packets(
            0,
            ((0, [batch]) for batch in arrays.rebatch([excerpts], "data", block_bytes)),
        )

    blocks = cogroup_with_rows(
        corpus,
        places.select("address", "start", "end"),
        extract_excerpts,
        PACKET_SCHEMA,
    )
    return blocks.withColumn("address", monotonically_increasing_id())


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
    )


@dataclass(frozen=True)
class _Syncmers:
    """Selects syncmers of `length` bytes (a multiple of eight) as witnesses for windows of `width` bytes."""

    width: int
    length: int

    @classmethod
    def filling(cls, fraction: float, width: int) -> Self:
        return cls(width, int(fraction * width) // 8 * 8)

    @property
    def margin(self) -> int:
        return self.width - self.length

    @property
    def reach(self) -> int:
        return min(self.margin + 1, self.length - 3)

    def starts(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets of substrings whose first `reach` 4-grams have their minimum hash at either end.

        At least one of any `reach` consecutive substrings is selected.
        """
        count = len(data) - self.length + 1
        selected = [EMPTY_ARRAY]
        for batch_start in range(0, count, STRINGS_PER_BATCH):
            batch_size = min(STRINGS_PER_BATCH, count - batch_start)
            hashes = (
                np.ndarray(
                    batch_size + self.reach - 1, "<u4", data, batch_start, strides=1
                )
                * QUAD_MULTIPLIER
            )
            rolling_min, covered = hashes, 1
            while covered < self.reach:
                step = min(covered, self.reach - covered)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                covered = covered + step
            selected.append(
                batch_start
                + np.flatnonzero(
                    (hashes[:batch_size] == rolling_min)
                    | (hashes[-batch_size:] == rolling_min)
                )
            )
        return np.concatenate(selected)

    def find(self, rows: pa.RecordBatch) -> Witnesses:
        data, offsets = to_bytes(rows["data"])
        positions = self.starts(data)
        uint64_view = arrays.sliding_uint64(data)
        positions = positions[
            candidate_window_mask(offsets, self.length, EMPTY_ARRAY, EMPTY_ARRAY)[
                positions
            ]
        ]
        keys = np.zeros(len(positions), np.uint64)
        for offset in range(0, self.length, 8):
            keys = arrays.hash_pairs(keys, uint64_view[offset:][positions])
        return keys, positions - self.margin, np.full(len(positions), self.margin + 1)

    def ruled_out(self, blocks: DataFrame, with_common: bool = False) -> DataFrame:
        return ruled_out(
            blocks, self.find, 2 * total_size(blocks) / self.reach, with_common
        )


def _find_candidate_passages(blocks: DataFrame, width: int) -> DataFrame:
    """Return passage spans and `data` such that each potentially repeated window is in exactly one passage.

    Passages are split at their outermost witnesses and at common ones, so shared content yields identical passages
    regardless of the surrounding text.
    """
    syncmers = _Syncmers.filling(TEXT_WITNESS_SHARE, width)
    margin = syncmers.margin

    def extract_passages(
        rows: pa.RecordBatch, window_starts=EMPTY_ARRAY, window_counts=EMPTY_ARRAY
    ) -> pa.Table:
        data, offsets = to_bytes(rows["data"])
        is_candidate = candidate_window_mask(
            offsets, width, window_starts, window_counts
        )
        starts, ends = find_true_runs(is_candidate)
        positions = np.concatenate([[0], syncmers.starts(data), [len(data)]])
        outermost = (
            positions[np.searchsorted(positions, starts)],
            positions[np.searchsorted(positions, ends + margin) - 1] - margin + 1,
        )
        splits = np.concatenate(
            [
                *outermost,
                window_starts[window_counts == 0] + margin,
                np.arange(0, len(data), WINDOWS_PER_PASSAGE),
            ]
        )
        splits = splits[(splits > 0) & (splits < len(data))]
        splits = splits[is_candidate[splits - 1] & is_candidate[splits]]
        starts = np.union1d(starts, splits)
        ends = np.union1d(ends, splits)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        shifts = (np.asarray(rows["offset"]) - offsets[:-1])[row_indices]
        ends = ends + width - 1
        spans = {
            "address": rows["origin"].take(row_indices),
            "start": starts + shifts,
            "end": ends + shifts,
        }
        return pa.table({**spans, "data": _slice_bytes(data, starts, ends)})

    pruned_windows = syncmers.ruled_out(blocks, with_common=True)
    return finalize_blocks(
        blocks, extract_passages, pruned_windows, f"{SPAN_SCHEMA}, data binary"
    )


def _build_candidate_blocks(blocks: DataFrame, width: int) -> DataFrame:
    """Convert blocks of distinct passages to `difference_cover` input, pruning windows that are unique among them.

    After deduplication, most windows of a duplicated passage have no remaining match. Each block ends with an index of
    its runs of candidate windows: each run's start in the block, and its source block and offset in the corpus.
    """

    def compact_block(
        rows: pa.RecordBatch, window_starts=EMPTY_ARRAY, window_counts=EMPTY_ARRAY
    ) -> list:
        data, offsets = to_bytes(rows["data"])
        is_candidate = candidate_window_mask(
            offsets, width, window_starts, window_counts
        )
        starts, ends = find_true_runs(is_candidate)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        is_covered = coverage_mask(len(data), starts, ends + width - 1)
        compacted_mask = is_candidate[is_covered]
        shifts = (np.asarray(rows["offset"]) - offsets[:-1])[row_indices]
        index = {
            "start": find_true_runs(compacted_mask)[0],
            "origin": rows["origin"].take(row_indices),
            "offset": starts + shifts,
        }
        return [data[is_covered], compacted_mask, pa.record_batch(index)]

    return transform_blocks(
        blocks,
        compact_block,
        _Syncmers.filling(PASSAGE_WITNESS_SHARE, width).ruled_out(blocks),
    )


def _find_repeated_spans(
    excerpts: DataFrame, width: int, range_size: int, scratch: ScratchStorage
) -> DataFrame:
    """Return the span of each run of windows that occur more than once in the excerpt blocks."""
    spark = excerpts.sparkSession

    def to_corpus_spans(
        symbols: np.ndarray, _, index: pa.RecordBatch, positions=EMPTY_ARRAY
    ) -> pa.Table:
        starts, ends = find_true_runs(
            np.bincount(positions, minlength=len(symbols)) > 0
        )
        runs = index.take(np.searchsorted(index["start"], starts, "right") - 1)
        shifts = np.asarray(runs["offset"]) - np.asarray(runs["start"])
        return pa.table(
            {
                "address": runs["origin"],
                "start": starts + shifts,
                "end": ends + width - 1 + shifts,
            }
        )

    with ScratchStorage(spark) as filter_scratch:
        blocks = filter_scratch.blocks(excerpts)
        candidates = scratch.blocks(_build_candidate_blocks(blocks, width))
    if not (size := total_size(candidates)):
        return spark.createDataFrame([], SPAN_SCHEMA)
    with ScratchStorage(spark) as sort_scratch:
        repeated = find_repeated_prefixes(
            candidates, Level(size, width, range_size=range_size), sort_scratch
        )
        return scratch.table(
            finalize_blocks(candidates, to_corpus_spans, repeated, SPAN_SCHEMA)
        )


def _cut(rows: pa.RecordBatch, places: pa.Table) -> pa.Table:
    data, offsets = to_bytes(rows["data"])
    row_indices = np.searchsorted(offsets, np.asarray(places["start"]), "right") - 1
    # Leave a gap after each text so that spans of adjacent texts don't merge.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = arrays.merge_intervals(
        *(np.asarray(places[column]) + row_indices for column in ("start", "end"))
    )
    row_indices, span_offsets = np.searchsorted(
        padded_offsets, starts, "right"
    ) - 1, np.searchsorted(starts, padded_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_indices], ends - padded_offsets[row_indices]],
        ["start", "end"],
    )
    remaining = data[
        ~coverage_mask(len(data), starts - row_indices, ends - row_indices)
    ]
    kept = from_bytes(
        remaining, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    ).cast(pa.binary())
    columns = [
        rows["doc_id"],
        np.diff(offsets),
        arrays.to_list_array(spans, span_offsets),
        kept,
    ]
    return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])
