"""Deduplicate long word sequences using recompression, keeping the first occurrence of each."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from reelpick.llm import arrays
from reelpick.llm.arrays import (
    EMPTY_ARRAY,
    coverage_mask,
    first_occurrences,
    lengths_to_offsets,
)
from reelpick.llm.blocks import split_into_blocks, exchange, finalize_blocks, total_size
from reelpick.llm.packets import SELF, MessageBatch
from reelpick.llm.recompression import HIGH_LEVEL_WORDS, high_level_symbols
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.witnesses import (
    Witnesses,
    bucket_count,
    candidate_window_mask,
    ruled_out,
)
from reelpick.llm.words import find_words

WINDOW_WORDS = 20
BLOCK_BYTES = 2 << 20
TYPICAL_WORD_BYTES = 8
MAX_ID = np.iinfo(np.int64).max


def remove_repeated_words(
    docs: DataFrame, window_size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate word sequences from `text` in (doc_id, text, ...), and add `n_words` and `n_removed`.

    A word and its trailing whitespace are removed if the word lies in a window of `window_size` words whose sequence
    also starts earlier in the input: in a document with a smaller id, or earlier in the same document.

    The texts are recompressed and their high-level symbols are counted across the corpus. A window is a candidate
    duplicate only if none of its interior symbols is unique. Candidates are bucketed by one fingerprint and verified
    by a second, 64-bit fingerprint of all their words. All but the first occurrence of each are removed.

    Null texts stay null and have no words. Null ids sort last. Rows with the same id are ranked in read order, so one
    of a set of duplicate rows keeps its words. Other columns pass through, but existing `n_words` and `n_removed`
    columns are overwritten. Empty input gives empty output, and long texts are processed in full.
    """
    input_cols = [
        name for name in docs.columns if name.lower() not in ("n_words", "n_removed")
    ]
    sort_key = coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("order")
    input_df = docs.select(
        struct("*").dropFields("text").alias("rest"), "text", sort_key
    )
    schema = (
        input_df.select("rest", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    blocks = split_into_blocks(
        input_df,
        "text",
        block_bytes,
        lambda batch: [batch.take(pc.sort_indices(batch["order"]))],
    )
    blocks = ScratchStorage(docs.sparkSession).blocks(blocks)
    estimated_words = total_size(blocks) / TYPICAL_WORD_BYTES
    unique_windows = ruled_out(
        blocks,
        lambda batch: _context_witnesses(batch, window_size),
        expected=estimated_words / HIGH_LEVEL_WORDS,
    )
    duplicate_windows = _find_duplicate_windows(
        blocks, unique_windows, window_size, bucket_count(blocks, estimated_words / 2)
    )

    def deduplicate_block(
        batch: pa.RecordBatch, starts: np.ndarray = EMPTY_ARRAY
    ) -> pa.Table:
        return pa.table(
            [batch["rest"], *_cut(batch["text"], starts, window_size)],
            arrow_schema.names,
        ).cast(arrow_schema)

    output_cols = (
        "text" if name == "text" else col("rest")[name].alias(name)
        for name in input_cols
    )
    return finalize_blocks(blocks, deduplicate_block, duplicate_windows, schema).select(
        *output_cols, "n_words", "n_removed"
    )


def _context_witnesses(batch: pa.RecordBatch, window_size: int) -> Witnesses:
    tokens = find_words(batch["text"]).hashes()
    symbol_ids, _, first, last = high_level_symbols(tokens, window_size)
    prefix_sums = np.cumsum(tokens)
    return (
        arrays.hash_pairs(
            symbol_ids, prefix_sums[last] - prefix_sums[first] + tokens[first]
        ),
        last - window_size + 1,
        window_size - last + first,
    )


def _find_duplicate_windows(
    blocks: DataFrame, unique_windows: DataFrame, window_size: int, num_buckets: int
) -> DataFrame:
    """Return replies with the start positions of windows that also occur earlier.

    Each block deduplicates locally and sends only its first occurrence of each window to the buckets.
    """

    def build_requests(
        batch: pa.RecordBatch, unique_starts=EMPTY_ARRAY, unique_counts=EMPTY_ARRAY
    ) -> Iterator[MessageBatch]:
        words = find_words(batch["text"])
        is_candidate = candidate_window_mask(
            words.word_offsets, window_size, unique_starts, unique_counts
        )
        starts, ends = arrays.find_true_runs(is_candidate)
        word_indices = np.flatnonzero(
            coverage_mask(len(is_candidate), starts, ends + window_size - 1)
        )
        tokens = arrays.hash_slices(
            words.data, words.starts[word_indices], words.ends[word_indices]
        )
        offsets = np.flatnonzero(is_candidate[word_indices])
        fingerprints = arrays.hash_windows(tokens, window_size)[offsets]
        prefix_sums = np.cumsum(tokens)
        first_indices, _ = first_occurrences(fingerprints)
        yield SELF, [word_indices[np.delete(offsets, first_indices)]]
        offsets = offsets[first_indices]
        sort_keys = np.asarray(batch["order"])[
            np.searchsorted(words.word_offsets, word_indices[offsets], "right") - 1
        ]
        yield (
            prefix_sums[offsets + window_size - 1]
            - prefix_sums[offsets]
            + tokens[offsets]
        ) % num_buckets, [word_indices[offsets], sort_keys, fingerprints[first_indices]]

    def build_replies(
        _,
        senders: np.ndarray,
        starts: np.ndarray,
        sort_keys: np.ndarray,
        fingerprints: np.ndarray,
    ) -> MessageBatch:
        order = np.argsort(sort_keys, kind="stable")
        is_duplicate = np.ones(len(sort_keys), bool)
        is_duplicate[order[first_occurrences(fingerprints[order])[0]]] = False
        return senders[is_duplicate], [starts[is_duplicate]]

    return exchange(blocks, build_requests, num_buckets, build_replies, unique_windows)


def _cut(
    texts: pa.Array, starts: np.ndarray, window_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Remove the windows at `starts` and return (remaining texts, original word counts, removed word counts)."""
    words = find_words(texts)
    removed = np.flatnonzero(
        coverage_mask(len(words.starts), starts, starts + window_size)
    )
    bounds = np.searchsorted(removed, words.word_offsets)
    next_starts = np.append(words.starts, len(words.data))[removed + 1]
    starts = words.starts[removed]
    ends = np.minimum(next_starts, np.repeat(words.byte_offsets[1:], np.diff(bounds)))
    remaining = words.data[~coverage_mask(len(words.data), starts, ends)]
    deduped = arrays.from_bytes(
        remaining, words.byte_offsets - lengths_to_offsets(ends - starts)[bounds]
    ).view(pa.large_string())
    return (
        pc.if_else(texts.is_null(), None, deduped),
        np.diff(words.word_offsets),
        np.diff(bounds),
    )
