"""Deduplicate pre-tokens so that the tokenizer runs once per distinct pre-token in the corpus.

Each block is dictionary-encoded: documents reference pre-tokens by their *slot* (index) in the block's dictionary.
Only the dictionaries are shuffled, so a pre-token is sent at most once per block regardless of its frequency.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelpick.llm.arrays import hash_slices, release_memory, to_bytes
from reelpick.llm.blocks import exchange, total_size
from reelpick.llm.packets import MessageBatch
from reelpick.llm.packing import concatenate

BLOCK_BYTES = 10 << 20
PRE_TOKENS_PER_BUCKET = 400_000
PRE_TOKENS_PER_CHUNK = 100_000
PRE_TOKENS_PER_CALL = 20_000


def index_pre_tokens(
    texts: pa.Array, pre_tokenize: Callable[[str], list[str]]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the texts as (distinct pre-tokens, slot at each position, pre-token count per text).

    Frequent pre-tokens get low slots, which compress well. Null texts are treated as empty.
    """
    chunks, pending, lengths = [], [], []
    for text in texts.cast(pa.large_binary()):
        pre_tokens = pre_tokenize((text.as_py() or b"").decode(errors="replace"))
        lengths.append(len(pre_tokens))
        pending += pre_tokens
        if len(pending) >= PRE_TOKENS_PER_CHUNK:
            chunks.append(pa.array(pending, pa.string()))
            pending = []
    encoded = (
        pa.chunked_array([*chunks, pa.array(pending, pa.string())])
        .dictionary_encode()
        .combine_chunks()
    )
    chunks.clear()
    release_memory()
    codes = np.asarray(encoded.indices)
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    slots = np.argsort(frequency_order).astype(np.int32)[codes]
    return encoded.dictionary.take(frequency_order), slots, np.array(lengths, np.int64)


def compute_pre_token_values(
    blocks: DataFrame, compute_fn: Callable[[pa.Array], np.ndarray | pa.Array]
) -> DataFrame:
    """Return (slots, values) replies for blocks whose first column is their pre-token dictionary.

    `compute_fn` maps a batch of pre-tokens to values, and receives each distinct pre-token in the corpus exactly once.
    """
    num_cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(num_cores, total_size(blocks) // PRE_TOKENS_PER_BUCKET + 1)

    def build_requests(pre_tokens: pa.Array, *_) -> Iterator[MessageBatch]:
        data, offsets = to_bytes(pre_tokens)
        yield hash_slices(data, offsets[:-1], offsets[1:]) % num_buckets, [
            np.arange(len(pre_tokens)),
            pre_tokens,
        ]

    def build_replies(
        _, senders: np.ndarray, slots: np.ndarray, pre_tokens: pa.Array
    ) -> MessageBatch:
        encoded = pre_tokens.dictionary_encode()
        starts = range(0, len(encoded.dictionary), PRE_TOKENS_PER_CALL)
        values = concatenate(
            [
                compute_fn(encoded.dictionary.slice(start, PRE_TOKENS_PER_CALL))
                for start in starts
            ]
        )
        return senders, [slots, values.take(np.asarray(encoded.indices))]

    return exchange(blocks, build_requests, num_buckets, build_replies)
