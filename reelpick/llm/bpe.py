"""Byte-level BPE encoding and decoding. Encoding shuffles the corpus's distinct words."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from reelpick.llm.arrays import (
    EMPTY_ARRAY,
    from_bytes,
    lengths_to_offsets,
    to_bytes,
    to_list_array,
)
from reelpick.llm.blocks import split_into_blocks, finalize_blocks
from reelpick.llm.pre_tokens import (
    BLOCK_BYTES,
    index_pre_tokens,
    compute_pre_token_values,
)
from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.vocabulary import Vocabulary

DOCUMENTS_PER_STEP = 256


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each (doc_id, text) row as (doc_id, token_ids).

    Texts are split into pre-tokens, whose positions stay in their block. Distinct pre-tokens are hash-partitioned and
    encoded once for the whole corpus. Their ids are joined back to the blocks and reassembled by position.
    `round_trip` adds a `decoded` column equivalent to calling `decode`, without a second Python worker per task.

    No special tokens are added and nothing is truncated. Null or empty text yields an empty list. Rows are encoded
    independently, so duplicate rows and null ids are preserved. Other columns are ignored, and empty input yields an
    empty DataFrame.
    """
    id_dtype = np.dtype("<u2" if len(vocabulary.token_bytes) <= 2**16 else "<u4")
    pattern = vocabulary.pattern
    token_bytes = vocabulary.token_bytes

    def pre_tokenize(batch: pa.RecordBatch) -> list:
        find_all = partial(regex.compile(pattern).findall, concurrent=False)
        return [*index_pre_tokens(batch["text"], find_all), batch.select(["doc_id"])]

    def encode_pre_tokens(words: pa.Array) -> pa.Array:
        ids = vocabulary.encode_words(words)
        return from_bytes(
            np.asarray(ids.values).astype(id_dtype),
            np.asarray(ids.offsets, np.int64) * id_dtype.itemsize,
        )

    def reassemble(
        words, word_indices, lengths, rows, reply_indices=EMPTY_ARRAY, encoded=None
    ) -> pa.Table:
        encoded_words = (
            words if encoded is None else encoded.take(np.argsort(reply_indices))
        )
        doc_offsets = lengths_to_offsets(lengths)
        id_chunks = []
        for start in range(0, len(rows), DOCUMENTS_PER_STEP):
            chunk = doc_offsets[start : start + DOCUMENTS_PER_STEP + 1]
            ids, offsets = to_bytes(
                encoded_words.take(word_indices[chunk[0] : chunk[-1]])
            )
            id_chunks.append(
                to_list_array(
                    ids.view(id_dtype).astype(np.int32),
                    offsets[chunk - chunk[0]] // id_dtype.itemsize,
                )
            )
        columns = {"doc_id": rows["doc_id"], "token_ids": pa.chunked_array(id_chunks)}
        if round_trip:
            columns["decoded"] = pa.chunked_array(
                [_join_bytes(chunk, token_bytes) for chunk in id_chunks]
            )
        return pa.table(columns)

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    blocks = ScratchStorage(docs.sparkSession).blocks(
        split_into_blocks(texts_df, "text", block_bytes, pre_tokenize)
    )
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return finalize_blocks(
        blocks, reassemble, compute_pre_token_values(blocks, encode_pre_tokens), schema
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to bytes. Return null if the list is null or contains a null or unknown id.

    This is a map-side join against a token-to-bytes lookup table the size of the vocabulary.
    """
    token_bytes = vocabulary.token_bytes

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            chunks = (
                id_lists.slice(start, DOCUMENTS_PER_STEP)
                for start in range(0, len(id_lists) or 1, DOCUMENTS_PER_STEP)
            )
            yield pa.concat_arrays(
                [_join_bytes(chunk, token_bytes) for chunk in chunks]
            )

    return decoded(token_ids)


def _join_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = np.asarray(id_lists.flatten().fill_null(-1))
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    offsets = pa.array(
        lengths_to_offsets(np.asarray(id_lists.value_lengths().fill_null(0))),
        pa.int32(),
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, tokens.cast(pa.binary()), mask=id_lists.is_null()
        ),
        b"",
    )
