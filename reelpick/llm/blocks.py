"""Word- and byte-level joins and aggregations that shuffle only a few bytes per element.

The corpus is stored as *blocks* of bounded size, using the same row schema as `packets`. In an `exchange`, each block
sends requests to hash buckets or key ranges, which reply to the sending blocks. Blocks are then cogrouped with their
replies in `finalize_blocks`, `transform_blocks` or the next `exchange`. Blocks persisted with `ScratchStorage.blocks`
are never reshuffled.

Per-block callbacks receive the block's columns, followed by the columns of its replies, if any.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from reelpick.llm.arrays import rebatch, release_memory
from reelpick.llm.packets import (
    PACKET_SCHEMA,
    MessageBatch,
    PacketRouter,
    serialize_packets,
    concat_packet_columns,
)
from reelpick.llm.packing import Values


def split_into_blocks(
    df: DataFrame,
    column: str,
    block_bytes: int,
    convert_fn: Callable[[pa.RecordBatch], Sequence[Values]] | None = None,
) -> DataFrame:
    """Group consecutive rows into blocks with about `block_bytes` of data in `column`.

    Persist the result before use so that block addresses are stable. By default, a block holds its rows and `size` is
    their size in bytes. With `convert_fn`, it holds the returned columns and `size` is the length of the first one.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, column, block_bytes):
            yield from serialize_packets(
                0, [(0, convert_fn(batch) if convert_fn else [batch])]
            ).to_batches()
            release_memory()

    return df.mapInArrow(build_blocks, PACKET_SCHEMA).withColumn(
        "address", monotonically_increasing_id()
    )


def total_size(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def exchange(
    blocks: DataFrame,
    request_fn: Callable[..., Iterable[MessageBatch]],
    num_buckets: int,
    reply_fn: Callable[..., MessageBatch],
    replies: DataFrame | None = None,
) -> DataFrame:
    """Shuffle each block's requests from `request_fn` to buckets and return the replies.

    `reply_fn(bucket, senders, *columns)` receives a bucket's requests ordered by sender.
    """
    router = PacketRouter(num_buckets)

    def route_requests(address: int, *columns: Values) -> pa.Table:
        return serialize_packets(address, router.post(address, request_fn(*columns)))

    return router.answer(
        _apply_per_block(blocks, replies, route_requests, PACKET_SCHEMA), reply_fn
    )


def transform_blocks(
    blocks: DataFrame,
    transform_fn: Callable[..., Sequence[Values]],
    replies: DataFrame | None = None,
) -> DataFrame:
    """Replace each block's columns with the output of `transform_fn`, preserving its address."""
    return _apply_per_block(
        blocks,
        replies,
        lambda address, *columns: serialize_packets(
            0, [(address, transform_fn(*columns))]
        ),
        PACKET_SCHEMA,
    )


def finalize_blocks(
    blocks: DataFrame,
    result_fn: Callable[..., pa.Table],
    replies: DataFrame,
    schema: StructType | str,
) -> DataFrame:
    """Convert each block and its replies to regular rows with `result_fn`."""
    return _apply_per_block(
        blocks, replies, lambda _, *columns: result_fn(*columns), schema
    )


def flat_map_blocks(
    blocks: DataFrame, result_fn: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Convert each block to regular rows with `result_fn(address, *columns)`."""
    return _apply_per_block(blocks, None, result_fn, schema)


def cogroup_with_rows(
    blocks: DataFrame, df: DataFrame, result_fn: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup blocks with the rows of `df` by `address` and apply `result_fn(*columns, matched_rows)`."""

    def process_group(block: pa.Table, matched_rows: pa.Table) -> pa.Table:
        result = result_fn(*concat_packet_columns(block), matched_rows)
        release_memory()
        return result

    return (
        blocks.groupBy("address")
        .cogroup(df.groupBy("address"))
        .applyInArrow(process_group, schema)
    )


def _apply_per_block(
    blocks: DataFrame,
    replies: DataFrame | None,
    block_fn: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    def apply_without_replies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, address in enumerate(batch["address"].to_pylist()):
                yield from block_fn(
                    address, *concat_packet_columns(batch.slice(index, 1))
                ).to_batches()
        release_memory()

    def apply_with_replies(
        key: tuple, block: pa.Table, block_replies: pa.Table
    ) -> pa.Table:
        result = block_fn(
            key[0].as_py(),
            *concat_packet_columns(block),
            *concat_packet_columns(block_replies.sort_by("sender"))
        )
        release_memory()
        return result

    if replies is None:
        return blocks.mapInArrow(apply_without_replies, schema)
    return (
        blocks.groupBy("address")
        .cogroup(replies.groupBy("address"))
        .applyInArrow(apply_with_replies, schema)
    )
