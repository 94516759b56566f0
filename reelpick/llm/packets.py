"""Route columnar entries to integer addresses through Spark's shuffle, batching many entries per row.

A Spark row costs about twenty bytes, several times the size of the word it would describe. All entries from one sender
to one address are therefore batched into a *packet* of compressed columns. With millions of addresses, each packet
would hold only one or two entries, so a sender is limited to `FAN_OUT` destinations. Beyond that, intermediate relays
merge and repartition the entries, at the cost of one extra shuffle for each power of `FAN_OUT`.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from zstandard import ZstdCompressor

from reelpick.llm.arrays import group_starts, release_memory, mix64
from reelpick.llm.packing import Values, concatenate, pack, unpack
from reelpick.session import get_parallelism

# (destination address of each entry, columns). Batches addressed to `SELF` return unchanged with the sender's replies.
MessageBatch = tuple[np.ndarray | None, Sequence[Values]]
SELF = None

Packet = tuple[int, Sequence[Values]]

PACKET_SCHEMA = "address long, sender long, size long, columns array<binary>"
FAN_OUT = 256

_CONTENT_COLUMNS = ("sender", "size", "columns")


class PacketRouter:
    """Routes requests from blocks to `num_buckets` addresses, and routes the replies back."""

    def __init__(self, num_buckets: int):
        self._buckets = num_buckets
        self._hops = max(1, math.ceil(math.log(num_buckets, FAN_OUT)))
        self._fan_out = math.ceil(num_buckets ** (1 / self._hops))

    def post(
        self, sender: int, batches: Iterable[MessageBatch], signed: bool = True
    ) -> Iterator[Packet]:
        """Yield the packets for the first hop. If `signed`, relayed entries include their original sender."""
        for addresses, columns in batches:
            if addresses is SELF:
                yield ~sender, columns
            elif self._hops == 1:
                yield from _split_by_address(addresses, columns)
            else:
                header = (
                    [addresses, np.full(len(addresses), sender)]
                    if signed
                    else [addresses]
                )
                yield from _split_by_address(
                    self._relays(1, _hash_addresses(np.array([sender])), addresses),
                    [*header, *columns],
                )

    def answer(
        self, requests: DataFrame, reply_fn: Callable[..., MessageBatch]
    ) -> DataFrame:
        """Route requests to their buckets, and the result of `reply_fn(bucket, senders, *columns)` to the senders."""

        def process_bucket(bucket: int, received: pa.Table) -> Iterator[Packet]:
            columns = concat_packet_columns(received)
            if self._hops == 1:
                columns.insert(
                    0,
                    np.repeat(
                        np.asarray(received["sender"]), np.asarray(received["size"])
                    ),
                )
            else:
                order = np.argsort(columns[0], kind="stable")
                columns = [column.take(order) for column in columns]
            return self.post(bucket, [reply_fn(bucket, *columns)], signed=False)

        replies = self._forward(
            self._at_each_address(self._forward(requests), process_bucket)
        )
        return replies.withColumn(
            "address", when(col("address") < 0, col("sender")).otherwise(col("address"))
        )

    def _relays(
        self, hop: int, origin: np.ndarray | int, addresses: np.ndarray
    ) -> np.ndarray:
        """Return each address's relay id. Later relays serve fewer addresses and more origins, keeping load constant."""
        num_groups = self._fan_out**hop
        return (
            origin % self._fan_out ** (self._hops - hop) * num_groups
            + _hash_addresses(addresses) % num_groups
        )

    def _forward(self, packets: DataFrame, hop: int = 1) -> DataFrame:
        def relay_packets(relay_id: int, received: pa.Table) -> Iterator[Packet]:
            addresses, *columns = concat_packet_columns(received)
            if hop + 1 == self._hops:
                return _split_by_address(addresses, columns)
            return _split_by_address(
                self._relays(hop + 1, relay_id // self._fan_out**hop, addresses),
                [addresses, *columns],
            )

        return (
            packets
            if hop == self._hops
            else self._forward(self._at_each_address(packets, relay_packets), hop + 1)
        )

    def _at_each_address(
        self, packets: DataFrame, handler: Callable[[int, pa.Table], Iterable[Packet]]
    ) -> DataFrame:
        def process_group(key: tuple, received: pa.Table) -> pa.Table:
            if (address := key[-1].as_py()) < 0:
                return received.select(["address", *_CONTENT_COLUMNS])
            release_memory()
            return serialize_packets(
                address, handler(address, received.sort_by("sender"))
            )

        # Assign addresses to tasks round-robin, since hash partitioning is skewed with few addresses per task.
        num_tasks = min(get_parallelism(packets.sparkSession), self._buckets)
        address = col("address")
        task_id = pmod(
            when(address >= 0, address).otherwise(xxhash64(address)), lit(num_tasks)
        ).cast("int")
        partitioned_df = packets.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        return partitioned_df.groupBy("task", "address").applyInArrow(
            process_group, PACKET_SCHEMA
        )


def serialize_packets(sender: int, packets: Iterable[Packet]) -> pa.Table:
    addresses = []
    sizes = []
    payloads = []
    compressor = ZstdCompressor(level=1)
    for address, columns in packets:
        addresses.append(address)
        sizes.append(
            columns[0].nbytes
            if isinstance(columns[0], pa.RecordBatch)
            else len(columns[0])
        )
        payloads.append([pack(column, compressor) for column in columns])
    metadata = [
        pa.array(values, pa.int64())
        for values in (addresses, [sender] * len(sizes), sizes)
    ]
    return pa.table(
        [*metadata, pa.array(payloads, pa.list_(pa.binary()))],
        ["address", *_CONTENT_COLUMNS],
    )


def concat_packet_columns(packets: pa.Table | pa.RecordBatch) -> list[Values]:
    """Deserialize the packets and concatenate each column across them."""
    return [
        concatenate([unpack(part) for part in parts])
        for parts in zip(*packets["columns"].to_pylist())
    ]


def _hash_addresses(addresses: np.ndarray) -> np.ndarray:
    return (mix64(addresses.astype(np.uint64)) >> 1).view(np.int64)


def _split_by_address(
    addresses: np.ndarray, columns: Sequence[Values]
) -> Iterator[Packet]:
    """Yield one packet per address, preserving the order of its entries."""
    fits_uint16 = len(addresses) and addresses.max() < 2**16
    order = np.argsort(
        addresses.astype(np.uint16) if fits_uint16 else addresses, kind="stable"
    )
    for indices in np.split(order, group_starts(addresses[order]))[1:]:
        yield int(addresses[indices[0]]), [column.take(indices) for column in columns]
