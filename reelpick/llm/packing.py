"""Compact binary serialization for the columns that tasks store and exchange."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from reelpick.llm.arrays import from_bytes, lengths_to_offsets, to_bytes

Values = np.ndarray | pa.Array | pa.RecordBatch

NUMBERS, RISING_NUMBERS, FLAGS, STRINGS, ROWS = range(5)


def pack(values: Values, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize and compress an integer array, boolean array, Arrow string array or Arrow record batch."""
    if isinstance(values, pa.RecordBatch):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, values.schema) as stream:
            stream.write_batch(values)
        return bytes([ROWS]) + compressor.compress(sink.getvalue())
    if isinstance(values, pa.Array):
        data, offsets = to_bytes(values)
        lengths = pack(np.diff(offsets), compressor)
        return (
            bytes([STRINGS])
            + len(lengths).to_bytes(4)
            + lengths
            + compressor.compress(data.tobytes())
        )
    if values.dtype == bool:
        return bytes([FLAGS]) + compressor.compress(values.tobytes())
    return _pack_numbers(
        np.ascontiguousarray(values).astype("<i8", copy=False), compressor
    )


def unpack(packed: bytes) -> Values:
    """Deserialize the output of `pack`. Integers are returned as int64 and strings as bytes."""
    if packed[0] == ROWS:
        return pa.ipc.open_stream(zstandard.decompress(packed[1:])).read_next_batch()
    if packed[0] == STRINGS:
        data_start = 5 + int.from_bytes(packed[1:5])
        return from_bytes(
            zstandard.decompress(packed[data_start:]),
            lengths_to_offsets(unpack(packed[5:data_start])),
        )
    if packed[0] == FLAGS:
        return np.frombuffer(zstandard.decompress(packed[1:]), bool)
    byte_planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        packed[1], -1
    )
    value_bytes = np.zeros(
        (byte_planes.shape[1], 1 << (len(byte_planes) - 1).bit_length()), np.uint8
    )
    for byte_idx, plane in enumerate(byte_planes):
        value_bytes[:, byte_idx] = plane
    values = (
        value_bytes.view(f"<u{value_bytes.shape[1]}")
        .ravel()
        .astype(np.uint64, copy=False)
        .view(np.int64)
    )
    return np.cumsum(values) if packed[0] == RISING_NUMBERS else values


def concatenate(parts: Sequence[Values]) -> Values:
    if len(parts) == 1:
        return parts[0]
    return (
        np.concatenate(parts)
        if isinstance(parts[0], np.ndarray)
        else pa.concat_arrays(parts)
    )


def _pack_numbers(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode the integers if sorted. Compress each byte plane separately, since high-order bytes rarely vary."""
    is_sorted = bool((values[1:] >= values[:-1]).all())
    if is_sorted:
        values = np.concatenate([values[:1], values[1:] - values[:-1]])
    byte_width = max(
        1, (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
    )
    stream = compressor.compressobj(size=byte_width * len(values))
    parts = [bytes([RISING_NUMBERS if is_sorted else NUMBERS, byte_width])]
    for byte_idx in range(byte_width):
        parts.append(stream.compress(values.view(np.uint8)[byte_idx::8].copy()))
        parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])
