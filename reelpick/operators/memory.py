"""Release a finished task's memory to the operating system.

Spark reuses its Python workers in rotation. Their allocators retain freed memory, so every idle worker would
otherwise stay at the peak memory usage of its largest task.
"""

import ctypes
import sys
from collections.abc import Iterator

import pyarrow as pa

# Below this peak Arrow allocation, releasing memory isn't worth the cost of reallocating it later.
MIN_RELEASED_BYTES = 1 << 20


def with_memory_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the batches, then release unused memory once the iterator is exhausted."""
    peak_bytes = 0
    for batch in batches:
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes())
        yield batch
    if peak_bytes < MIN_RELEASED_BYTES:
        return
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
