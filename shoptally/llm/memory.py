"""Release memory freed by a task back to the operating system.

Spark reuses Python workers, and their allocators retain freed memory. Without an explicit release,
a worker would stay at its peak memory usage alongside whatever the session runs next.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowBatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(task: ArrowBatchMapper) -> ArrowBatchMapper:
    """Wrap a `mapInArrow` function to release memory before, between and after output batches."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for result in task(batches):
            release_memory()
            yield result
        release_memory()

    return wrapper


def release_memory() -> None:
    """Release unused pages from Arrow's memory pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))
