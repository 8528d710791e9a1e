"""Memory cleanup for Python workers, which Spark reuses across tasks and stages."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return unused memory held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
