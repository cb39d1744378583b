"""Memory of Python workers, which Spark keeps between tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back_memory() -> None:
    """Return freed memory to the system.

    Allocators keep it for later use, and idle workers would hold what their largest task needed
    while other workers and the JVM need it. Only the C library of Linux offers the second step.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
