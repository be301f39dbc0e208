"""Keeping the memory of Python workers small."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    Python workers wait for further tasks, and would keep what the largest one took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:  # not every system has it
        trim(0)
