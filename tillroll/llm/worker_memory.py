"""Memory that Python workers hold between tasks.

Spark keeps workers for later tasks.  Left alone, each of them also keeps the
memory of the largest batch it ever saw, while other stages need the room.
"""

from __future__ import annotations

import ctypes
from functools import cache

import pyarrow as pa
from pyspark import TaskContext

LARGE = 8 << 20  # bytes from which a buffer goes back to the system as soon as it is free
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3  # glibc's numbers of these settings


@cache
def _free_large_buffers() -> None:
    pa.set_memory_pool(pa.system_memory_pool())
    set_option = getattr(ctypes.CDLL(None), "mallopt", None)  # glibc alone has it
    if set_option:
        set_option(_MMAP_THRESHOLD, LARGE)
        set_option(_TRIM_THRESHOLD, 2 * LARGE)


def free_large_buffers() -> None:
    """Let this worker give large buffers back once they are free; does nothing outside tasks."""
    if TaskContext.get() is not None:
        _free_large_buffers()
