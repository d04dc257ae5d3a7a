"""Memory of Python workers between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def gives_back(function: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Return free memory to the system when a task of an Arrow function ends.

    Spark keeps workers for later tasks, and freed arrays stay with their process: idle
    workers of one job would take the room that the next job needs.
    """
    @wraps(function)
    def run(*args):
        yield from function(*args)
        give_back()
    return run


def give_back() -> None:
    """Return this process's free memory to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)
