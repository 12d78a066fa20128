"""Python workers that keep no memory of the work they have done.

Spark keeps a Python worker for the next task. Freed arrays stay with the C library and with Arrow, so
that an idle worker would still hold what its largest task needed, beside the workers that are busy.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable

import pyarrow as pa


def give_back_memory() -> None:
    """Return freed memory to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def thrifty(work: Callable) -> Callable:
    """`work`, for mapInArrow or applyInArrow, with its freed memory given back at the end."""
    if inspect.isgeneratorfunction(work):

        @functools.wraps(work)
        def run(*args):
            try:
                yield from work(*args)
            finally:
                give_back_memory()
    else:

        @functools.wraps(work)
        def run(*args):
            try:
                return work(*args)
            finally:
                give_back_memory()

    run.__signature__ = inspect.signature(work)  # Spark passes the key to functions that take it
    return run
