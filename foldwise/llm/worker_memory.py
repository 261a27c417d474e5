"""Helpers that limit executor off-heap memory across successive text-processing passes.

Spark reuses Python workers across tasks. Python, Arrow and native libraries each retain freed
memory in separate pools, so a worker's footprint grows to the sum of their peak usage.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 2**21
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    By default, a batch of texts takes tens of megabytes. The JVM and the Python worker each hold
    several off-heap copies of it, in memory pools that do not shrink afterwards.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def release_freed_memory() -> None:
    """Release unused pages to the OS from Arrow's memory pool and, where supported, from libc."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
