"""Helpers for running independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8
# The remaining executor storage memory is left for job inputs, sorts and aggregations.
_RESERVABLE_MEMORY_FRACTION = 0.7

_reservations: list[int] = []
_reservation_condition = threading.Condition()


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = CONCURRENT_JOBS,
) -> list:
    """Compute ``[func(item) for item in items]`` concurrently, so stragglers don't leave cores idle.

    The threads inherit the caller's job group, so cancelling it cancels their jobs too.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def get_cache_capacity(spark: SparkSession) -> float:
    """Return the number of bytes that concurrent jobs may cache on the current executors."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    # On a cluster one entry is the driver, which caches nothing; exclude the largest to account for it.
    return _RESERVABLE_MEMORY_FRACTION * sum(storage_bytes[:-1] or storage_bytes)


@contextmanager
def reserved_cache(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of cache, blocking until they fit without evicting other threads' data.

    A reservation larger than the total capacity runs alone, and a zero-byte one never blocks.
    """
    with _reservation_condition:
        while (
            size
            and any(_reservations)
            and sum(_reservations) + size > get_cache_capacity(spark)
        ):
            _reservation_condition.wait()
        _reservations.append(size)
    try:
        yield
    finally:
        with _reservation_condition:
            _reservations.remove(size)
            _reservation_condition.notify_all()
