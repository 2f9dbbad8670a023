"""Spark session setup and helpers for running independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. Jobs consist of many short stages with largely the same
# generated code, which is compiled only once given a larger codegen cache and a single class loader.
# Concurrent output writers let a task write to several partitions without sorting its rows.
SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# Spark's default limit is 64 MB, and a Python worker uses several times the batch size in memory.
ARROW_BATCH_BYTES_CONFIG = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(4 * 2**20),
)

_batch_lock = threading.Lock()
_batch_scope_counts: Counter[SparkSession] = Counter()


def get_session(app_name: str = "gavelwatch") -> SparkSession:
    """Get or create the session for CLI runs. Master, resources and directories come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=SESSION_CONFIG).getOrCreate()
    )


@contextmanager
def observing_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a clone of the session for work that uses an ``Observation``.

    In Spark 4.1, a session that has used an ``Observation`` can no longer be serialised, and neither can MLlib models
    fitted in it afterwards. Cloning leaves the caller's session unaffected.
    """
    try:
        yield SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    finally:
        # Creating a DataFrame from local rows makes the caller's session the active session again.
        spark.createDataFrame([], "nothing INT")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes within the block, for actions that send long sequences to Python.

    Blocks may overlap across threads; the last to exit restores the session config. A limit set by the user is
    never overridden.
    """
    key, max_bytes = ARROW_BATCH_BYTES_CONFIG
    with _batch_lock:
        owns_config = spark in _batch_scope_counts or spark.conf.get(key, None) is None
        if owns_config:
            spark.conf.set(key, max_bytes)
            _batch_scope_counts[spark] += 1
    try:
        yield
    finally:
        if owns_config:
            with _batch_lock:
                _batch_scope_counts[spark] -= 1
                if not _batch_scope_counts[spark]:
                    del _batch_scope_counts[spark]
                    spark.conf.unset(key)


def together(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run a few independent actions concurrently, so that each can use the task slots the others leave idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each thread gets its own copy of the caller's job group, tags and scratch scopes.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to a small number of items concurrently, using ``together``."""
    return together(spark, *(partial(action, item) for item in items))
