"""Task sizing and skew-resistant many-to-one joins that check table size before broadcasting.

Samples taken here only affect how rows are partitioned across tasks. They never change a result.
"""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelwatch.config import (
    BROADCAST_BYTES_CONF,
    MAX_TASK_ROWS_CONF,
    MIN_TASK_ROWS_CONF,
    SEED,
)
from gavelwatch.functions.sql import to_columns, comma_join
from gavelwatch.operators.bloom import bloom_prefilter
from gavelwatch.sources.scratch import materialize

# A share is the target number of input rows per task. A sample holds SAMPLES_PER_SHARE rows per share,
# for at most MAX_SHARES shares, so anything derived from it is bounded regardless of input size.
SAMPLES_PER_SHARE = 64
MAX_SHARES = 50_000

_TINY_TABLE_BYTES = 2**20

# Aggregate expression for a table's size in bytes. The JSON field names approximate hash table overhead.
TABLE_BYTES_EXPR = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks per stage on this cluster."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(num_partitions))


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return ``task_count``, increased if needed to stay within the maximum rows per task."""
    return max(
        task_count(spark),
        math.ceil(row_count / int(spark.conf.get(*MAX_TASK_ROWS_CONF))),
    )


def in_tasks(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so the next grouping runs in ``tasks`` tasks, if the default shuffle has fewer."""
    return (
        rows.repartition(tasks, *keys)
        if tasks > task_count(rows.sparkSession)
        else rows
    )


def coalesce_for_partial_agg(rows: DataFrame) -> DataFrame:
    """Coalesce input partitions without a shuffle before a sketch aggregation or a per-group limit.

    Each task sends one bounded partial result per group to the same reducer. Coalescing makes their
    number scale with the cluster size instead of the input size.
    """
    return rows.coalesce(2 * task_count(rows.sparkSession))


def repeat_rows(rows: DataFrame, count: str, keys: Sequence[str]) -> DataFrame:
    """Repeat each row by the value of its ``count`` column (at least 1), adding a 1-based ``copy_no``.

    Large counts are first split into chunks, which are repartitioned by ``keys`` and chunk.
    """
    return (
        rows.selectExpr("*", f"greatest(ceil(sqrt({count})), 16) AS _chunk")
        .selectExpr("*", f"explode(sequence(1L, {count}, _chunk)) AS _from")
        .repartition(task_count(rows.sparkSession), *keys, "_from")
        .selectExpr(
            *rows.columns,
            f"explode(sequence(_from, least(_from + _chunk - 1, {count}))) AS copy_no",
        )
    )


@dataclass(frozen=True)
class SharedSample:
    """A cached sample to pass as ``like`` to several operations, so the table is counted and sampled only once."""

    take: Callable[[], DataFrame | None]

    @classmethod
    def of(cls, rows: DataFrame) -> "SharedSample":
        """Create a lazy sample of ``rows``. Nothing is read until it is first used."""
        lock = threading.Lock()

        @cache
        def materialize_sample() -> DataFrame | None:
            sample = sample_for_skew(rows)
            return None if sample is None else materialize(sample)

        def get_sample() -> DataFrame | None:
            with lock:
                return materialize_sample()

        return cls(get_sample)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "SharedSample":
        """Return a shared sample with the row-wise transformation ``func`` applied lazily."""
        return SharedSample(
            lambda: None if (sample := self.take()) is None else func(sample)
        )


SkewReference = DataFrame | SharedSample


def sample_for_skew(rows: SkewReference) -> DataFrame | None:
    """Return a sample in which a group with over SAMPLES_PER_SHARE rows is too large for one task.

    Returns None if the whole input is small enough for one task.
    """
    if isinstance(rows, SharedSample):
        return rows.take()
    spark = rows.sparkSession
    row_count = rows.count()
    num_tasks = min(task_count_for_rows(spark, row_count), MAX_SHARES)
    rows_per_task = max(
        int(spark.conf.get(*MIN_TASK_ROWS_CONF)), math.ceil(row_count / num_tasks)
    )
    if row_count <= rows_per_task:
        return None
    return rows.sample(fraction=min(1.0, SAMPLES_PER_SHARE / rows_per_task), seed=SEED)


def size_in_bytes(rows: DataFrame) -> int:
    """Scan a table to measure its size in bytes."""
    return rows.selectExpr(TABLE_BYTES_EXPR).collect()[0][0]


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes can be broadcast. If auto-broadcast is disabled, only tiny tables qualify."""
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return size <= int(spark.conf.get(*BROADCAST_BYTES_CONF)) and (
        size <= _TINY_TABLE_BYTES or not auto_broadcast_disabled
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    dimension_bytes: int | None = None,
    like: SkewReference | None = None,
) -> DataFrame:
    """Join each fact to its row of ``dimension``, as an inner, left, semi or anti join.

    The dimension is broadcast if its measured size, or the upper bound given in ``dimension_bytes``,
    is small enough. Otherwise this falls back to ``salted_join``, with the facts of a semi join
    prefiltered by a Bloom filter.
    """
    size = size_in_bytes(dimension) if dimension_bytes is None else dimension_bytes
    if fits_broadcast(facts.sparkSession, size):
        return facts.join(F.broadcast(dimension), list(on), how)
    candidate_facts = (
        bloom_prefilter(facts, dimension, on) if how == "left_semi" else facts
    )
    return salted_join(
        candidate_facts, dimension, on, how, like=facts if like is None else like
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like: SkewReference | None = None,
) -> DataFrame:
    """Perform a many-to-one join, salting only the hot keys that would overload a task.

    Hot keys are detected in ``like``, a cheaper table with the same join keys, or in ``facts`` by default.
    """
    hot_keys = _find_hot_keys(facts if like is None else like, on)
    if hot_keys is None:
        return facts.join(dimension, list(on), how)
    # Salting by source partition also spreads out exact duplicate rows, and a
    # retried task assigns each row the same salt.
    salted_facts = _with_salt(
        facts, hot_keys, on, "pmod(spark_partition_id(), nvl(_salts, 1))"
    )
    replicated_dimension = _with_salt(
        dimension, hot_keys, on, "explode(sequence(0, nvl(_salts, 1) - 1))"
    )
    return salted_facts.join(replicated_dimension, [*on, "_salt"], how).drop("_salt")


def filter_by_changed_keys(
    changes: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that keeps the rows whose keys occur in ``changes``."""
    return lambda rows: lookup_join(
        rows, changes.select(*keys).distinct(), keys, "left_semi"
    )


def _key_hash_expr(on: Sequence[str]) -> str:
    """Hash the join key so that null can match as a hot key. A collision only salts an extra key."""
    return f"xxhash64({comma_join(on)}) AS _key"


def _find_hot_keys(rows: SkewReference, on: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed the target rows per task. There are at most about MAX_SHARES of them."""
    sample = sample_for_skew(
        rows.transform(lambda df: df.selectExpr(_key_hash_expr(on)))
    )
    if sample is None:
        return None
    hot_keys = (
        sample.groupBy("_key")
        .agg(*to_columns(f"count(*) / {SAMPLES_PER_SHARE} AS shares"))
        .filter("shares > 1")
        .selectExpr("_key", "int(ceil(4 * shares)) AS _salts")
        .toArrow()
    )
    return sample.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _with_salt(
    rows: DataFrame, hot: DataFrame, on: Sequence[str], salt_expr: str
) -> DataFrame:
    return (
        rows.selectExpr("*", _key_hash_expr(on))
        .join(F.broadcast(hot), "_key", "left")
        .selectExpr("*", f"{salt_expr} AS _salt")
        .drop("_key", "_salts")
    )
