"""Distributed passes over sequences, for scoring and iterative training."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.functions.arrow import StepBatch
from gavelwatch.operators.scaling import Scaler
from gavelwatch.operators.skew import task_count
from gavelwatch.sources.frames import cached

MAX_SHARD_ROWS = 200_000

# Branching factor of the tree aggregation, which caps the number of partial sums that any process receives.
FAN_IN = 32

# Maximum scoring tasks per core: enough to mitigate stragglers and keep task retries short.
SCORING_WAVES = 4


def to_scaled_batch(
    sequences: pa.Array, scaler: Scaler, dtype: type = np.float64
) -> tuple[StepBatch, np.ndarray]:
    """Return the scaled, unpadded steps of an Arrow column of sequences, and the scaled padding step."""
    raw = StepBatch.from_arrow(sequences, len(scaler.features))
    scaled = raw.steps - scaler.mean
    scaled /= scaler.scale
    return StepBatch(scaled.astype(dtype, copy=False), raw.offsets), np.array(
        scaler.padding, dtype
    )


def repartition_for_scoring(sequences: DataFrame) -> DataFrame:
    """Repartition round-robin to balance row counts, since short and long sequences cost the same to score.

    Size-based partitioning would concentrate the work in a few tasks. Tasks stream their rows, so the partition
    count is capped relative to the core count; more would only load the model more often. With dynamic
    allocation, the full configured task count is used.
    """
    spark = sequences.sparkSession
    num_partitions = task_count(sequences.sparkSession)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        num_partitions = min(
            num_partitions, SCORING_WAVES * spark.sparkContext.defaultParallelism
        )
    return sequences.repartition(num_partitions)


def compute_sequence_metrics(
    sequences: DataFrame,
    metrics_fn: Callable[[pa.Array], tuple[np.ndarray, ...]],
    *metric_cols: str,
) -> DataFrame:
    """Replace the ``steps`` column with the DOUBLE columns that ``metrics_fn`` computes for each Arrow batch."""

    @F.arrow_udf(f"STRUCT<{', '.join(f'{name}: DOUBLE' for name in metric_cols)}>")
    def metrics_udf(steps: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [column.astype(np.float64) for column in metrics_fn(steps)], metric_cols
        )

    passthrough_cols = [
        name for name in sequences.columns if name not in ("steps", "bid_ids")
    ]
    return (
        repartition_for_scoring(sequences)
        .select(*passthrough_cols, metrics_udf("steps").alias("measured"))
        .select(*passthrough_cols, "measured.*")
    )


@dataclass(frozen=True)
class Shards:
    """Training rows, cached on the executors in ``count`` partitions."""

    rows: DataFrame
    count: int

    def total(
        self,
        partial_fn: Callable[[Iterator[pa.RecordBatch], np.ndarray], np.ndarray],
        params: np.ndarray,
    ) -> np.ndarray:
        """Sum the fixed-size vector ``partial_fn(batches, params)`` across all shards with a tree aggregation.

        ``params`` holds the model parameters and determines the dtype of the result. Tasks are stateless between
        passes, so a failed task can simply be retried. The summation order is fixed, so the result is
        deterministic.
        """
        broadcast_params = self.rows.sparkSession.sparkContext.broadcast(params)
        dtype = params.dtype

        def compute_partial(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_partial(
                TaskContext.get().partitionId(),
                partial_fn(batches, broadcast_params.value).astype(dtype, copy=False),
            )

        def merge_partials(parts: pa.Table) -> pa.Table:
            return pa.table(
                _serialize_partial(
                    parts["branch"][0].as_py(), _sum_partials(parts, dtype)
                )
            )

        schema = "part BIGINT, cells BINARY"
        partials_df = self.rows.mapInArrow(compute_partial, schema)
        num_partials = self.count
        while num_partials > FAN_IN:
            partials_df = (
                partials_df.selectExpr("*", f"part DIV {FAN_IN} AS branch")
                .groupBy("branch")
                .applyInArrow(merge_partials, schema)
            )
            num_partials = math.ceil(num_partials / FAN_IN)
        try:
            return _sum_partials(partials_df.toArrow(), dtype)
        finally:
            broadcast_params.destroy()


@contextmanager
def sharded(
    rows: DataFrame, identity: str, row_count: int, min_shard_rows: int
) -> Iterator[Shards]:
    """Hash-partition rows by ``identity`` into cached shards sized for the cluster, regardless of input partitioning."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        min(num_cores, row_count // min_shard_rows),
        math.ceil(row_count / MAX_SHARD_ROWS),
    )
    shard_key = F.expr(f"xxhash64({identity})")
    with cached(
        rows.repartition(num_shards, shard_key).sortWithinPartitions(shard_key)
    ) as sharded_df:
        yield Shards(sharded_df, num_shards)


def _serialize_partial(number: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": [number], "cells": [cells.tobytes()]})


def _sum_partials(parts: pa.Table, dtype: np.dtype) -> np.ndarray:
    payloads = parts["cells"]
    return sum(
        np.frombuffer(payloads[index].as_buffer(), dtype)
        for index in np.argsort(parts["part"].to_numpy())
    )
