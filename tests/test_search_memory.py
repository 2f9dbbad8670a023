"""Tests that nearest-neighbour search keeps only a few megabytes of sequences in memory, regardless of block size."""

import numpy as np
import pyarrow as pa
import pytest

from gavelwatch.functions import arrow, distances
from gavelwatch.functions.arrow import StepBatch
from gavelwatch.operators import neighbours
from gavelwatch.operators.smote import synthesize_bots
from gavelwatch.session import ARROW_BATCH_BYTES_CONFIG
from gavelwatch.sources.scratch import materialize
from tests.support import assert_same_rows, measure_peak_memory, settings
from tests.test_task_memory import SCALER, make_sequence_table

WEIGHTS = np.ones(8)


def make_packed_block(lengths):
    table = make_sequence_table(lengths)
    steps = StepBatch.from_arrow(table["steps"], 8).packed()
    return pa.table(
        {
            "bidder_id": table["bidder_id"],
            "steps": steps,
            "radius": np.full(len(table), np.inf),
        }
    )


def assert_search_uses_small_chunks(spark, monkeypatch, num_rows, block_rows):
    original_closest = distances.closest
    table = make_packed_block([500] * num_rows)

    def checked_closest(queries, candidates, weights, k):
        if (num_bytes := max(queries.nbytes, candidates.nbytes)) > 10 * 2**20:
            raise MemoryError(f"A task holds {num_bytes} bytes of one side")
        return original_closest(queries, candidates, weights, k)

    monkeypatch.setattr(distances, "closest", checked_closest)
    sequences_df = materialize(spark.createDataFrame(table))
    neighbours_df = neighbours.find_nearest_neighbours(
        sequences_df, SCALER.scale, block_rows=block_rows
    )
    assert_same_rows(
        neighbours_df.drop("rank"),
        original_closest(table, table, WEIGHTS, 5),
        rtol=0,
        atol=0,
    )


def test_large_block_search_uses_small_chunks(spark, monkeypatch):
    assert_search_uses_small_chunks(spark, monkeypatch, 600, block_rows=600)


def test_large_cross_block_search_uses_small_chunks(spark, monkeypatch):
    assert_search_uses_small_chunks(spark, monkeypatch, 900, block_rows=450)


def test_peak_memory_does_not_grow_with_block_size():
    def measure_search_memory(num_rows):
        batches = make_packed_block([500] * num_rows).to_batches()

        def count_neighbour_pairs():
            with arrow.set_aside(iter(batches)) as block:
                return sum(
                    map(len, distances.find_nearest_in_chunks(block, block, WEIGHTS, 5))
                )

        num_pairs, peak_memory = measure_peak_memory(count_neighbour_pairs)
        assert num_pairs == 5 * num_rows
        return peak_memory

    assert measure_search_memory(1800) < 1.1 * measure_search_memory(600)


@pytest.mark.parametrize("k", [1, 5, 40, 300])
def test_chunked_search_breaks_ties_by_lowest_id(monkeypatch, k):
    monkeypatch.setattr(arrow, "PORTION_BYTES", 1)
    table = make_packed_block([1 + i % 7 for i in range(193)])
    table = table.set_column(
        1, "steps", table["steps"].take([i if i % 3 else 0 for i in range(193)])
    )
    with arrow.set_aside(iter(table.to_batches(64))) as block:
        assert len(list(block)) == 7
        actual = pa.Table.from_batches(
            distances.find_nearest_in_chunks(block, block, WEIGHTS, k)
        )
    assert_same_rows(
        actual, distances.closest(table, table, WEIGHTS, k), rtol=0, atol=0
    )


@pytest.mark.parametrize("exact", ["true", "false"])
def test_smote_neighbour_search_uses_small_arrow_batches_throughout(
    spark, monkeypatch, exact
):
    original_set_aside = arrow.set_aside
    max_batch_bytes = 1.1 * int(ARROW_BATCH_BYTES_CONFIG[1])

    def check_batch_size(batch):
        if batch.nbytes > max_batch_bytes:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        neighbours,
        "set_aside",
        lambda batches: original_set_aside(map(check_batch_size, batches)),
    )
    df = spark.createDataFrame(make_sequence_table([500] * 520 + [1] * 530))
    sequences_df = materialize(
        df.selectExpr("*", "size(steps) AS length", "int(size(steps) > 1) AS outcome")
    )
    with settings(spark, {"spark.gavelwatch.exactNeighbours": exact}):
        assert synthesize_bots(sequences_df, SCALER).count() == 10
