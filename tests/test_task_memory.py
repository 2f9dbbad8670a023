"""Test that a Python task's peak memory stays bounded regardless of how many long sequences it processes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gavelwatch.config import FEATURES
from gavelwatch.functions import distances
from gavelwatch.functions.arrow import StepBatch, to_list_array
from gavelwatch.models import subspace
from gavelwatch.models.classifier import summarise_sequences
from gavelwatch.models.training import TrainingData
from gavelwatch.operators.scaling import Scaler
from gavelwatch.session import ARROW_BATCH_BYTES_CONFIG, small_batches
from gavelwatch.sources.scratch import materialize
from tests.support import assert_same_rows, measure_peak_memory, settings

SCALER = Scaler(FEATURES, (0.0,) * 8, (1.0,) * 8)


def make_sequence_table(lengths):
    values = np.random.default_rng(0).normal(size=(sum(lengths), 8))
    steps = pa.ListArray.from_arrays(
        np.cumsum([0, *lengths]).astype(np.int32), to_list_array(values)
    )
    return pa.table(
        {"bidder_id": [f"u{i}" for i in range(len(lengths))], "steps": steps}
    )


def test_nearest_neighbour_search_does_not_copy_block():
    block = make_sequence_table([500] * 1500).append_column("radius", [[np.inf] * 1500])
    pairs, peak_bytes = measure_peak_memory(
        lambda: distances.closest(block, block, np.ones(8), 5)
    )
    assert len(pairs) == 5 * 1500 and peak_bytes < block.nbytes * 0.6


def test_radius_prefilter_memory_does_not_grow_with_query_count():
    batch = StepBatch.from_arrow(make_sequence_table([500] * 40)["steps"], 8)
    candidates = pa.table(
        {"sketch": distances.sketches(batch, np.ones(8)), "cell": np.arange(40) % 2}
    )

    def measure_prefilter_memory(num_queries):
        indices = np.arange(num_queries) * 40 // num_queries
        queries = pa.table(
            {
                "sketch": candidates["sketch"].take(indices),
                "radius": np.ones(num_queries),
                "cells": [[0]] * num_queries,
            }
        )
        (query_mask, candidate_mask), peak_bytes = measure_peak_memory(
            lambda: distances.prefilter_by_radius(queries, candidates, 8)
        )
        assert (query_mask == (indices % 2 == 0)).all() and candidate_mask.tolist() == [
            True,
            False,
        ] * 20
        return peak_bytes

    small_input_peak = measure_prefilter_memory(800)
    large_input_peak = measure_prefilter_memory(4000)
    assert large_input_peak < 1.1 * small_input_peak


def test_summaries_computed_during_smote_match_summaries_of_full_sequences(spark):
    df = spark.createDataFrame(
        make_sequence_table([1 + i * 7 % 12 for i in range(150)])
    )
    metadata_exprs = (
        "size(steps) AS length",
        "int(bidder_id IN ('u0', 'u1', 'u2')) AS outcome",
        "'train' AS split",
    )
    data = TrainingData(materialize(df.selectExpr("*", *metadata_exprs)), SCALER)
    actual_df = data.summaries()
    assert_same_rows(
        actual_df,
        summarise_sequences(data.examples(), SCALER).select(*actual_df.columns),
        rtol=0,
        atol=0,
    )


def test_small_batches_limits_batch_size_and_restores_session_config(spark):
    @F.arrow_udf("BIGINT")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    config_key, max_bytes = ARROW_BATCH_BYTES_CONFIG
    sizes_df = spark.range(0, 1000, numPartitions=1).select(
        get_batch_bytes(F.expr("rpad(id, 20000)")).alias("size")
    )
    with small_batches(spark):
        with small_batches(spark):
            assert spark.conf.get(config_key, None) == max_bytes
        assert sizes_df.selectExpr("max(size)").first()[0] < 1.1 * int(max_bytes)
    assert spark.conf.get(config_key, None) is None
    with settings(spark, {config_key: "1m"}), small_batches(spark):
        assert spark.conf.get(config_key) == "1m"


def test_subspace_fit_uses_small_batches(spark, monkeypatch):
    original_moments = subspace._moments
    max_bytes = 1.1 * int(ARROW_BATCH_BYTES_CONFIG[1])

    def checked_moments(scaler, batches, directions):
        batches = list(batches)
        if max(batch.nbytes for batch in batches) > max_bytes:
            raise MemoryError("A batch is too large")
        return original_moments(scaler, batches, directions)

    monkeypatch.setattr(subspace, "_moments", checked_moments)
    table = make_sequence_table([500] * 200)
    model, _ = subspace.Subspace.fit(materialize(spark.createDataFrame(table)), SCALER)
    points = StepBatch.from_arrow(table["steps"], 8).steps.reshape(200, -1)
    np.testing.assert_allclose(model.tensors["mean"], points.mean(axis=0), atol=1e-12)


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
@pytest.mark.parametrize("rows", [slice(0, 5), slice(2, 4), slice(1, 2), slice(0, 0)])
def test_packed_and_nested_steps_decode_identically(kind, rows):
    nested = make_sequence_table([3, 0, 500, 1, 2])["steps"]
    expected = StepBatch.from_arrow(nested[rows], 8)
    packed = StepBatch.from_arrow(nested, 8).packed().cast(kind)[rows]
    for column in (packed, pa.chunked_array([packed[:1], packed[1:]])):
        actual = StepBatch.from_arrow(column, 8)
        assert np.array_equal(actual.steps, expected.steps) and np.array_equal(
            actual.offsets, expected.offsets
        )
