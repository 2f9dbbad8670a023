"""Tests for neural network inference against a dense reference implementation."""

import csv

import numpy as np
import pyarrow as pa
import pytest

from gavelwatch.functions.arrow import StepBatch
from gavelwatch.models import attention, passes
from gavelwatch.plans.inputs_sql import LABELLED_STEPS_CTE, scaled, sequences
from gavelwatch.plans.sequences_sql import ROSTER_STEPS
from tests import dense
from tests.marketplace import make_initial_tensors

SCALED_ROSTER = f"""
WITH {LABELLED_STEPS_CTE}, {ROSTER_STEPS}, {scaled("scaled_roster", "roster_steps")}
SELECT bidder_id, steps FROM score_roster JOIN {sequences("scaled_roster")} USING (bidder_id)
"""


def make_random_batch(lengths):
    rng = np.random.default_rng(1)
    return StepBatch(
        rng.normal(size=(sum(lengths), 8)), np.cumsum([0, *lengths])
    ), rng.normal(size=8)


def make_float64_tensors(shapes):
    return {
        name: tensor.astype(np.float64)
        for name, tensor in make_initial_tensors(shapes, seed=2).items()
    }


def test_shared_padding_matches_dense_reference():
    tensors = make_float64_tensors(attention.LAYER_SHAPES)
    batch, padding = make_random_batch([0, 1, 7, 7, 39, 40, 0])
    batch.steps[3] *= 200
    expected = [dense.probability(tensors, steps) for steps in batch.dense(40, padding)]
    np.testing.assert_allclose(
        attention.AttentionNetwork(tensors, 40).probabilities(batch, padding),
        expected,
        1e-10,
    )


def test_empty_sequences_share_one_forward_pass(monkeypatch):
    tensors = make_float64_tensors(attention.LAYER_SHAPES)
    make_feed_forward = attention._tiled_feed_forward
    calls = []

    def feed_forward_spy(inputs):
        calls.append(inputs)
        return make_feed_forward(tensors)(inputs)

    monkeypatch.setattr(attention, "_tiled_feed_forward", lambda _: feed_forward_spy)
    batch, padding = make_random_batch([0, 30, 0, 3, 0, 3])
    expected = [dense.probability(tensors, steps) for steps in batch.dense(40, padding)]
    np.testing.assert_allclose(
        attention.AttentionNetwork(tensors, 40).probabilities(batch, padding),
        expected,
        1e-10,
    )
    assert len(calls) == 4


@pytest.mark.parametrize(
    ("dtype", "tolerance"), [(np.float64, 1e-10), (np.float32, 1e-6)]
)
def test_grouped_feed_forward_matches_dense_reference_on_large_batches(
    monkeypatch, dtype, tolerance
):
    tensors = make_float64_tensors(attention.LAYER_SHAPES)
    tensors["ff1.weight"][:3] = 0
    batch, padding = make_random_batch([0, 1, 2, 3, 7, 39, 40] * 90)
    batch.steps[3] *= 200
    expected = [dense.probability(tensors, steps) for steps in batch.dense(40, padding)]
    monkeypatch.delattr(attention, "_tiled_feed_forward")
    network = attention.AttentionNetwork(
        {name: tensor.astype(dtype) for name, tensor in tensors.items()}, 40
    )
    np.testing.assert_allclose(
        network.probabilities(batch, padding), expected, tolerance
    )


def test_incomplete_checkpoint_raises():
    tensors = make_float64_tensors(attention.LAYER_SHAPES)
    del tensors["ff2.bias"]
    with pytest.raises(ValueError, match="ff2.bias"):
        attention.AttentionNetwork(tensors)


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr(passes, "MAX_SHARD_ROWS", 20)

    def compute_partial_sum(batches, factors):
        return factors * sum(batch["id"].to_numpy().sum() for batch in batches)

    with passes.sharded(spark.range(100), "id", 100, min_shard_rows=100) as shards:
        assert shards.count == 5
        assert shards.total(compute_partial_sum, np.array([1.0, 2.0])).tolist() == [
            4950,
            9900,
        ]
