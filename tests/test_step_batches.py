"""Test that the order-aware classifier vectorises long sequences in batches of a few megabytes."""

from gavelwatch.functions.arrow import StepBatch
from gavelwatch.models import pipelines
from gavelwatch.sources.scratch import materialize
from tests.test_task_memory import SCALER, make_sequence_table


def test_fit_processes_long_sequences_in_small_batches(spark, monkeypatch):
    class SizeLimitedStepBatch:
        @staticmethod
        def from_arrow(steps, width):
            if steps.nbytes > 5 * 2**20:
                raise MemoryError(f"A batch of {steps.nbytes} bytes")
            return StepBatch.from_arrow(steps, width)

    monkeypatch.setattr(pipelines, "StepBatch", SizeLimitedStepBatch)
    df = spark.createDataFrame(make_sequence_table([500] * 300)).coalesce(1)
    examples_df = materialize(
        df.selectExpr(
            "bidder_id AS example_id", "int(steps[0][0] > 0) AS outcome", "steps"
        )
    )
    assert (
        pipelines.StepPipeline.fit(examples_df, SCALER)
        .pipeline.stages[0]
        .coefficients.toArray()
        .argmax()
        == 0
    )
