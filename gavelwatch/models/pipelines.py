"""Classifiers fitted, scored and persisted with MLlib, using either a sequence's summary or all its steps in order.

Step classifiers get one input per position and feature, 4,000 in total, so they can learn position-dependent effects.
Their vectors are sparse: each element holds its scaled value minus the scaled padding value, an offset that the
intercepts absorb. Padding is therefore zero, and the cost of a solver iteration depends only on the real bids.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.config import CLASSIFIER, MAX_LEN, SEED
from gavelwatch.functions.arrow import StepBatch
from gavelwatch.models.classifier import (
    EPOCHS,
    TOLERANCE,
    predict,
    predict_vectors,
    summarise_sequences,
)
from gavelwatch.models.passes import sharded
from gavelwatch.operators.scaling import Scaler
from gavelwatch.session import small_batches

# Inputs far outnumber real bots. With weak regularisation, a small training set drives most scores to 0 or 1.
STEP_L2_PENALTY = 1.0

_MIN_SHARD_ROWS = 1_000


@dataclass(frozen=True)
class SummaryPipeline:
    """Predicts bot probability by applying a fitted pipeline to each sequence's summary features."""

    model_type: ClassVar[str] = CLASSIFIER
    architecture: ClassVar[str] = "summary_pipeline"

    pipeline: PipelineModel
    n_steps: int = MAX_LEN

    def score(self, sequences: DataFrame, scaler: Scaler) -> DataFrame:
        """Replace the ``steps`` column with ``score``."""
        return predict(
            self.pipeline, summarise_sequences(sequences, scaler, self.n_steps)
        )


@dataclass(frozen=True)
class StepPipeline:
    """Predicts bot probability by applying a fitted pipeline to the output of ``to_step_vectors``."""

    model_type: ClassVar[str] = CLASSIFIER
    architecture: ClassVar[str] = "step_pipeline"

    pipeline: PipelineModel
    n_steps: int = MAX_LEN

    @classmethod
    def fit(
        cls, examples: DataFrame, scaler: Scaler, hidden_layers: Sequence[int] = ()
    ) -> "StepPipeline":
        """Fit an MLP, or logistic regression if no hidden layers, to materialized ``(example_id, outcome, steps)``."""
        row_count = examples.count()
        if not row_count:
            raise ValueError("There are no sequences to train on")
        params = {"labelCol": "outcome", "maxIter": EPOCHS, "tol": TOLERANCE}
        if hidden_layers:
            layers = [MAX_LEN * len(scaler.features), *hidden_layers, 2]
            estimator = MultilayerPerceptronClassifier(
                layers=layers, seed=SEED, **params
            )
        else:
            # Standardisation would inflate the late positions, which only a few bidders reach.
            estimator = LogisticRegression(
                family="binomial",
                regParam=STEP_L2_PENALTY,
                standardization=False,
                **params,
            )
        vectors = to_step_vectors(
            examples.select("example_id", "outcome", "steps"), scaler
        )
        with small_batches(examples.sparkSession), sharded(
            vectors, "example_id", row_count, _MIN_SHARD_ROWS
        ) as shards:
            return cls(Pipeline(stages=[estimator]).fit(shards.rows))

    def score(self, sequences: DataFrame, scaler: Scaler) -> DataFrame:
        """Replace the ``steps`` column with ``score``."""
        return predict_vectors(
            self.pipeline, to_step_vectors(sequences, scaler, self.n_steps)
        )


def to_step_vectors(
    sequences: DataFrame, scaler: Scaler, n_steps: int = MAX_LEN
) -> DataFrame:
    """Replace the ``steps`` column with the sparse vector column ``features``.

    An arcsinh transform compresses long tails. Time gaps are converted to seconds instead of using their fitted
    scale, which is dominated by multi-day pauses and would shrink typical bot and human gaps alike to zero.
    """
    n_features = len(scaler.features)
    scales = np.where(np.array(scaler.features) == "time_diff", 1000, scaler.scale)

    @F.arrow_udf(VectorUDT())
    def to_sparse_vectors(steps: pa.Array) -> pa.Array:
        batch = StepBatch.from_arrow(steps, n_features)
        values = np.arcsinh(batch.steps / scales).ravel()
        offsets = (batch.offsets * n_features).astype(np.int32)
        indices = np.arange(len(values), dtype=np.int32) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), n_steps * n_features, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, indices),
            "values": pa.ListArray.from_arrays(offsets, values),
        }
        return pa.record_batch(fields).to_struct_array()

    return sequences.withColumn("features", to_sparse_vectors("steps")).drop(
        "steps", "bid_ids"
    )
