"""Bot classifiers trained on fixed-size summary features of each scaled sequence.

The features are computed in one pass over the sequences, so each training iteration reads a few
dozen values per bidder instead of thousands.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.config import CLASSIFIER, MAX_LEN, SEED
from gavelwatch.functions.arrow import StepBatch, to_list_array
from gavelwatch.models.layers import Tensors
from gavelwatch.models.linear import L2_PENALTY, probability
from gavelwatch.models.passes import sharded
from gavelwatch.operators.scaling import Scaler

EPOCHS = 50
SNAPSHOT_INTERVAL_EPOCHS = 10
HIDDEN_LAYERS = (32,)
TOLERANCE = 1e-5

_MIN_SHARD_ROWS = 2_000
_SUMMARY_CHUNK_SIZE = 128


@dataclass(frozen=True)
class SummaryClassifier:
    """Logistic regression that predicts a sequence's bot probability from its summary features."""

    model_type: ClassVar[str] = CLASSIFIER
    architecture: ClassVar[str] = "summary"

    tensors: Tensors
    n_steps: int = MAX_LEN

    def score(self, sequences: DataFrame, scaler: Scaler) -> DataFrame:
        """Score each sequence, replacing the ``steps`` column with ``score``."""
        return self.predict(summarise_sequences(sequences, scaler, self.n_steps))

    def predict(self, summaries: DataFrame) -> DataFrame:
        """Score precomputed summaries, replacing the ``inputs`` column with ``score``."""
        return summaries.selectExpr(
            "* EXCEPT (inputs)", f"{probability(self.tensors['terms'])} AS score"
        )


def summarise_sequences(
    sequences: DataFrame, scaler: Scaler, n_steps: int = MAX_LEN
) -> DataFrame:
    """Replace the ``steps`` column with ``inputs``, the array of features computed by ``summary_matrix``."""

    @F.arrow_udf("ARRAY<DOUBLE>")
    def summary_udf(steps: pa.Array) -> pa.Array:
        return to_list_array(
            summary_matrix(
                StepBatch.from_arrow(steps, len(scaler.features)), scaler, n_steps
            )
        )

    return sequences.withColumn("inputs", summary_udf("steps")).drop("steps", "bid_ids")


def summary_matrix(
    sequences: StepBatch, scaler: Scaler, n_steps: int = MAX_LEN
) -> np.ndarray:
    """Compute one row of summary features per unscaled sequence.

    Each row holds the log length, each feature's mean over the padded sequence, and its mean and standard
    deviation over the real steps. The last two are omitted for time: interpolating with padding gives
    synthetic bots impossible times, and a model would learn to detect that artifact instead of bots.
    """
    non_time_mask = np.array(scaler.features) != "time"

    def summarise_chunk(batch: StepBatch) -> np.ndarray:
        means = batch.means()
        squared_deviations = StepBatch(
            np.square(batch.steps - np.repeat(means, batch.lengths, axis=0)),
            batch.offsets,
        )
        padded_means = (
            means * batch.lengths[:, None] / n_steps - scaler.mean
        ) / scaler.scale
        real_stats = (
            np.array([means - scaler.mean, np.sqrt(squared_deviations.means())])
            / scaler.scale
        )
        # arcsinh compresses long-tailed distributions, especially that of the gaps.
        return np.column_stack(
            [
                np.log1p(batch.lengths),
                padded_means,
                *np.arcsinh(real_stats[..., non_time_mask]),
            ]
        )

    return np.vstack(list(map(summarise_chunk, sequences.chunks(_SUMMARY_CHUNK_SIZE))))


def fit_logistic(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a ridge logistic regression on ``inputs``, weighted by the ``weight`` column if present."""
    if examples.isEmpty():
        raise ValueError("There are no sequences to train on")
    estimator = LogisticRegression(
        labelCol="outcome",
        family="binomial",
        regParam=L2_PENALTY,
        tol=TOLERANCE,
        maxIter=EPOCHS,
    )
    if "weight" in examples.columns:
        estimator.setWeightCol("weight")
    return estimator.fit(_with_feature_vectors(examples))


def fit_perceptron(
    examples: DataFrame,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    epochs: int = EPOCHS,
) -> dict[int, PipelineModel]:
    """Fit a multilayer perceptron on materialized ``(example_id, outcome, inputs)`` rows.

    Returns a snapshot every ``SNAPSHOT_INTERVAL_EPOCHS`` epochs and after the last, keyed by epoch count.
    Each interval is warm-started from the weights of the previous one.
    """
    row_count, n_features = examples.selectExpr(
        "count(*)", "max(size(inputs))"
    ).collect()[0]
    if not row_count:
        raise ValueError("There are no sequences to train on")
    train_df = _with_feature_vectors(examples.select("example_id", "outcome", "inputs"))
    estimator = MultilayerPerceptronClassifier(
        featuresCol="standard",
        labelCol="outcome",
        layers=[n_features, *hidden_layers, 2],
        seed=SEED,
    )
    snapshots = {}
    with sharded(train_df, "example_id", row_count, _MIN_SHARD_ROWS) as shards:
        scaler_model = StandardScaler(
            withMean=True, inputCol="features", outputCol="standard"
        ).fit(shards.rows)
        scaled_df = scaler_model.transform(shards.rows)
        for start_epoch in range(0, epochs, SNAPSHOT_INTERVAL_EPOCHS):
            interval_epochs = min(SNAPSHOT_INTERVAL_EPOCHS, epochs - start_epoch)
            network = estimator.setMaxIter(interval_epochs).fit(scaled_df)
            estimator.setInitialWeights(network.weights)
            snapshots[start_epoch + interval_epochs] = PipelineModel(
                [scaler_model, network]
            )
    return snapshots


def predict(model: Transformer, examples: DataFrame) -> DataFrame:
    """Replace the ``inputs`` column with ``score``, the predicted bot probability."""
    return predict_vectors(model, _with_feature_vectors(examples))


def predict_vectors(model: Transformer, examples: DataFrame) -> DataFrame:
    """Replace the ``features`` vector column with ``score``, the predicted bot probability."""
    passthrough_cols = [name for name in examples.columns if name != "features"]
    return model.transform(examples).select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias("score")
    )


def _with_feature_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("inputs"))).drop(
        "inputs"
    )
