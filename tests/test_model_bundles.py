"""Tests for MLlib models, threshold tuning, calibration and self-training."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import SparseVector

from gavelwatch.config import FEATURES
from gavelwatch.models import tuning
from gavelwatch.models.classifier import summarise_sequences
from gavelwatch.models.pipelines import StepPipeline, to_step_vectors
from gavelwatch.models.self_training import self_train
from gavelwatch.models.training import TrainingData, fit_summary_classifier
from gavelwatch.operators.scaling import Scaler
from gavelwatch.sources.scratch import materialize
from tests.support import auc


def held_out_auc(scores_pdf, score_col):
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    return auc(test_pdf[score_col], test_pdf.outcome)


def reference_isotonic(scores, outcomes, query_scores):
    """Fit isotonic regression with the max-min formula and evaluate it as a step function at ``query_scores``."""
    unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
    cum_bots, cum_rows = (
        np.append(0, np.bincount(inverse_indices, weights).cumsum())
        for weights in (outcomes, None)
    )
    means = (cum_bots[1:] - cum_bots[:-1, None]) / np.maximum(
        cum_rows[1:] - cum_rows[:-1, None], 1
    )
    fitted = np.array(
        [means[: i + 1, i:].min(axis=1).max() for i in range(len(unique_scores))]
    )
    return fitted[
        np.maximum(np.searchsorted(unique_scores, query_scores, side="right") - 1, 0)
    ]


def reference_threshold(scores, outcomes):
    def evaluate_threshold(threshold):
        flagged = scores > threshold
        true_positives = int(outcomes[flagged].sum())
        num_bots = int(outcomes.sum())
        return (
            100 * true_positives >= 76 * num_bots,
            Fraction(2 * true_positives, max(int(flagged.sum()) + num_bots, 1)),
            -threshold,
        )

    return max([-1.0, *scores], key=evaluate_threshold)


@pytest.fixture(scope="module")
def mirrored(spark):
    """Build synthetic human/bot pairs with identical steps, sorted by auction ascending and descending respectively."""
    rng, rows = np.random.default_rng(3), []
    for pair_id in range(120):
        steps = rng.integers(1, 100, (rng.integers(8, 13), 8)).astype(float)
        steps = steps[steps[:, FEATURES.index("auction")].argsort()].tolist()
        for outcome, ordered_steps in enumerate((steps, steps[::-1])):
            split = "test" if pair_id < 40 else "train"
            rows.append(
                {
                    "bidder_id": f"{pair_id}-{outcome}",
                    "outcome": outcome,
                    "split": split,
                    "steps": ordered_steps,
                }
            )
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return TrainingData.of(
        materialize(
            df.selectExpr("*", "size(steps) AS length", "bidder_id AS example_id")
        )
    )


@pytest.mark.parametrize("hidden", [[], [4]], ids=["linear", "perceptron"])
def test_step_pipeline_separates_classes_by_step_order(mirrored, hidden):
    model = StepPipeline.fit(mirrored.training, mirrored.scaler, hidden)
    assert (
        held_out_auc(model.score(mirrored.test, mirrored.scaler).toPandas(), "score")
        >= 0.95
    )


def test_summary_features_are_invariant_to_step_reversal(mirrored):
    inputs = dict(
        summarise_sequences(mirrored.test, mirrored.scaler)
        .select("bidder_id", "inputs")
        .collect()
    )
    np.testing.assert_allclose(
        *(
            [inputs[f"{pair_id}-{outcome}"] for pair_id in range(40)]
            for outcome in (0, 1)
        ),
        atol=1e-12,
    )


def test_step_vectors_are_sparse_and_exclude_padding(spark):
    scaler = Scaler(FEATURES, (5.0,) * 8, (2.0,) * 8)
    steps = np.arange(16.0).reshape(2, 8)
    df = spark.createDataFrame(pa.table({"steps": [steps.tolist(), []]}))
    vectors = [row.features for row in to_step_vectors(df, scaler).collect()]
    expected_values = np.arcsinh(steps / [2, 1000, 2, 2, 2, 2, 2, 2]).ravel()
    assert vectors == [
        SparseVector(4000, range(16), expected_values),
        SparseVector(4000, [], []),
    ]
    assert all(isinstance(vector, SparseVector) for vector in vectors)


@pytest.mark.parametrize("bot_share", [0, 0.3, 1])
def test_threshold_and_calibration_match_reference_implementations(
    spark, as_if_huge, bot_share
):
    rng = np.random.default_rng(5)
    scores = rng.integers(0, 120, 400) / 120
    outcomes = (rng.random(400) < bot_share * 2 * scores).astype(np.int32)
    tuning_result = tuning.tune_threshold_and_calibration(
        materialize(
            spark.createDataFrame(pa.table({"score": scores, "outcome": outcomes}))
        )
    )
    assert tuning_result.threshold == reference_threshold(scores, outcomes)
    query_scores_df = spark.createDataFrame(
        pa.table({"score": [*np.arange(-5, 250) / 240, None]})
    )
    actual_pdf = query_scores_df.withColumn(
        "calibrated", tuning_result.calibration.apply("score")
    ).toPandas()
    assert actual_pdf.calibrated.isna().equals(actual_pdf.score.isna())
    actual_pdf = actual_pdf.dropna()
    np.testing.assert_allclose(
        actual_pdf.calibrated,
        reference_isotonic(scores, outcomes, actual_pdf.score),
        atol=1e-12,
    )


def test_each_fold_is_scored_by_model_trained_on_other_folds(mirrored):
    class MemorisingModel:
        def __init__(self, data):
            self.seen = [row.bidder_id for row in data.training.collect()]

        def score(self, sequences, scaler):
            return sequences.withColumn(
                "score",
                sequences.bidder_id.isin(self.seen).cast("int") + len(self.seen),
            )

    scores_pdf = tuning.compute_out_of_fold_scores(
        mirrored.training, {"memory": MemorisingModel}
    ).toPandas()
    assert (
        scores_pdf.bidder_id.is_unique
        and scores_pdf.groupby(["fold", "outcome"]).size().tolist() == [16] * 10
    )
    assert (scores_pdf.score == 128).all()


def test_self_training_improves_accuracy_on_separated_clusters(spark):
    # The clusters are separated only along the first axis, but the two labelled points also differ along the second.
    true_labels = np.arange(400) % 2
    points = np.random.default_rng(0).normal(size=(400, 2)) * [0.3, 2] + np.outer(
        4 * true_labels - 2, [1, 0]
    )
    unlabelled_df = materialize(
        spark.createDataFrame(
            pa.table({"example_id": np.arange(400), "inputs": points.tolist()})
        )
    )
    labelled_data = {
        "example_id": -np.arange(1, 41),
        "outcome": [0, 1] * 20,
        "inputs": [[-2.0, -2.0], [2.0, 2.0]] * 20,
    }
    labelled_df = materialize(
        spark.createDataFrame(pa.table(labelled_data)).selectExpr(
            "*", "'train' AS split"
        )
    )
    baseline = fit_summary_classifier(labelled_df)
    baseline_accuracy, self_trained_accuracy = (
        model.predict(unlabelled_df)
        .selectExpr("avg(int(int(score > 0.5) = example_id % 2))")
        .first()[0]
        for model in (baseline, self_train(baseline, labelled_df, unlabelled_df))
    )
    assert self_trained_accuracy > baseline_accuracy + 0.02
