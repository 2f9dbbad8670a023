"""Test fitted models on held-out bidders or against reference solutions."""

import numpy as np
import pytest
from pyspark import SparkContext

from gavelwatch.config import FEATURES
from gavelwatch.models import classifier
from gavelwatch.models.linear import fit_logistic_path
from gavelwatch.models.passes import Shards
from gavelwatch.models.subspace import Subspace
from gavelwatch.models.training import TrainingData
from gavelwatch.plans import baselines, experiments
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.sources.store import get_output_store
from tests.marketplace import write_tables
from tests.support import assert_same_rows, auc, load_scaled_tensor, settings


@pytest.fixture(scope="module")
def labelled(small_dir):
    return load_scaled_tensor(small_dir)


def held_out_auc(predictions, score_col):
    test_predictions = predictions[predictions.split == "test"]
    return auc(test_predictions[score_col], test_predictions.outcome)


def test_held_out_bidders_do_not_leak_into_training_data(spark, odd_dir):
    data = TrainingData.split(LabelledLog.read(spark, odd_dir).stored_sequences())
    modified_data = TrainingData.of(
        data.sequences.selectExpr(
            "* EXCEPT (steps)",
            "if(split = 'test', array(reverse(steps[0])), steps) AS steps",
        )
    )
    np.testing.assert_allclose(
        modified_data.scaler.scale, data.scaler.scale, rtol=1e-12
    )
    assert_same_rows(
        *(
            dataset.summaries().where("split = 'train'")
            for dataset in (modified_data, data)
        )
    )


def test_fit_is_unaffected_by_cache_and_shuffle_loss_between_passes(
    spark, odd_dir, monkeypatch
):
    data = TrainingData.split(LabelledLog.read(spark, odd_dir).stored_sequences())
    _, expected = Subspace.fit(data.humans, data.scaler, rank=2)
    jsc = spark.sparkContext._jsc
    original_total = Shards.total
    evicted_rdd_ids = []

    def total_after_data_loss(shards, *args):
        spark_env = jsc.env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return original_total(shards, *args)

    monkeypatch.setattr(Shards, "total", total_after_data_loss)
    assert Subspace.fit(data.humans, data.scaler, rank=2)[1] == expected
    assert evicted_rdd_ids


def test_fitted_weights_are_independent_of_core_count(spark, odd_dir, monkeypatch):
    data = TrainingData.split(LabelledLog.read(spark, odd_dir).stored_sequences())

    def fit_weights(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        with settings(spark, {"spark.sql.shuffle.partitions": num_cores}):
            return fit_logistic_path(examples_df.repartition(num_cores), "example_id")[
                -1
            ]

    monkeypatch.setattr("gavelwatch.models.linear._MIN_SHARD_ROWS", 2)
    examples_df = data.summaries().selectExpr("*", "1D AS weight")
    np.testing.assert_allclose(fit_weights(1), fit_weights(16), rtol=1e-8, atol=1e-10)


def test_subspace_reconstruction_error_is_within_one_percent_of_optimal(
    spark, small_dir, labelled
):
    _, outcomes, _, points = labelled
    results = (
        baselines.human_subspace_errors(spark, small_dir)
        .toPandas()
        .sort_values("bidder_id")
    )
    centred = (points - points[outcomes == 0].mean(axis=0)).reshape(len(points), -1)
    np.testing.assert_allclose(
        results.baseline_error, np.square(centred).mean(axis=1), rtol=1e-9
    )
    assert results.error.between(0, results.baseline_error).all()
    human_points = centred[outcomes == 0]
    optimal_error = (
        np.linalg.eigvalsh(human_points @ human_points.T)[:-32].sum()
        / human_points.size
    )
    assert (
        optimal_error * (1 - 1e-9)
        <= results.error[outcomes == 0].mean()
        <= optimal_error * 1.01
    )


def test_subspace_reconstructs_small_human_sample_exactly(spark, odd_dir):
    results = baselines.human_subspace_errors(spark, odd_dir).toPandas()
    assert (results.outcome == 0).sum() <= 33
    assert (
        results.error[results.outcome == 0].max()
        < 1e-9
        < results.error[results.outcome == 1].max()
    )


def test_weighted_logistic_converges_to_reference_solution(
    spark, small_dir, labelled, tmp_path
):
    _, outcomes, _, points = labelled
    x = np.column_stack([points.mean(axis=1), np.ones(len(points))])
    sample_weights = (
        np.where(outcomes == 1, 1 / outcomes.sum(), 1 / (outcomes == 0).sum()) / 2
    )
    penalty = np.diag([0.01] * 8 + [0])
    coefficients = np.zeros(9)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (sample_weights * (p - outcomes)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * sample_weights * p * (1 - p)) @ x + penalty, gradient
        )

    predictions = (
        baselines.fit_weighted_logistic(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values("bidder_id")
    )
    np.testing.assert_allclose(predictions.probability, p, rtol=1e-7)
    stored_coefficients = dict(
        get_output_store(spark, str(tmp_path), "weighted_logistic")
        .read("coefficients")
        .collect()
    )
    np.testing.assert_allclose(
        [stored_coefficients[term] for term in (*FEATURES, "intercept")],
        coefficients,
        atol=1e-7,
    )


def test_newtons_method_agrees_with_mllib_on_standardised_inputs(spark, odd_dir):
    summaries_df = TrainingData.split(
        LabelledLog.read(spark, odd_dir).stored_sequences()
    ).summaries()
    coefficients = fit_logistic_path(
        summaries_df.selectExpr("*", "1D AS weight"), "example_id"
    )[-1]
    mllib_predictions_df = classifier.predict(
        classifier.fit_logistic(summaries_df), summaries_df
    )
    assert_same_rows(
        classifier.SummaryClassifier({"terms": coefficients}).predict(summaries_df),
        mllib_predictions_df,
        atol=0.01,
    )


def test_profile_classifier(spark, small_dir):
    assert (
        held_out_auc(
            baselines.train_profile_classifier(spark, small_dir).toPandas(),
            "probability",
        )
        >= 0.75
    )


def test_loss_curve(spark, small_dir):
    curve = (
        experiments.classifier_loss_curve(spark, small_dir)
        .toPandas()
        .sort_values("epoch")
    )
    assert curve.epoch.tolist() == [10, 20, 30, 40, 50]
    assert (
        curve.train_loss.iloc[-1] < curve.train_loss.iloc[0]
        and curve.train_accuracy.iloc[-1] >= 0.7
    )
    np.testing.assert_allclose(curve.gap, (curve.train_loss - curve.test_loss).abs())


def test_class_imbalance_strategies(spark, small_dir, labelled):
    report = (
        experiments.compare_imbalance_remedies(spark, small_dir)
        .toPandas()
        .set_index("remedy")
    )
    (test_bots,), (test_humans,) = (
        report.test_bots.unique(),
        report.test_humans.unique(),
    )
    train_bots = labelled[1].sum() - test_bots
    train_humans = (labelled[1] == 0).sum() - test_humans
    assert report.train_rows.to_dict() == {
        "none": train_humans + train_bots,
        "weights": train_humans + train_bots,
        "oversample": train_humans + np.ceil(train_bots * 500 / 103),
        "synthetic": 2 * train_humans,
    }
    assert (report.auc >= 0.75).all() and report.recall["weights"] >= report.recall[
        "none"
    ]


def test_feature_sets(spark, small_dir):
    report = (
        experiments.compare_feature_sets(spark, small_dir)
        .toPandas()
        .set_index("feature_set")
    )
    assert report.feature_count.to_dict() == {"base": 5, "full": 8, "with_hour": 9}
    assert report.auc["base"] >= 0.7 and (report.auc.drop("base") >= 0.8).all()


def test_model_sizes(spark, small_dir):
    report = (
        experiments.compare_model_sizes(spark, small_dir)
        .toPandas()
        .sort_values("width")
    )
    assert report[["model_size", "width", "layers"]].values.tolist() == [
        ["small", 32, 1],
        ["large", 64, 2],
    ]
    assert (report.auc >= 0.75).all() and report.verdict.notna().all()


def test_cross_validation(spark, small_dir, labelled, tmp_path):
    predictions = experiments.cross_validate_classifier(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    assert (
        sorted(predictions.bidder_id) == labelled[0]
        and auc(predictions.probability, predictions.outcome) >= 0.8
    )
    report = (
        get_output_store(spark, str(tmp_path), "cross_validation")
        .read("fold_report")
        .toPandas()
    )
    expected_recalls = (
        (predictions.probability > 0.4)[predictions.outcome == 1]
        .groupby(predictions.fold)
        .mean()
    )
    np.testing.assert_allclose(report.sort_values("fold").recall, expected_recalls)
