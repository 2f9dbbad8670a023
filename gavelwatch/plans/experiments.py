"""Experiments that vary one aspect of the classifier and evaluate it on held-out bidders."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import CATEGORIES, CLASSIFIER, FEATURES, THRESHOLDS
from gavelwatch.functions.sql import double
from gavelwatch.models.classifier import fit_logistic, fit_perceptron, predict
from gavelwatch.models.training import TrainingData, compute_loss_curve
from gavelwatch.operators import evaluation, sampling
from gavelwatch.operators.sequences import select_features
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.session import map_concurrently
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import get_output_store

__all__ = [
    "classifier_loss_curve",
    "compare_feature_sets",
    "compare_imbalance_remedies",
    "compare_model_sizes",
    "cross_validate_classifier",
]

FEATURE_SETS = {
    "base": ("time", *CATEGORIES),
    "full": FEATURES,
    "with_hour": (*FEATURES, "hour"),
}

# (hidden layer width, number of hidden layers) for each network.
MODEL_SIZES = {"small": (32, 1), "large": (64, 2)}

_THRESHOLD_EXPR = f"{double(THRESHOLDS[CLASSIFIER])} AS threshold"
_TEST_SIZE_EXPRS = ("tp + fn AS test_bots", "fp + tn AS test_humans")
_TEST_RESULT_EXPRS = (*_TEST_SIZE_EXPRS, "tp", "fp", "recall", "f1", "auc")


def classifier_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a small network's training loss, test loss and accuracy every ten epochs to detect overfitting."""
    summaries_df = TrainingData.split(_load_sequences(spark, data_dir)).summaries()
    return compute_loss_curve(
        fit_perceptron(summaries_df.filter("split = 'train'")), summaries_df
    ).drop("verdict")


def compare_imbalance_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no rebalancing, class weights, bot oversampling and synthetic bots on the same held-out bidders."""
    summaries_df = TrainingData.split(_load_sequences(spark, data_dir)).summaries()
    balanced_train_df = summaries_df.filter("split = 'train'")
    test_df = summaries_df.filter("split = 'test'")
    real_train_df = balanced_train_df.filter("bidder_id IS NOT NULL")
    strategies = {
        "none": lambda: real_train_df,
        "weights": lambda: sampling.add_class_weights(real_train_df),
        "oversample": lambda: materialize(
            sampling.explode_copies(sampling.draw_copies(real_train_df))
        ),
        "synthetic": lambda: balanced_train_df,
    }

    def score_strategy(strategy: str) -> DataFrame:
        train_df = strategies[strategy]()
        metadata_exprs = (
            f"'{strategy}' AS remedy",
            f"{train_df.count()}L AS train_rows",
        )
        return predict(fit_logistic(train_df), test_df).selectExpr(
            "*", *metadata_exprs, _THRESHOLD_EXPR
        )

    group_keys = ["remedy", "train_rows"]
    scores_df = union_all(map_concurrently(spark, score_strategy, strategies))
    return evaluation.ranking_quality(scores_df, group_keys).selectExpr(
        *group_keys, *_TEST_RESULT_EXPRS
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the time between bids, repeat flags and hour of day affect classifier performance."""
    sequences_df = sampling.assign_split(_load_sequences(spark, data_dir))

    def score_feature_set(feature_set: str) -> DataFrame:
        features = FEATURE_SETS[feature_set]
        test_scores_df = _score_test_split(
            TrainingData.of(select_features(sequences_df, features), features)
        )
        return test_scores_df.selectExpr(
            "*",
            f"'{feature_set}' AS feature_set",
            f"{len(features)} AS feature_count",
            _THRESHOLD_EXPR,
        )

    group_keys = ["feature_set", "feature_count"]
    scores_df = union_all(map_concurrently(spark, score_feature_set, FEATURE_SETS))
    return evaluation.ranking_quality(scores_df, group_keys).selectExpr(
        *group_keys, *_TEST_RESULT_EXPRS
    )


def compare_model_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a small and a large network on the same data to check whether the larger one overfits."""
    summaries_df = TrainingData.split(_load_sequences(spark, data_dir)).summaries()

    def score_model_size(model_size: str) -> DataFrame:
        width, num_layers = MODEL_SIZES[model_size]
        snapshots = fit_perceptron(
            summaries_df.filter("split = 'train'"), [width] * num_layers
        )
        metadata_exprs = (
            f"'{model_size}' AS model_size",
            f"{width} AS width",
            f"{num_layers} AS layers",
        )
        return predict(snapshots[max(snapshots)], summaries_df).selectExpr(
            "outcome", "split", "score", *metadata_exprs
        )

    group_keys = ["model_size", "width", "layers"]
    scores_df = materialize(
        union_all(map_concurrently(spark, score_model_size, MODEL_SIZES))
    )
    test_metrics_df = evaluation.ranking_quality(
        scores_df.filter("split = 'test'").selectExpr("*", _THRESHOLD_EXPR), group_keys
    )
    return (
        evaluation.measure_overfitting(scores_df, group_keys)
        .join(test_metrics_df, group_keys)
        .selectExpr(
            *group_keys,
            *_TEST_SIZE_EXPRS,
            "train_loss",
            "test_loss",
            "gap",
            "verdict",
            "auc",
        )
    )


def cross_validate_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an out-of-fold score for every labelled bidder using five-fold cross-validation.

    A single test split contains too few bots. The scaler, synthetic bots and model are rebuilt for
    each fold. Also writes a ``fold_report`` table.
    """
    folds_df = sampling.assign_folds(_load_sequences(spark, data_dir))

    def score_fold(fold: int) -> DataFrame:
        training_data = TrainingData.of(
            folds_df.selectExpr(
                "* EXCEPT (fold)", f"if(fold = {fold}, 'test', 'train') AS split"
            )
        )
        return _score_test_split(training_data).selectExpr(
            "bidder_id", "outcome", f"{fold} AS fold", "score"
        )

    with get_output_store(spark, output_dir, "cross_validation").publish() as version:
        scores_df = version.write(
            "scores",
            union_all(
                map_concurrently(spark, score_fold, range(1, sampling.NUM_FOLDS + 1))
            ),
        )
        version.write(
            "fold_report",
            evaluation.compute_confusion_metrics(
                scores_df.selectExpr("*", _THRESHOLD_EXPR), ["fold"]
            ),
        )
    return scores_df.withColumnRenamed("score", "probability")


def _load_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return LabelledLog.read(spark, data_dir).stored_sequences()


def _score_test_split(training_data: TrainingData) -> DataFrame:
    summaries_df = training_data.summaries()
    return predict(
        fit_logistic(summaries_df.filter("split = 'train'")),
        summaries_df.filter("split = 'test'"),
    )
