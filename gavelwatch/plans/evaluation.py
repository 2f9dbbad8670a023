"""Evaluation reports on the logged scores of experiment runs.

Unless a job documents otherwise, a run is evaluated on the test rows of its final epoch that have
a score and a labelled bidder.
"""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import AUTOENCODER, CLASSIFIER
from gavelwatch.functions import metrics
from gavelwatch.operators import evaluation, runs
from gavelwatch.operators.labels import attach_labels
from gavelwatch.operators.skew import lookup_join
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.tables import read_table, read_tables

__all__ = [
    "class_report",
    "error_histogram",
    "error_separation",
    "errors_by_bid_count",
    "experiment_leaderboard",
    "loss_metrics",
    "model_comparison",
    "overfit_gap",
    "precision_recall_curve",
    "prediction_summary",
    "split_leakage_audit",
    "threshold_decisions",
    "threshold_sweep",
]


def threshold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each run's threshold to its final-epoch scores in both splits; a missing score gives a null decision."""
    return (
        runs.get_final_epoch_scores(
            *read_tables(spark, data_dir, "run_scores", "experiment_runs")
        )
        .selectExpr(
            "run_id", "bidder_id", "split", "nanvl(score, NULL) AS score", "threshold"
        )
        .distinct()
        .selectExpr("*", f"int({metrics.IS_FLAGGED}) AS decision")
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged count, mean and range of each run's final-epoch scores across both splits."""
    final_scores_df = runs.get_final_epoch_scores(
        *read_tables(spark, data_dir, "run_scores", "experiment_runs")
    )
    return evaluation.summarise_predictions(final_scores_df, ["run_id"])


def loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy, weighted loss, focal loss and accuracy per classifier run, epoch and split."""
    scores_df, classifier_runs_df, labels_df = _read_inputs(spark, data_dir, CLASSIFIER)
    valid_scores_df = lookup_join(
        scores_df.filter(metrics.HAS_SCORE),
        classifier_runs_df,
        ["run_id"],
        "left_semi",
        like=scores_df,
    )
    labelled_scores_df = attach_labels(
        valid_scores_df, labels_df, "inner", like=scores_df
    )
    return evaluation.measure_losses(labelled_scores_df, ["run_id", "epoch", "split"])


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier run's final training and test loss, with an overfitting verdict based on the gap."""
    scores_df, classifier_runs_df, labels_df = _read_inputs(spark, data_dir, CLASSIFIER)
    final_scores_df = attach_labels(
        runs.get_final_epoch_scores(scores_df, classifier_runs_df),
        labels_df,
        like=scores_df,
    )
    return evaluation.measure_overfitting(final_scores_df, ["run_id", "epoch"]).drop(
        "train_accuracy"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's bot precision, recall and F1 over the threshold grid for its model type."""
    return evaluation.sweep_thresholds(
        _read_labelled_test_scores(spark, data_dir), ["run_id"]
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 at every distinct score, to tune thresholds beyond a fixed grid."""
    curve_df = evaluation.compute_threshold_curve(
        _read_labelled_test_scores(spark, data_dir), ["run_id", "model_type"]
    )
    return curve_df.selectExpr(
        "run_id",
        "model_type",
        "score AS threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        *metrics.RATES,
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    return evaluation.build_classification_report(
        _read_labelled_test_scores(spark, data_dir), ["run_id"]
    )


def error_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the separation between bot and human reconstruction errors for each autoencoder run."""
    return evaluation.separate_scores(
        _read_labelled_test_scores(spark, data_dir, AUTOENCODER), ["run_id"]
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of reconstruction errors per autoencoder run and class."""
    test_scores_df = _read_labelled_test_scores(spark, data_dir, AUTOENCODER).select(
        "run_id", "outcome", "score"
    )
    return evaluation.bin_scores(materialize(test_scores_df), ["run_id"])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier run with each autoencoder run on their shared test bidders."""
    return runs.compare_model_types(_read_labelled_test_scores(spark, data_dir))


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by bot F1 and report each run's AUC and optimal threshold."""
    return runs.rank_runs(
        _read_labelled_test_scores(spark, data_dir),
        read_table(spark, data_dir, "experiment_runs"),
    )


def errors_by_bid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's false negatives and false positives, bucketed by the bidder's bid count."""
    return runs.compute_confusion_by_activity(
        _read_labelled_test_scores(spark, data_dir), read_table(spark, data_dir, "bids")
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bidders present in both splits of each run's final epoch, since this leakage inflates test metrics."""
    scores_df, labels_df = read_tables(spark, data_dir, "run_scores", "bidder_labels")
    return runs.audit_split_leakage(runs.get_final_epoch_scores(scores_df), labels_df)


def _read_inputs(
    spark: SparkSession, data_dir: str, model_type: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    scores_df, runs_df, labels_df = read_tables(
        spark, data_dir, "run_scores", "experiment_runs", "bidder_labels"
    )
    return (
        scores_df,
        runs_df.filter(f"model_type = '{model_type}'") if model_type else runs_df,
        labels_df,
    )


def _read_labelled_test_scores(
    spark: SparkSession, data_dir: str, model_type: str | None = None
) -> DataFrame:
    return runs.get_labelled_test_scores(*_read_inputs(spark, data_dir, model_type))
