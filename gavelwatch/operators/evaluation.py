"""Evaluation metrics for bot-versus-human classification.

``judged`` holds labelled predictions: a ``score`` that is neither null nor NaN and an ``outcome`` of
0 or 1. ``keys`` are the grouping columns, such as run, fold or model; at least one is required.
A row is flagged as a bot if its score is strictly above the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gavelwatch.config import THRESHOLD_GRIDS
from gavelwatch.functions import metrics
from gavelwatch.functions.sql import array, double, to_columns, safe_divide
from gavelwatch.operators.ordering import add_running_totals
from gavelwatch.operators.skew import lookup_join
from gavelwatch.sources.scratch import materialize

HISTOGRAM_BINS = 50

# ROC AUC over `compute_threshold_curve`: the share of bot-human pairs where the bot scores higher, ties counting half.
AUC_EXPR = "try_divide(sum(bots * (tn - humans / 2)), double(sum(bots)) * sum(humans))"


def compute_confusion_metrics(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and bot precision, recall and F1 at each row's ``threshold``."""
    return (
        judged.groupBy(*keys)
        .agg(*to_columns(*metrics.CONFUSION_COUNTS))
        .selectExpr("*", *metrics.RATES)
    )


def sweep_thresholds(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion metrics at every threshold in the grid for each row's ``model_type``."""
    grid_cases = " ".join(
        f"WHEN '{model_type}' THEN {array(map(double, grid))}"
        for model_type, grid in THRESHOLD_GRIDS.items()
    )
    exploded = judged.selectExpr(
        *keys,
        "score",
        "outcome",
        f"explode(CASE model_type {grid_cases} END) AS threshold",
    )
    return compute_confusion_metrics(exploded, [*keys, "threshold"])


def compute_threshold_curve(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts using each distinct ``score`` as the threshold, plus its ``bots`` and ``humans`` counts."""
    counts = judged.groupBy(*keys, "score").agg(
        *to_columns("count_if(outcome = 1) AS bots", "count_if(outcome = 0) AS humans")
    )
    return add_running_totals(
        materialize(counts), keys, ["score"], ["bots", "humans"]
    ).selectExpr(
        *counts.columns,
        "bots_total - bots_so_far AS tp",
        "humans_total - humans_so_far AS fp",
        "bots_so_far AS fn",
        "humans_so_far AS tn",
    )


def ranking_quality(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's confusion metrics at its ``threshold``, its AUC, and the best F1 using any score as threshold."""
    return (
        compute_threshold_curve(judged, [*keys, "threshold"])
        .groupBy(*keys)
        .agg(
            *to_columns(
                f"sum(if({metrics.IS_FLAGGED}, bots, 0)) AS tp",
                f"sum(if({metrics.IS_FLAGGED}, humans, 0)) AS fp",
                f"sum(if({metrics.IS_FLAGGED}, 0, bots)) AS fn",
                f"sum(if({metrics.IS_FLAGGED}, 0, humans)) AS tn",
                f"{AUC_EXPR} AS auc",
                f"max({metrics.F1}) AS best_f1",
                f"min(struct(-{metrics.F1} AS worse, score)).score AS best_threshold",
            )
        )
        .selectExpr("*", *metrics.RATES)
    )


def compute_class_metrics(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and ``class_name`` with support, precision, recall, F1 and overall accuracy."""
    per_class_expr = (
        "stack(2, 'human', tn + fp, tn + fn, tn, 'bot', tp + fn, tp + fp, tp)"
    )
    return (
        compute_confusion_metrics(judged, keys)
        .selectExpr(
            *keys,
            f"{per_class_expr} AS (class_name, support, predicted, correct)",
            f"{safe_divide('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
        )
        .selectExpr(
            "* EXCEPT (accuracy)",
            f"{safe_divide('correct', 'predicted')} AS precision",
            f"{safe_divide('correct', 'support')} AS recall",
            f"{safe_divide('2 * correct', 'predicted + support')} AS f1",
            "accuracy",
        )
    )


def build_classification_report(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per group: one for each class, plus the 'macro' and 'weighted' averages."""
    report_rows_expr = "stack(3, class_name, 1L, 'macro', 1L, 'weighted', support) AS (row_name, weight)"
    mean_exprs = (
        f"sum(weight * {metric}) / sum(weight) AS {metric}"
        for metric in ("precision", "recall", "f1")
    )
    return (
        compute_class_metrics(judged, keys)
        .selectExpr("*", report_rows_expr)
        .groupBy(*keys, "row_name")
        .agg(
            *to_columns(
                "sum(support) AS support", *mean_exprs, "max(accuracy) AS accuracy"
            )
        )
    )


def measure_losses(
    judged: DataFrame, keys: Sequence[str], bot_weight: float = metrics.BOT_LOSS_WEIGHT
) -> DataFrame:
    """Compute cross-entropy, class-weighted cross-entropy, focal loss and accuracy at 0.5 from probability scores."""
    weight_expr = f"if(outcome = 1, {double(bot_weight)}, 1D)"
    return judged.groupBy(*keys).agg(
        *to_columns(
            "count(*) AS row_count",
            f"avg({metrics.CROSS_ENTROPY}) AS cross_entropy",
            f"avg({weight_expr} * {metrics.CROSS_ENTROPY}) AS weighted_cross_entropy",
            f"avg({metrics.FOCAL_LOSS}) AS focal_loss",
            f"avg({metrics.IS_CORRECT}) AS accuracy",
        )
    )


def measure_overfitting(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the focal loss per ``split``, the train-test gap, an overfitting verdict and the training accuracy.

    Rows without a score or an outcome are excluded from the metrics, but their group still appears in the output.
    """

    def split_mean_expr(metric_expr: str, split: str) -> str:
        return f"avg(if(split = '{split}' AND outcome IS NOT NULL AND {metrics.HAS_SCORE}, {metric_expr}, NULL))"

    return (
        predictions.groupBy(*keys)
        .agg(
            *to_columns(
                f"{split_mean_expr(metrics.FOCAL_LOSS, 'train')} AS train_loss",
                f"{split_mean_expr(metrics.FOCAL_LOSS, 'test')} AS test_loss",
                f"{split_mean_expr(metrics.IS_CORRECT, 'train')} AS train_accuracy",
            )
        )
        .selectExpr(
            *keys,
            "train_loss",
            "test_loss",
            metrics.LOSS_GAP,
            metrics.OVERFIT_VERDICT,
            "train_accuracy",
        )
    )


def separate_scores(judged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each class's count, mean score and population standard deviation, and the bot-to-human ratio of means."""
    human_score, bot_score = (
        f"if(outcome = {outcome}, score, NULL)" for outcome in (0, 1)
    )
    return (
        judged.groupBy(*keys)
        .agg(
            *to_columns(
                f"count({human_score}) AS humans",
                f"count({bot_score}) AS bots",
                f"avg({human_score}) AS human_mean",
                f"stddev_pop({human_score}) AS human_std",
                f"avg({bot_score}) AS bot_mean",
                f"stddev_pop({bot_score}) AS bot_std",
            )
        )
        .selectExpr("*", "try_divide(bot_mean, human_mean) AS ratio")
    )


def bin_scores(
    judged: DataFrame, keys: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build an equal-width histogram over each class's score range, including empty bins. Scans the input twice."""
    class_keys = [*keys, "outcome"]
    padding_expr = "if(min(score) = max(score), 0.5D, 0D)"
    ranges = materialize(
        judged.groupBy(*class_keys).agg(
            *to_columns(
                f"min(score) - {padding_expr} AS low",
                f"max(score) + {padding_expr} AS high",
            )
        )
    )
    counts = (
        lookup_join(judged, ranges, class_keys, "inner")
        .selectExpr(
            *class_keys,
            f"least(int(try_divide({bins} * (score - low), high - low)), {bins - 1}) AS bin",
        )
        .groupBy(*class_keys, "bin")
        .agg(*to_columns("count(*) AS row_count"))
    )
    return (
        ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .join(counts, [*class_keys, "bin"], "left")
        .selectExpr(
            *class_keys,
            "bin",
            f"low + bin * (high - low) / {bins} AS lower_edge",
            f"low + (bin + 1) * (high - low) / {bins} AS upper_edge",
            "nvl(row_count, 0) AS row_count",
        )
    )


def summarise_predictions(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count flagged, unflagged and missing scores, and compute their mean and range. Does not require ``outcome``."""
    return (
        predictions.selectExpr(*keys, "threshold", "nanvl(score, NULL) AS score")
        .groupBy(*keys)
        .agg(
            *to_columns(
                f"count_if({metrics.IS_FLAGGED}) AS flagged",
                f"count_if(NOT {metrics.IS_FLAGGED}) AS not_flagged",
                "count_if(score IS NULL) AS missing",
                "avg(score) AS mean_score",
                "max(score) AS max_score",
                "min(score) AS min_score",
            )
        )
    )
