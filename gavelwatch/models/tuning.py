"""Tune each model's threshold and calibration by cross-validation on the training split.

In-sample scores are overly optimistic, and tuning on the test split would bias the final report. The training split
is therefore divided into folds, and each fold is scored by models fitted on the remaining folds.
"""

from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from gavelwatch.functions import metrics
from gavelwatch.functions.sql import text
from gavelwatch.models.calibration import Calibration
from gavelwatch.models.detector import Model, Tuning
from gavelwatch.models.training import TrainingData
from gavelwatch.operators.evaluation import compute_threshold_curve
from gavelwatch.operators.sampling import NUM_FOLDS, assign_folds
from gavelwatch.session import map_concurrently
from gavelwatch.sources.frames import create_small_dataframe, union_all

# A missed bot costs more than a human sent to review, so a threshold must achieve at least this recall on bots.
MIN_RECALL = Fraction(76, 100)

# Lower than any probability or reconstruction error, so every bidder is flagged.
FLAG_ALL_THRESHOLD = -1.0

Fitter = Callable[[TrainingData], Model]


def compute_out_of_fold_scores(
    training: DataFrame, fitters: Mapping[str, Fitter], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """``(model_type, bidder_id, outcome, fold, score)`` for stored sequences. Each fold has a scaler of its own."""
    spark = training.sparkSession
    with_folds = assign_folds(training.drop("split"), num_folds)

    def score_fold(fold: int) -> DataFrame:
        data = TrainingData.of(
            with_folds.selectExpr("*", f"if(fold = {fold}, 'test', 'train') AS split")
        )

        def fit_and_score(model_type: str) -> DataFrame:
            scored = fitters[model_type](data).score(data.test, data.scaler)
            return scored.selectExpr(
                f"{text(model_type)} AS model_type",
                "bidder_id",
                "outcome",
                "fold",
                "score",
            )

        return union_all(map_concurrently(spark, fit_and_score, fitters))

    return union_all(map_concurrently(spark, score_fold, range(1, num_folds + 1)))


def choose_threshold(scored: DataFrame, min_recall: Fraction = MIN_RECALL) -> float:
    """Return the score or FLAG_ALL_THRESHOLD that maximises bot F1 subject to ``min_recall``; ties go to the lowest."""
    flag_all_df = create_small_dataframe(
        scored.sparkSession, [(FLAG_ALL_THRESHOLD,)], "score DOUBLE"
    )
    candidates = union_all([scored.select("score", "outcome"), flag_all_df]).selectExpr(
        "*", "true AS everyone"
    )
    meets_min_recall = (
        f"tp * {min_recall.denominator} >= (tp + fn) * {min_recall.numerator}"
    )
    best_threshold_expr = f"min(struct(-{metrics.F1} AS worse, score)).score"
    return (
        compute_threshold_curve(candidates, ["everyone"])
        .filter(meets_min_recall)
        .selectExpr(best_threshold_expr)
        .first()[0]
    )


def tune_threshold_and_calibration(
    scored: DataFrame, min_recall: Fraction = MIN_RECALL
) -> Tuning:
    """Choose the threshold and fit the calibration from one model's materialized out-of-fold scores."""
    return Tuning(choose_threshold(scored, min_recall), Calibration.fit(scored))
