"""Jobs for unlabelled bidders: semi-supervised self-training, and uncertainty sampling for manual labelling."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import CLASSIFIER
from gavelwatch.functions.sql import double, to_columns, unpivot
from gavelwatch.models.classifier import summarise_sequences
from gavelwatch.models.detector import load_model
from gavelwatch.models.linear import probability
from gavelwatch.models.self_training import self_train
from gavelwatch.models.training import (
    EXAMPLE_ID_EXPR,
    TrainingData,
    fit_summary_classifier,
    publish_classifier,
)
from gavelwatch.operators.encoding import fill_missing
from gavelwatch.operators.evaluation import ranking_quality
from gavelwatch.operators.features import keep_earliest
from gavelwatch.operators.labels import get_current_outcomes, with_outcome
from gavelwatch.operators.ordering import add_row_numbers
from gavelwatch.operators.sequences import (
    SEQUENCE_INPUT_COLUMNS,
    encode_bid_steps,
    collect_sequences,
)
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.plans.scoring import score_with_checkpoint
from gavelwatch.session import small_batches, together
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import read_tables

__all__ = ["build_review_queue", "train_with_unlabelled_bidders"]


def train_with_unlabelled_bidders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Self-train the standard classifier on all unlabelled bidders, save it, and compare it to a supervised baseline.

    Returns both models' probabilities for every bidder in the log. Test bidders are excluded from both fits, even as
    unlabelled examples, so they do not leak into the stored ``comparison``.
    """
    with get_output_store(
        spark, output_dir, "self_trained_classifier"
    ).publish() as version:
        log = LabelledLog.read(spark, data_dir)
        steps = encode_bid_steps(
            keep_earliest(fill_missing(log.bids.select(*SEQUENCE_INPUT_COLUMNS))),
            log.dictionary,
            log.sample,
        )
        sequences = materialize(
            with_outcome(collect_sequences(steps).drop("bid_ids"), log.labels)
        )
        data = TrainingData.split(sequences.filter("outcome IS NOT NULL"))
        unlabelled_sequences = sequences.filter("outcome IS NULL").selectExpr(
            EXAMPLE_ID_EXPR, "*", "'unlabelled' AS split"
        )
        with small_batches(spark):
            summaries, unlabelled = together(
                spark,
                data.summaries,
                lambda: materialize(
                    summarise_sequences(unlabelled_sequences, data.scaler)
                ),
            )

        baseline = fit_summary_classifier(summaries)
        model = self_train(baseline, summaries.filter("split = 'train'"), unlabelled)
        detector = publish_classifier(
            model, data, log.dictionary, model.predict(summaries), version
        )

        labelled = summaries.join(
            data.sequences.select("bidder_id", "length"), "bidder_id"
        )
        models = {"baseline_probability": baseline, "probability": model}
        probability_exprs = (
            f"{probability(fitted.tensors['terms'])} AS {name}"
            for name, fitted in models.items()
        )
        scores = version.write(
            "scores",
            union_all([labelled, unlabelled]).selectExpr(
                "bidder_id", "outcome", "split", "length", *probability_exprs
            ),
        )
        unpivot_expr = unpivot(
            {"baseline": "baseline_probability", "self_trained": "probability"},
            "model",
            "score",
        )
        threshold_expr = f"{double(detector.card.threshold)} AS threshold"
        test_scores = scores.filter("split = 'test'").selectExpr(
            "outcome", threshold_expr, unpivot_expr
        )
        version.write("comparison", ranking_quality(test_scores, ["model"]))
    return scores


def build_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Queue every unlabelled bidder for manual labelling, with the stored classifier's most uncertain cases first.

    A bidder whose label is withdrawn in ``label_updates`` is queued again. ``margin`` is the absolute distance between
    the prediction, as ``predict_roster`` would compute it, and the threshold; ties are broken by ascending bidder id.
    A rerun replaces the stored queue.
    """
    model, card = load_model(spark, model_dir or data_dir, CLASSIFIER)
    bids, labels, updates = read_tables(
        spark, data_dir, "bids", "bidder_labels", "label_updates"
    )
    labelled = get_current_outcomes(labels, updates).filter("outcome IS NOT NULL")
    with get_output_store(spark, output_dir, "review_queue").publish() as version:
        bid_counts = bids.groupBy("bidder_id").agg(
            *to_columns("count(*) AS total_bids")
        )
        unlabelled = materialize(bid_counts.join(labelled, "bidder_id", "left_anti"))
        columns = (
            "bidder_id",
            "total_bids",
            "score AS prediction",
            f"abs(score - {double(card.threshold)}) AS margin",
        )
        scored = score_with_checkpoint(model, bids, labels, unlabelled).selectExpr(
            *columns, "true AS everyone"
        )
        ranked = add_row_numbers(
            materialize(scored), ["everyone"], ["margin", "bidder_id"], "rank"
        )
        return version.write("queue", ranked.drop("everyone"))
