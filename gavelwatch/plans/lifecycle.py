"""Post-training model lifecycle jobs: batch scoring, drift monitoring and retraining."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import AUTOENCODER, CATEGORIES, CLASSIFIER
from gavelwatch.functions.sql import double, unpivot
from gavelwatch.models.detector import Detector, score_with_detectors
from gavelwatch.models.training import TrainingData, train_summary_classifier
from gavelwatch.operators import drift
from gavelwatch.operators.deliveries import merge_earliest, find_new_bids
from gavelwatch.operators.encoding import fill_missing
from gavelwatch.operators.evaluation import compute_confusion_metrics
from gavelwatch.operators.labels import get_labelled_bidders
from gavelwatch.operators.sampling import assign_split
from gavelwatch.operators.sequences import (
    SEQUENCE_INPUT_COLUMNS,
    encode_bid_steps,
    collect_sequences,
    get_earliest_bids,
)
from gavelwatch.operators.skew import filter_by_changed_keys
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.plans.maintenance import merge_label_updates
from gavelwatch.plans.scoring import checkpoint_detector, write_predictions
from gavelwatch.plans.training import train_and_compare_models, train_bot_classifier
from gavelwatch.session import map_concurrently, together
from gavelwatch.sources.frames import create_small_dataframe, union_all
from gavelwatch.sources.scratch import materialize, new_scratch_path
from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import read_table, read_tables

__all__ = ["monitor_delivery", "predict_with_saved_models", "refresh_detector"]


def predict_with_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save both standard models, then reload them to score roster and labelled bidders from raw bids.

    Roster predictions are written per model, as ``predict_with_detector`` does for any saved model.
    The ``serving_check`` table records training-serving skew as the maximum score difference on the test split.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    train_and_compare_models(spark, data_dir, output_dir)
    models = get_output_store(spark, output_dir, "models").latest()
    bids, roster = read_tables(spark, data_dir, "bids", "score_roster")
    labelled_bidders = (
        get_output_store(spark, output_dir, "sequences")
        .read("sequences")
        .select("bidder_id", "outcome")
    )
    roster_bidders = roster.selectExpr("bidder_id", "true AS on_roster").distinct()
    model_types = (CLASSIFIER, AUTOENCODER)
    loaded = map_concurrently(
        spark,
        lambda model_type: Detector.load(spark, models.path, model_type),
        model_types,
    )
    detectors = dict(zip(model_types, loaded, strict=True))

    def write_model_outputs(model_type: str) -> DataFrame:
        detector = detectors[model_type]
        section = version.section(model_type)
        test_scores = (
            models.section(model_type)
            .read("test_scores")
            .selectExpr("bidder_id", "score AS test_score")
        )
        scored = materialize(scores[model_type].join(test_scores, "bidder_id", "left"))
        write_predictions(roster, scored, detector.card.threshold, section)
        section.write(
            "serving_check",
            scored.selectExpr("max(abs(score - test_score)) AS greatest_difference"),
        )
        model_scores = scored.selectExpr(
            f"'{model_type}' AS model_type",
            "bidder_id",
            "on_roster IS TRUE AS on_roster",
            "outcome",
            "CASE WHEN test_score IS NOT NULL THEN 'test' WHEN outcome IS NOT NULL THEN 'train' END AS split",
            "length",
            "score",
            f"{double(detector.card.threshold)} AS threshold",
            "decision",
        )
        return section.write("scores", model_scores)

    with get_output_store(spark, output_dir, "served_predictions").publish() as version:
        bidders = materialize(
            roster_bidders.join(labelled_bidders, "bidder_id", "full")
        )
        scores = score_with_detectors(detectors, bids, bidders)
        return union_all(map_concurrently(spark, write_model_outputs, model_types))


def refresh_detector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the classifier with ``new_bids`` and ``label_updates`` applied, and save it alongside the previous model.

    The previous model is the ``classifier`` in the output directory, which is trained first if missing.
    Existing bidders keep their split and new bidders are split separately, so the ``comparison`` table
    only covers bidders held out from both models. Returns both probabilities for every labelled bidder.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    previous_store = get_output_store(spark, output_dir, "classifier")
    if not previous_store.exists():
        train_bot_classifier(spark, data_dir, output_dir)
    previous_model = Detector.load(spark, previous_store.path, CLASSIFIER)
    previous_splits = previous_store.read("splits").selectExpr(
        "bidder_id", "split AS previous_split"
    )

    with get_output_store(
        spark, output_dir, "refreshed_classifier"
    ).publish() as version:
        labels = merge_label_updates(spark, data_dir, output_dir)
        log = LabelledLog.of(
            union_all(_read_log_and_new_bids(spark, data_dir)), materialize(labels)
        )
        earliest_bids = materialize(
            get_earliest_bids(log.bids, get_labelled_bidders(log.labels))
        )
        rebuilt = collect_sequences(
            encode_bid_steps(earliest_bids, log.dictionary), ["bidder_id", "outcome"]
        ).drop("bid_ids")
        joined = materialize(rebuilt.join(previous_splits, "bidder_id", "left"))
        existing = joined.filter("previous_split IS NOT NULL").selectExpr(
            "*", "previous_split AS split"
        )
        sequences = version.write(
            "sequences",
            existing.unionByName(assign_split(joined.filter("previous_split IS NULL"))),
        )
        refreshed_model = train_summary_classifier(
            TrainingData.of(sequences), log.dictionary, version
        )

        previous_scores = previous_model.score_kept(
            earliest_bids, sequences.select("bidder_id")
        )
        previous_scores = previous_scores.selectExpr(
            "bidder_id", "score AS previous_probability"
        )
        paired_scores = refreshed_model.score(sequences).join(
            previous_scores, "bidder_id"
        )
        columns = (
            "bidder_id",
            "outcome",
            "length",
            "previous_split",
            "split",
            "previous_probability",
        )
        scores = version.write(
            "scores", paired_scores.selectExpr(*columns, "score AS probability")
        )
        unpivot_expr = unpivot(
            {"previous": "previous_probability", "refreshed": "probability"},
            "model",
            "score",
        )
        threshold_expr = f"{double(refreshed_model.card.threshold)} AS threshold"
        test_scores = scores.filter("split = 'test'").selectExpr(
            "outcome", threshold_expr, unpivot_expr
        )
        version.write("comparison", compute_confusion_metrics(test_scores, ["model"]))
    return scores


def monitor_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report feature drift between ``new_bids`` and the bid log, and the stored classifier's prediction drift.

    ``distance`` is the total variation distance for categorical columns, the Kolmogorov-Smirnov statistic
    for numeric features, and the mean absolute score change over roster bidders for 'prediction'.
    It is null if either side is empty.
    """
    signals = create_small_dataframe(
        spark,
        zip([*CATEGORIES, *drift.NUMERIC_DRIFT_FEATURES, "prediction"]),
        "signal STRING",
    )
    with get_output_store(spark, output_dir, "delivery_report").publish() as version:
        bids, new_bids = _read_log_and_new_bids(spark, data_dir)
        all_bids = bids.selectExpr("*", "false AS is_new").unionByName(
            new_bids.selectExpr("*", "true AS is_new")
        )
        drift_metrics = together(
            spark,
            lambda: drift.compute_category_drift(all_bids),
            lambda: drift.compute_numeric_drift(all_bids),
            lambda: _compute_prediction_drift(spark, data_dir, bids, new_bids),
        )
        report = signals.join(union_all(drift_metrics), "signal", "left").fillna(
            0, ["old_count", "new_count"]
        )
        columns = (
            "signal",
            "old_count",
            "new_count",
            "old_mean",
            "new_mean",
            "unseen_share",
            "distance",
        )
        return version.write("report", report.select(*columns))


def _read_log_and_new_bids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the bid log and the deduplicated ``new_bids`` rows that are not already in it."""
    bids, delivery = (
        table.select(*SEQUENCE_INPUT_COLUMNS)
        for table in read_tables(spark, data_dir, "bids", "new_bids")
    )
    return bids, materialize(find_new_bids(delivery, bids))


def _compute_prediction_drift(
    spark: SparkSession, data_dir: str, bids: DataFrame, added: DataFrame
) -> DataFrame:
    """Compare roster scores before and after adding the new bids, rescoring only bidders whose sequence changes."""
    detector = checkpoint_detector(spark, data_dir)
    bidders = read_table(spark, data_dir, "score_roster").select("bidder_id").distinct()
    earliest_bids = materialize(get_earliest_bids(bids, bidders))
    updated_bids = materialize(
        merge_earliest(
            earliest_bids,
            fill_missing(added).transform(
                filter_by_changed_keys(bidders, ["bidder_id"])
            ),
        )
    )
    old_scores = detector.score_kept(earliest_bids, bidders).selectExpr(
        "bidder_id", "score AS old"
    )
    new_scores = detector.score_kept(
        updated_bids, updated_bids.select("bidder_id").distinct()
    )
    return (
        old_scores.join(new_scores, "bidder_id", "left")
        .selectExpr("old", "nvl(score, old) AS new")
        .selectExpr(
            "'prediction' AS signal",
            "count(old) AS old_count",
            "count(new) AS new_count",
            "avg(old) AS old_mean",
            "avg(new) AS new_mean",
            "avg(abs(new - old)) AS distance",
        )
    )
