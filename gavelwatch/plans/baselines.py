"""Baseline models used to benchmark the sequence models."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import FEATURES, HUMAN
from gavelwatch.models import linear
from gavelwatch.models.classifier import fit_logistic, predict
from gavelwatch.models.detector import Detector
from gavelwatch.models.subspace import Subspace
from gavelwatch.operators.bidders import profile_bidders
from gavelwatch.operators.labels import (
    get_class_sizes,
    filter_by_class,
    get_labelled_bidders,
)
from gavelwatch.operators.sampling import add_class_weights, assign_split
from gavelwatch.operators.scaling import fit_scaler
from gavelwatch.operators.sequences import explode_steps
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.plans.scaling import mean_pooled_sequences
from gavelwatch.sources.frames import create_small_dataframe
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import read_tables

__all__ = ["fit_weighted_logistic", "human_subspace_errors", "train_profile_classifier"]


def train_profile_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on bid count, mean time between bids and distinct device count, and score both splits."""
    bids_df, labels_df = read_tables(spark, data_dir, "bids", "bidder_labels")
    inputs_expr = (
        "array(ln(total_bids), log1p(mean_time_diff), log1p(unique_devices)) AS inputs"
    )
    profiles_df = get_labelled_bidders(labels_df).join(
        profile_bidders(bids_df), "bidder_id"
    )
    examples_df = assign_split(
        materialize(profiles_df.selectExpr("bidder_id", "outcome", inputs_expr))
    )
    model = fit_logistic(add_class_weights(examples_df.filter("split = 'train'")))
    return predict(model, examples_df).withColumnRenamed("score", "probability")


def fit_weighted_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a class-weighted logistic regression on mean-pooled sequences and score every labelled bidder.

    Trains to convergence and writes the ``coefficients`` table. If either class is missing, no model
    is fitted and the result is empty.
    """
    pooled_df = materialize(
        mean_pooled_sequences(spark, data_dir).selectExpr(
            "bidder_id", "outcome", "pooled AS inputs"
        )
    )
    if not all(get_class_sizes(pooled_df)):
        return create_small_dataframe(
            spark, [], "bidder_id STRING, outcome INT, probability DOUBLE"
        )
    coefficients = linear.fit_logistic_path(
        add_class_weights(pooled_df), "bidder_id", standardise=False
    )[-1]
    coefficient_rows = zip((*FEATURES, "intercept"), coefficients, strict=True)
    with get_output_store(spark, output_dir, "weighted_logistic").publish() as version:
        version.write(
            "coefficients",
            create_small_dataframe(
                spark, coefficient_rows, "term STRING, coefficient DOUBLE"
            ).coalesce(1),
        )
    return pooled_df.selectExpr(
        "bidder_id", "outcome", f"{linear.probability(coefficients)} AS probability"
    )


def human_subspace_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a 32-dimensional linear subspace on all humans; score labelled bidders by reconstruction error."""
    labelled_log = LabelledLog.read(spark, data_dir)
    sequences_df = labelled_log.stored_sequences()
    humans_df = filter_by_class(sequences_df, HUMAN)
    if humans_df.isEmpty():
        return create_small_dataframe(
            spark,
            [],
            "bidder_id STRING, outcome INT, baseline_error DOUBLE, error DOUBLE",
        )
    scaler = fit_scaler(explode_steps(sequences_df))
    model, train_losses = Subspace.fit(humans_df, scaler)
    with get_output_store(spark, output_dir, "human_subspace").publish() as version:
        Detector.of(
            model, scaler, labelled_log.dictionary, {"train_loss": train_losses[-1]}
        ).save(version)
    return model.distances(sequences_df.drop("length"), scaler)
