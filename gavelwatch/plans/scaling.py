"""Sequence standardisation jobs. The scaler is fitted on all labelled sequences, including padding."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import CLASSIFIER, FEATURES, MAX_LEN
from gavelwatch.models.attention import AttentionNetwork
from gavelwatch.operators import scaling
from gavelwatch.operators.encoding import fit_labelled_and_full_dictionaries
from gavelwatch.operators.sequences import (
    build_roster_sequences,
    build_steps,
    flatten_sequences,
    pad_sequences,
    sample_bid_log,
    explode_steps,
)
from gavelwatch.operators.skew import task_count
from gavelwatch.plans.inputs import LabelledLog, load_sequences_and_scaler
from gavelwatch.sources.checkpoints import load_tensors
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import read_table, read_tables

__all__ = [
    "flat_scaled_roster",
    "mean_pooled_sequences",
    "position_encoded_steps",
    "scaled_step_matrix",
    "scaler_statistics",
    "scaling_check",
]


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store each feature's mean and scale, with and without padding."""
    statistics = scaling.compute_feature_statistics(
        LabelledLog.read(spark, data_dir).steps()
    )
    with get_output_store(spark, output_dir, "scaler").publish() as version:
        return version.write("scaler", statistics)


def scaled_step_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 500 scaled steps of every labelled sequence, one row per step, with a padding mask."""
    sequences, scaler = load_sequences_and_scaler(spark, data_dir)
    steps = explode_steps(
        pad_sequences(sequences.repartition(task_count(spark), "bidder_id"))
    )
    return scaling.scale_steps(
        steps.selectExpr("bidder_id", "pos", "is_real", *FEATURES), scaler
    )


def flat_scaled_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat 4,000-element feature vector per roster bidder, encoded and scaled like the labelled sequences."""
    log = LabelledLog.read(spark, data_dir)
    sequences = build_roster_sequences(
        log.bids, read_table(spark, data_dir, "score_roster"), log.dictionary
    )
    return flatten_sequences(
        scaling.scale_and_pad(sequences, scaling.fit_scaler(log.steps()))
    )


def position_encoded_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 32-dimensional feature embedding with positional encoding for each non-padding step."""
    network = AttentionNetwork(
        load_tensors(read_table(spark, data_dir, "checkpoint_tensors"), CLASSIFIER)
    )
    return network.embed_steps(
        *_build_steps_and_fit_scaler(LabelledLog.read(spark, data_dir))
    )


def mean_pooled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the scaled steps of each labelled sequence, with and without padding."""
    steps, scaler = _build_steps_and_fit_scaler(LabelledLog.read(spark, data_dir))
    return scaling.mean_pool(steps, ["bidder_id", "outcome"], scaler)


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scaled mean and standard deviation: 0 and 1 for labelled data, with any drift shown for the roster."""
    bids, labels, roster = read_tables(
        spark, data_dir, "bids", "bidder_labels", "score_roster"
    )
    training_dictionary, scoring_dictionary = fit_labelled_and_full_dictionaries(
        bids, labels
    )
    log = LabelledLog(bids, sample_bid_log(bids), labels, training_dictionary)
    steps, scaler = _build_steps_and_fit_scaler(log)
    roster_steps = build_steps(
        bids, roster.groupBy("bidder_id").count(), scoring_dictionary, like=log.sample
    )

    def compute_scaled_stats(
        source: str, unpadded_steps: DataFrame, sequence_count: int, weight_expr: str
    ) -> DataFrame:
        scaled_steps = scaling.scale_steps(unpadded_steps, scaler)
        return scaling.compute_cell_statistics(
            scaled_steps, sequence_count * MAX_LEN, scaler, weight_expr
        ).selectExpr(
            f"'{source}' AS source",
            "feature",
            "cell_count",
            *(
                f"if(abs({name}) <= 1e-7, 0D, {name}) AS {name}"
                for name in ("mean", "std")
            ),
        )

    labelled_stats = compute_scaled_stats(
        "labelled", steps, steps.filter("pos = 1").count(), "1"
    )
    return labelled_stats.unionByName(
        compute_scaled_stats("roster", roster_steps, roster.count(), "count")
    )


def _build_steps_and_fit_scaler(log: LabelledLog) -> tuple[DataFrame, scaling.Scaler]:
    steps = materialize(log.steps().drop("bid_id"))
    return steps, scaling.fit_scaler(steps)
