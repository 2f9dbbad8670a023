"""The end-to-end pipeline as restartable stages that exchange data through stored outputs.

Each stage publishes a version in the output subdirectory named after it, and records which upstream
version it read. A stage is up to date as long as that upstream version is the latest. Any job that changes
the sequences or the model therefore invalidates the downstream stages.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import CLASSIFIER
from gavelwatch.models.detector import Detector
from gavelwatch.models.training import TrainingData, train_summary_classifier
from gavelwatch.plans.scoring import write_predictions
from gavelwatch.plans.sequences import get_sequence_store, build_and_write_sequences
from gavelwatch.plans.validation import validate_tables
from gavelwatch.session import small_batches
from gavelwatch.sources.scratch import new_scratch_path
from gavelwatch.sources.store import Version, get_output_store
from gavelwatch.sources.tables import read_tables

__all__ = ["run_all_stages"]


def _validate(data_dir: str, _output_dir: str, version: Version) -> DataFrame:
    return version.write("report", validate_tables(version.spark, data_dir))


def _build_sequences(data_dir: str, _output_dir: str, version: Version) -> DataFrame:
    return build_and_write_sequences(version.spark, data_dir, version)


def _train(_data_dir: str, output_dir: str, version: Version) -> DataFrame:
    sequence_store = get_sequence_store(version.spark, output_dir)
    data = TrainingData.split(sequence_store.read("sequences"))
    detector = train_summary_classifier(
        data, sequence_store.read("dictionary"), version
    )
    with small_batches(version.spark):
        return version.write("labelled_scores", detector.score(data.sequences))


def _score_roster(data_dir: str, output_dir: str, version: Version) -> DataFrame:
    spark = version.spark
    detector = Detector.load(
        spark, get_output_store(spark, output_dir, "model").path, CLASSIFIER
    )
    bids, roster = read_tables(spark, data_dir, "bids", "score_roster")
    with small_batches(spark):
        return write_predictions(
            roster,
            detector.score_roster(bids, roster),
            detector.card.threshold,
            version,
        )


STAGES: dict[str, Callable[[str, str, Version], DataFrame]] = {
    "validation": _validate,
    "sequences": _build_sequences,
    "model": _train,
    "predictions": _score_roster,
}

# Maps each stage to the upstream stage whose output it reads.
UPSTREAM_STAGES = {"model": "sequences", "predictions": "model"}


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Validate, build sequences, train and score the roster, skipping stages that are up to date.

    Returns the saved model's prediction for every labelled bidder and every roster bidder. If ``stage`` is
    given (validation, sequences, model or predictions), runs only that stage and returns its table.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}")
    output_dir = output_dir or new_scratch_path(spark, "output")
    stores = {name: get_output_store(spark, output_dir, name) for name in STAGES}
    stores["sequences"] = get_sequence_store(spark, output_dir)

    def get_upstream_version(name: str) -> str:
        return (
            stores[UPSTREAM_STAGES[name]].latest().name
            if name in UPSTREAM_STAGES
            else ""
        )

    def run_stage(name: str) -> DataFrame:
        with stores[name].publish() as version:
            version.notes["input"] = get_upstream_version(name)
            return STAGES[name](data_dir, output_dir, version)

    if stage is not None:
        return run_stage(stage)
    for name, store in stores.items():
        if not store.exists() or store.latest().notes.get(
            "input", ""
        ) != get_upstream_version(name):
            run_stage(name)

    labelled_scores = stores["model"].read("labelled_scores")
    roster_predictions = stores["predictions"].read("predictions").distinct()
    return labelled_scores.selectExpr(
        "'labelled' AS source",
        "bidder_id",
        "length",
        "outcome",
        "split",
        "score AS prediction",
    ).unionByName(
        roster_predictions.selectExpr("'roster' AS source", "* EXCEPT (decision)"),
        allowMissingColumns=True,
    )
