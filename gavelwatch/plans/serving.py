"""Batch scoring of the roster with externally trained models."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import AUTOENCODER, CLASSIFIER, THRESHOLDS
from gavelwatch.functions.sql import text
from gavelwatch.models.detector import resolve_model_folder, load_preprocessing
from gavelwatch.models.external import (
    ExternalModel,
    build_flat_model,
    build_recurrent_model,
)
from gavelwatch.operators.scaling import fit_scaler
from gavelwatch.operators.sequences import build_roster_sequences
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.plans.scoring import write_predictions
from gavelwatch.session import map_concurrently
from gavelwatch.sources.checkpoints import load_tensors
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import read_table, read_tables

__all__ = ["predict_with_external_models", "predict_with_onnx"]


def score_with_models(
    bids: DataFrame,
    roster: DataFrame,
    models: Sequence[ExternalModel],
    preparation_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Return ``(model_name, bidder_id, length, prediction, decision)`` for every model and roster row.

    ``preparation_dir`` is a job output containing the ``dictionary`` and ``scaler`` the models were trained with,
    such as the output of ``prepare_training_set``. Nothing is fitted and no labels are read. Sequences are built once
    for all models; each model's predictions, CSV and summary are written under its name, replacing earlier ones.
    """
    spark = bids.sparkSession
    if not models or len({model.name for model in models}) < len(models):
        raise ValueError("Give one or more models, each with a name of its own")
    scaler, dictionary = load_preprocessing(
        spark, resolve_model_folder(spark, preparation_dir, CLASSIFIER)
    )
    with get_output_store(
        spark, output_dir, "external_predictions"
    ).publish() as version:
        sequences = materialize(build_roster_sequences(bids, roster, dictionary))

        def score_and_write(model: ExternalModel) -> DataFrame:
            scored = model.score(sequences, scaler)
            predictions = write_predictions(
                roster, scored, model.threshold, version.section(model.name)
            )
            return predictions.selectExpr(f"{text(model.name)} AS model_name", "*")

        return union_all(map_concurrently(spark, score_and_write, models))


def predict_with_onnx(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    preparation_dir: str,
    output_dir: str | None = None,
    threshold: float = THRESHOLDS[CLASSIFIER],
) -> DataFrame:
    """Score every roster row with an ONNX model, using the dictionary and scaler stored in ``preparation_dir``."""
    model = ExternalModel.from_onnx(
        spark, model_file, PurePosixPath(model_file).stem, threshold
    )
    return score_with_models(
        *read_tables(spark, data_dir, "bids", "score_roster"),
        [model],
        preparation_dir,
        output_dir,
    )


def predict_with_external_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every roster row with a flat and a recurrent network, both built from the checkpoint tensors.

    The dictionary and scaler of the labelled sequences are first written to the ``preparation`` output. To score with
    other models, call ``score_with_models`` with that directory.
    """
    with get_output_store(spark, output_dir, "preparation").publish() as version:
        log = LabelledLog.read(spark, data_dir, version)
        version.write("scaler", fit_scaler(log.steps()).to_frame(spark).coalesce(1))
    tensors_df = read_table(spark, data_dir, "checkpoint_tensors")
    tensors = load_tensors(tensors_df, CLASSIFIER) | load_tensors(
        tensors_df, AUTOENCODER
    )
    models = [
        build_flat_model(tensors, threshold=0.4),
        build_recurrent_model(tensors, threshold=0.5),
    ]
    return score_with_models(
        log.bids,
        read_table(spark, data_dir, "score_roster"),
        models,
        version.path,
        output_dir,
    )
