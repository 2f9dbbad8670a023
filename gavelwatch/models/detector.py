"""Save and load models together with the artifacts needed for scoring."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import get_args

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import AUTOENCODER, CLASSIFIER, FEATURES, MAX_LEN, THRESHOLDS
from gavelwatch.functions.metrics import decision
from gavelwatch.models.attention import AttentionNetwork
from gavelwatch.models.autoencoder import AutoencoderNetwork
from gavelwatch.models.calibration import Calibration
from gavelwatch.models.classifier import SummaryClassifier
from gavelwatch.models.pipelines import StepPipeline, SummaryPipeline
from gavelwatch.models.subspace import Subspace
from gavelwatch.operators.encoding import dictionaries_equal
from gavelwatch.operators.scaling import Scaler
from gavelwatch.operators.sequences import (
    build_roster_sequences,
    build_steps,
    encode_bid_steps,
    collect_bidder_sequences,
    materialize_packed,
)
from gavelwatch.session import map_concurrently
from gavelwatch.sources.checkpoints import ModelCard, load_tensors, tensors_to_dataframe
from gavelwatch.sources.files import SharedPath, escape_glob
from gavelwatch.sources.store import Store, Version
from gavelwatch.sources.tables import read_table

# Pipeline-backed models are saved by MLlib in the ``pipeline`` folder; all others as a table of tensors.
PipelineBackedModel = StepPipeline | SummaryPipeline
Model = (
    PipelineBackedModel
    | AttentionNetwork
    | AutoencoderNetwork
    | Subspace
    | SummaryClassifier
)

_ARCHITECTURES = {model.architecture: model for model in get_args(Model)}

# Default model classes for checkpoints that don't specify an architecture.
_DEFAULT_MODELS = {CLASSIFIER: AttentionNetwork, AUTOENCODER: AutoencoderNetwork}


def load_model(
    spark: SparkSession, folder: str, model_type: str
) -> tuple[Model, ModelCard]:
    """Load the model of the given type and its model card from a folder with a ``checkpoints`` table."""
    card = ModelCard.from_frame(
        read_table(spark, folder, "checkpoints", declared=False), model_type
    )
    if (card.n_steps, card.features) != (MAX_LEN, FEATURES):
        raise ValueError(
            f"The checkpoint expects {card.n_steps} steps of {card.features}, not {MAX_LEN} of {FEATURES}"
        )
    model_cls = (
        _ARCHITECTURES[card.architecture]
        if card.architecture
        else _DEFAULT_MODELS[model_type]
    )
    if issubclass(model_cls, PipelineBackedModel):
        return (
            model_cls(
                PipelineModel.load(escape_glob(f"{folder}/pipeline")), card.n_steps
            ),
            card,
        )
    tensors = load_tensors(
        read_table(spark, folder, "checkpoint_tensors", declared=False), model_type
    )
    return model_cls(tensors, card.n_steps), card


def resolve_model_folder(spark: SparkSession, path: str, model_type: str) -> str:
    """Return the folder with a model's tables, given a version path or a store path (which uses its latest version).

    A version with multiple models stores each in a subfolder named after its model type.
    """
    store = Store(spark, path)
    folder = store.latest().path if store.exists() else path
    return (
        f"{folder}/{model_type}"
        if SharedPath(spark, f"{folder}/{model_type}").exists()
        else folder
    )


def load_preprocessing(spark: SparkSession, folder: str) -> tuple[Scaler, DataFrame]:
    """Load the scaler and the encoding dictionary from a folder."""
    scaler_df, dictionary = (
        read_table(spark, folder, name, declared=False)
        for name in ("scaler", "dictionary")
    )
    return Scaler.from_frame(scaler_df), dictionary


@dataclass(frozen=True)
class Tuning:
    """Decision threshold and optional calibration for a model's scores."""

    threshold: float
    calibration: Calibration | None = None

    @classmethod
    def standard(cls, model_type: str) -> "Tuning":
        return cls(THRESHOLDS[model_type])


@dataclass(frozen=True)
class Detector:
    """A model bundled with the encoding dictionary and scaler it was trained with, to prevent training-serving skew."""

    model: Model
    card: ModelCard
    scaler: Scaler
    dictionary: DataFrame
    calibration: Calibration | None = None

    @classmethod
    def of(
        cls,
        model: Model,
        scaler: Scaler,
        dictionary: DataFrame,
        metrics: dict[str, float | None],
        tuning: Tuning | None = None,
    ) -> "Detector":
        """Create a detector from a newly fitted model, defaulting to the standard threshold for its type."""
        resolved_tuning = tuning or Tuning.standard(model.model_type)
        features = scaler.features
        card = ModelCard(
            model.model_type,
            resolved_tuning.threshold,
            model.n_steps,
            features,
            model.architecture,
            metrics,
        )
        return cls(model, card, scaler, dictionary, resolved_tuning.calibration)

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_type: str) -> "Detector":
        """Load a detector written by ``save``, locating it with ``resolve_model_folder``."""
        folder = resolve_model_folder(spark, path, model_type)
        calibration = None
        if SharedPath(spark, f"{folder}/calibration.parquet").exists():
            calibration = Calibration.from_frame(
                read_table(spark, folder, "calibration", declared=False)
            )
        return cls(
            *load_model(spark, folder, model_type),
            *load_preprocessing(spark, folder),
            calibration,
        )

    def save(self, version: Version) -> None:
        """Write the model card, weights, scaler, encoding dictionary and any calibration."""
        spark = version.spark
        small_tables = {
            "checkpoints": self.card.to_frame(spark),
            "scaler": self.scaler.to_frame(spark),
        }
        if self.calibration:
            small_tables["calibration"] = self.calibration.to_frame(spark)
        if isinstance(self.model, PipelineBackedModel):
            self.model.pipeline.save(f"{version.path}/pipeline")
        else:
            small_tables["checkpoint_tensors"] = tensors_to_dataframe(
                spark, self.card.model_type, self.model.tensors
            )
        tables = {
            "dictionary": self.dictionary,
            **{name: df.coalesce(1) for name, df in small_tables.items()},
        }
        map_concurrently(spark, lambda name: version.write(name, tables[name]), tables)

    def score(self, sequences: DataFrame) -> DataFrame:
        """Replace ``steps`` with ``score``, the thresholded ``decision`` and, given a calibration, ``calibrated``."""
        scored_df = self.model.score(sequences, self.scaler).selectExpr(
            "*", decision(self.card.threshold)
        )
        return (
            scored_df.withColumn("calibrated", self.calibration.apply("score"))
            if self.calibration
            else scored_df
        )

    def score_kept(self, earliest_bids: DataFrame, bidders: DataFrame) -> DataFrame:
        """Score ``bidders`` from the materialized output of ``get_earliest_bids``, which multiple models can share."""
        return self.score(
            collect_bidder_sequences(
                bidders, encode_bid_steps(earliest_bids, self.dictionary)
            )
        )

    def score_roster(self, bids: DataFrame, roster: DataFrame) -> DataFrame:
        """Score each distinct bidder in the roster from raw bids."""
        return self.score(
            build_roster_sequences(bids, roster, self.dictionary, self.card.n_steps)
        )


def score_with_detectors(
    detectors: Mapping[str, Detector], bids: DataFrame, bidders: DataFrame
) -> dict[str, DataFrame]:
    """Score a materialized table of distinct ``bidders`` with each detector, encoding raw bids with its own dictionary.

    Building sequences costs more than scoring them, so detectors with equal dictionaries share the same sequences.
    """
    sequences: dict[str, DataFrame] = {}
    for name, detector in detectors.items():
        for previous_name in sequences:
            if dictionaries_equal(
                detectors[previous_name].dictionary, detector.dictionary
            ):
                sequences[name] = sequences[previous_name]
                break
        else:
            steps = build_steps(bids, bidders.select("bidder_id"), detector.dictionary)
            sequences[name] = materialize_packed(
                collect_bidder_sequences(bidders, steps)
            )
    return {
        name: detector.score(sequences[name]) for name, detector in detectors.items()
    }
