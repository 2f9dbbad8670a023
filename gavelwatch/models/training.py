"""Train, evaluate and save detectors from labelled sequences.

To prevent data leakage, the train/test split always comes first. The scaler is then fitted and
synthetic bots are generated from the training bidders only.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from gavelwatch.config import AUTOENCODER, FEATURES, HUMAN
from gavelwatch.functions.sql import double
from gavelwatch.models.classifier import (
    HIDDEN_LAYERS,
    SummaryClassifier,
    fit_perceptron,
    predict,
    summarise_sequences,
    summary_matrix,
)
from gavelwatch.models.detector import Detector, Model, Tuning
from gavelwatch.models.linear import score_per_epoch, fit_logistic_path
from gavelwatch.models.pipelines import StepPipeline, SummaryPipeline
from gavelwatch.models.subspace import Subspace
from gavelwatch.operators import evaluation
from gavelwatch.operators.labels import filter_by_class
from gavelwatch.operators.sampling import assign_split
from gavelwatch.operators.scaling import Scaler, fit_scaler
from gavelwatch.operators.sequences import explode_steps
from gavelwatch.operators.smote import synthesize_bots
from gavelwatch.session import map_concurrently, small_batches
from gavelwatch.sources.frames import create_small_dataframe, union_all
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import Version

EXAMPLE_ID_EXPR = "concat('bidder:', bidder_id) AS example_id"

_SYNTHETIC_EXAMPLE_EXPRS = (
    "concat('synthetic:', sample_no) AS example_id",
    "1 AS outcome",
    "'train' AS split",
)


@dataclass(frozen=True)
class TrainingData:
    """Materialized sequences with a ``split`` column, and the scaler fitted on the training split."""

    sequences: DataFrame
    scaler: Scaler

    @classmethod
    def split(cls, sequences: DataFrame) -> "TrainingData":
        """Create a stratified train/test split of materialized labelled sequences."""
        return cls.of(
            assign_split(sequences.select("bidder_id", "outcome", "length", "steps"))
        )

    @classmethod
    def of(
        cls, sequences: DataFrame, features: tuple[str, ...] = FEATURES
    ) -> "TrainingData":
        """Build training data from sequences that already have a ``split`` column."""
        training_steps = explode_steps(sequences.filter("split = 'train'"), features)
        return cls(sequences, fit_scaler(training_steps, features))

    @property
    def training(self) -> DataFrame:
        """The training split."""
        return self.sequences.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The test split."""
        return self.sequences.filter("split = 'test'")

    @property
    def humans(self) -> DataFrame:
        """The human bidders in the training split."""
        return filter_by_class(self.training, HUMAN)

    def examples(self) -> DataFrame:
        """Return both splits plus the synthetic bots that balance the training split.

        Every row has an ``example_id``. Synthetic rows have a null ``bidder_id``; their ``parent_id``
        and ``neighbour_id`` identify the bidders they were generated from.
        """
        synthetic = synthesize_bots(self.training, self.scaler).selectExpr(
            *_SYNTHETIC_EXAMPLE_EXPRS, "length", "steps", "parent_id", "neighbour_id"
        )
        return self.sequences.selectExpr(EXAMPLE_ID_EXPR, "*").unionByName(
            synthetic, allowMissingColumns=True
        )

    def summaries(self) -> DataFrame:
        """Return the ``examples`` as a materialized table of classifier ``inputs``."""
        real = summarise_sequences(
            self.sequences.selectExpr(
                EXAMPLE_ID_EXPR, "bidder_id", "outcome", "split", "steps"
            ),
            self.scaler,
        )
        with small_batches(self.sequences.sparkSession):
            synthetic = synthesize_bots(
                self.training,
                self.scaler,
                summary=partial(summary_matrix, scaler=self.scaler),
            )
            return materialize(
                union_all(
                    [real, synthetic.selectExpr(*_SYNTHETIC_EXAMPLE_EXPRS, "inputs")]
                )
            )


def compute_loss_curve(
    snapshots: dict[int, PipelineModel], summaries: DataFrame
) -> DataFrame:
    """Compute the balanced training loss, test loss and overfitting verdict for each model snapshot."""
    scored = union_all(
        predict(model, summaries).selectExpr("*", f"{epoch} AS epoch")
        for epoch, model in snapshots.items()
    )
    return evaluation.measure_overfitting(scored, ["epoch"])


def fit_summary_classifier(summaries: DataFrame) -> SummaryClassifier:
    """Fit the default classifier to the training split of ``TrainingData.summaries``."""
    return SummaryClassifier({"terms": _fit_newton_path(summaries)[-1]})


def fit_summary_perceptron(
    data: TrainingData, hidden_layers: Sequence[int] = HIDDEN_LAYERS
) -> SummaryPipeline:
    """Fit the same model as ``train_perceptron``, without writing reports."""
    snapshots = fit_perceptron(
        data.summaries().filter("split = 'train'"), hidden_layers
    )
    return SummaryPipeline(snapshots[max(snapshots)])


def fit_step_classifier(
    data: TrainingData, hidden_layers: Sequence[int] = ()
) -> StepPipeline:
    """Fit the same model as ``train_step_classifier``, without writing reports."""
    return StepPipeline.fit(
        materialize(data.examples().filter("split = 'train'")),
        data.scaler,
        hidden_layers,
    )


def train_summary_classifier(
    data: TrainingData,
    dictionary: DataFrame,
    version: Version,
    tuning: Tuning | None = None,
) -> Detector:
    """Fit the default classifier to the balanced training set and save it with its reports.

    The model is linear and regularised because a neural network quickly overfits the few real bots.
    """
    summaries = data.summaries()
    coef_path = _fit_newton_path(summaries)
    scored = score_per_epoch(summaries.select("outcome", "split", "inputs"), coef_path)
    loss_curve = version.write(
        "loss_curve", evaluation.measure_overfitting(scored, ["epoch"])
    )
    version.write("overfitting", loss_curve.filter(f"epoch = {len(coef_path)}"))
    model = SummaryClassifier({"terms": coef_path[-1]})
    return _publish_model(
        model,
        data,
        dictionary,
        model.predict(summaries.filter("split = 'test'")),
        version,
        tuning,
    )


def train_perceptron(
    data: TrainingData,
    dictionary: DataFrame,
    version: Version,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    tuning: Tuning | None = None,
) -> Detector:
    """Fit a perceptron to the summaries of the balanced training set and save it with its reports."""
    summaries = data.summaries()
    snapshots = fit_perceptron(summaries.filter("split = 'train'"), hidden_layers)
    version.write("loss_curve", compute_loss_curve(snapshots, summaries))
    model = snapshots[max(snapshots)]
    return publish_classifier(
        SummaryPipeline(model),
        data,
        dictionary,
        predict(model, summaries),
        version,
        tuning,
    )


def train_step_classifier(
    data: TrainingData,
    dictionary: DataFrame,
    version: Version,
    hidden_layers: Sequence[int] = (),
    tuning: Tuning | None = None,
) -> Detector:
    """Fit a classifier to the ordered steps of the balanced training set and save it with its reports."""
    examples = materialize(data.examples())
    model = StepPipeline.fit(
        examples.filter("split = 'train'"), data.scaler, hidden_layers
    )
    with small_batches(version.spark):
        return publish_classifier(
            model, data, dictionary, model.score(examples, data.scaler), version, tuning
        )


def train_subspace(
    data: TrainingData,
    dictionary: DataFrame,
    version: Version,
    tuning: Tuning | None = None,
) -> Detector:
    """Fit the default anomaly model to the humans in the training split and save it with its reports."""
    model, errors = Subspace.fit(data.humans, data.scaler)
    version.write("loss_curve", _build_training_curve(errors, version))
    with small_batches(version.spark):
        return _publish_model(
            model,
            data,
            dictionary,
            model.score(data.test, data.scaler),
            version,
            tuning,
        )


def publish_classifier(
    model: Model,
    data: TrainingData,
    dictionary: DataFrame,
    scored: DataFrame,
    version: Version,
    tuning: Tuning | None = None,
) -> Detector:
    """Save a fitted classifier with its reports, given its scores on all ``TrainingData.examples``."""
    scored = materialize(
        scored.selectExpr("bidder_id", "outcome", "split", "score", "'final' AS state")
    )
    version.write("overfitting", evaluation.measure_overfitting(scored, ["state"]))
    return _publish_model(
        model, data, dictionary, scored.filter("split = 'test'"), version, tuning
    )


def _fit_newton_path(summaries: DataFrame) -> list[np.ndarray]:
    return fit_logistic_path(
        summaries.filter("split = 'train'").selectExpr("*", "1D AS weight"),
        "example_id",
    )


def _build_training_curve(losses: list[float], version: Version) -> DataFrame:
    return create_small_dataframe(
        version.spark, enumerate(losses, start=1), "epoch INT, train_loss DOUBLE"
    ).coalesce(1)


def _publish_model(
    model: Model,
    data: TrainingData,
    dictionary: DataFrame,
    test_scores: DataFrame,
    version: Version,
    tuning: Tuning | None = None,
) -> Detector:
    """Write the evaluation reports for the test split, then save the model with the resulting metrics."""
    keys = ["model_type"]
    tuning = tuning or Tuning.standard(model.model_type)
    saved_scores = version.write(
        "test_scores",
        test_scores.selectExpr(
            f"'{model.model_type}' AS model_type",
            f"{double(tuning.threshold)} AS threshold",
            "bidder_id",
            "outcome",
            "score",
        ),
    )
    report_fns = {
        "threshold_sweep": evaluation.sweep_thresholds,
        "ranking": evaluation.ranking_quality,
    }
    if model.model_type == AUTOENCODER:
        report_fns |= {
            "error_histogram": evaluation.bin_scores,
            "error_separation": evaluation.separate_scores,
        }
    tables = map_concurrently(
        version.spark,
        lambda name: version.write(name, report_fns[name](saved_scores, keys)),
        report_fns,
    )
    reports = dict(zip(report_fns, tables, strict=True))

    metric_dfs = [reports["ranking"].select("precision", "recall", "f1", "auc")]
    if model.model_type == AUTOENCODER:
        metric_dfs.append(
            reports["error_separation"].selectExpr(
                "human_mean AS human_error", "bot_mean AS bot_error"
            )
        )
    else:
        metric_dfs.append(
            version.read("overfitting").select("train_loss", "test_loss", "gap")
        )
    metrics = {
        name: value
        for df in metric_dfs
        for row in df.take(1)
        for name, value in row.asDict().items()
    }
    detector = Detector.of(model, data.scaler, dictionary, metrics, tuning)
    detector.save(version)
    return detector
