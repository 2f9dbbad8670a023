"""Test that computation shared across models or passes runs once and does not change results."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gavelwatch.config import FEATURES
from gavelwatch.functions.arrow import StepBatch, to_list_array
from gavelwatch.models.classifier import SummaryClassifier
from gavelwatch.models.detector import Detector, score_with_detectors
from gavelwatch.models.linear import score_per_epoch
from gavelwatch.operators.scaling import Scaler
from gavelwatch.operators.sequences import get_earliest_bids
from gavelwatch.operators.smote import synthesize_bots
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.tables import read_table
from tests.support import assert_same_rows

SCALER = Scaler(FEATURES, (0.0,) * 8, (4e11, 1e6, 30, 20, 50, 5, 0.2, 0.2))


def test_detectors_share_sequences_only_when_dictionaries_match(spark, odd_dir):
    log = LabelledLog.read(spark, odd_dir)
    bidders_df = materialize(
        read_table(spark, odd_dir, "score_roster").select("bidder_id").distinct()
    )
    positive_model, negative_model = (
        SummaryClassifier({"terms": np.linspace(0, end, 24)}) for end in (0.3, -0.3)
    )
    base_detector = Detector.of(positive_model, SCALER, log.dictionary, {})
    detectors = {
        "first": base_detector,
        "recoded": replace(
            base_detector,
            dictionary=log.dictionary.selectExpr(
                "column_name", "value", "code + 1 AS code"
            ),
        ),
        "alike": replace(
            base_detector,
            model=negative_model,
            dictionary=log.dictionary.repartition(3),
        ),
    }
    scores = score_with_detectors(detectors, log.bids, bidders_df)
    input_files = {
        name: set(scored_df.inputFiles()) for name, scored_df in scores.items()
    }
    assert input_files["alike"] == input_files["first"] != input_files["recoded"]
    earliest_bids_df = materialize(get_earliest_bids(log.bids, bidders_df))
    for name, detector in detectors.items():
        assert_same_rows(
            scores[name],
            detector.score_kept(earliest_bids_df, bidders_df),
            rtol=0,
            atol=0,
        )


def test_smote_evaluates_steps_once_per_bot(spark):
    evaluated_rows = spark.sparkContext.accumulator(0)

    @F.arrow_udf("ARRAY<ARRAY<DOUBLE>>")
    def make_steps(ids: pa.Array) -> pa.Array:
        evaluated_rows.add(len(ids))
        return pa.array([[[float(row_id)] * 8] for row_id in ids.to_pylist()])

    df = spark.range(30).selectExpr(
        "id", "string(id) AS bidder_id", "int(id < 10) AS outcome", "1 AS length"
    )
    synthetic_df = synthesize_bots(
        df.withColumn("steps", make_steps("id")), SCALER, summary=StepBatch.means
    )
    assert len(synthetic_df.collect()) == 10 and evaluated_rows.value == 10


def test_score_per_epoch_matches_individual_predictions_exactly(spark):
    rng = np.random.default_rng(0)
    df = spark.createDataFrame(
        pa.table(
            {"number": range(20), "inputs": to_list_array(rng.normal(size=(20, 23)))}
        )
    )
    coefficient_path = list(rng.normal(size=(3, 24)))
    expected_df = union_all(
        SummaryClassifier({"terms": coefficients})
        .predict(df)
        .selectExpr("number", f"{epoch} AS epoch", "score")
        for epoch, coefficients in enumerate(coefficient_path, start=1)
    )
    assert_same_rows(score_per_epoch(df, coefficient_path), expected_df, rtol=0, atol=0)
