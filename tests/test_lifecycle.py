"""Tests for serving saved models without training-serving skew, and for drift monitoring."""

import numpy as np
import pytest

from gavelwatch.operators.sampling import compute_holdout_sizes
from gavelwatch.plans import lifecycle, lifecycle_sql, scaling_sql
from gavelwatch.sources.store import get_output_store
from tests import dense
from tests.support import assert_same_rows, auc, run_sql, column_to_tensor
from tests.test_incremental import MERGED_ROSTER


def test_served_models_match_training_scores_and_meet_quality_thresholds(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.1")
    scores_pdf = lifecycle.predict_with_saved_models(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    version = get_output_store(spark, str(tmp_path), "served_predictions").latest()
    roster_ids = run_sql(data_dir, "SELECT bidder_id FROM score_roster")[
        "bidder_id"
    ].to_pylist()
    assert (
        scores_pdf.decision == (scores_pdf.score > scores_pdf.threshold)
    ).all() and (scores_pdf.split.isna() == scores_pdf.outcome.isna()).all()
    for model_type, min_auc in (("classifier", 0.8), ("autoencoder", 0.75)):
        model_pdf = scores_pdf[scores_pdf.model_type == model_type]
        section = version.section(model_type)
        test_pdf = model_pdf[model_pdf.split == "test"]
        assert model_pdf.bidder_id.is_unique and set(
            model_pdf.bidder_id[model_pdf.on_roster]
        ) == set(roster_ids)
        assert (
            test_pdf.outcome.sum() >= 50
            and auc(test_pdf.score, test_pdf.outcome) >= min_auc
        )
        assert model_pdf.score[model_pdf.length == 0].nunique() == 1
        assert section.read("serving_check").first()[0] < 1e-9
        assert spark.read.csv(
            f"{section.path}/predictions.csv", header=True
        ).count() == len(roster_ids)

    report_pdf = (
        get_output_store(spark, str(tmp_path), "models")
        .read("comparison")
        .where("class_name = 'bot'")
        .toPandas()
    )
    classifier_metrics = report_pdf.set_index("model_type").loc["classifier"]
    assert (
        classifier_metrics.recall >= 0.5
        and classifier_metrics.f1 >= 0.25
        and (report_pdf.precision > test_pdf.outcome.mean()).all()
    )


def test_drift_report_matches_reference_query_and_scores(spark, odd_dir, as_if_huge):
    tensors = dense.read_stored_tensors(odd_dir)

    def compute_reference_scores(query, column):
        roster = run_sql(
            odd_dir, f"SELECT DISTINCT bidder_id, {column} FROM ({query}) ORDER BY 1"
        )
        return np.array(
            [
                dense.probability(tensors, steps)
                for steps in column_to_tensor(roster, column)
            ]
        )

    old_scores = compute_reference_scores(scaling_sql.FLAT_SCALED_ROSTER, "features")
    new_scores = compute_reference_scores(MERGED_ROSTER, "steps")
    report_df = lifecycle.monitor_delivery(spark, odd_dir)
    assert_same_rows(
        report_df.where("signal != 'prediction'"),
        run_sql(odd_dir, lifecycle_sql.BID_DRIFT),
    )
    actual = report_df.where("signal = 'prediction'").first()
    expected = (
        len(old_scores),
        len(new_scores),
        old_scores.mean(),
        new_scores.mean(),
        None,
        abs(new_scores - old_scores).mean(),
    )
    assert actual[1:] == pytest.approx(expected, abs=1e-7)
