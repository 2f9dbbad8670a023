"""Tests that the metrics observed during a sequence build match an independently computed report."""

import pytest
from pyspark.sql import SparkSession

from gavelwatch.models.classifier import fit_logistic, predict
from gavelwatch.plans.sequences import build_labelled_sequences, get_sequence_store
from gavelwatch.plans.sequences_sql import LABELLED_SEQUENCES, SEQUENCE_BUILD_REPORT
from tests.marketplace import make_bid, make_label, write_tables
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, run_sql, settings


def assert_report_matches_sql(spark, data_dir, output_dir):
    assert_same_rows(
        build_labelled_sequences(spark, data_dir, output_dir),
        run_sql(data_dir, LABELLED_SEQUENCES),
    )
    assert_same_rows(
        get_sequence_store(spark, output_dir).read("report"),
        run_sql(data_dir, SEQUENCE_BUILD_REPORT),
    )


@pytest.mark.parametrize(
    ("folder", "values"), [("tiny_dir", {}), ("odd_dir", LARGE_DATA_CONFIG)]
)
def test_stored_report_matches_reference_query(
    spark, request, tmp_path, folder, values
):
    with settings(spark, values):
        assert_report_matches_sql(spark, request.getfixturevalue(folder), str(tmp_path))


@pytest.mark.parametrize(
    ("bids", "labels"),
    [([], [make_label("x", 1.0)]), ([make_bid(1, "x", 5)], [])],
    ids=["bids", "labels"],
)
def test_report_handles_empty_input_table(spark, tmp_path, bids, labels):
    assert_report_matches_sql(
        spark,
        write_tables(tmp_path, bids=bids, bidder_labels=labels),
        str(tmp_path / "out"),
    )


def test_mllib_works_in_caller_session_after_build(spark, odd_dir):
    build_labelled_sequences(spark, odd_dir)
    examples_df = spark.range(8).selectExpr(
        "int(id % 2) AS outcome", "array(double(id % 2)) AS inputs"
    )
    assert len(predict(fit_logistic(examples_df), examples_df).collect()) == 8
    assert SparkSession.getActiveSession()._jsparkSession.equals(spark._jsparkSession)
