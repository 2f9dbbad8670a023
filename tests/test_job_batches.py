"""Tests that jobs send sequences to Python UDFs in small Arrow batches, including outside model fitting."""

import pytest
from pyspark.sql import DataFrameWriter

from gavelwatch.plans import stages, unlabelled
from gavelwatch.session import ARROW_BATCH_BYTES_CONFIG
from tests.support import get_physical_plan

SETTING, SMALL = ARROW_BATCH_BYTES_CONFIG


@pytest.fixture
def batch_bounds(spark, monkeypatch):
    """Record the Arrow batch size limit in effect for each Parquet write that evaluates an Arrow UDF."""
    batch_limits = set()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if "ArrowEvalPython" in get_physical_plan(writer._df):
            batch_limits.add(spark.conf.get(SETTING, None))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return batch_limits


def test_unlabelled_training_uses_small_batches_after_rebalancing(
    spark, odd_dir, batch_bounds, monkeypatch
):
    monkeypatch.setattr(
        unlabelled, "together", lambda _, *actions: [action() for action in actions]
    )
    unlabelled.train_with_unlabelled_bidders(spark, odd_dir)
    assert batch_bounds == {SMALL}


def test_stages_score_labelled_and_roster_bidders_in_small_batches(
    spark, odd_dir, batch_bounds, tmp_path
):
    for stage in ("sequences", "model", "predictions"):
        stages.run_all_stages(spark, odd_dir, str(tmp_path), stage)
    assert batch_bounds == {SMALL}
