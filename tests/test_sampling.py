"""Tests that splits, folds and oversampling produce exact counts and are independent of row order and partitioning."""

import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gavelwatch.operators import sampling
from gavelwatch.plans.preparation import random_oversample, stratified_split
from gavelwatch.sources.store import get_output_store
from tests.support import assert_same_rows, settings


@pytest.fixture
def bidders(spark):
    return spark.range(1984).selectExpr(
        "concat('u', id) AS bidder_id", "int(id < 103) AS outcome"
    )


def counts(df, *group_cols):
    return {
        tuple(row[:-1]): row[-1] for row in df.groupBy(*group_cols).count().collect()
    }


@given(st.integers(0, 10**12), st.integers(1, 10**12))
def test_holdout_sizes_use_largest_remainder_method(num_humans, num_bots):
    total = num_humans + num_bots
    holdout_size = math.ceil(Fraction(total, 5))
    (human_quota, human_remainder), (bot_quota, bot_remainder) = divmod(
        holdout_size * num_humans, total
    ), divmod(holdout_size * num_bots, total)
    if human_quota + bot_quota < holdout_size:
        human_quota = human_quota + (human_remainder > bot_remainder)
        bot_quota = bot_quota + (bot_remainder >= human_remainder)
    assert sampling.compute_holdout_sizes(num_humans, num_bots) == (
        human_quota,
        bot_quota,
    )


def test_holdout_sizes_break_ties_in_favour_of_bots():
    assert [
        sampling.compute_holdout_sizes(*sizes) for sizes in ((2, 2), (0, 0), (3, 0))
    ] == [(0, 1), (0, 0), (1, 0)]


def test_split_counts(bidders):
    expected = {(1, "train"): 82, (0, "train"): 1505, (1, "test"): 21, (0, "test"): 376}
    assert counts(sampling.assign_split(bidders), "outcome", "split") == expected


@pytest.mark.parametrize(
    "draw", [sampling.assign_split, sampling.assign_folds, sampling.draw_copies]
)
def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, bidders, draw
):
    expected_df = draw(bidders)
    with settings(spark, {"spark.gavelwatch.minTaskRows": "8"}):
        assert_same_rows(
            draw(bidders.repartition(5, "bidder_id").sortWithinPartitions("bidder_id")),
            expected_df,
        )
    assert not draw(bidders, seed=1).exceptAll(expected_df).isEmpty()


def test_folds_are_stratified_by_class(bidders):
    fold_sizes = counts(sampling.assign_folds(bidders), "outcome", "fold")
    assert sorted(fold_sizes.values()) == [20, 20, 21, 21, 21, 376, 376, 376, 376, 377]


def test_oversampling_samples_with_replacement(bidders):
    sampled_df = sampling.draw_copies(bidders)
    assert counts(sampling.explode_copies(sampled_df), "outcome") == {
        (1,): 500,
        (0,): 1881,
    }
    assert 1.5 < sampled_df.where("outcome = 1").toPandas().copies.std() < 3


def test_class_weights(bidders):
    train_df = sampling.assign_split(bidders).where("split = 'train'")
    assert counts(sampling.add_class_weights(train_df), "weight") == {
        (1,): 1505,
        (1505 / 82,): 82,
    }
    assert counts(
        sampling.add_class_weights(bidders.where("outcome = 1")), "weight"
    ) == {(1,): 103}


def test_oversampling_job_preserves_test_split(spark, odd_dir, tmp_path):
    sampled_df = random_oversample(spark, odd_dir, str(tmp_path))
    assert_same_rows(sampled_df.drop("copies"), stratified_split(spark, odd_dir))
    sampled_pdf = sampled_df.toPandas()
    is_train_bot = (sampled_pdf.outcome == 1) & (sampled_pdf.split == "train")
    assert (sampled_pdf.split == "test").sum() == math.ceil(len(sampled_pdf) / 5)
    assert (sampled_pdf.copies[~is_train_bot] == 1).all()
    assert sampled_pdf.copies[is_train_bot].sum() == math.ceil(
        is_train_bot.sum() * 500 / 103
    )
    stored_df = get_output_store(spark, str(tmp_path), "oversampled").read("training")
    assert stored_df.count() == sampled_pdf.copies[sampled_pdf.split == "train"].sum()
