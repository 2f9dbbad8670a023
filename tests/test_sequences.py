"""Tests for sequence building, using three-step sequences and a dataset small enough to verify by hand."""

import pytest

from gavelwatch.operators.encoding import fit_dictionary
from gavelwatch.operators.labels import filter_labelled, get_labelled_bidders
from gavelwatch.operators.scaling import Scaler, fit_scaler, scale_and_pad
from gavelwatch.operators.sequences import (
    build_roster_sequences,
    build_steps,
    collect_sequences,
    flatten_sequences,
    unflatten_sequences,
    pad_sequences,
    select_features,
    explode_steps,
)
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.sources.tables import read_table
from tests.marketplace import make_bid, make_label, write_tables
from tests.support import assert_same_rows, get_physical_plan

TEST_MAX_LEN = 3
PADDING_STEP = [0] * 8


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        bids=[
            make_bid(1, "u1", 100, device="d2"),
            make_bid(2, "u1", 103, device="d2"),
            make_bid(3, "u1", 103, auction="a2", device="d10", country=None),
            make_bid(4, "u1", 110, auction="a2", device="d10"),
            make_bid(
                5,
                "u2",
                400,
                auction="a2",
                merchandise="toys",
                device="d2",
                country="in",
            ),
            make_bid(6, "u2", 200, merchandise="toys", device="d2", country="in"),
            make_bid(
                7, "u3", 50, auction="a3", merchandise="toys", device="d1", country="de"
            ),
            make_bid(
                8,
                "u3",
                7_200_000,
                auction="a4",
                merchandise="toys",
                device="d1",
                country="de",
            ),
        ],
        bidder_labels=[
            make_label("u1", 1.0),
            make_label("u2", 0.0),
            make_label("u4", 0.0),
        ],
        score_roster=[{"bidder_id": "u3"}, {"bidder_id": "u5"}],
    )


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return LabelledLog.read(spark, data_dir)


@pytest.fixture(scope="module")
def steps(log):
    return build_steps(
        log.bids, get_labelled_bidders(log.labels), log.dictionary, TEST_MAX_LEN
    )


@pytest.fixture(scope="module")
def roster(spark, data_dir, log):
    return build_roster_sequences(
        log.bids,
        read_table(spark, data_dir, "score_roster"),
        log.dictionary,
        TEST_MAX_LEN,
    )


def collect_steps_by_bidder(sequences_df):
    return {row.bidder_id: row.steps for row in sequences_df.collect()}


def test_sequences_are_ordered_encoded_truncated_and_padded(steps):
    assert collect_steps_by_bidder(
        pad_sequences(collect_sequences(steps), max_len=TEST_MAX_LEN)
    ) == {
        "u1": [
            [100, 0, 1, 2, 0, 0, 0, 0],
            [103, 3, 1, 2, 0, 0, 1, 1],
            [103, 0, 0, 1, 1, 0, 0, 0],
        ],
        "u2": [[200, 0, 1, 0, 0, 1, 0, 0], [400, 200, 1, 0, 1, 1, 0, 1], PADDING_STEP],
    }


def test_distinct_unseen_values_are_encoded_as_unknown_and_not_flagged_as_repeats(
    roster,
):
    assert collect_steps_by_bidder(pad_sequences(roster, max_len=TEST_MAX_LEN)) == {
        "u3": [
            [50, 0, -1, -1, -1, 1, 0, 0],
            [7_200_000, 7_199_950, -1, -1, -1, 1, 0, 1],
            PADDING_STEP,
        ],
        "u5": [PADDING_STEP] * 3,
    }


def test_refitting_dictionary_on_all_bids_shifts_codes(log):
    def get_d2_code(bids_df):
        return fit_dictionary(bids_df).where("value = 'd2'").first().code

    assert (
        get_d2_code(filter_labelled(log.bids, log.labels)),
        get_d2_code(log.bids),
    ) == (1, 2)


def test_scaler_with_and_without_padding(spark, steps):
    padded_scaler = fit_scaler(steps, max_len=TEST_MAX_LEN)
    unpadded_scaler = fit_scaler(steps, max_len=TEST_MAX_LEN, include_padding=False)
    assert (padded_scaler.mean[0], padded_scaler.scale[0]) == pytest.approx(
        (151, 125.440557)
    )
    assert (unpadded_scaler.mean[0], unpadded_scaler.scale[0]) == pytest.approx(
        (181.2, 115.802245)
    )
    scaled_steps = collect_steps_by_bidder(
        scale_and_pad(collect_sequences(steps), padded_scaler, TEST_MAX_LEN)
    )
    assert scaled_steps["u2"][2][0] == pytest.approx(-1.203757)
    assert Scaler.from_frame(padded_scaler.to_frame(spark)) == padded_scaler


def test_constant_feature_has_unit_scale(steps):
    scaler = fit_scaler(steps.where("bidder_id = 'u2'"), max_len=2)
    assert (scaler.mean[5], scaler.scale[5]) == (1, 1)


def test_reshaping_is_lossless(roster):
    assert_same_rows(unflatten_sequences(flatten_sequences(roster)), roster)
    mask = (
        explode_steps(pad_sequences(roster, max_len=TEST_MAX_LEN))
        .orderBy("bidder_id", "pos")
        .toPandas()
        .is_real
    )
    assert mask.tolist() == [True, True, False, False, False, False]


def test_select_features_derives_hour(roster):
    assert collect_steps_by_bidder(select_features(roster, ["time", "hour"])) == {
        "u3": [[50, 0], [7_200_000, 2]],
        "u5": [],
    }


def test_plan_prunes_columns_limits_before_single_shuffle_and_avoids_python_udfs(log):
    plan = get_physical_plan(log.sequences())
    assert "row_number(), 500, Partial" in plan
    assert "url" not in plan and "Python" not in plan
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for the log and one for the labels"


def test_conflicting_labels_raise(spark):
    labels_df = spark.sql("VALUES ('u1', 1D), ('u1', 0D) AS t(bidder_id, outcome)")
    with pytest.raises(Exception, match="both bot and human: u1"):
        get_labelled_bidders(labels_df).collect()
