"""Test edge cases against hand-calculated expected rows. All bids, scores and CSV lines are synthetic."""

import pytest

from gavelwatch.functions.bids import DAY_MS
from gavelwatch.plans import evaluation, lifecycle, maintenance, profiling, validation
from gavelwatch.streaming.bursts import stream_bid_bursts
from tests.marketplace import (
    make_bid,
    make_checkpoint_tables,
    make_label,
    write_table,
    write_tables,
)


def assert_rows(df, expected):
    """Assert that the sorted rows of ``df`` approximately equal ``expected``, which must be in ascending order."""
    rows = sorted(map(tuple, df.collect()))
    assert len(rows) == len(expected)
    for row, expected_row in zip(rows, expected, strict=True):
        assert row == pytest.approx(expected_row)


@pytest.fixture(scope="module")
def runs_dir(tmp_path_factory):
    """Write experiment runs for bots b1 and b2 and humans h1 to h3.

    Run 1 has a duplicate row, run 2 has no valid score for h3, run 3 has only humans
    and run 4 has no valid score in its final epoch.
    """
    scores = {
        1: [
            ("b1", 0.9),
            ("b2", 0.4),
            ("h1", 0.5),
            ("h1", 0.5),
            ("h2", 0.1),
            ("h3", 0.2),
            ("undecided", 1.0),
        ],
        2: [("b1", 2.0), ("b2", 2.0), ("h1", 0.0), ("h2", 1.0), ("h3", float("nan"))],
        3: [("h1", 0.3)],
        4: [("b1", None)],
    }
    run_configs = {
        1: ("classifier", 0.4),
        2: ("autoencoder", 0.7),
        3: ("classifier", 0.4),
        4: ("classifier", 0.4),
    }
    ignored_scores = [
        (1, 1, "b2", "test", 1.0),
        (1, 2, "b2", "train", 1.0),
        (4, 1, "b1", "test", 1.0),
    ]
    outcomes = {
        "b1": 1.0,
        "b2": 1.0,
        "h1": 0.0,
        "h2": 0.0,
        "h3": 0.0,
        "undecided": None,
    }
    return write_tables(
        tmp_path_factory.mktemp("runs"),
        experiment_runs=[
            (run_id, f"run {run_id}", *config) for run_id, config in run_configs.items()
        ],
        run_scores=[
            (run_id, 2, bidder_id, "test", score)
            for run_id in scores
            for bidder_id, score in scores[run_id]
        ]
        + ignored_scores,
        bidder_labels=[make_label(*pair) for pair in outcomes.items()]
        + [make_label("b1", 1.0)],
    )


def test_bid_velocity_uses_half_open_window_and_breaks_ties_by_bid_id(spark, tmp_path):
    bid_rows = [
        (1, "x", 1000),
        (2, "x", 61_000),
        (3, "y", 61_000),
        (4, "y", 120_999),
        (4, "y", 120_999),
    ]
    bids = [make_bid(*row) for row in bid_rows] + [
        make_bid(5, "x", 121_000),
        make_bid(6, "z", 61_000, auction=None),
    ]
    result_df = profiling.auction_bid_velocity(spark, write_tables(tmp_path, bids=bids))
    assert_rows(result_df, [("a1", "x", 3, 1, 1, 1.0), ("a1", "y", 3, 3, 1, 0.0)])


def test_timing_stats_with_single_bid_and_even_gap_count(spark, tmp_path):
    bid_rows = [
        (10, None, "d1"),
        (10, "nan", "d1"),
        (12, "a1", "D1"),
        (16, "a1", "d1"),
        (26, "a2", "d2"),
    ]
    bids = [
        make_bid(bid_id, "x", time, auction=auction, device=device)
        for bid_id, (time, auction, device) in enumerate(bid_rows)
    ]
    labels = [
        make_label("x", 1.0),
        make_label("x", 1.0),
        make_label("y", 0.0),
        make_label("z", None),
        make_label("silent", 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        bids=[*bids, make_bid(8, "y", 5), make_bid(9, "z", 5)],
        bidder_labels=labels,
    )
    expected = [("x", 1, 5, 3.0, 14**0.5, 0.4, 0.2), ("y", 0, 1, None, None, 0.0, 0.0)]
    assert_rows(profiling.bidder_rhythm(spark, data_dir), expected)


def test_shared_ip_requires_distinct_bidders(spark, tmp_path):
    bidder_ips = [
        ("x", "both"),
        ("x", "own"),
        ("x", "own"),
        ("x", None),
        ("y", "both"),
        ("z", None),
    ]
    bids = [
        make_bid(bid_id, bidder_id, 5, ip=ip)
        for bid_id, (bidder_id, ip) in enumerate(bidder_ips)
    ]
    result_df = profiling.ip_reuse(spark, write_tables(tmp_path, bids=bids))
    assert_rows(
        result_df, [("x", 2, 1, 2, 0.25), ("y", 1, 1, 2, 1.0), ("z", 0, 0, 0, 0.0)]
    )


def test_duplicate_detection_uses_null_safe_equality(spark, tmp_path):
    bids = [
        make_bid(7, "x", 5),
        make_bid(7, "x", 5),
        make_bid(3, "x", 5),
        make_bid(1, "x", 5, url=""),
        make_bid(2, "x", 5, url="nan"),
    ]
    result_df = validation.duplicate_bids(
        spark, write_tables(tmp_path, bids=bids + [make_bid(9, "y", 6)] * 2)
    )
    assert_rows(result_df, [(3, "x", 5, 3, 2), (9, "y", 6, 2, 1)])


def test_histogram_widens_zero_range_and_puts_maximum_in_last_bin(spark, runs_dir):
    histogram_df = evaluation.error_histogram(spark, runs_dir)
    assert histogram_df.count() == 100
    expected = [
        (2, 0, 0, 0.0, 0.02, 1),
        (2, 0, 49, 0.98, 1.0, 1),
        (2, 1, 25, 2.0, 2.02, 2),
    ]
    assert_rows(histogram_df.filter("row_count > 0"), expected)


def test_class_report_with_score_at_threshold_and_single_class(spark, runs_dir):
    expected = [
        (1, "bot", 2, 1 / 3, 0.5, 0.4, 0.5),
        (1, "human", 4, 2 / 3, 0.5, 4 / 7, 0.5),
        (1, "macro", 6, 0.5, 0.5, 17 / 35, 0.5),
        (1, "weighted", 6, 5 / 9, 0.5, 18 / 35, 0.5),
        (3, "bot", 0, 0, 0, 0, 1),
        (3, "human", 1, 1, 1, 1, 1),
        (3, "macro", 1, 0.5, 0.5, 0.5, 1),
        (3, "weighted", 1, 1, 1, 1, 1),
    ]
    assert_rows(
        evaluation.class_report(spark, runs_dir).filter("run_id != 2"), expected
    )


def test_model_comparison_uses_distinct_common_bidders(spark, runs_dir):
    expected = [
        (1, 2, "autoencoder", 2, 1, 0, 1, 2 / 3, 1, 0.8, 1),
        (1, 2, "classifier", 1, 1, 1, 1, 0.5, 0.5, 0.5, 0),
        (3, 2, "autoencoder", 0, 0, 0, 1, 0, 0, 0, 0),
        (3, 2, "classifier", 0, 0, 0, 1, 0, 0, 0, 0),
    ]
    assert_rows(evaluation.model_comparison(spark, runs_dir), expected)


def test_leaderboard_reports_lowest_threshold_when_best_f1_ties(spark, runs_dir):
    # In run 1, thresholds 0.2 and 0.5 both give an F1 of 2/3.
    expected = [
        (1, "run 1", 0.4, 2 / 3, 0.2, 0.75, 2),
        (2, "run 2", 0.8, 1, 1.0, 1, 1),
        (3, "run 3", 0, 0, 0.3, None, 3),
        (4, "run 4", None, None, None, None, None),
    ]
    assert_rows(evaluation.experiment_leaderboard(spark, runs_dir), expected)


def test_upserting_late_bid_recomputes_next_step_and_truncates_to_500(spark, tmp_path):
    bidder_ids = ("full", "pushed", "short", "new")
    bids = [
        make_bid(1000 * bidder_index + n, bidder_ids[bidder_index], 100 + n)
        for bidder_index in (0, 1)
        for n in range(500)
    ]
    bids.append(make_bid(5000, "short", 50))
    late_bids = [
        make_bid(6000, "full", 900),
        make_bid(6001, "pushed", 1),
        make_bid(6002, "short", 20, device="a"),
        make_bid(6003, "new", 7),
    ]
    labels = [make_label(bidder_id, 0.0) for bidder_id in bidder_ids]
    data_dir = write_tables(
        tmp_path,
        bids=bids,
        new_bids=[*late_bids, late_bids[2], bids[-1]],
        bidder_labels=labels,
    )
    rows_by_bidder = {
        row.bidder_id: row
        for row in maintenance.upsert_sequence_store(spark, data_dir).collect()
    }
    assert [rows_by_bidder[bidder_id].change for bidder_id in bidder_ids] == [
        "unchanged",
        "updated",
        "updated",
        "inserted",
    ]
    assert rows_by_bidder["short"].steps[:3] == [
        [20, 0, 1, 0, 0, 0, 0, 0],
        [50, 30, 0, 0, 0, 0, 1, 0],
        [0] * 8,
    ]
    assert [
        rows_by_bidder["pushed"].steps[position][:2] for position in (0, 1, 499)
    ] == [[1, 0], [100, 99], [598, 1]]


def test_exact_one_minute_gap_continues_burst_across_midnight(spark, tmp_path):
    midnight = 10 * DAY_MS
    steady_bids = [
        ("steady", time) for time in range(midnight, midnight + 3 * DAY_MS + 1, 60_000)
    ]
    batches = [
        [
            ("x", 1000),
            ("x", 61_000),
            ("x", 121_001),
            ("y", midnight - 60_000),
            ("y", midnight + 60_000),
            *steady_bids,
        ],
        [("y", midnight), ("x", 1000), ("steady", midnight + 5 * DAY_MS // 2 + 7)],
    ]
    for batch_id, batch_rows in enumerate(batches):
        write_table(
            tmp_path / "bids.parquet" / f"{batch_id}.parquet",
            "bids",
            [make_bid(0, *row) for row in batch_rows],
        )
        result_df = stream_bid_bursts(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [
        ("steady", midnight, midnight + 3 * DAY_MS, 4322, 3 * DAY_MS / 4321),
        ("x", 1000, 61_000, 3, 30_000),
        ("x", 121_001, 121_001, 1, None),
        ("y", midnight - 60_000, midnight + 60_000, 3, 60_000),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_csv_profile_infers_types_per_file_and_counts_duplicates_after_casting(
    spark, tmp_path, as_if_huge
):
    header = 'n,"x,y",mixed'
    files = {
        "a.csv": [
            header,
            "7,0,1",
            '007,-0.0,"1"',
            "",
            "-2,1e1, 5",
            "NA,9223372036854775808",
            header,
            "1,2,3,4",
        ],
        "b.csv": ["n"],
        "c.csv": ["n", "1e999", "+1", "2.5", "2.50"],
    }
    lines = [
        (name, line_number, "bids", line)
        for name in files
        for line_number, line in enumerate(files[name], start=1)
    ]
    overflow_value, null_stats = 2.0**63, [None] * 7
    expected = [
        ("a.csv", "mixed", "string", 4, 2, 1, 1, 25, 2, 1, 0, 1, 1, 1, 1, 1),
        ("a.csv", "n", "bigint", 4, 2, 1, 1, 25, 3, 4, 27**0.5, -2, 2.5, 7, 7, 7),
        (
            "a.csv",
            "x,y",
            "double",
            4,
            2,
            1,
            0,
            0,
            4,
            overflow_value / 4,
            overflow_value / 2,
            0,
            0,
            5,
            overflow_value / 4,
            overflow_value,
        ),
        ("b.csv", "n", "string", 0, 0, 0, 0, None, 0, *null_stats),
        ("c.csv", "n", "string", 4, 0, 0, 0, 0, 2, 2.5, 0, 2.5, 2.5, 2.5, 2.5, 2.5),
    ]
    assert_rows(
        validation.profile_csv_files(spark, write_tables(tmp_path, csv_lines=lines)),
        expected,
    )

    for name in files:
        (tmp_path / name).write_text("\n".join(files[name]))
    file_profile_df = validation.profile_csv_files(spark, str(tmp_path), "*.csv")
    assert_rows(
        file_profile_df.selectExpr("right(file_name, 5)", "* EXCEPT (file_name)"),
        expected,
    )


def test_drift_metrics_with_and_without_new_bids(spark, tmp_path):
    bids = [
        make_bid(1, "x", 10),
        make_bid(2, "x", 30),
        make_bid(3, "x", 60, device=None),
        make_bid(4, "y", 5),
    ]
    new_bids = [
        make_bid(5, "x", 20, device="d9"),
        make_bid(5, "x", 20, device="d9"),
        make_bid(6, "x", 160, device="nan"),
        bids[0],
    ]
    tables = {
        "bids": bids,
        "bidder_labels": [make_label("x", 1.0)],
        "score_roster": [],
        **make_checkpoint_tables(),
    }
    no_drift_stats = (4, 2, None, None, 0, 0)
    expected = [
        ("auction", *no_drift_stats),
        ("country", *no_drift_stats),
        ("device", 4, 2, None, None, 0.5, 0.75),
        ("merchandise", *no_drift_stats),
        ("prediction", 0, 0, None, None, None, None),
        ("same_auction_flag", 4, 2, 0.5, 1, None, 0.5),
        ("same_device_flag", 4, 2, 0, 0.5, None, 0.5),
        ("time_diff", 4, 2, 10, 55, None, 0.5),
    ]
    assert_rows(
        lifecycle.monitor_delivery(
            spark, write_tables(tmp_path / "a", new_bids=new_bids, **tables)
        ),
        expected,
    )
    replay_drift_df = lifecycle.monitor_delivery(
        spark, write_tables(tmp_path / "b", new_bids=bids, **tables)
    )
    assert_rows(
        replay_drift_df.select("new_count", "new_mean", "unseen_share", "distance"),
        [(0, None, None, None)] * 8,
    )
