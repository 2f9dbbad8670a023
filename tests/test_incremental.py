"""Test that batch boundaries, arrival order, failures and replays do not affect stored results."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from gavelwatch.functions.bids import DAY_MS
from gavelwatch.plans import maintenance, stages
from gavelwatch.plans.inputs_sql import (
    LABELLED_STEPS_CTE,
    fill_nulls_cte,
    build_history_cte,
    padded_steps_cte,
    scaled,
    sequences,
)
from gavelwatch.sources.files import SharedPath
from gavelwatch.sources.store import Store, get_output_store
from gavelwatch.streaming.bursts import stream_bid_bursts
from gavelwatch.streaming.sequences import stream_predict_roster, stream_sequences
from gavelwatch.streaming.summaries import (
    stream_auction_activity,
    stream_bidder_profile,
    stream_validation_counts,
)
from tests import dense
from tests.marketplace import (
    make_bid,
    make_label,
    make_edge_case_tables,
    write_table,
    write_tables,
)
from tests.statements import REFERENCE_QUERIES
from tests.support import assert_same_rows, run_sql, column_to_tensor

MERGED_LOG = "(FROM bids UNION ALL SELECT DISTINCT * FROM new_bids WHERE bid_id NOT IN (SELECT bid_id FROM bids))"
MERGED_ROSTER = f"""
WITH {LABELLED_STEPS_CTE}, {fill_nulls_cte("merged", MERGED_LOG)}, {build_history_cte("merged_history", "merged")},
{padded_steps_cte("roster_steps", "score_roster", "training_codes", "merged_history")},
{scaled("scaled_roster", "roster_steps")}
SELECT * FROM {sequences("scaled_roster")}
"""


class IncrementalDataset:
    """An isolated copy of the edge-case tables, with one table written incrementally in three parts."""

    def __init__(self, folder, table_name):
        tables = make_edge_case_tables()
        self.table = table_name
        self.rows = tables.pop(table_name)
        self.data_dir = write_tables(folder / "data", **tables)
        self.output_dir = str(folder / "out")

    def deliver(self, *parts):
        for part in parts:
            write_table(
                f"{self.data_dir}/{self.table}.parquet/{part}.parquet",
                self.table,
                self.rows[part::3],
            )


def fail_at_next_commit(monkeypatch, *, after_marker):
    """Inject a one-time failure just before or just after the next commit marker is written."""
    original_write = SharedPath.write_at_once

    def write_with_failure(path, text):
        monkeypatch.setattr(SharedPath, "write_at_once", original_write)
        if after_marker:
            original_write(path, text)
        raise ConnectionError("stopped for the test")

    monkeypatch.setattr(SharedPath, "write_at_once", write_with_failure)


@pytest.mark.parametrize(
    ("job", "after_marker"),
    [
        (stream_bidder_profile, True),
        (stream_auction_activity, False),
        (stream_validation_counts, True),
        (stream_bid_bursts, False),
        (stream_sequences, True),
    ],
)
def test_streams_handle_late_bids_failure_and_compaction(
    spark, odd_dir, tmp_path, monkeypatch, job, after_marker
):
    dataset = IncrementalDataset(tmp_path, "bids")
    dataset.deliver(0)
    job(spark, dataset.data_dir, dataset.output_dir)
    dataset.deliver(1, 2)
    fail_at_next_commit(monkeypatch, after_marker=after_marker)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, dataset.data_dir, dataset.output_dir, files_per_batch=1)
    maintenance.consolidate_output(spark, str(next(Path(dataset.output_dir).iterdir())))
    assert_same_rows(
        job(spark, dataset.data_dir, dataset.output_dir, files_per_batch=1),
        run_sql(odd_dir, REFERENCE_QUERIES[job]),
    )


@pytest.mark.parametrize(
    "job",
    [
        stream_bidder_profile,
        stream_auction_activity,
        stream_validation_counts,
        stream_bid_bursts,
        stream_sequences,
    ],
)
def test_micro_batch_cost_is_independent_of_state_size(
    spark, tmp_path, monkeypatch, job
):
    original_stop, progress = StreamingQuery.stop, []
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: (progress.extend(query.recentProgress), original_stop(query)),
    )
    data_dir = write_tables(tmp_path, bidder_labels=[make_label("u1", 1.0)])
    # Each bidder bids on a different day. Batches 1 and 3 each add one bid for an existing bidder.
    for batch_id, bidder_indices in enumerate([range(1, 21), [1], range(21, 211), [2]]):
        bids = [
            make_bid(1000 * batch_id + i, f"u{i}", i * DAY_MS + batch_id)
            for i in bidder_indices
        ]
        write_table(tmp_path / "bids.parquet" / f"{batch_id}.parquet", "bids", bids)
        os.utime(
            tmp_path / "bids.parquet" / f"{batch_id}.parquet",
            (time.time() + batch_id - 9,) * 2,
        )
    result_df = job(spark, data_dir, str(tmp_path / "out"), files_per_batch=1)
    assert_same_rows(result_df, run_sql(data_dir, REFERENCE_QUERIES[job]))

    def get_batch_metrics(batch_id):
        state_operators = progress[batch_id].stateOperators
        (delta_path,) = tmp_path.glob(f"out/*/v*{batch_id + 1}-delta-*/*.parquet")
        state_accesses = [
            (op.customMetrics["rocksdbGetCount"], op.numRowsUpdated)
            for op in state_operators
        ]
        bytes_scanned = sum(
            op.customMetrics["rocksdbTotalBytesReadThroughIterator"]
            for op in state_operators
        )
        return (
            sum(op.numRowsTotal for op in state_operators),
            state_accesses,
            bytes_scanned,
            spark.read.parquet(str(delta_path)).count(),
        )

    small_metrics = get_batch_metrics(1)
    large_metrics = get_batch_metrics(3)
    assert (
        large_metrics[0] >= 10 * small_metrics[0]
        and large_metrics[1:] == small_metrics[1:]
        and small_metrics[-1] <= 2
    )


def test_late_bid_merges_bursts_across_midnight(spark, tmp_path):
    for batch_id, timestamps in enumerate(
        [(DAY_MS - 50_000, DAY_MS + 70_000), (DAY_MS + 10_000,)]
    ):
        write_table(
            tmp_path / "bids.parquet" / f"{batch_id}.parquet",
            "bids",
            [make_bid(ts, "x", ts) for ts in timestamps],
        )
        bursts = stream_bid_bursts(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        assert len(bursts) == 2 - batch_id
    assert bursts == [("x", DAY_MS - 50_000, DAY_MS + 70_000, 3, 60_000)]


def test_stream_starts_with_empty_source_directory(spark, odd_dir, tmp_path):
    dataset = IncrementalDataset(tmp_path, "bids")
    Path(dataset.data_dir, "bids.parquet").mkdir()
    assert stream_bid_bursts(spark, dataset.data_dir, dataset.output_dir).isEmpty()
    dataset.deliver(0, 1, 2)
    bursts_df = stream_bid_bursts(spark, dataset.data_dir, dataset.output_dir)
    assert_same_rows(bursts_df, run_sql(odd_dir, REFERENCE_QUERIES[stream_bid_bursts]))


def test_stream_rejects_existing_output_without_checkpoint(spark, odd_dir, tmp_path):
    with get_output_store(spark, str(tmp_path), "bid_bursts").publish() as version:
        version.write("bursts", spark.range(1))
    with pytest.raises(RuntimeError, match="no stream checkpoint"):
        stream_bid_bursts(spark, odd_dir, str(tmp_path))


def test_streaming_predictions_match_batch_scoring_of_merged_bids(
    spark, odd_dir, tmp_path
):
    dataset = IncrementalDataset(tmp_path, "new_bids")
    for parts in ([2], [0, 1]):
        dataset.deliver(*parts)
        predictions_df = stream_predict_roster(
            spark, dataset.data_dir, dataset.output_dir, files_per_batch=1
        )
    roster = run_sql(odd_dir, MERGED_ROSTER)
    tensors = dense.read_stored_tensors(odd_dir)
    scores = np.array(
        [dense.probability(tensors, steps) for steps in column_to_tensor(roster)]
    )
    expected = roster.drop_columns("steps").append_column(
        "prediction", pa.array(scores)
    )
    assert_same_rows(
        predictions_df,
        expected.append_column("decision", pa.array((scores > 0.4).astype(np.int32))),
        1e-6,
    )


def test_label_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    for batch_id, part in enumerate((2, 0, 1, 2)):
        updates = tables["label_updates"][part::3]
        data_dir = write_tables(
            tmp_path / str(batch_id),
            bidder_labels=tables["bidder_labels"],
            label_updates=updates,
        )
        labels_df = maintenance.merge_label_updates(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_same_rows(
        labels_df, run_sql(odd_dir, REFERENCE_QUERIES[maintenance.merge_label_updates])
    )
    assert (
        Store(spark, str(tmp_path / "out/labels")).read("labels").count()
        == labels_df.count()
    )


@pytest.mark.parametrize(
    "job", [maintenance.extend_category_dictionary, maintenance.upsert_sequence_store]
)
def test_incremental_update_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_sql(odd_dir, REFERENCE_QUERIES[job])
    )
    assert all(
        spark.read.parquet(str(delta_path)).isEmpty()
        for delta_path in tmp_path.glob("*/v*3-delta-*/*.parquet")
    )


def test_stages_resume_after_failure_with_same_result(
    spark, odd_dir, tmp_path, monkeypatch
):
    def count_versions():
        return {
            stage: len(list(tmp_path.glob(f"{stage}/v*"))) for stage in stages.STAGES
        }

    stages.run_all_stages(spark, odd_dir, str(tmp_path), stage="validation")
    fail_at_next_commit(monkeypatch, after_marker=False)
    with pytest.raises(ConnectionError):
        stages.run_all_stages(spark, odd_dir, str(tmp_path))
    stages.run_all_stages(spark, odd_dir, str(tmp_path))
    resumed_df = stages.run_all_stages(spark, odd_dir, str(tmp_path))
    assert count_versions() == {
        "validation": 1,
        "sequences": 2,
        "model": 1,
        "predictions": 1,
    }
    assert_same_rows(resumed_df, stages.run_all_stages(spark, odd_dir))

    result_pdf = resumed_df.toPandas()
    assert (
        not result_pdf.duplicated(["source", "bidder_id"]).any()
        and result_pdf.prediction.between(0, 1).all()
    )
    assert (
        result_pdf.bidder_id.duplicated().any()
        and (result_pdf.groupby("bidder_id").prediction.nunique() == 1).all()
    )
    assert (
        (result_pdf.length == 0).sum()
        > 1
        == result_pdf.prediction[result_pdf.length == 0].nunique()
    )


def test_upsert_is_visible_to_readers_and_invalidates_downstream_stages(
    spark, odd_dir, tmp_path
):
    initial_count = (
        stages.run_all_stages(spark, odd_dir, str(tmp_path))
        .where("source = 'labelled'")
        .count()
    )
    stages.run_all_stages(spark, odd_dir, str(tmp_path), stage="model")
    upserted_df = maintenance.upsert_sequence_store(
        spark, odd_dir, str(tmp_path)
    ).select("bidder_id", "length")
    assert upserted_df.count() > initial_count
    assert_same_rows(
        Store(spark, str(tmp_path / "sequences"))
        .read("sequences")
        .select(upserted_df.columns),
        upserted_df,
    )
    refreshed_df = stages.run_all_stages(spark, odd_dir, str(tmp_path)).where(
        "source = 'labelled'"
    )
    assert_same_rows(refreshed_df.select(upserted_df.columns), upserted_df)
    assert len(list(tmp_path.glob("predictions/v*"))) == 2
