"""Incrementally update each bidder's earliest bids and the resulting predictions, handling late-arriving bids."""

from collections.abc import Iterable
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import BID_ORDER, CLASSIFIER, MAX_LEN
from gavelwatch.models.detector import Detector
from gavelwatch.operators.encoding import measure_category_bytes, encode, fill_missing
from gavelwatch.operators.features import add_step_features
from gavelwatch.operators.sequences import (
    SEQUENCE_INPUT_COLUMNS,
    collect_sequences,
    get_earliest_bids,
    collect_bidder_sequences,
)
from gavelwatch.operators.skew import lookup_join
from gavelwatch.plans.scoring import checkpoint_detector
from gavelwatch.sources.files import escape_glob
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import TableLayout, Store, Version, get_output_store
from gavelwatch.sources.tables import read_tables, stream_table
from gavelwatch.streaming.runner import run_stateful_query
from gavelwatch.streaming.state import (
    Rows,
    distinct_rows,
    pack_by_bidder,
    update_bidder_state,
)

__all__ = ["stream_predict_roster", "stream_sequences"]

_BIDDER_LAYOUT = TableLayout(["bidder_id"])


def stream_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each bidder's earliest 500 bids, with their time gaps and same-auction/device flags."""
    store = get_output_store(
        spark, output_dir, "bidder_steps", {"steps": _BIDDER_LAYOUT}
    )

    def write_batch(changes: DataFrame, version: Version) -> None:
        version.write("steps", add_step_features(changes))

    def compute_changes(bids: DataFrame) -> DataFrame:
        return _update_earliest_bids(_pack_candidate_bids(bids), like=bids)

    def prepare_bids(bids: DataFrame) -> DataFrame:
        return fill_missing(
            bids.select("bidder_id", "bid_id", "time", "auction", "device")
        )

    bids = stream_table(spark, data_dir, "bids", prepare_bids, files_per_batch)
    run_stateful_query(bids, compute_changes, store, write_batch, every=every)
    return store.read("steps").selectExpr(
        "bidder_id",
        "pos",
        "bid_id",
        "time",
        "time_diff",
        "same_auction_flag",
        "same_device_flag",
    )


def stream_predict_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score the roster from ``bids``, then rescore bidders whose sequences are changed by ``new_bids``.

    The roster, weights, category codes, scaler and the roster's earliest historical bids are snapshotted on the
    first run and stay fixed. The first batch bootstraps the state from those bids, so no batch reads the bid log.
    """
    store = get_output_store(
        spark, output_dir, "live_predictions", {"predictions": _BIDDER_LAYOUT}
    )
    base = _get_or_create_base_version(
        spark, data_dir, Store(spark, f"{store.path}/start")
    )
    detector = Detector.load(spark, base.path, CLASSIFIER)
    bidders = base.read("bidders")
    base_bids = base.read("kept")
    category_bytes = measure_category_bytes(detector.dictionary)

    def encode_steps(earliest_bids: DataFrame) -> DataFrame:
        return encode(
            add_step_features(earliest_bids), detector.dictionary, sizes=category_bytes
        )

    def write_scores(sequences: DataFrame, version: Version) -> None:
        version.write(
            "predictions",
            detector.score(sequences).withColumnRenamed("score", "prediction"),
        )

    def write_batch(changes: DataFrame, version: Version) -> None:
        write_scores(collect_sequences(encode_steps(materialize(changes))), version)

    def compute_changes(bids: DataFrame) -> DataFrame:
        new_candidates = lookup_join(
            _pack_candidate_bids(bids, once=True),
            bidders,
            ["bidder_id"],
            "left_semi",
            like=bidders,
        )
        base_stream = spark.readStream.schema(base_bids.schema).parquet(
            escape_glob(f"{base.path}/kept.parquet")
        )
        candidates = new_candidates.union(
            _pack_candidate_bids(
                base_stream.select(*SEQUENCE_INPUT_COLUMNS), is_new=False
            )
        )
        return _update_earliest_bids(candidates, like=bids, once=True)

    def prepare_bids(bids: DataFrame) -> DataFrame:
        return fill_missing(bids.selectExpr(*SEQUENCE_INPUT_COLUMNS))

    if not store.exists():
        with store.publish() as initial_version:
            write_scores(
                collect_bidder_sequences(bidders, encode_steps(base_bids)),
                initial_version,
            )
    new_bids = stream_table(spark, data_dir, "new_bids", prepare_bids, files_per_batch)
    run_stateful_query(
        new_bids, compute_changes, store, write_batch, first_number=2, every=every
    )
    return store.read("predictions")


def _get_or_create_base_version(
    spark: SparkSession, data_dir: str, saved: Store
) -> Version:
    if not saved.exists():
        bids, roster = read_tables(spark, data_dir, "bids", "score_roster")
        with saved.publish() as version:
            checkpoint_detector(spark, data_dir).save(version)
            version.write(
                "kept",
                get_earliest_bids(
                    bids,
                    version.write("bidders", roster.select("bidder_id").distinct()),
                ),
            )
    return saved.latest()


def _pack_candidate_bids(
    bids: DataFrame, *, is_new: bool = True, once: bool = False
) -> DataFrame:
    """Serialize by bidder the incoming bids that could be among their earliest. ``once`` enables deduplication."""

    def limit_per_bidder(table: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("bidder_id", *BID_ORDER)]
        table = (distinct_rows(table) if once else table).sort_by(sort_keys)
        offsets = np.append(
            0, pc.run_end_encode(table["bidder_id"].combine_chunks()).run_ends
        )
        return table.filter(
            np.arange(len(table)) - np.repeat(offsets[:-1], np.diff(offsets)) < MAX_LEN
        )

    return pack_by_bidder(_select_state_columns(bids, is_new), limit_per_bidder)


def _update_earliest_bids(
    candidates: DataFrame, *, like: DataFrame, once: bool = False
) -> DataFrame:
    """Emit a bidder's earliest bids, with ``pos``, whenever they include a new bid. ``once`` enables deduplication."""
    schema_ddl = (
        _select_state_columns(like, True).drop("bidder_id").schema.toNullable().toDDL()
    )
    return update_bidder_state(
        candidates, partial(_merge_earliest_bids, once=once), f"{schema_ddl}, pos INT"
    ).drop("is_new")


def _select_state_columns(bids: DataFrame, is_new: bool) -> DataFrame:
    return bids.selectExpr(
        "bidder_id",
        *BID_ORDER,
        f"{is_new} AS is_new",
        "* EXCEPT (bidder_id, time, bid_id)",
    )


def _merge_earliest_bids(
    kept: Rows, chunks: Iterable[Rows], *, once: bool
) -> tuple[Rows, Rows]:
    """Merge incoming bids into a bidder's earliest bids, and return the new state and the output rows.

    Rows start with ``(time, bid_id, is_new)``. Deduplicating against the state is sufficient, because a previously
    seen bid is either still in it or sorts past the ``MAX_LEN`` cutoff.
    """
    for incoming_bids in batched(chain.from_iterable(chunks), MAX_LEN):
        adjacent_pairs = pairwise([(), *sorted([*kept, *incoming_bids])])
        kept = [
            bid
            for prev_bid, bid in adjacent_pairs
            if not (once and bid[2] and bid[:2] == prev_bid[:2])
        ][:MAX_LEN]
    output_rows = (
        [(*bid, pos) for pos, bid in enumerate(kept, start=1)]
        if any(bid[2] for bid in kept)
        else []
    )
    return [(*bid[:2], False, *bid[3:]) for bid in kept], output_rows
