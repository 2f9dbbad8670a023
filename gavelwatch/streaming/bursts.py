"""Sessionize bids into bursts of rapid bidding, a sign of automated activity."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gavelwatch.functions.bids import DAY_MS, MINUTE_MS
from gavelwatch.functions.sql import to_columns
from gavelwatch.sources.store import TableLayout, Version, get_output_store
from gavelwatch.sources.tables import stream_table
from gavelwatch.streaming.runner import run_stateful_query
from gavelwatch.streaming.state import Rows, pack_by_bidder, update_bidder_state

__all__ = ["stream_bid_bursts"]

# Maximum gap between consecutive bids in the same burst.
BURST_GAP_MS = MINUTE_MS

_SPAN_SCHEMA = "start_time BIGINT, end_time BIGINT, bid_count BIGINT"


def stream_bid_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each bidder's bursts. A late bid may merge two bursts into one that replaces both.

    The output table has one row per bidder and ``day``, with the ``bursts`` starting that day. A batch writes only the
    changed days. A bidder's state is their list of bursts, bounded by the number of elapsed minutes.
    """
    store = get_output_store(
        spark, output_dir, "bid_bursts", {"bursts": TableLayout(["bidder_id", "day"])}
    )

    def write_batch(changes: DataFrame, version: Version) -> None:
        mean_gap_expr = "try_divide(end_time - start_time, bid_count - 1) AS mean_gap"
        burst_expr = f"if(bid_count > 0, struct(start_time, end_time, bid_count, {mean_gap_expr}), NULL)"
        by_day = changes.selectExpr("*", f"start_time DIV {DAY_MS} AS day").groupBy(
            "bidder_id", "day"
        )
        version.write(
            "bursts",
            by_day.agg(
                *to_columns(f"sort_array(collect_list({burst_expr})) AS bursts")
            ),
        )

    def compute_changes(bids: DataFrame) -> DataFrame:
        by_minute = bids.selectExpr("*", f"time DIV {BURST_GAP_MS} AS minute")
        return update_bidder_state(
            pack_by_bidder(by_minute, _aggregate_minute_spans),
            _update_burst_state,
            _SPAN_SCHEMA,
        )

    bids = stream_table(
        spark,
        data_dir,
        "bids",
        lambda df: df.select("bidder_id", "time"),
        files_per_batch,
    )
    run_stateful_query(bids, compute_changes, store, write_batch, every=every)
    return store.read("bursts").selectExpr("bidder_id", "inline(bursts)")


def _aggregate_minute_spans(bids: pa.Table) -> pa.Table:
    """Pre-aggregate by bidder and minute, since bids in the same clock minute always belong to the same burst."""
    spans = bids.group_by(["bidder_id", "minute"], use_threads=False).aggregate(
        [("time", "min"), ("time", "max"), ("time", "count")]
    )
    column_mapping = {
        "time_min": "start_time",
        "time_max": "end_time",
        "time_count": "bid_count",
    }
    return spans.select(["bidder_id", *column_mapping]).rename_columns(column_mapping)


def _update_burst_state(before: Rows, chunks: Iterable[Rows]) -> tuple[Rows, Rows]:
    """Return the new state and each changed day's bursts, plus a zero-count placeholder in case a day is now empty."""
    after = before
    for spans in chunks:
        after = _merge_spans(after + spans)
    days = {start // DAY_MS for start, _, _ in set(before) ^ set(after)}
    return after, [(day * DAY_MS, day * DAY_MS, 0) for day in days] + [
        row for row in after if row[0] // DAY_MS in days
    ]


def _merge_spans(spans: Rows) -> Rows:
    bursts: Rows = []
    for start, end, count in sorted(spans):
        if bursts and start - bursts[-1][1] <= BURST_GAP_MS:
            start, prev_end, prev_count = bursts.pop()
            end = max(end, prev_end)
            count = count + prev_count
        bursts.append((start, end, count))
    return bursts
