"""Incrementally merge a new delivery of bids into stored data, updating only the affected bidders.

Bids are append-only, so a bid outside a bidder's earliest bids can never become one of them. A merge
therefore needs only the retained bids, and the full log is never re-sorted.
"""

from pyspark.sql import DataFrame

from gavelwatch.config import CATEGORIES, FEATURES, MAX_LEN
from gavelwatch.operators.features import add_step_features, keep_earliest
from gavelwatch.operators.sequences import collect_sequences
from gavelwatch.operators.skew import fits_broadcast, lookup_join

_KEY_BYTES = 32


def find_new_bids(delivery: DataFrame, existing_bids: DataFrame) -> DataFrame:
    """Return the delivery's deduplicated bids whose ``bid_id`` is not in ``existing_bids``.

    Only the delivery's ID range is read from ``existing_bids``. A small delivery is broadcast to filter
    that range to matching IDs, so no other existing rows are shuffled.
    """
    row_count, min_id, max_id = delivery.selectExpr(
        "count(*)", "min(bid_id)", "max(bid_id)"
    ).collect()[0]
    if not row_count:
        return delivery
    existing_ids = existing_bids.select("bid_id").filter(
        f"bid_id BETWEEN {min_id}L AND {max_id}L"
    )
    estimated_bytes = row_count * _KEY_BYTES
    if fits_broadcast(delivery.sparkSession, estimated_bytes):
        existing_ids = lookup_join(
            existing_ids,
            delivery.select("bid_id"),
            ["bid_id"],
            "left_semi",
            dimension_bytes=estimated_bytes,
        )
    return delivery.distinct().join(existing_ids.distinct(), "bid_id", "left_anti")


def merge_earliest(
    existing_bids: DataFrame, new_bids: DataFrame, max_len: int = MAX_LEN
) -> DataFrame:
    """Return the updated earliest bids, with ``pos``, for each bidder whose earliest bids now include a new one.

    ``existing_bids`` holds those bidders' current earliest bids and must include all columns of ``new_bids``.
    """
    combined = existing_bids.selectExpr(
        *new_bids.columns, "false AS is_new"
    ).unionByName(new_bids.selectExpr("*", "true AS is_new"))
    return (
        keep_earliest(combined, max_len)
        .selectExpr("*", "bool_or(is_new) OVER (PARTITION BY bidder_id) AS has_changed")
        .filter("has_changed")
        .drop("is_new", "has_changed")
    )


def merge_sequences(
    stored_sequences: DataFrame, encoded_bids: DataFrame, max_len: int = MAX_LEN
) -> DataFrame:
    """Return the labelled sequences inserted or updated by new encoded bids, with their ``change`` type.

    ``stored_sequences`` holds those bidders' current sequences. ``change`` is relative to the last full
    build, so it persists across later deliveries.
    """
    feature_exprs = (
        f"bigint(kept.steps[{FEATURES.index(name)}]) AS {name}"
        for name in ("time", *CATEGORIES)
    )
    existing_bids = stored_sequences.selectExpr(
        "bidder_id", "explode(arrays_zip(bid_ids, steps)) AS kept"
    ).selectExpr("bidder_id", "kept.bid_ids AS bid_id", *feature_exprs)
    steps = add_step_features(
        merge_earliest(existing_bids, encoded_bids.drop("outcome"), max_len)
    )
    rebuilt = (
        encoded_bids.select("bidder_id", "outcome")
        .distinct()
        .join(collect_sequences(steps), "bidder_id")
    )
    change_expr = """
        CASE
            WHEN earlier_change IS NULL OR earlier_change = 'inserted' THEN 'inserted'
            WHEN steps != earlier_steps THEN 'updated'
            ELSE earlier_change
        END AS change"""
    previous = stored_sequences.selectExpr(
        "bidder_id", "steps AS earlier_steps", "change AS earlier_change"
    )
    return rebuilt.join(previous, "bidder_id", "left").selectExpr(
        *rebuilt.columns, change_expr
    )
