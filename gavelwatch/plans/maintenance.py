"""Incremental jobs that apply new bids and label updates to stored tables.

Each job first writes its base table if the output directory has none. It then publishes a version with
only the changed rows, so an interrupted run leaves the previous state intact and reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.operators.deliveries import merge_sequences, find_new_bids
from gavelwatch.operators.encoding import (
    build_new_dictionary_entries,
    encode,
    fit_dictionary,
)
from gavelwatch.operators.labels import (
    apply_label_updates,
    attach_labels,
    filter_labelled,
    init_label_state,
)
from gavelwatch.operators.sequences import SEQUENCE_INPUT_COLUMNS, pad_sequences
from gavelwatch.operators.skew import filter_by_changed_keys
from gavelwatch.plans.sequences import get_or_build_sequence_store
from gavelwatch.sources.frames import create_small_dataframe
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import TableLayout, Store, get_output_store
from gavelwatch.sources.tables import read_table, read_tables

__all__ = [
    "consolidate_output",
    "extend_category_dictionary",
    "merge_label_updates",
    "upsert_sequence_store",
]


def extend_category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append unseen category values from ``new_bids`` to the stored dictionary, leaving existing codes unchanged.

    New values get the next available codes. ``is_new`` flags the values added since the last full fit.
    """
    store = get_output_store(spark, output_dir, "dictionary")
    if not store.exists():
        with store.publish() as version:
            labelled_bids = filter_labelled(
                *read_tables(spark, data_dir, "bids", "bidder_labels")
            )
            version.write("dictionary", fit_dictionary(labelled_bids))
    with store.publish(full=False) as version:
        version.write(
            "dictionary",
            build_new_dictionary_entries(
                store.read("dictionary"), _read_new_labelled_bids(spark, data_dir)
            ),
        )
    base_version, *deltas = store.versions()
    new_entries = store.added_by((delta.name for delta in deltas), "dictionary")
    return (
        base_version.read("dictionary")
        .selectExpr("*", "false AS is_new")
        .union(new_entries.selectExpr("*", "true"))
    )


def upsert_sequence_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``new_bids`` into the stored labelled sequences, rebuilding only the affected bidders.

    The store has no data for unlabelled bidders, so it needs a full rebuild after the labels change.
    """
    store = get_or_build_sequence_store(spark, data_dir, output_dir)
    stored_sequences = store.read(
        "sequences",
        filter_by_changed_keys(read_table(spark, data_dir, "new_bids"), ["bidder_id"]),
    )
    dictionary = store.read("dictionary")
    new_bids = materialize(
        _read_new_labelled_bids(
            spark, data_dir, stored_sequences.selectExpr("explode(bid_ids) AS bid_id")
        )
    )
    with store.publish(full=False) as version:
        new_entries = version.write(
            "dictionary", build_new_dictionary_entries(dictionary, new_bids)
        )
        version.write(
            "sequences",
            merge_sequences(
                stored_sequences, encode(new_bids, dictionary.unionByName(new_entries))
            ),
        )
    return pad_sequences(store.read("sequences")).select(
        "bidder_id", "outcome", "length", "steps", "change"
    )


def merge_label_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``label_updates`` into the stored labels, keeping the latest update for each bidder."""
    store = get_output_store(
        spark, output_dir, "labels", {"labels": TableLayout(["bidder_id"])}
    )
    if not store.exists():
        with store.publish() as version:
            version.write(
                "labels", init_label_state(read_table(spark, data_dir, "bidder_labels"))
            )
    updates = read_table(spark, data_dir, "label_updates")
    with store.publish(full=False) as version:
        version.write(
            "labels",
            apply_label_updates(
                store.read("labels", filter_by_changed_keys(updates, ["bidder_id"])),
                updates,
            ),
        )
    change_type_expr = """
        CASE
            WHEN is_inserted THEN 'inserted'
            WHEN outcome IS DISTINCT FROM previous_outcome THEN 'updated'
            ELSE 'unchanged'
        END AS change"""
    return store.read("labels").selectExpr(
        "bidder_id", "outcome", "previous_outcome", "update_id", change_type_expr
    )


def consolidate_output(spark: SparkSession, folder: str) -> DataFrame:
    """Compact upserted sequences or labels, or a stopped stream's table, into one version and return the row counts.

    Without compaction, readers have to merge the changes from every batch since the last full version.
    """
    store = Store(spark, folder)
    store.consolidate()
    row_counts = [(table, store.read(table).count()) for table in store.latest().tables]
    return create_small_dataframe(
        spark, row_counts, "table_name STRING, row_count BIGINT"
    )


def _read_new_labelled_bids(
    spark: SparkSession, data_dir: str, merged_ids: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated labelled bids from ``new_bids`` that are in neither the bid log nor ``merged_ids``."""
    bids, delivery, labels = read_tables(
        spark, data_dir, "bids", "new_bids", "bidder_labels"
    )
    existing_ids = (
        bids.select("bid_id")
        if merged_ids is None
        else bids.select("bid_id").union(merged_ids)
    )
    return attach_labels(
        find_new_bids(delivery.selectExpr(*SEQUENCE_INPUT_COLUMNS), existing_ids),
        labels,
        "inner",
        like=delivery,
    )
