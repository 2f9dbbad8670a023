"""Jobs that turn the bid log into encoded, ordered and padded sequences."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import CATEGORIES
from gavelwatch.functions.sql import unpivot
from gavelwatch.operators.bidders import summarise_histories
from gavelwatch.operators.encoding import (
    find_code_drift,
    encode,
    fill_missing,
    fit_dictionary,
)
from gavelwatch.operators.features import add_history_features, keep_earliest
from gavelwatch.operators.labels import attach_labels, filter_labelled
from gavelwatch.operators.observed_build import build_steps_with_history_summary
from gavelwatch.operators.sequences import (
    build_roster_sequences,
    collect_sequences,
    pad_sequences,
    expand_to_roster_rows,
    sample_bid_log,
)
from gavelwatch.operators.skew import task_count
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.session import observing_session, together
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import TableLayout, Store, Version, get_output_store
from gavelwatch.sources.tables import read_table, read_tables

__all__ = [
    "bid_features",
    "bids_with_labels",
    "build_labelled_sequences",
    "category_dictionary",
    "dictionary_drift",
    "earliest_bids",
    "encode_bids",
    "labelled_bids",
    "roster_sequences",
    "sequence_build_report",
]


def labelled_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bids of bidders labelled as bot or human, which are the bids used for training."""
    bids, labels = read_tables(spark, data_dir, "bids", "bidder_labels")
    return filter_labelled(bids, labels).selectExpr(*bids.columns)


def bids_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bid with its bidder's outcome (null if unlabelled) and with missing countries filled."""
    bids, labels = read_tables(spark, data_dir, "bids", "bidder_labels")
    return attach_labels(fill_missing(bids, ["country"]), labels).selectExpr(
        *bids.columns, "outcome"
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the encoding dictionary for device, country, auction and merchandise, using labelled bids."""
    with get_output_store(spark, output_dir, "dictionary").publish() as version:
        return LabelledLog.read(spark, data_dir, version).dictionary


def encode_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all bids with the training dictionary, using -1 for values not seen in training."""
    log = LabelledLog.read(spark, data_dir)
    code_exprs = (f"{name} AS {name}_code" for name in CATEGORIES)
    return encode(log.bids, log.dictionary).selectExpr(
        "bid_id", "bidder_id", *code_exprs
    )


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that change when refitted on all bids, with the number of roster bids each one affects."""
    return find_code_drift(
        *read_tables(spark, data_dir, "bids", "bidder_labels", "score_roster")
    )


def bid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bid's position in its bidder's history, time since the previous bid and repeat flags."""
    return add_history_features(
        read_table(spark, data_dir, "bids"), numbered=True
    ).selectExpr(
        "bidder_id",
        "pos",
        "bid_id",
        "time",
        "time_diff",
        "same_auction_flag",
        "same_device_flag",
    )


def earliest_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bidder's earliest 500 raw bids, which are the bids used as model input."""
    earliest = keep_earliest(read_table(spark, data_dir, "bids"))
    return earliest.selectExpr(
        "bidder_id",
        "pos",
        "bid_id",
        "time",
        "auction",
        "merchandise",
        "device",
        "country",
    )


def build_labelled_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sequence per labelled bidder, and return the stored sequences padded to 500 steps of 8 features.

    The ``dictionary`` and a build ``report`` are written alongside them. A rerun replaces all three.
    """
    with get_sequence_store(spark, output_dir).publish() as version:
        sequences = build_and_write_sequences(spark, data_dir, version)
    return pad_sequences(sequences).select("bidder_id", "outcome", "length", "steps")


def sequence_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequence build metrics: retained bids, distinct values, time gaps, repeat rates and class counts."""
    log = LabelledLog.read(spark, data_dir)
    return _build_report(
        summarise_histories(log.bids, log.labels, log.sample), log.dictionary
    )


def roster_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one padded sequence per roster row, with codes fitted on all bids; bidders with no bids get zeros."""
    bids, roster = read_tables(spark, data_dir, "bids", "score_roster")
    sequences = build_roster_sequences(bids, roster, materialize(fit_dictionary(bids)))
    return pad_sequences(expand_to_roster_rows(roster, sequences))


def get_sequence_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Return the store of labelled sequences, bucketed by bidder so upserts and other joins do not shuffle them."""
    layouts = {
        "sequences": TableLayout(["bidder_id"], task_count(spark)),
        "dictionary": TableLayout(["column_name", "value"]),
    }
    return get_output_store(spark, output_dir, "sequences", layouts)


def get_or_build_sequence_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Return the store from ``get_sequence_store``, populating it from ``data_dir`` first if it is empty."""
    store = get_sequence_store(spark, output_dir)
    if not store.exists():
        with store.publish() as version:
            _write_sequences(
                LabelledLog.read(spark, data_dir, version).sequences(), version
            )
    return store


def build_and_write_sequences(
    spark: SparkSession, data_dir: str, version: Version
) -> DataFrame:
    """Write the dictionary, sequences and report to ``version``, and return the stored, unpadded sequences."""
    with observing_session(spark) as session:
        bids, labels = read_tables(session, data_dir, "bids", "bidder_labels")
        sample = sample_bid_log(bids)
        dictionary, (steps, history_summary) = together(
            spark,
            lambda: version.write(
                "dictionary", fit_dictionary(filter_labelled(bids, labels, sample))
            ),
            lambda: build_steps_with_history_summary(bids, labels, sample),
        )
        encoded = encode(steps, dictionary, like=sample).repartition(
            task_count(spark), "bidder_id"
        )
        sequences, _ = together(
            spark,
            lambda: _write_sequences(
                collect_sequences(encoded, ["bidder_id", "outcome"]), version
            ),
            lambda: version.write("report", _build_report(history_summary, dictionary)),
        )
    return sequences


def _write_sequences(sequences: DataFrame, version: Version) -> DataFrame:
    return version.write(
        "sequences", sequences.selectExpr("*", "'unchanged' AS change")
    )


def _build_report(history_summary: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(scope, measure, value)`` rows; scope 'all' is before the label filter and 'labelled' is after it.

    Time gaps and repeat rates are computed over full histories, before truncation.
    """
    measures = {
        name: f"double({name})" for name in history_summary.columns if name != "scope"
    }
    distinct_counts = (
        dictionary.groupBy("column_name")
        .count()
        .selectExpr(
            "'labelled' AS scope",
            "concat('distinct_', column_name) AS measure",
            "double(count) AS value",
        )
    )
    return history_summary.selectExpr(
        "scope", unpivot(measures, name="measure")
    ).unionByName(distinct_counts)
