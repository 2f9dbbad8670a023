"""Join, filter and update bidder labels."""

from pyspark.sql import DataFrame

from gavelwatch.functions.sql import to_columns
from gavelwatch.operators.skew import SkewReference, lookup_join, size_in_bytes


def get_labelled_bidders(labels: DataFrame) -> DataFrame:
    """One ``(bidder_id, outcome)`` row per decided bidder. Contradicting rows are an error."""
    outcome_expr = """
        if(min(outcome) = max(outcome),
           int(max(outcome)),
           raise_error(concat('Bidder is labelled both bot and human: ', bidder_id))) AS outcome"""
    return (
        labels.filter("outcome IS NOT NULL")
        .groupBy("bidder_id")
        .agg(*to_columns(outcome_expr))
    )


def get_active_labelled_bidders(bids: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled bidders who have at least one bid."""
    return get_labelled_bidders(labels).join(
        bids.select("bidder_id").distinct(), "bidder_id", "left_semi"
    )


def with_outcome(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``outcome``, null if unlabelled, to a DataFrame with only a few rows per bidder."""
    return df.join(get_labelled_bidders(labels), "bidder_id", "left")


def attach_labels(
    df: DataFrame,
    labels: DataFrame,
    how: str = "left",
    *,
    like: SkewReference | None = None,
) -> DataFrame:
    """Add ``outcome`` using a skew-aware join, for DataFrames with any number of rows per bidder."""
    labels_bytes = size_in_bytes(labels.selectExpr("bidder_id", "outcome"))
    return lookup_join(
        df,
        get_labelled_bidders(labels),
        ["bidder_id"],
        how,
        dimension_bytes=labels_bytes,
        like=like,
    )


def filter_labelled(
    df: DataFrame, labels: DataFrame, like: SkewReference | None = None
) -> DataFrame:
    """Return the rows that belong to labelled bidders."""
    return attach_labels(df, labels, "left_semi", like=like)


def filter_by_class(df: DataFrame, outcome: int) -> DataFrame:
    """Return the rows with the given ``outcome``."""
    return df.filter(f"outcome = {outcome}")


def get_class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the human and bot row counts."""
    human_count, bot_count = df.selectExpr(
        "count_if(outcome = 0)", "count_if(outcome = 1)"
    ).collect()[0]
    return human_count, bot_count


def init_label_state(labels: DataFrame) -> DataFrame:
    """Build the initial label table, one row per bidder, with the columns that ``apply_label_updates`` maintains."""
    return labels.distinct().selectExpr(
        "bidder_id",
        "payment_account",
        "address",
        "int(outcome) AS outcome",
        "int(outcome) AS previous_outcome",
        "false AS is_inserted",
        "bigint(NULL) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS reviewed_at",
    )


def apply_label_updates(current_labels: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the label rows to upsert for ``updates``, in their new state.

    Each row stores the ``(reviewed_at, update_id)`` of its last update and is overwritten only by a later
    one. The merge is therefore idempotent and independent of update order and batching.
    """
    latest_updates = updates.groupBy("bidder_id").agg(
        *to_columns("max(struct(reviewed_at, update_id, outcome)) AS verdict")
    )
    return (
        latest_updates.join(current_labels, "bidder_id", "left")
        .filter(
            "update_id IS NULL OR (verdict.reviewed_at, verdict.update_id) > (reviewed_at, update_id)"
        )
        .selectExpr(
            "bidder_id",
            "payment_account",
            "address",
            "int(verdict.outcome) AS outcome",
            "previous_outcome",
            "nvl(is_inserted, true) AS is_inserted",
            "verdict.update_id AS update_id",
            "verdict.reviewed_at AS reviewed_at",
        )
    )


def get_current_outcomes(labels: DataFrame, updates: DataFrame) -> DataFrame:
    """``(bidder_id, outcome)`` once all verdicts are applied; null if the bidder is undecided again or still."""
    initial_state = init_label_state(labels)
    changed = apply_label_updates(initial_state, updates).select("bidder_id", "outcome")
    return (
        initial_state.select("bidder_id", "outcome")
        .join(changed, "bidder_id", "left_anti")
        .union(changed)
    )
