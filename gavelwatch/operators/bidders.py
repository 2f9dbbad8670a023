"""Bidder behaviour statistics, aggregated per bidder and per class.

Each report pre-aggregates the bid log to a few rows per bidder before joining the labels, so
high-volume bidders do not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gavelwatch.config import CATEGORIES, FEATURES
from gavelwatch.functions.bids import CLASS_NAME, CLASS_NAMES, SCOPES, utc_hour
from gavelwatch.functions.sql import array, to_columns
from gavelwatch.operators.encoding import unpivot_categories
from gavelwatch.operators.features import add_history_features
from gavelwatch.operators.labels import (
    attach_labels,
    filter_labelled,
    get_labelled_bidders,
    with_outcome,
)
from gavelwatch.operators.quantiles import quantile_expr, rank_values
from gavelwatch.operators.skew import SkewReference
from gavelwatch.sources.frames import create_small_dataframe

CANDIDATE_LENGTHS = (50, 100, 250, 500, 1000)
TEXT_COLUMNS = (*CATEGORIES, "ip", "url")

# Partial aggregates used by the reports, computed over any range of a bidder's ``add_history_features`` rows.
HISTORY_AGGREGATES = (
    "count(*) AS bids",
    "min(time_diff) AS shortest",
    "max(time_diff) AS longest",
    "double(sum(time_diff)) AS span",
    "sum(same_auction_flag) AS same_auctions",
    "sum(same_device_flag) AS same_devices",
)


def count_bids_per_bidder(bids: DataFrame) -> DataFrame:
    """Return ``total_bids`` for each bidder."""
    return bids.groupBy("bidder_id").agg(*to_columns("count(*) AS total_bids"))


def profile_bidders(bids: DataFrame) -> DataFrame:
    """Compute bid count, mean gap and distinct devices per bidder. Gaps sum to the time span, so no sort is needed."""
    return bids.groupBy("bidder_id").agg(
        *to_columns(
            "count(*) AS total_bids",
            "(max(time) - min(time)) / count(*) AS mean_time_diff",
            "count(DISTINCT device) AS unique_devices",
        )
    )


def count_classes(bids: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each class's count and share of bidders, sequences and bids."""
    zero_counts = bids.sparkSession.sql(
        "VALUES (0, 0, 0L), (1, 0, 0L) AS t(outcome, bidders, total_bids)"
    )
    return (
        get_labelled_bidders(labels)
        .join(count_bids_per_bidder(bids), "bidder_id", "left")
        .selectExpr("outcome", "1 AS bidders", "total_bids")
        .unionByName(zero_counts)
        .groupBy("outcome")
        .agg(
            *to_columns(
                "sum(bidders) AS bidders",
                "count_if(total_bids > 0) AS sequences",
                "sum(total_bids) AS bids",
            )
        )
        .unpivot("outcome", ["bidders", "sequences", "bids"], "level", "total")
        .selectExpr(
            "level",
            "outcome",
            "total",
            "try_divide(total, sum(total) OVER (PARTITION BY level)) AS share",
        )
    )


def count_distinct_values(bids: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the exact distinct count of each text column, over all bids and over labelled bidders' bids."""
    zero_counts = create_small_dataframe(
        bids.sparkSession,
        [(name, 0, 0) for name in TEXT_COLUMNS],
        "column_name STRING, bids BIGINT, labelled_bids BIGINT",
    )
    return (
        unpivot_categories(attach_labels(bids, labels), "outcome", columns=TEXT_COLUMNS)
        .groupBy("column_name", "value")
        .agg(*to_columns("count(*) AS bids", "count(outcome) AS labelled_bids"))
        .drop("value")
        .unionByName(zero_counts)
        .selectExpr(
            "stack(2, 'all', bids, 'labelled', labelled_bids) AS (scope, uses)",
            "column_name",
        )
        .groupBy("scope", "column_name")
        .agg(
            *to_columns(
                "sum(uses) AS row_count", "count_if(uses > 0) AS distinct_values"
            )
        )
    )


def summarise_histories(
    bids: DataFrame, labels: DataFrame, like: SkewReference | None = None
) -> DataFrame:
    """Compute bidder and bid counts, gap statistics and same-auction and same-device rates per scope.

    A bidder's first bid has a gap of 0. Column pruning skips the work for any columns the caller does not select.
    """
    per_bidder = (
        add_history_features(bids, like=like)
        .groupBy("bidder_id")
        .agg(*to_columns(*HISTORY_AGGREGATES))
    )
    return summarise_scopes(
        with_outcome(per_bidder, labels).selectExpr("*", "1L AS bidders")
    )


def summarise_scopes(partial_aggregates: DataFrame) -> DataFrame:
    """Build the ``summarise_histories`` report from rows with ``outcome``, ``bidders`` and the HISTORY_AGGREGATES."""
    return (
        partial_aggregates.selectExpr("*", f"explode({SCOPES}) AS scope")
        .groupBy("scope")
        .agg(
            *to_columns(
                "sum(bidders) AS bidders",
                "sum(bids) AS bid_count",
                "min(shortest) AS min_gap",
                "max(longest) AS max_gap",
                "sum(span) / sum(bids) AS mean_gap",
                "sum(same_auctions) / sum(bids) AS same_auction_rate",
                "sum(same_devices) / sum(bids) AS same_device_rate",
            )
        )
    )


def summarise_lengths(bids: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the minimum, median, mean and maximum number of bids per bidder for each scope."""
    length_counts = (
        _explode_scopes(count_bids_per_bidder(bids), labels)
        .groupBy("scope", "total_bids")
        .agg(*to_columns("count(*) AS frequency"))
    )
    return (
        rank_values(length_counts, ["scope"], "total_bids")
        .groupBy("scope")
        .agg(
            *to_columns(
                "sum(frequency) AS bidders",
                "min(total_bids) AS min_bids",
                f"{quantile_expr('total_bids', 0.5)} AS median_bids",
                "sum(total_bids * frequency) / sum(frequency) AS mean_bids",
                "max(total_bids) AS max_bids",
            )
        )
    )


def measure_truncation(
    bids: DataFrame, labels: DataFrame, lengths: Sequence[int] = CANDIDATE_LENGTHS
) -> DataFrame:
    """Measure truncation and padding for each candidate sequence length and class."""
    return (
        get_labelled_bidders(labels)
        .join(count_bids_per_bidder(bids), "bidder_id")
        .selectExpr(
            f"explode({array(map(str, lengths))}) AS max_len",
            "outcome",
            "total_bids AS bids",
        )
        .groupBy("max_len", "outcome")
        .agg(
            *to_columns(
                "count(*) AS sequences",
                "count_if(bids > max_len) AS truncated",
                "sum(bids) AS total_bids",
                "sum(least(bids, max_len)) AS kept_bids",
            )
        )
        .selectExpr("*", "1 - kept_bids / (sequences * max_len) AS padding_share")
    )


def count_by_hour(bids: DataFrame, labels: DataFrame) -> DataFrame:
    """Count bids per class and UTC hour of day, including hours with no bids."""
    zero_counts = create_small_dataframe(
        bids.sparkSession,
        [(name, hour, 0) for name in CLASS_NAMES for hour in range(24)],
        "class_name STRING, hour INT, bids BIGINT",
    )
    per_bidder = (
        bids.selectExpr("bidder_id", f"{utc_hour('time')} AS hour")
        .groupBy("bidder_id", "hour")
        .agg(*to_columns("count(*) AS bids"))
    )
    return (
        with_outcome(per_bidder, labels)
        .selectExpr(f"{CLASS_NAME} AS class_name", "hour", "bids")
        .unionByName(zero_counts)
        .groupBy("class_name", "hour")
        .agg(*to_columns("sum(bids) AS bid_count"))
        .selectExpr(
            "*",
            "try_divide(bid_count, sum(bid_count) OVER (PARTITION BY class_name)) AS share",
        )
    )


def compute_timing_stats(bids: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each labelled bidder's exact median gap, gap standard deviation, and auction and device repeat rates."""
    # A first bid has no gap. Giving it frequency 0 keeps single-bid bidders in the result.
    gap_counts = (
        add_history_features(filter_labelled(bids, labels), like=bids)
        .groupBy("bidder_id", "slice", "time_diff")
        .agg(
            *to_columns(
                "count_if(NOT is_first) AS frequency",
                "sum(same_auction_flag) AS same_auctions",
                "sum(same_device_flag) AS same_devices",
            )
        )
        .selectExpr("* EXCEPT (slice)", "time_diff * frequency AS span")
    )
    deviation_expr = "time_diff - try_divide(span_total, frequency_total)"
    timing_stats = (
        rank_values(gap_counts, ["bidder_id"], "time_diff", also_summed=["span"])
        .groupBy("bidder_id")
        .agg(
            *to_columns(
                "sum(frequency) + 1 AS total_bids",
                f"{quantile_expr('time_diff', 0.5)} AS median_gap",
                f"sqrt(try_divide(sum(frequency * pow({deviation_expr}, 2)), sum(frequency))) AS gap_std",
                "sum(same_auctions) / (sum(frequency) + 1) AS same_auction_rate",
                "sum(same_devices) / (sum(frequency) + 1) AS same_device_rate",
            )
        )
    )
    return get_labelled_bidders(labels).join(timing_stats, "bidder_id")


def compute_feature_separation(steps: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation by class, and the standardised mean difference (Cohen's d)."""

    def build_moments_expr(feature: str) -> str:
        bot_expr, human_expr = (
            f"if(outcome = {outcome}, {feature}, NULL)" for outcome in (1, 0)
        )
        return f"""
            struct(
                '{feature}' AS feature,
                avg({bot_expr}) AS bot_mean,
                stddev_pop({bot_expr}) AS bot_std,
                avg({human_expr}) AS human_mean,
                stddev_pop({human_expr}) AS human_std)"""

    pooled_std_expr = "sqrt((bot_std * bot_std + human_std * human_std) / 2)"
    return (
        steps.selectExpr(f"{array(map(build_moments_expr, FEATURES))} AS moments")
        .selectExpr("inline(moments)")
        .selectExpr(
            "*", f"try_divide(bot_mean - human_mean, {pooled_std_expr}) AS separation"
        )
    )


def _explode_scopes(per_bidder: DataFrame, labels: DataFrame) -> DataFrame:
    return with_outcome(per_bidder, labels).selectExpr(
        "*", f"explode({SCOPES}) AS scope"
    )
