"""Auction-level metrics: bot participation, bid velocity and response times."""

from pyspark.sql import DataFrame

from gavelwatch.config import BID_ORDER
from gavelwatch.functions.bids import HOUR_MS, MINUTE_MS
from gavelwatch.functions.sql import to_columns
from gavelwatch.operators.labels import attach_labels
from gavelwatch.operators.ordering import add_lag_columns
from gavelwatch.operators.skew import in_tasks, task_count_for_rows


def compute_bot_shares(bids: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each auction's bid counts by class, share of bot bids and last bidder."""
    per_bidder = (
        bids.filter("auction IS NOT NULL")
        .groupBy("auction", "bidder_id")
        .agg(*to_columns("count(*) AS bids", "max(struct(time, bid_id)) AS latest"))
    )
    return (
        attach_labels(per_bidder, labels, like=bids)
        .groupBy("auction")
        .agg(
            *to_columns(
                "sum(bids) AS bid_count",
                "count(*) AS bidders",
                "sum(if(outcome = 1, bids, 0)) AS bot_bids",
                "sum(if(outcome = 0, bids, 0)) AS human_bids",
                "sum(if(outcome IS NULL, bids, 0)) AS unlabelled_bids",
                "max(struct(latest, bidder_id, outcome)) AS closing",
            )
        )
        .selectExpr(
            "* EXCEPT (closing)",
            "bot_bids / bid_count AS bot_share",
            "closing.bidder_id AS last_bidder_id",
            "closing.outcome AS last_outcome",
        )
    )


def compute_bid_velocity(bids: DataFrame) -> DataFrame:
    """Compute the peak bids per minute and mean response time to competing bids for each auction and bidder.

    The aggregations produce nearly one group per bid, so the number of tasks scales with the number of bids.
    """
    auction_bids = bids.filter("auction IS NOT NULL").select(
        "auction", "bidder_id", *BID_ORDER
    )
    num_tasks = task_count_for_rows(bids.sparkSession, auction_bids.count())
    per_timestamp = (
        add_lag_columns(
            auction_bids, ["auction"], BID_ORDER, ["bidder_id", "time"], tasks=num_tasks
        )
        .selectExpr(
            "*",
            "if(bidder_id != previous_bidder_id, time - previous_time, NULL) AS delay",
        )
        .groupBy("auction", "slice", "bidder_id", "time")
        .agg(
            *to_columns(
                "count(*) AS bids", "count(delay) AS answers", "sum(delay) AS waited"
            )
        )
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in ("bids", "answers", "waited"))
    per_hour = (
        _with_rolling_minute_count(per_timestamp, num_tasks)
        .groupBy("auction", "bidder_id", "hour")
        .agg(*to_columns(*sum_exprs, "max(in_minute) AS in_minute"))
    )
    return (
        in_tasks(per_hour, num_tasks, "auction", "bidder_id")
        .groupBy("auction", "bidder_id")
        .agg(
            *to_columns(
                "sum(bids) AS bid_count",
                "max(in_minute) AS peak_per_minute",
                "sum(answers) AS responses",
                "try_divide(sum(waited), sum(answers)) AS mean_response_ms",
            )
        )
    )


def _with_rolling_minute_count(per_timestamp: DataFrame, num_tasks: int) -> DataFrame:
    """Add ``in_minute``, the bid count per auction and bidder in the 60 seconds starting at each timestamp.

    The window is partitioned by clock hour, which bounds the partition size regardless of bid volume.
    Rows in an hour's first minute are duplicated into the previous hour, whose last intervals overlap
    them. The count is the difference of two cumulative sums, because Spark would recompute a sliding
    frame for every row.
    """
    hour_expr = f"time DIV {HOUR_MS}"
    window_prefix = "PARTITION BY auction, bidder_id, hour ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND"
    rolling_count_expr = f"sum(bids) OVER ({window_prefix} {MINUTE_MS - 1} FOLLOWING) - nvl(sum(bids) OVER ({window_prefix} 1 PRECEDING), 0)"
    return (
        per_timestamp.selectExpr(
            "*",
            f"explode(sequence((time - {MINUTE_MS}) DIV {HOUR_MS}, {hour_expr})) AS hour",
        )
        .transform(in_tasks, num_tasks, "auction", "bidder_id", "hour")
        .selectExpr("*", f"{rolling_count_expr} AS in_minute")
        .filter(f"hour = {hour_expr}")
    )
