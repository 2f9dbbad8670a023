"""Detect IP addresses shared by multiple bidders, a sign of accounts controlled by one operator."""

from pyspark.sql import DataFrame

from gavelwatch.functions.sql import to_columns
from gavelwatch.operators.components import connected_components
from gavelwatch.operators.labels import with_outcome
from gavelwatch.operators.skew import lookup_join
from gavelwatch.sources.scratch import materialize


def compute_ip_reuse(bids: DataFrame) -> DataFrame:
    """Compute each bidder's distinct and shared IP counts, maximum bidders per IP and share of bids from shared IPs."""
    ip_usage = _count_ip_usage(bids)
    return (
        lookup_join(ip_usage, _find_shared_ips(ip_usage), ["ip"])
        .groupBy("bidder_id")
        .agg(
            *to_columns(
                "count(ip) AS distinct_ips",
                "count(users) AS shared_ips",
                "max(if(ip IS NULL, 0, nvl(users, 1))) AS max_bidders_on_ip",
                "sum(if(users IS NULL, 0, bids)) / sum(bids) AS shared_bid_share",
            )
        )
    )


def group_bidders_by_shared_ip(bids: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each bidder's connected component in the shared-IP graph, with its size and known bot and human counts.

    Each bidder on an IP is linked only to the smallest ``bidder_id`` on that IP. This yields the same
    components as linking every pair, with just one edge per bidder and IP.
    """
    ip_usage = _count_ip_usage(bids)
    edges = lookup_join(
        ip_usage, _find_shared_ips(ip_usage), ["ip"], "inner"
    ).selectExpr("bidder_id AS a", "first_user AS b")
    members = connected_components(edges).withColumnRenamed("node", "bidder_id")
    group_stats = materialize(
        with_outcome(members, labels)
        .groupBy("component")
        .agg(
            *to_columns(
                "min(bidder_id) AS group_id",
                "count(*) AS group_size",
                "count_if(outcome = 1) AS known_bots",
                "count_if(outcome = 0) AS known_humans",
            )
        )
    )
    return (
        with_outcome(ip_usage.select("bidder_id").distinct(), labels)
        .join(
            lookup_join(members, group_stats, ["component"], "inner"),
            "bidder_id",
            "left",
        )
        .selectExpr(
            "bidder_id",
            "nvl(group_id, bidder_id) AS group_id",
            "nvl(group_size, 1) AS group_size",
            "nvl(known_bots, bigint(outcome <=> 1)) AS known_bots",
            "nvl(known_humans, bigint(outcome <=> 0)) AS known_humans",
        )
    )


def _count_ip_usage(bids: DataFrame) -> DataFrame:
    return materialize(
        bids.groupBy("ip", "bidder_id").agg(*to_columns("count(*) AS bids"))
    )


def _find_shared_ips(ip_usage: DataFrame) -> DataFrame:
    return materialize(
        ip_usage.filter("ip IS NOT NULL")
        .groupBy("ip")
        .agg(*to_columns("count(*) AS users", "min(bidder_id) AS first_user"))
        .filter("users > 1")
    )
