"""Approximate reports for bid logs where exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.operators import sketches
from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import read_table, read_tables

__all__ = [
    "approx_bidder_diversity",
    "approx_cardinality",
    "approx_gap_quantiles",
    "approx_heavy_hitters",
    "approx_numeric_summary",
]


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric input columns, with a rank error of at most 0.1%."""
    bids_df, labels_df = read_tables(spark, data_dir, "bids", "bidder_labels")
    label_quartiles_df = sketches.estimate_quartiles(
        labels_df, "bidder_labels", ["outcome"]
    )
    return sketches.estimate_quartiles(bids_df, "bids", ["bid_id", "time"]).unionByName(
        label_quartiles_df
    )


def approx_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily and cumulative distinct counts per string column."""
    columns = ("bidder_id", "auction", "merchandise", "device", "country", "ip", "url")
    daily_sketches_df = sketches.build_daily_sketches(
        read_table(spark, data_dir, "bids"), columns
    )
    with get_output_store(spark, output_dir, "daily_sketches").publish() as version:
        return sketches.estimate_cardinality(
            version.write("sketches", daily_sketches_df)
        )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between bids for bots, humans and unlabelled bidders."""
    return sketches.estimate_gap_quantiles(
        *read_tables(spark, data_dir, "bids", "bidder_labels")
    )


def approx_bidder_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices, auctions, IP addresses and referrer URLs per bidder."""
    return sketches.estimate_distinct_per_bidder(read_table(spark, data_dir, "bids"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bidders, auctions, devices, IP addresses and referrer URLs that account for at least 0.5% of bids."""
    columns = ("bidder_id", "auction", "device", "ip", "url")
    return sketches.estimate_heavy_hitters(read_table(spark, data_dir, "bids"), columns)
