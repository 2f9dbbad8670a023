"""Exact profiling reports on bidders, auctions and IP addresses, for feature selection and bot detection."""

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.operators import addresses, auctions, bidders
from gavelwatch.operators.labels import with_outcome
from gavelwatch.plans.inputs import LabelledLog
from gavelwatch.sources.tables import read_table, read_tables

__all__ = [
    "auction_bid_velocity",
    "bidder_profile",
    "bidder_rhythm",
    "bot_share_per_auction",
    "category_cardinality",
    "class_balance",
    "feature_separation",
    "gap_stats",
    "hour_of_day_profile",
    "ip_reuse",
    "repeat_rates",
    "sequence_length_stats",
    "shared_ip_groups",
    "truncation_coverage",
]


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of each categorical column to identify candidate features."""
    return bidders.count_distinct_values(*_read_bids_and_labels(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bot/human class distribution of labelled bidders, their sequences and their bids."""
    return bidders.count_classes(*_read_bids_and_labels(spark, data_dir))


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between a bidder's consecutive bids, overall and per class."""
    history_stats = bidders.summarise_histories(*_read_bids_and_labels(spark, data_dir))
    return history_stats.select("scope", "bid_count", "min_gap", "max_gap", "mean_gap")


def repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a bid has the same auction or device as the bidder's previous bid, overall and per class."""
    history_stats = bidders.summarise_histories(*_read_bids_and_labels(spark, data_dir))
    return history_stats.select(
        "scope", "bid_count", "same_auction_rate", "same_device_rate"
    )


def sequence_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bid counts per bidder to show the data skew that sequence building must handle."""
    return bidders.summarise_lengths(*_read_bids_and_labels(spark, data_dir))


def truncation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure truncation and padding for each candidate sequence length, per class."""
    return bidders.measure_truncation(*_read_bids_and_labels(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids by class and UTC hour to check whether the hour of day separates bots from humans."""
    return bidders.count_by_hour(*_read_bids_and_labels(spark, data_dir))


def bidder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bidder's bid count, mean time between bids, distinct device count and outcome."""
    bids, labels = _read_bids_and_labels(spark, data_dir)
    return with_outcome(bidders.profile_bidders(bids), labels)


def bidder_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled bidder's bid interval statistics and auction and device repeat rates."""
    return bidders.compute_timing_stats(*_read_bids_and_labels(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each of the eight features between bots and humans to identify informative ones before training."""
    return bidders.compute_feature_separation(LabelledLog.read(spark, data_dir).steps())


def bot_share_per_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's share of bids from known bots, along with its last bidder."""
    return auctions.compute_bot_shares(*_read_bids_and_labels(spark, data_dir))


def auction_bid_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bidder's peak bid rate and mean response time to competing bids, per auction."""
    return auctions.compute_bid_velocity(read_table(spark, data_dir, "bids"))


def ip_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bidder's distinct IP addresses and how many of them are shared with other bidders."""
    return addresses.compute_ip_reuse(read_table(spark, data_dir, "bids"))


def shared_ip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of bidders linked by shared IP addresses, with known bot and human counts for each."""
    return addresses.group_bidders_by_shared_ip(*_read_bids_and_labels(spark, data_dir))


def _read_bids_and_labels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "bids", "bidder_labels")
