"""Running aggregates per key, including an exact distinct count."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.config import BOT
from gavelwatch.functions.bids import HOUR_MS, UTC_DAY, period_start
from gavelwatch.functions.sql import to_columns
from gavelwatch.operators.labels import filter_by_class, get_labelled_bidders
from gavelwatch.operators.skew import lookup_join
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.scratch import materialize
from gavelwatch.sources.store import TableLayout, get_output_store
from gavelwatch.sources.tables import RowStream, read_table, stream_table
from gavelwatch.streaming.runner import run_stateful_query
from gavelwatch.streaming.state import combine_within_partitions, distinct_rows

__all__ = [
    "stream_auction_activity",
    "stream_bidder_profile",
    "stream_validation_counts",
]


@dataclass(frozen=True)
class RunningSummary:
    """A ``summary`` table with one row per key, maintained by a streaming aggregation.

    Each distinct (key, member) pair is a separate entry in the deduplication state, so no key holds an unbounded set.

    Attributes:
        keys: The grouping columns that identify a summary row.
        measures: Maps each output column to its aggregate function (sum, min or max) and integer input expression.
        member: The column whose distinct non-null values are counted.
        member_count: The output column name for the distinct count.
        derived: SQL expressions for additional columns, computed after aggregation.
        prepare: An optional transformation that adds the columns needed by the measures.
    """

    keys: Sequence[str]
    measures: dict[str, tuple[str, str]]
    member: str
    member_count: str
    derived: Sequence[str] = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def maintain(
        self, stream: RowStream, output_dir: str | None, name: str, every: str | None
    ) -> DataFrame:
        """Aggregate the stream, upsert the results into the store ``name`` and return the summary table."""
        store = get_output_store(
            stream.arrivals.sparkSession,
            output_dir,
            name,
            {"summary": TableLayout(self.keys)},
        )
        run_stateful_query(
            stream,
            self._changes,
            store,
            lambda df, version: version.write("summary", df),
            every=every,
        )
        return store.read("summary")

    def _changes(self, bids: DataFrame) -> DataFrame:
        measure_exprs = (
            f"bigint({expr}) AS {name}" for name, (_, expr) in self.measures.items()
        )
        measure_inputs = (self.prepare(bids) if self.prepare else bids).selectExpr(
            *self.keys, *measure_exprs
        )
        members = bids.filter(f"{self.member} IS NOT NULL").select(
            *self.keys, self.member
        )
        distinct_members = combine_within_partitions(
            members, distinct_rows, members.schema.toNullable()
        ).dropDuplicates()
        agg_exprs = [
            f"{agg_fn}({name}) AS {name}" for name, (agg_fn, _) in self.measures.items()
        ]
        agg_exprs.append(f"count({self.member}) AS {self.member_count}")
        summary = (
            union_all([measure_inputs, distinct_members])
            .groupBy(*self.keys)
            .agg(*to_columns(*agg_exprs))
        )
        return summary.selectExpr("*", *self.derived)


def stream_bidder_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each bidder's bid count, time span, mean time gap and distinct device count."""
    summary = RunningSummary(
        keys=["bidder_id"],
        measures={
            "total_bids": ("sum", "1"),
            "first_time": ("min", "time"),
            "last_time": ("max", "time"),
        },
        member="device",
        member_count="unique_devices",
        derived=["(last_time - first_time) / total_bids AS mean_time_diff"],
    )
    columns = ("bidder_id", "device", "time")
    bids = stream_table(
        spark, data_dir, "bids", lambda df: df.select(*columns), files_per_batch
    )
    return summary.maintain(bids, output_dir, "bidder_profile", every).select(
        "bidder_id",
        "total_bids",
        "first_time",
        "last_time",
        "mean_time_diff",
        "unique_devices",
    )


def stream_auction_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the counts of bids, distinct bidders and known-bot bids per auction and hour."""
    bots = materialize(
        filter_by_class(
            get_labelled_bidders(read_table(spark, data_dir, "bidder_labels")), BOT
        )
    )
    summary = RunningSummary(
        keys=["auction", "hour_start"],
        measures={"bid_count": ("sum", "1"), "bot_bids": ("sum", "nvl(outcome, 0)")},
        member="bidder_id",
        member_count="bidders",
        prepare=lambda df: lookup_join(
            df, bots, ["bidder_id"], like=read_table(spark, data_dir, "bids")
        ),
    )

    def prepare_hourly_bids(df: DataFrame) -> DataFrame:
        hour_start_expr = f"{period_start('time', HOUR_MS)} AS hour_start"
        return df.filter("auction IS NOT NULL").selectExpr(
            "auction", hour_start_expr, "bidder_id"
        )

    bids = stream_table(spark, data_dir, "bids", prepare_hourly_bids, files_per_batch)
    return summary.maintain(bids, output_dir, "auction_activity", every).select(
        "auction", "hour_start", "bid_count", "bidders", "bot_bids"
    )


def stream_validation_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the counts of rows, duplicate rows and null values per UTC day.

    Rows with the same ``bid_id`` are duplicates, so a day's distinct row count equals its distinct ``bid_id`` count.
    """
    summary = RunningSummary(
        keys=["day"],
        measures={
            "row_count": ("sum", "1"),
            "missing_country": ("sum", "missing_country"),
            "missing_cells": ("sum", "missing_cells"),
        },
        member="bid_id",
        member_count="distinct_rows",
        derived=["row_count - distinct_rows AS duplicate_rows"],
    )

    def count_nulls_per_row(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"{UTC_DAY} AS day",
            "bid_id",
            "int(country IS NULL) AS missing_country",
            " + ".join(f"int({name} IS NULL)" for name in df.columns)
            + " AS missing_cells",
        )

    bids = stream_table(spark, data_dir, "bids", count_nulls_per_row, files_per_batch)
    return summary.maintain(bids, output_dir, "validation_counts", every).select(
        "day", "row_count", "duplicate_rows", "missing_country", "missing_cells"
    )
