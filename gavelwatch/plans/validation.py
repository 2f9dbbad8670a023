"""Previews, profiles and data quality reports for the input tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.operators.csv_profile import profile_files
from gavelwatch.operators.csv_records import read_records
from gavelwatch.operators.validation import (
    preview,
    find_duplicate_bids,
    describe_table_shape,
    validate_table,
)
from gavelwatch.session import map_concurrently
from gavelwatch.sources.csv_files import RawFiles, read_text
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.tables import read_table

__all__ = [
    "duplicate_bids",
    "inspect_tables",
    "preview_table",
    "profile_csv_files",
    "validate_tables",
]


def inspect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and first keys of each input table; ``preview_table`` shows those rows in full."""
    table_names = ("bids", "bidder_labels", "score_roster")
    return union_all(
        describe_table_shape(read_table(spark, data_dir, name, declared=False), name)
        for name in table_names
    )


def preview_table(spark: SparkSession, data_dir: str, table: str = "bids") -> DataFrame:
    """Return the first five rows of a table, ordered by its first column."""
    return preview(read_table(spark, data_dir, table, declared=False))


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data types, missing values, duplicate rows and numeric statistics for the bids and labels."""

    def build_report(name: str) -> DataFrame:
        return validate_table(read_table(spark, data_dir, name, declared=False), name)

    return union_all(map_concurrently(spark, build_report, ("bids", "bidder_labels")))


def duplicate_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate bids, distinguishing redelivered records from double submissions."""
    return find_duplicate_bids(read_table(spark, data_dir, "bids"))


def profile_csv_files(
    spark: SparkSession, data_dir: str, csv: str | None = None
) -> DataFrame:
    """Infer the column types of any CSV files with a header, and report missing values, duplicates and statistics.

    ``csv`` is a file, directory or glob pattern relative to ``data_dir``. If omitted, the files in the
    ``csv_lines`` table are profiled.
    """
    if csv:
        return profile_files(
            read_records(read_text(spark, posixpath.join(data_dir, csv)))
        )
    return profile_files(
        RawFiles.from_line_table(read_table(spark, data_dir, "csv_lines"))
    )
