"""Jobs that ingest raw CSV files into typed tables.

Each table's output directory contains ``rows`` (accepted records), ``quarantine`` (rejected lines)
and ``files`` (a manifest of loaded files). Files in the manifest are never reloaded. The parent
directory can be used as the data directory of any other job.
"""

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.operators import parsing
from gavelwatch.operators.csv_records import read_records
from gavelwatch.operators.parsing import BIDS_FEED, LABELS_FEED, ROSTER_FEED, Feed
from gavelwatch.operators.skew import lookup_join, filter_by_changed_keys
from gavelwatch.session import map_concurrently
from gavelwatch.sources.csv_files import RawFiles, read_text
from gavelwatch.sources.frames import cached, union_all
from gavelwatch.sources.scratch import scratch_scope
from gavelwatch.sources.store import Store, get_output_store
from gavelwatch.sources.tables import INGESTED_ROWS, read_table

__all__ = ["ingest_bid_files", "ingest_bidder_files"]


def ingest_bid_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bids_csv: str | None = None,
    extra_columns: str | None = None,
) -> DataFrame:
    """Load bid files into a typed table, matching columns by header and quarantining invalid lines.

    ``bids_csv`` is a file, directory or glob pattern relative to ``data_dir``. If omitted, lines are
    read from the ``csv_lines`` table. Quoted fields may contain line breaks, and large files are still
    split across tasks. ``extra_columns`` is a comma-separated list of additional columns to keep as strings.
    """
    feed = replace(
        BIDS_FEED,
        extra_columns=tuple(extra_columns.split(",")) if extra_columns else (),
    )
    return _ingest(spark, data_dir, output_dir, feed, bids_csv)


def ingest_bidder_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels_csv: str | None = None,
    roster_csv: str | None = None,
) -> DataFrame:
    """Load label and roster files into two typed tables, quarantining invalid lines.

    If either path is given, only the feeds with a path are loaded. Otherwise both feeds are read
    from the ``csv_lines`` table.
    """

    def ingest_feed(source: tuple[Feed, str | None]) -> DataFrame:
        feed, path = source
        return _ingest(spark, data_dir, output_dir, feed, path).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )

    sources = [(LABELS_FEED, labels_csv), (ROSTER_FEED, roster_csv)]
    sources_with_path = [(feed, path) for feed, path in sources if path]
    return union_all(map_concurrently(spark, ingest_feed, sources_with_path or sources))


def get_feed_store(spark: SparkSession, output_dir: str | None, feed: Feed) -> Store:
    """Return the output store for a feed's tables."""
    return get_output_store(spark, output_dir, feed.table)


def load_files(
    files: RawFiles,
    feed: Feed,
    store: Store,
    manifest_df: DataFrame | None,
    number: int,
) -> None:
    """Parse the files not listed in ``manifest_df`` in a single pass and commit them as version ``number``."""
    with cached(files.headers) as headers_df, store.publish(
        full=number == 1, number=number
    ) as version:
        lines_df = files.lines
        if manifest_df is not None:
            already_loaded_df = manifest_df.select("file_name").transform(
                filter_by_changed_keys(headers_df, ["file_name"])
            )
            lines_df = lookup_join(
                lines_df, already_loaded_df, ["file_name"], "left_anti"
            )
        parsed_df = parsing.parse_lines(RawFiles(lines_df, headers_df), feed)
        accepted_df, other_lines_df = version.write_apart(
            parsed_df.selectExpr(
                "*",
                f"if(status = 'accepted', '{INGESTED_ROWS}', 'other_lines') AS table",
            ),
            {
                INGESTED_ROWS: ["file_name", *feed.columns],
                "other_lines": ["file_name", *parsing.PARSE_STATUS_COLUMNS],
            },
        )
        file_summary_df = parsing.summarise_parsed_files(
            union_all(
                [accepted_df.selectExpr("*", "'accepted' AS status"), other_lines_df]
            )
        )
        reports = {
            "quarantine": parsing.get_rejected_lines(other_lines_df),
            "files": file_summary_df,
        }
        map_concurrently(
            store.spark, lambda name: version.write(name, reports[name]), reports
        )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: Feed,
    path: str | None,
) -> DataFrame:
    store = get_feed_store(spark, output_dir, feed)
    manifest_df = store.read("files") if store.exists() else None
    with scratch_scope():
        if path:
            files = read_records(
                read_text(spark, posixpath.join(data_dir, path), without=manifest_df)
            )
        else:
            files = RawFiles.from_line_table(
                feed.own_lines(read_table(spark, data_dir, "csv_lines"))
            )
        load_files(files, feed, store, manifest_df, store.latest_number() + 1)
    return store.read(INGESTED_ROWS)
