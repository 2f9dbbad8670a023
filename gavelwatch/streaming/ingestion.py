"""Streaming ingestion of CSV bid files."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.operators.csv_records import read_records
from gavelwatch.operators.parsing import BIDS_FEED
from gavelwatch.plans.ingestion import get_feed_store, load_files
from gavelwatch.sources.csv_files import RawFiles, stream_text
from gavelwatch.sources.scratch import materialize, scratch_scope
from gavelwatch.sources.tables import RowStream, stream_table
from gavelwatch.streaming.runner import run_micro_batches

__all__ = ["stream_ingest_bid_files"]


def stream_ingest_bid_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append each new bid file to the bid table exactly once, and return per-file ingestion counts.

    Files are read from ``landing_dir`` if set, or else from the ``csv_lines`` table, in which case it is an error
    for a file's lines to span micro-batches. Rejected lines go to the ``quarantine`` table. The list of loaded
    files is read once at startup, which makes batch replays idempotent and lets the stream resume after a batch
    load. From then on, Spark's file source log tracks which files are new.
    """
    if landing_dir:
        stream, to_raw_files = (
            RowStream(stream_text(spark, landing_dir, files_per_batch)),
            read_records,
        )
    else:
        stream = stream_table(
            spark, data_dir, "csv_lines", BIDS_FEED.own_lines, files_per_batch
        )
        to_raw_files = RawFiles.from_line_table
    store = get_feed_store(spark, output_dir, BIDS_FEED)
    loaded_files = (
        materialize(store.read("files").select("file_name")) if store.exists() else None
    )
    version_numbers = itertools.count(store.latest_number() + 1)

    def ingest_batch(batch_df: DataFrame) -> None:
        with scratch_scope():
            load_files(
                to_raw_files(batch_df),
                BIDS_FEED,
                store,
                loaded_files,
                next(version_numbers),
            )

    run_micro_batches(stream, store, ingest_batch, every)
    return store.read("files")
