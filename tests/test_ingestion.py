"""Tests for ingesting CSV files through the library API and the CLI."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from gavelwatch import cli
from gavelwatch.plans import ingestion_sql
from gavelwatch.plans.ingestion import ingest_bid_files
from gavelwatch.sources.store import get_output_store
from gavelwatch.streaming import results_sql
from gavelwatch.streaming.ingestion import stream_ingest_bid_files
from gavelwatch.streaming.summaries import stream_bidder_profile
from tests.marketplace import make_csv_files, write_table
from tests.support import assert_same_rows, run_sql, settings

BID_FILES = [name for name, (feed, _) in make_csv_files().items() if feed == "bids"]
BASE_NAME_EXPRS = (
    "substring_index(file_name, '/', -1) AS file_name",
    "* EXCEPT (file_name)",
)


def write_landing_files(landing_dir, file_names, line_ending="\n"):
    landing_dir.mkdir(exist_ok=True)
    for name in file_names:
        (landing_dir / name).write_bytes(
            "".join(line + line_ending for line in make_csv_files()[name][1]).encode()
        )
    return str(landing_dir)


@pytest.fixture(autouse=True)
def small_splits(spark):
    """Lower the maximum partition size so that larger files are split across multiple tasks."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        yield


def test_ingestion_loads_each_file_exactly_once(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    ingest_bid_files(
        spark,
        odd_dir,
        output_dir,
        write_landing_files(tmp_path / "raw", BID_FILES[:2], "\r\n"),
    )
    bids_df = ingest_bid_files(
        spark, odd_dir, output_dir, write_landing_files(tmp_path / "raw", BID_FILES[2:])
    )
    assert_same_rows(
        bids_df.selectExpr(*BASE_NAME_EXPRS),
        run_sql(odd_dir, ingestion_sql.ACCEPTED_BIDS),
    )

    quarantine_df = (
        get_output_store(spark, output_dir, "bids")
        .read("quarantine")
        .filter("file_name LIKE '%plain.csv'")
    )
    assert {row.line: row.reason for row in quarantine_df.collect()} == {
        " ": "bidder_id is missing",
        "bid_id,bidder_id,auction,merchandise,device,time,country,ip,url": "repeated header",
        "5,u5,a1,books,d1,100,us,ip,url,": "more fields than the header",
        "6,NA,a1,books,d1,100": "bidder_id is missing",
        "9223372036854775808,u7,,,,1": "bid_id is not a 64-bit integer",
        "8,u8,,,,1.0": "time is not a 64-bit integer",
        "+9,u9,,,,1": "bid_id is not a 64-bit integer",
        " 10,u10,,,,1": "bid_id is not a 64-bit integer",
        "1e3,u11,,,,1": "bid_id is not a 64-bit integer",
    }


def test_streaming_ingestion_resumes_after_batch_load_and_restart(
    spark, odd_dir, tmp_path
):
    ingest_bid_files(
        spark,
        odd_dir,
        str(tmp_path / "out"),
        write_landing_files(tmp_path / "raw", BID_FILES[1:2]),
    )
    for file_names in (BID_FILES[3:], BID_FILES[:3]):
        landing_dir = write_landing_files(tmp_path / "raw", file_names)
        counts_df = stream_ingest_bid_files(
            spark,
            odd_dir,
            str(tmp_path / "out"),
            files_per_batch=2,
            landing_dir=landing_dir,
        )
    assert_same_rows(
        counts_df.selectExpr(*BASE_NAME_EXPRS),
        run_sql(odd_dir, results_sql.FILE_INGESTION_COUNTS),
    )


def test_file_split_across_micro_batches_raises(spark, tmp_path):
    lines = [
        ("large.csv", line_no, "bids", line)
        for line_no, line in enumerate(make_csv_files()["large.csv"][1], start=1)
    ]
    for part, rows in enumerate((lines[:9], lines[9:])):
        write_table(
            tmp_path / "csv_lines.parquet" / f"{part}.parquet", "csv_lines", rows
        )
    with pytest.raises(
        StreamingQueryException, match="without the header of their file: large.csv"
    ):
        stream_ingest_bid_files(spark, str(tmp_path), files_per_batch=1)


def test_stream_reads_only_committed_table_versions(spark, odd_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "out")
    for file_names in (["plain.csv"], ["large.csv"]):
        bids_df = ingest_bid_files(
            spark,
            odd_dir,
            tables_dir,
            write_landing_files(tmp_path / "raw", file_names),
        )
        with pytest.raises(KeyboardInterrupt), get_output_store(
            spark, tables_dir, "bids"
        ).publish(full=False) as uncommitted:
            uncommitted.write_apart(
                bids_df.selectExpr("*", "'rows' AS table"), {"rows": bids_df.columns}
            )
            raise KeyboardInterrupt
        profile_df = stream_bidder_profile(spark, tables_dir, output_dir).selectExpr(
            "bidder_id", "total_bids AS count"
        )
        assert_same_rows(profile_df, bids_df.groupBy("bidder_id").count())


def test_running_stream_picks_up_new_table_version(spark, odd_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "out")
    profile_store = get_output_store(spark, output_dir, "bidder_profile")
    with ThreadPoolExecutor(1) as pool:
        for version, file_name in enumerate(["plain.csv", "large.csv"], start=1):
            bids_df = ingest_bid_files(
                spark,
                odd_dir,
                tables_dir,
                write_landing_files(tmp_path / "raw", [file_name]),
            )
            if version == 1:
                stream_future = pool.submit(
                    stream_bidder_profile,
                    spark,
                    tables_dir,
                    output_dir,
                    every="1 second",
                )
            deadline = time.monotonic() + 120
            while (
                profile_store.latest_number() < version
                and not stream_future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_future.result()
    counts_df = profile_store.read("summary").selectExpr(
        "bidder_id", "total_bids AS count"
    )
    assert_same_rows(counts_df, bids_df.groupBy("bidder_id").count())


def test_cli_accepts_ingested_tables_as_data_dir(tmp_path, capsys):
    landing_dir = write_landing_files(tmp_path / "raw", ["large.csv", "labels.csv"])
    tables_dir = str(tmp_path / "tables")
    cli.main(
        [
            "ingest_bid_files",
            landing_dir,
            "--bids-csv",
            "large.csv",
            "--output-dir",
            tables_dir,
        ]
    )
    cli.main(
        [
            "ingest_bidder_files",
            landing_dir,
            "--labels-csv",
            "labels.csv",
            "--output-dir",
            tables_dir,
        ]
    )
    capsys.readouterr()
    cli.main(["class_balance", tables_dir])
    assert "|bids|1|43|0.5|" in capsys.readouterr().out.replace(" ", "")


def test_cli_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.collect_jobs().items()
    )
