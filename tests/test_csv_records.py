"""Test multiline CSV records against Python's ``csv`` module. All files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from gavelwatch.plans.ingestion import ingest_bid_files
from gavelwatch.plans.validation import profile_csv_files
from gavelwatch.streaming.ingestion import stream_ingest_bid_files
from tests.support import settings

HEADER = ["bid_id", "bidder_id", "time", "url", "note"]
NOTES = [
    "plain",
    'a "quoted",\nline',
    "\r\n\r\n",
    f"\n{','.join(HEADER)}\n",
    "ends\r",
    "long\n" * 400,
    "日本\n語",
]
RECORDS = [[str(i), f"u\n{i}", "7", 'x"', NOTES[i % len(NOTES)]] for i in range(60)]
BAD_RECORD = 'x,"first\r\nsecond",7'


@pytest.fixture(autouse=True)
def small_splits(spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def export(tmp_path):
    (tmp_path / "raw").mkdir()
    with open(tmp_path / "raw" / "bids.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([HEADER, *RECORDS])
        file.write(BAD_RECORD)
    return str(tmp_path / "raw")


def parse_with_csv_module(content):
    """Yield the raw text of each record read by ``csv.reader``, without its line terminator."""
    lines = io.StringIO(content, newline="").readlines()
    reader, start_line = csv.reader(lines), 0
    for _ in reader:
        yield "".join(lines[start_line : reader.line_num]).rstrip("\r\n")
        start_line = reader.line_num


def test_stream_and_profile_count_multiline_records_once(spark, export):
    counts = stream_ingest_bid_files(spark, export, landing_dir=export).first()
    assert (counts.accepted, counts.rejected, counts.skipped) == (60, 1, 0)
    profile = {
        row.column_name: row
        for row in profile_csv_files(spark, export, "bids.csv").collect()
    }
    assert (
        profile["time"].data_type,
        profile["time"].row_count,
        profile["time"].bad_lines,
    ) == ("bigint", 61, 0)
