"""Test that an export produces a single file without any one task processing all rows."""

from pathlib import Path

import pytest

from gavelwatch.sources.files import SharedPath
from gavelwatch.sources.single_file import write_single_file


@pytest.mark.parametrize(
    ("count", "is_mounted"), [(1000, True), (1000, False), (0, True)]
)
def test_merges_part_files_into_single_file(spark, monkeypatch, count, is_mounted):
    lines_df = spark.range(0, count, numPartitions=4).selectExpr(
        "concat(id, ',é,', spark_partition_id())"
    )
    with monkeypatch.context() as patch:
        if not is_mounted:
            patch.setattr(SharedPath, "mounted_at", lambda _: None)
        output_dir = write_single_file(lines_df, "id,text,task", "all.csv")

    (output_file,) = Path(SharedPath(spark, output_dir).mounted_at()).glob("[!.]*")
    header, *records, trailing_text = output_file.read_bytes().decode().split("\n")
    assert (output_file.name, header, trailing_text) == ("all.csv", "id,text,task", "")
    assert sorted(records) == sorted(
        f"{row_id},é,{row_id // 250}" for row_id in range(count)
    )
