"""Write a large text export as a single file, without coalescing its rows into one task."""

import shutil
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gavelwatch.sources.files import SharedPath
from gavelwatch.sources.frames import create_small_dataframe
from gavelwatch.sources.scratch import new_scratch_path


def write_single_file(lines: DataFrame, header: str, file_name: str) -> str:
    """Write the header and unordered lines to ``file_name`` in a new scratch directory, and return the directory.

    Each task writes a part file. On a mounted file system, tasks then copy the parts to their offsets in the target
    file in parallel. Other storage does not support random writes, so ``SharedPath.create_from`` concatenates them.
    """
    spark = lines.sparkSession
    staging_dir = new_scratch_path(spark, "parts")
    export_dir = new_scratch_path(spark, "export")
    lines.write.text(staging_dir, compression="none")
    staging_path, header_file, temp_file = (
        SharedPath(spark, f"{staging_dir}{suffix}")
        for suffix in ("", "/header", "/draft")
    )
    try:
        header_file.write_at_once(f"{header}\n")
        parts = [
            header_file,
            *(part for part in staging_path.children("part-") if part.size()),
        ]
        if temp_file.mounted_at():
            _copy_parts_to_target(spark, parts, temp_file.mounted_at())
        else:
            temp_file.create_from(parts)
        SharedPath(spark, export_dir).make_folder()
        temp_file.rename(SharedPath(spark, f"{export_dir}/{file_name}"))
    finally:
        staging_path.remove()
    return export_dir


def _copy_parts_to_target(
    spark: SparkSession, parts: list[SharedPath], target: str
) -> None:
    """Copy the parts into ``target`` in parallel. Task retries are idempotent: same bytes, same offset."""

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source, open(target, "r+b") as sink:
                    sink.seek(part["start"])
                    shutil.copyfileobj(source, sink)
            yield batch

    *offsets, total_size = accumulate((part.size() for part in parts), initial=0)
    with open(target, "xb") as target_file:
        target_file.truncate(total_size)
    offsets_df = create_small_dataframe(
        spark,
        zip(map(SharedPath.mounted_at, parts), offsets),
        "path STRING, start BIGINT",
    )
    offsets_df.repartition(len(parts)).mapInArrow(
        copy_parts, offsets_df.schema
    ).write.format("noop").mode("append").save()
