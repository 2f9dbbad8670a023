"""Batch and streaming readers for the input tables in a data directory.

A table is either ``NAME.parquet`` (a single file or a directory of files) or ``NAME/``, the output of
the CSV ingestion jobs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.sources.files import SharedPath, escape_glob
from gavelwatch.sources.schemas import TABLE_COLUMNS, get_schema_ddl
from gavelwatch.sources.store import Store

INGESTED_ROWS = "rows"

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RowStream:
    """A streaming source. ``arrivals`` holds either data rows or references that ``rows_of`` resolves to data rows."""

    arrivals: DataFrame
    rows_of: Transformation | None = None

    def rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the data rows for a micro-batch of ``arrivals``."""
        return self.rows_of(batch_df) if self.rows_of else batch_df


def read_table(
    spark: SparkSession, data_dir: str, table: str, *, declared: bool = True
) -> DataFrame:
    """Read an input table with its declared schema, or with the inferred one (``declared=False``) for reporting."""
    path = f"{data_dir}/{table}.parquet"
    if SharedPath(spark, path).exists():
        return (
            spark.read.schema(get_schema_ddl(table)) if declared else spark.read
        ).parquet(escape_glob(path))
    return (
        _get_ingested_store(spark, data_dir, table)
        .read(INGESTED_ROWS)
        .selectExpr(*TABLE_COLUMNS[table])
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    transform: Transformation,
    files_per_batch: int | None = None,
) -> RowStream:
    """Stream each row of a table once, filtered and projected by ``transform``.

    Parquet tables are streamed file by file. Ingested tables are streamed version by version, as each is committed.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = SharedPath(spark, f"{data_dir}/{table}.parquet")
    if path.exists():
        # The file stream source only accepts directories and globs, so match a single file with a glob.
        pattern = f"{{{table}.parquet}}" if path.is_file() else f"{table}.parquet"
        return RowStream(
            transform(
                reader.schema(get_schema_ddl(table)).parquet(f"{data_dir}/{pattern}")
            )
        )

    store = _get_ingested_store(spark, data_dir, table)

    def read_committed_rows(markers: DataFrame) -> DataFrame:
        version_names = {
            marker_path.split("/")[-2] for (marker_path,) in markers.collect()
        }
        return transform(
            store.added_by(version_names, INGESTED_ROWS).selectExpr(
                *TABLE_COLUMNS[table]
            )
        )

    return RowStream(
        reader.text(store.markers()).select("_metadata.file_path"), read_committed_rows
    )


def _get_ingested_store(spark: SparkSession, data_dir: str, table: str) -> Store:
    store = Store(spark, f"{data_dir}/{table}")
    if not store.exists():
        raise FileNotFoundError(
            f"{data_dir} holds neither {table}.parquet nor an ingested {table} table"
        )
    return store
