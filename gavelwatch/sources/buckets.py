"""Parquet directories that are bucketed and sorted by key, so that joins on that key need not shuffle them.

Spark stores bucketing metadata in the catalog rather than in the files. Each directory is therefore registered as a
uniquely named external table, only for as long as it takes to write it or to plan its scan.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.functions.sql import comma_join, text
from gavelwatch.sources.files import escape_glob


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=path, __globPaths__="false")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed``, declaring to Spark that it is bucketed by ``keys``."""
    with _temp_table_name(spark) as name:
        bucket_spec = f"CLUSTERED BY ({comma_join(keys)}) SORTED BY ({comma_join(keys)}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION {text(escape_glob(path))}"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    name = f"gavelwatch_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
