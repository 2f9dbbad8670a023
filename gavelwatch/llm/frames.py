"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelwatch.sources.files import escape_glob
from gavelwatch.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def materialize_large(df: DataFrame) -> DataFrame:
    """Materialize a corpus-sized DataFrame with stronger compression and immediate shuffle file cleanup.

    Spark would otherwise keep the shuffle files until the next garbage collection, so the disks would
    have to hold the shuffle output of all steps at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
