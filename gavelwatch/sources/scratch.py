"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.sources.files import SharedPath, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The directory backing each DataFrame materialized by this process. No other path is ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()

# The DataFrames materialized in each active ``scratch_scope``, outermost first.
_scopes: ContextVar[tuple[set[DataFrame], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only local sessions fall back to a temp directory if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gavelwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/gavelwatch-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the scratch directory and reading it back.

    Parquet is used instead of ``checkpoint()`` because later passes can then prune columns and
    count rows from footers, and joins are planned using the actual size. The data is written to a
    unique path and deleted when it is released or the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(escape_glob(path))
    _materialized_paths[materialized_df] = SharedPath(spark, path)
    _materialized_paths[materialized_df].remove_at_exit()
    for tracked_dfs in _scopes.get():
        tracked_dfs.add(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            _materialized_paths.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the DataFrames materialized in the block on exit, except those passed to the yielded function."""
    tracked_dfs: set[DataFrame] = set()

    def retain(df: DataFrame) -> DataFrame:
        tracked_dfs.discard(df)
        return df

    token = _scopes.set((*_scopes.get(), tracked_dfs))
    try:
        yield retain
    finally:
        _scopes.reset(token)
        release(*tracked_dfs)
