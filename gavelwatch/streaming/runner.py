"""Run streaming queries, committing each micro-batch to a store exactly once."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gavelwatch.sources.files import SharedPath, escape_glob
from gavelwatch.sources.store import Store, Version
from gavelwatch.sources.tables import RowStream, Transformation

# Query defaults, unless set on the session: on-disk RocksDB state, with each batch uploading only its changelog.
# A row may hold a bidder's entire history, so Arrow batches sent to Python are smaller than usual.
STATE_STORE_CONFIG = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

BatchHandler = Callable[[DataFrame, int], None]

_query_start_lock = threading.Lock()


def run_micro_batches(
    stream: RowStream,
    store: Store,
    commit: Callable[[DataFrame], None],
    every: str | None,
) -> None:
    """Call ``commit`` at least once per micro-batch, until input is exhausted or indefinitely if ``every`` is set."""
    _await_termination(
        _start_query(
            stream.arrivals,
            lambda df, _: commit(stream.rows(df)),
            _get_checkpoint_path(store),
            every,
        ),
        None,
    )
    if not store.exists():
        commit(stream.rows(_empty_like(stream.arrivals)))


def run_stateful_query(
    stream: RowStream,
    compute_changes: Transformation,
    store: Store,
    write_batch: Callable[[DataFrame, Version], object],
    *,
    first_number: int = 1,
    every: str | None = None,
) -> None:
    """Run a stateful query, committing each batch's output exactly once via ``write_batch(changes, version)``.

    A batch's version number is ``first_number + batch_id``. If Spark replays a batch after a failure, either its
    version is already committed and only Spark's state needs updating, or it is not and the store still exposes the
    previous version. If there is no input yet, empty tables are committed so that readers don't fail.
    """
    last_committed = store.latest_number() if store.exists() else None
    if (last_committed or 0) >= first_number and not SharedPath(
        store.spark, _get_checkpoint_path(store)
    ).exists():
        raise RuntimeError(
            f"{store.path} holds versions that no stream checkpoint accounts for"
        )

    def commit_batch(changes: DataFrame, batch_id: int) -> None:
        nonlocal last_committed
        if last_committed is not None and last_committed >= first_number + batch_id:
            changes.write.format("noop").mode("append").save()
            return
        with store.publish(
            full=last_committed is None, number=first_number + batch_id
        ) as version:
            write_batch(changes, version)
        last_committed = version.number

    df, staging_query = (
        (stream.arrivals, None)
        if stream.rows_of is None
        else _start_staging_query(stream, f"{store.path}/arrivals", every)
    )
    changes = compute_changes(df)
    _await_termination(
        _start_query(changes, commit_batch, _get_checkpoint_path(store), every),
        staging_query,
    )
    if last_committed is None:
        commit_batch(_empty_like(changes), -1)


def _start_staging_query(
    stream: RowStream, staging_dir: str, every: str | None
) -> tuple[DataFrame, StreamingQuery]:
    """Stage the referenced rows as Parquet, and return a stream of them along with the staging query.

    Stateful operators need the data rows themselves rather than references to them.
    """
    spark = stream.arrivals.sparkSession

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        tmp_path = f"{staging_dir}/draft-{uuid.uuid4().hex}"
        target_path = SharedPath(spark, f"{staging_dir}/batch-{batch_id}")
        if not target_path.exists():
            stream.rows(batch_df).write.parquet(tmp_path)
            SharedPath(spark, tmp_path).rename(target_path)

    query = _start_query(
        stream.arrivals, stage_batch, f"{staging_dir}/checkpoint", every
    )
    if not every:
        query.awaitTermination()
    schema = stream.rows(_empty_like(stream.arrivals)).schema
    return (
        spark.readStream.schema(schema).parquet(f"{escape_glob(staging_dir)}/batch-*"),
        query,
    )


def _start_query(
    df: DataFrame, on_batch: BatchHandler, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with the state store defaults, then restore the session config, which it copies on startup."""
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    conf = df.sparkSession.conf
    with _query_start_lock:
        unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        try:
            return writer.trigger(
                **({"processingTime": every} if every else {"availableNow": True})
            ).start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def _await_termination(
    query: StreamingQuery, staging_query: StreamingQuery | None
) -> None:
    """Wait for ``query`` to terminate. If either query fails, stop the other and raise the error."""
    try:
        while not query.awaitTermination(1):
            if staging_query and staging_query.exception():
                raise staging_query.exception()
    finally:
        for started_query in filter(None, (query, staging_query)):
            started_query.stop()


def _empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema)


def _get_checkpoint_path(store: Store) -> str:
    return f"{store.path}/checkpoint"
