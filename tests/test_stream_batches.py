"""Test that streaming queries send small Arrow batches to Python, since a row may hold an entire history."""

import pyarrow as pa

from gavelwatch.sources.store import get_output_store
from gavelwatch.sources.tables import RowStream
from gavelwatch.streaming.runner import run_stateful_query


def test_stream_limits_arrow_batches_to_1000_rows(spark, tmp_path):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [len(batch)]})

    spark.range(0, 2500, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    stream = RowStream(
        spark.readStream.schema("id BIGINT").parquet(str(tmp_path / "rows"))
    )
    store = get_output_store(spark, str(tmp_path / "out"), "batches")
    run_stateful_query(
        stream,
        lambda df: df.mapInArrow(get_batch_sizes, "size BIGINT"),
        store,
        lambda df, version: version.write("sizes", df),
    )
    assert sorted(row.size for row in store.read("sizes").collect()) == [
        500,
        1000,
        1000,
    ]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"
