"""Pre-aggregation and per-bidder state helpers for stateful streaming queries."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# A task buffers rows until it reaches either limit, then combines them.
MAX_COMBINE_ROWS = 500_000
MAX_COMBINE_BYTES = 16 * 2**20

# Rows use several times more memory as Python objects than in Arrow, so limit how many are converted at once.
_MAX_PACKED_ROWS = 10_000

_PACKED_SCHEMA = "bidder_id STRING, rows STRING"

Rows = list[tuple]

# Maps a bidder's (state rows, chunks of input rows) to (new state rows, output rows).
StateUpdateFn = Callable[[Rows, Iterable[Rows]], tuple[Rows, Rows]]


def combine_within_partitions(
    df: DataFrame, combiner: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply a map-side combiner to each partition of a stream, in bounded chunks.

    Deduplication and custom stateful operators have no partial aggregation, so all rows for a hot key would
    otherwise be shuffled to a single task.
    """

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield from combiner(_read_chunk(first_batch, batches)).to_batches()

    return df.mapInArrow(combine_batches, schema)


def distinct_rows(table: pa.Table) -> pa.Table:
    """Deduplicate the rows of an Arrow table. Can be used as a combiner."""
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def pack_by_bidder(
    df: DataFrame, combiner: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``combine_within_partitions`` and serialize each bidder's rows to JSON. ``bidder_id`` must come first."""
    return combine_within_partitions(
        df, lambda table: _serialize_by_bidder(combiner(table)), _PACKED_SCHEMA
    )


def update_bidder_state(
    packed_df: DataFrame, update_fn: StateUpdateFn, output_schema: str
) -> DataFrame:
    """Maintain a list of rows per bidder in the state store, applying ``update_fn`` to ``pack_by_bidder`` output.

    Spark's per-key overhead grows with the number of columns exchanged with Python, so rows are passed as one
    JSON string.
    """
    column_names = StructType.fromDDL(output_schema).names

    def update_group(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_state = _deserialize_rows(state.get[0]) if state.exists else []
        new_state, output = update_fn(
            old_state,
            (_deserialize_rows(payload) for pdf in pdfs for payload in pdf["rows"]),
        )
        if new_state != old_state:
            state.update((json.dumps(new_state),))
        if output:
            output_json = json.dumps(
                [dict(zip(column_names, row, strict=True)) for row in output]
            )
            yield pd.DataFrame([[*key, output_json]], columns=["bidder_id", "rows"])

    changes = packed_df.groupBy("bidder_id").applyInPandasWithState(
        update_group,
        _PACKED_SCHEMA,
        "rows STRING",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.select(
        "bidder_id", F.inline(F.from_json("rows", f"ARRAY<STRUCT<{output_schema}>>"))
    )


def _read_chunk(
    first_batch: pa.RecordBatch, remaining: Iterator[pa.RecordBatch]
) -> pa.Table:
    batches = [first_batch]
    num_rows = len(first_batch)
    num_bytes = first_batch.nbytes
    while (
        num_rows < MAX_COMBINE_ROWS
        and num_bytes < MAX_COMBINE_BYTES
        and (batch := next(remaining, None)) is not None
    ):
        batches.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
    return pa.Table.from_batches(batches).combine_chunks()


def _serialize_by_bidder(table: pa.Table) -> pa.Table:
    table, sort_indices, batches = (
        table.combine_chunks(),
        pc.sort_indices(table["bidder_id"]),
        [],
    )
    schema = pa.schema({"bidder_id": pa.string(), "rows": pa.string()})
    for start in range(0, len(table), _MAX_PACKED_ROWS):
        columns, by_bidder = table.take(
            sort_indices[start : start + _MAX_PACKED_ROWS]
        ).columns, defaultdict(list)
        for bidder_id, *row in zip(
            *(column.to_numpy().tolist() for column in columns), strict=True
        ):
            by_bidder[bidder_id].append(row)
        batches.append(
            pa.record_batch(
                [list(by_bidder), list(map(json.dumps, by_bidder.values()))],
                schema=schema,
            )
        )
    return pa.Table.from_batches(batches, schema)


def _deserialize_rows(payload: str) -> Rows:
    return list(map(tuple, json.loads(payload)))
