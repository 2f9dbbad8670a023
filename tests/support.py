"""Test helpers for running SQL on a data directory and comparing results regardless of row order."""

import tracemalloc
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gavelwatch.plans.inputs_sql import SCALED_STEPS_CTE, sequences

# Force small tables through the large-data code paths: salted joins and splitting of large groups.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.gavelwatch.broadcastBytes": "-1",
    "spark.gavelwatch.minTaskRows": "8",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (_to_sorted_table(result) for result in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        while pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=rtol, atol=atol, err_msg=name
            )
        elif not left.equals(right):
            row_index = pc.index(pc.not_equal(left, right), True).as_py()
            raise AssertionError(
                f"{name} differs in sorted row {row_index}: {left[row_index]} != {right[row_index]}"
            )


def load_scaled_tensor(data_dir):
    """Return the IDs, outcomes, sequence lengths and padded, scaled steps of labelled bidders, ordered by ID."""
    table = run_sql(
        data_dir,
        f"WITH {SCALED_STEPS_CTE} SELECT * FROM {sequences('scaled_steps')} JOIN labelled USING (bidder_id) ORDER BY 1",
    )
    return (
        table["bidder_id"].to_pylist(),
        table["outcome"].to_numpy(),
        table["length"].to_numpy(),
        column_to_tensor(table),
    )


def column_to_tensor(table, column="steps"):
    """Convert a column of full-length sequences, nested or flat, to an array of shape (rows, 500, 8)."""
    return pc.list_flatten(table[column], recursive=True).to_numpy().reshape(-1, 500, 8)


def auc(scores, outcomes):
    """Compute ROC AUC by comparing the scores of all bot-human pairs, counting ties as half."""
    scores = np.asarray(scores)
    outcomes = np.asarray(outcomes)
    return (
        np.sign(scores[outcomes == 1][:, None] - scores[outcomes == 0]).mean() + 1
    ) / 2


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _to_sorted_table(data):
    table = data if isinstance(data, pa.Table) else data.toArrow()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
