"""Test that outputs are overwritten or updated atomically and intermediate results stay on shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gavelwatch.plans.maintenance import consolidate_output, upsert_sequence_store
from gavelwatch.plans.sequences import build_labelled_sequences
from gavelwatch.session import together
from gavelwatch.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_scratch_dir,
)
from gavelwatch.sources.store import TableLayout, Store
from gavelwatch.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(params=[None, 3], ids=["plain", "bucketed"])
def store(request, spark, tmp_path):
    layouts = {"current": TableLayout(["key"], request.param)}
    return Store(spark, str(tmp_path / "with space [1]"), layouts)


def publish(store, values_sql, *, full, tables=("current", "log")):
    df = store.spark.sql(f"VALUES {values_sql} AS t(key, value)")
    with store.publish(full=full) as version:
        for table_name in tables:
            version.write(table_name, df)


def rows_of(store, table_name):
    """Return a table's sorted rows, read through a new Store given only the path and no layouts."""
    return sorted(map(tuple, Store(store.spark, store.path).read(table_name).collect()))


def test_deltas_upsert_or_append(store):
    publish(store, "('a', 1), ('a', 2), ('b', 1), ('e', 1)", full=True)
    publish(store, "('a', 3), ('c', 1), ('e', 0)", full=False)
    publish(store, "('c', 2), ('c', 3)", full=False)
    assert len(store.versions()) == store.latest_number() == 3
    assert rows_of(store, "current") == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
        ("c", 3),
        ("e", 0),
    ]
    assert len(rows_of(store, "log")) == 9
    with pytest.raises(ValueError, match="only appended"):
        store.consolidate()


def test_consolidation_preserves_rows_version_number_and_layout(store):
    publish(store, "('a', 1), ('b', 1)", full=True, tables=["current"])
    publish(store, "('a', 3), ('c', 1)", full=False, tables=["current"])
    assert consolidate_output(store.spark, store.path).collect() == [("current", 3)]
    assert len(store.versions()) == 1 and store.latest_number() == 2
    assert store.latest().tables["current"].buckets == store.layouts["current"].buckets
    publish(store, "('c', 4)", full=False, tables=["current"])
    assert rows_of(store, "current") == [("a", 3), ("b", 1), ("c", 4)]


def test_join_on_bidder_id_does_not_shuffle_bucketed_sequences(
    spark, as_if_huge, odd_dir, tmp_path
):
    build_labelled_sequences(spark, odd_dir, str(tmp_path))
    sequence_store = Store(spark, str(tmp_path / "sequences"))
    roster_df = read_table(spark, odd_dir, "score_roster")
    joined_df = sequence_store.read("sequences").join(roster_df, "bidder_id")
    assert (
        "Bucketed: true" in get_physical_plan(joined_df)
        and get_physical_plan(joined_df).count("Exchange") == 1
    )
    unbucketed_df = spark.read.parquet(
        f"{sequence_store.latest().path}/sequences.parquet"
    )
    assert_same_rows(joined_df, unbucketed_df.join(roster_df, "bidder_id"))
    assert not joined_df.isEmpty() and spark.catalog.listTables() == []

    upserted_df = materialize(
        upsert_sequence_store(spark, odd_dir, str(tmp_path)).select(
            "bidder_id", "length"
        )
    )
    joined_df = (
        sequence_store.read("sequences")
        .join(roster_df, "bidder_id")
        .select("bidder_id", "length")
    )
    assert "Exchange" not in get_physical_plan(joined_df).partition("Union")[
        0
    ] and "Bucketed: true" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, upserted_df.join(roster_df.select("bidder_id"), "bidder_id")
    )


def test_full_version_overwrites_and_uncommitted_version_is_ignored(store):
    with pytest.raises(FileNotFoundError):
        store.read("log")
    publish(store, "('a', 1)", full=True)
    with pytest.raises(KeyboardInterrupt), store.publish() as version:
        version.write("log", store.read("log"))
        raise KeyboardInterrupt
    assert rows_of(store, "log") == [("a", 1)]
    publish(store, "('b', 2)", full=True)
    assert rows_of(store, "log") == [("b", 2)]
    assert len(list(Path(store.path).iterdir())) == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_deletes_only_unretained_scratch_tables(spark, tiny_dir):
    def files_exist(files):
        return [Path(uri.removeprefix("file://")).exists() for uri in files]

    source_df = read_table(spark, tiny_dir, "bids")
    outer_scratch_df = materialize(spark.range(1))
    with scratch_scope() as keep:
        dfs = [
            source_df,
            outer_scratch_df,
            keep(materialize(source_df)),
            *together(spark, lambda: materialize(outer_scratch_df)),
        ]
        files = [df.inputFiles()[0] for df in dfs]
    assert files_exist(files) == [True, True, True, False]
    release(source_df, outer_scratch_df)
    assert files_exist(files) == [True, False, True, False]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bids.parquet"):
        read_table(spark, str(tmp_path), "bids")
