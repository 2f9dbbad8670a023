"""Versioned job outputs with atomic snapshot and incremental writes.

An output directory contains numbered versions, each a directory of plain Parquet tables::

    sequences/v0000000001-full-3fa2c1d9/{sequences.parquet, dictionary.parquet, COMMITTED.json}
    sequences/v0000000002-delta-77b01e4a/...

A version is committed once its marker file exists, so all its tables become visible atomically and an
interrupted job leaves the previous state intact. The marker holds the table metadata, so readers only
need the path. Tables are never renamed, overwritten or deleted, which also makes this safe on
object stores. Concurrent writers to the same directory are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.functions.sql import comma_join
from gavelwatch.sources.buckets import read_bucketed, write_bucketed
from gavelwatch.sources.files import SharedPath, escape_glob
from gavelwatch.sources.scratch import new_scratch_path, scratch_scope

COMMIT_MARKER = "COMMITTED.json"

# A version is either a full snapshot or the changes since the previous version.
FULL, DELTA = "full", "delta"

DataFrameFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """The merge keys and bucketing of a versioned table.

    Attributes:
        keys: Upsert keys. A delta's rows replace all earlier rows with the same keys. If empty, rows are appended.
        buckets: If set, full snapshots are bucketed and sorted by the keys, so joins on the keys don't shuffle them.
    """

    keys: Sequence[str] = ()
    buckets: int | None = None


@dataclass(frozen=True)
class _TableMetadata(TableLayout):
    """Table metadata recorded in a commit marker."""

    schema: str = ""
    folder: str = ""


@dataclass(frozen=True)
class Version:
    """A directory of tables committed together. ``notes`` holds extra commit metadata, such as lineage."""

    store: "Store"
    name: str
    tables: dict[str, _TableMetadata]
    notes: dict[str, str]
    prefix: str = ""

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def path(self) -> str:
        return f"{self.store.path}/{self.name}/{self.prefix}".rstrip("/")

    @property
    def number(self) -> int:
        return int(self.name[1:].split("-")[0])

    @property
    def is_full(self) -> bool:
        return _is_full_snapshot(self.name)

    def section(self, name: str) -> "Version":
        """Return a view of this version scoped to a subdirectory. Its tables are part of the same commit."""
        return replace(self, prefix=f"{self.prefix}{name}/")

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        metadata = self._describe(table, rows, f"{table}.parquet")
        table_path = f"{self.path}/{table}.parquet"
        if metadata.keys and not self.is_full:
            rows = rows.selectExpr("*", f"{self.number}L AS _version")
        if metadata.buckets:
            write_bucketed(rows, table_path, metadata.keys, metadata.buckets)
        else:
            rows.write.parquet(table_path)
        return self.read(table)

    def write_apart(
        self, rows: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
    ) -> list[DataFrame]:
        """Write several tables, each with its own columns, in one pass by partitioning on the ``table`` column."""
        rows.write.partitionBy("table").parquet(f"{self.path}/tables")
        for table, columns in columns_by_table.items():
            self._describe(table, rows.select(*columns), f"tables/table={table}")
            SharedPath(self.spark, f"{self.path}/tables/table={table}").make_folder()
        return [self.read(table) for table in columns_by_table]

    def read(self, table: str) -> DataFrame:
        """Read a table from this version only, without merging other versions."""
        metadata = self.tables[self.prefix + table]
        table_path = f"{self.store.path}/{self.name}/{metadata.folder}"
        if metadata.buckets:
            return read_bucketed(
                self.spark, table_path, metadata.schema, metadata.keys, metadata.buckets
            )
        return self.spark.read.schema(metadata.schema).parquet(escape_glob(table_path))

    def _describe(self, table: str, rows: DataFrame, folder: str) -> _TableMetadata:
        layout = self.store.layouts.get(table, TableLayout())
        schema = rows.schema.toNullable().toDDL()
        metadata = _TableMetadata(
            layout.keys,
            layout.buckets if self.is_full else None,
            schema,
            self.prefix + folder,
        )
        return self.tables.setdefault(self.prefix + table, metadata)


@dataclass(frozen=True)
class Store:
    """A versioned output directory. Only writers need ``layouts``. A delta must write every table."""

    spark: SparkSession
    path: str
    layouts: Mapping[str, TableLayout] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._committed_from_last())

    def latest(self) -> Version:
        """Return the latest committed version."""
        for name in self._committed_from_last():
            return self.version(name)
        raise FileNotFoundError(f"No finished output in {self.path}")

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return self.latest().number if self.exists() else 0

    def version(self, name: str) -> Version:
        """Load a committed version by its directory name."""
        marker = json.loads(
            SharedPath(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}").read_text()
        )
        tables = {
            table: _TableMetadata(**meta) for table, meta in marker["tables"].items()
        }
        return Version(self, name, tables, marker["notes"])

    def versions(self) -> list[Version]:
        """Return the latest full snapshot and all subsequent deltas, oldest first."""
        return [self.version(name) for name in self._since_full()]

    @contextmanager
    def publish(
        self, *, full: bool = True, number: int | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write tables into, and commit it if the block succeeds.

        Scratch tables created in the block are released on exit, since the version supersedes them.
        """
        number = self.latest_number() + 1 if number is None else number
        version = Version(
            self,
            f"v{number:010d}-{FULL if full else DELTA}-{uuid.uuid4().hex[:8]}",
            {},
            {},
        )
        with scratch_scope():
            yield version
        marker = {
            "tables": {table: asdict(meta) for table, meta in version.tables.items()},
            "notes": version.notes,
        }
        SharedPath(self.spark, f"{version.path}/{COMMIT_MARKER}").write_at_once(
            json.dumps(marker)
        )

    def read(
        self, table: str, key_filter: DataFrameFilter = lambda rows: rows
    ) -> DataFrame:
        """Read the current state of a table by merging the latest full snapshot with subsequent deltas.

        ``key_filter`` may select a subset of keys. It is applied before the merge, so rows with other
        keys are never shuffled.
        """
        snapshot, *deltas = self._since_full()
        if not deltas:
            return key_filter(self.version(snapshot).read(table))
        metadata = self.version(deltas[-1]).tables[table]
        if not metadata.keys:
            return key_filter(
                self._scan([snapshot, *deltas], metadata).drop("_version")
            )
        base = key_filter(self.version(snapshot).read(table))
        changes = key_filter(self._scan(deltas, metadata))
        if num_buckets := self.version(snapshot).tables[table].buckets:
            changes = changes.repartition(num_buckets, *metadata.keys)
        max_version_expr = (
            f"max(_version) OVER (PARTITION BY {comma_join(metadata.keys)}) AS _newest"
        )
        upserts = (
            changes.selectExpr("*", max_version_expr)
            .filter("_version = _newest")
            .drop("_version", "_newest")
        )
        return upserts.unionByName(base.join(changes, list(metadata.keys), "left_anti"))

    def markers(self) -> str:
        """Return a glob matching all commit markers, which a file stream can use to detect new commits."""
        return f"{escape_glob(self.path)}/v*/{COMMIT_MARKER}"

    def added_by(self, version_names: Iterable[str], table: str) -> DataFrame:
        """Read the rows written to a table by the given versions."""
        return self._scan(version_names, self.latest().tables[table]).drop("_version")

    def consolidate(self) -> None:
        """Compact keyed tables into a full snapshot with the same version number, so readers skip the delta merge."""
        latest = self.latest()
        if not all(metadata.keys for metadata in latest.tables.values()):
            raise ValueError(
                f"{self.path} has tables that are only appended to, and that streams may be following"
            )
        if not latest.is_full:
            layouts = self.version(self._since_full()[0]).tables
            with replace(self, layouts=layouts).publish(
                number=latest.number
            ) as version:
                for table in latest.tables:
                    version.write(table, self.read(table))

    def _scan(
        self, version_names: Iterable[str], metadata: _TableMetadata
    ) -> DataFrame:
        paths = (
            escape_glob(f"{self.path}/{name}/{metadata.folder}")
            for name in version_names
        )
        return self.spark.read.schema(f"{metadata.schema}, _version BIGINT").parquet(
            *paths
        )

    def _committed_from_last(self) -> Iterator[str]:
        names = SharedPath(
            self.spark, f"{escape_glob(self.path)}/v*-*-*"
        ).names_from_last()
        return (
            name
            for name in names
            if SharedPath(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}").exists()
        )

    def _since_full(self) -> list[str]:
        names = []
        for name in self._committed_from_last():
            names.append(name)
            if _is_full_snapshot(name):
                return names[::-1]
        raise FileNotFoundError(f"No finished output in {self.path}")


def get_output_store(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    layouts: Mapping[str, TableLayout] | None = None,
) -> Store:
    """Return the store ``name`` under ``output_dir``, defaulting to a new shared scratch directory."""
    return Store(
        spark,
        f"{output_dir or new_scratch_path(spark, 'output')}/{name}",
        layouts or {},
    )


def _is_full_snapshot(version_name: str) -> bool:
    return version_name.split("-")[1] == FULL
