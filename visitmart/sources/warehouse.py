"""A directory of Parquet tables with atomic commits.

Spark's overwrite mode deletes a table's data before writing, and its append mode is not idempotent
on retry. Data is therefore always staged in a new subdirectory and becomes visible only when a
versioned JSON manifest in ``_commits`` lists it. A single commit can update several tables and
record the load ID. A job that fails before committing leaves the tables unchanged.

A warehouse supports one writer process and any number of readers. This module never deletes data:
``superseded_folders`` lists the directories that a retention job may remove.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from visitmart.sources.files import Folder
from visitmart.sources.scratch import ZSTD_WRITE_OPTIONS, new_scratch_path
from visitmart.sources.updates import with_update_metadata, merge_updates

# Compact a keyed table on the next upsert once it has this many data directories.
COMPACT_AFTER = 32

_COMMIT_LOCK = threading.RLock()


class LoadId(NamedTuple):
    """Idempotency key for a table write. Batch numbers increase monotonically."""

    name: str
    batch: int = 0


class TableSnapshot(NamedTuple):
    """A table's schema and data directories (relative to the root, oldest first).

    ``loads`` maps each load name to its last applied batch. ``highest_key`` is the maximum
    surrogate key, if known without scanning the data. ``update_key`` is set for tables that
    support upserts.
    """

    table: str
    folders: list[str]
    schema: dict
    loads: dict[str, int]
    highest_key: int | None = None
    update_key: Sequence[str] = ()


class Warehouse:
    """The tables stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, commits_dir: str = "_commits"
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/{commits_dir}")
        self._publication = LoadId(commits_dir)
        self._tables: dict[str, TableSnapshot] = {}
        self._version = 0
        names = (name.removesuffix(".json") for name in self._commits.names())
        self._catch_up(max((int(name) for name in names if name.isdigit()), default=0))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def tables(self) -> dict[str, TableSnapshot]:
        """Return the latest snapshot of each table."""
        self._catch_up(self._version)
        return dict(self._tables)

    def has_applied(self, table: str, load: LoadId | None) -> bool:
        """Return whether ``load`` has been applied since the table was last (re)created."""
        snapshot = self.tables().get(table)
        return bool(
            snapshot and load and snapshot.loads.get(load.name, -1) >= load.batch
        )

    def read(
        self, table: str, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table's latest snapshot. Later commits do not affect the returned DataFrame.

        ``prefilter`` filters the stored rows before a keyed table's updates are merged. If it
        keeps any version of a key, it must also keep the latest version.
        """
        snapshot = self.tables().get(table)
        if snapshot is None:
            raise LookupError(f"No table {table} in {self.root}")
        df = self.scan(snapshot)
        if prefilter:
            df = prefilter(df).select(*df.columns)
        if snapshot.update_key:
            return merge_updates(
                df, snapshot.update_key, overlapping=len(snapshot.folders) > 1
            )
        return df

    def scan(self, stored: TableSnapshot) -> DataFrame:
        """Read a snapshot's data files, whether committed or not."""
        schema = StructType.fromJson(stored.schema)
        if not stored.folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        paths = (f"{self.root}/{folder}" for folder in stored.folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, table: str, df: DataFrame) -> TableSnapshot:
        """Stage data for a table without committing it."""
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.options(**ZSTD_WRITE_OPTIONS).parquet(f"{self.root}/{folder}")
        return TableSnapshot(table, [folder], df.schema.jsonValue(), loads={})

    def commit(
        self,
        replace: Sequence[TableSnapshot] = (),
        append: Sequence[TableSnapshot] = (),
        load: LoadId | None = None,
    ) -> None:
        """Atomically commit staged data, unless ``load`` has already been applied.

        Replacing a table without a load ID recreates it and resets its load history.
        """
        with _COMMIT_LOCK:
            tables = self.tables()
            changed = [
                *replace,
                *(
                    _append_snapshot(tables.get(staged.table), staged)
                    for staged in append
                ),
            ]
            if any(self.has_applied(snapshot.table, load) for snapshot in changed):
                return
            for snapshot in changed:
                if load:
                    applied_loads = tables.get(snapshot.table, snapshot).loads
                    snapshot = snapshot._replace(
                        loads=applied_loads | {load.name: load.batch}
                    )
                tables[snapshot.table] = snapshot
            manifest = json.dumps([snapshot._asdict() for snapshot in tables.values()])
            self._commits.add_text(_commit_filename(self._version + 1), manifest)
            self._tables, self._version = tables, self._version + 1

    def create(
        self,
        table: str,
        schema: StructType | str,
        replace: bool = False,
        key: Sequence[str] = (),
    ) -> None:
        """Create an empty table, with ``key`` as its upsert key if given.

        An existing table is left unchanged unless ``replace`` is true.
        """
        if replace or table not in self.tables():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            empty = TableSnapshot(
                table, [], schema.jsonValue(), loads={}, highest_key=0, update_key=key
            )
            if key:
                empty = empty._replace(
                    schema=with_update_metadata(self.scan(empty), 0).schema.jsonValue()
                )
            self.commit(replace=[empty])

    def replace(
        self,
        table: str,
        df: DataFrame,
        load: LoadId | None = None,
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``key`` is an optional upsert key."""
        if not self.has_applied(table, load):
            staged = self.write(table, with_update_metadata(df, 0) if key else df)
            self.commit(replace=[staged._replace(update_key=key)], load=load)
        return self.read(table)

    def append(self, table: str, df: DataFrame, load: LoadId | None = None) -> None:
        """Append ``df`` to the table, creating it if needed. Existing files are not modified."""
        if not self.has_applied(table, load):
            self.commit(append=[self.write(table, df)], load=load)

    def upsert(self, table: str, changes: DataFrame, load: LoadId) -> None:
        """Insert, update or delete rows in a keyed table. Expects one change per key.

        Only the changes are written until the table reaches the compaction threshold.
        """
        snapshot = self.tables()[table]
        if not snapshot.update_key:
            raise ValueError(f"{table} has no key to update it by")
        updates = with_update_metadata(changes, len(snapshot.folders))
        if len(snapshot.folders) < COMPACT_AFTER:
            self.append(table, updates, load)
        else:
            compacted = merge_updates(
                self.scan(snapshot).unionByName(updates), snapshot.update_key
            )
            self.replace(table, compacted, load, snapshot.update_key)

    def draft(self, run_id: str) -> Warehouse:
        """Return the draft warehouse for a run. The same ``run_id`` reopens the same draft."""
        return Warehouse(self.spark, self.root, f"_drafts/run-{quote(run_id, safe='')}")

    def publish(self, draft: Warehouse) -> None:
        """Atomically replace tables with their draft versions, without copying data.

        Publishing is idempotent, so a retry cannot roll back subsequent loads.
        """
        tables, load = draft.tables(), draft._publication
        if not any(self.has_applied(name, load) for name in tables):
            loads = {load.name: load.batch}
            self.commit(
                replace=[snapshot._replace(loads=loads) for snapshot in tables.values()]
            )

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """Read each table and return its ``table_name`` and ``row_count``."""
        zero_counts = self.spark.range(1).select(explode(lit(list(tables))), lit(0))
        row_markers = (self.read(name).select(lit(name), lit(1)) for name in tables)
        df = reduce(DataFrame.union, row_markers, zero_counts).toDF(
            "table_name", "rows"
        )
        return df.groupBy("table_name").agg(F.sum("rows").alias("row_count"))

    def register_views(self, prefix: str = "") -> None:
        """Register the latest snapshot of each table as a temporary view for ``spark.sql``."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(prefix + name)

    def superseded_folders(self) -> list[str]:
        """List data directories no published table uses, including those of unfinished runs."""
        referenced = {
            folder for snapshot in self.tables().values() for folder in snapshot.folders
        }
        tables = [
            name for name in Folder(self.spark, self.root).names() if name[0] != "_"
        ]
        return sorted(
            f"{self.root}/{table}/{name}"
            for table in tables
            for name in Folder(self.spark, f"{self.root}/{table}").names()
            if re.fullmatch("[0-9a-f]{32}", name)
            and f"{table}/{name}" not in referenced
        )

    def _catch_up(self, version: int) -> None:
        with _COMMIT_LOCK:
            while self._commits.has(_commit_filename(version + 1)):
                version += 1
            if version > self._version:
                entries = json.loads(self._commits.read_text(_commit_filename(version)))
                self._tables = {
                    entry["table"]: TableSnapshot(**entry) for entry in entries
                }
                self._version = version


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _append_snapshot(
    current: TableSnapshot | None, staged: TableSnapshot
) -> TableSnapshot:
    if current is None:
        return staged
    expected, actual = (
        StructType.fromJson(snapshot.schema).simpleString()
        for snapshot in (current, staged)
    )
    if actual != expected:
        raise ValueError(
            f"Cannot append {actual} to {staged.table}, which is {expected}"
        )
    return current._replace(
        folders=current.folders + staged.folders, highest_key=staged.highest_key
    )
