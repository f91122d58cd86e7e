"""A catalog of Parquet tables with atomic multi-table commits.

A job writes its data to new directories, then commits one small manifest listing the directories
of every table. Readers use the latest manifest, so they never see partial writes, and a job that
fails before committing has no effect. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from itertools import islice
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillmark.files import Folder
from tillmark.operators.sieve import prefilter_by_keys
from tillmark.operators.skew import lookup
from tillmark.schemas import STORED_TABLES
from tillmark.session import map_concurrently
from tillmark.sources.tables import BATCH, Append, Change, Replace, Rewrite, Table


class ConflictError(RuntimeError):
    """A concurrent job modified the same table first. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class _ManifestState:
    """The contents of one manifest."""

    version: int = 0
    source: str | None = None
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> _ManifestState:
        manifest = json.loads(text)
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return cls(**manifest | {"tables": tables})

    def changed_since(self, previous: _ManifestState) -> set[str]:
        """Return the names of tables and notes that changed since the ``previous`` state."""
        previous_entries = previous.tables | previous.notes
        return {
            name
            for name, entry in (self.tables | self.notes).items()
            if entry != previous_entries.get(name)
        }


CommitListener = Callable[["Warehouse", set[str]], None]

# Maps each session to the warehouse path behind its temp views and the callback to refresh them.
_commit_listeners: WeakKeyDictionary[SparkSession, tuple[str, CommitListener]] = (
    WeakKeyDictionary()
)


class Warehouse:
    """A snapshot of the tables under ``path``, taken on open and updated by its own commits.

    Tables not yet written here fall back to the warehouse at ``source`` or, if there is none, to
    ``path/<name>.parquet`` with their declared schema. Any directory of Parquet tables can
    therefore act as a warehouse, and jobs can be tested against it without modifying it.

    Concurrent jobs that add to the same table each write their own part, named ``<table>/<job>``.
    """

    def __init__(self, spark: SparkSession, path: str, source: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self._state = self._newest_state()
        self._opened: dict[str, tuple[Table, DataFrame]] = {}
        source = source or self._state.source
        has_external_source = (
            source and Folder(spark, str(source)).path != self.folder.path
        )
        self._source = Warehouse(spark, source) if has_external_source else None

    @property
    def version(self) -> int:
        return self._state.version

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata recorded with commits, such as streaming progress."""
        return self._state.notes

    def note_on(self, name: str) -> Any:
        """Return the metadata stored with a table, if any."""
        table = self._find(name)
        return table and table.note

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table. Its file listing is cached, so every read sees the same snapshot."""
        table, scan_df = self._open(name)
        return table.visible(scan_df)

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self[name] if name in self else None

    def or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if it is missing."""
        return (
            self[name] if name in self else Table.declared(name).rows_in(self.spark, {})
        )

    def near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that may contain keys from ``keys_df``, ahead of a join."""
        if name not in self:
            return self.or_empty(name)
        table, scan_df = self._open(name)
        return table.near(scan_df, keys_df)

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join a table on all columns of ``keys_df``, which is evaluated more than once."""
        keys_df = keys_df.dropna()
        candidates_df = prefilter_by_keys(
            self.near(name, keys_df), keys_df, keys_df.columns
        )
        return lookup(
            candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
        ).select(*candidates_df.columns)

    def in_matching_buckets(self, *names: str) -> bool:
        """Return whether the tables can be joined on their bucket key without a shuffle."""
        bucket_counts = {
            table and table.layout.clustered and table.buckets
            for table in map(self._find, names)
        }
        return len(bucket_counts) == 1 and all(bucket_counts)

    def pin(self, names: Iterable[str]) -> None:
        """Cache the tables' file listings now, so files added later are ignored."""
        for name in names:
            self.get(name)

    def reopened(self) -> Warehouse:
        """Return a new instance at the latest version, including commits from other jobs."""
        return Warehouse(
            self.spark, self.folder.path, self._source and self._source.folder.path
        )

    def completed(self, names: Iterable[str]) -> Warehouse:
        """Return a copy for reading, with empty tables for any of ``names`` that are missing."""
        snapshot = copy(self)
        missing_tables = {
            name: Table.declared(name) for name in names if name not in self
        }
        snapshot._state = replace(
            self._state, tables=missing_tables | self._state.tables
        )
        snapshot._opened = dict(self._opened)
        return snapshot

    def names(self) -> list[str]:
        """List all readable tables, including those in the source warehouse."""
        committed_names = {name.partition("/")[0] for name in self._written()}
        return sorted(
            name for name in {*committed_names, *STORED_TABLES} if name in self
        )

    def register_views(self, listener: CommitListener | None = None) -> None:
        """Register each table as a temp view of the same name.

        Views are refreshed whenever this session commits to the warehouse. ``listener`` is called
        immediately and after each such commit, with the warehouse and the changed table names.
        """

        def refresh_views(warehouse: Warehouse, changed_tables: set[str]) -> None:
            for name in changed_tables:
                warehouse[name].createOrReplaceTempView(name)
            if listener:
                listener(warehouse, changed_tables)

        refresh_views(self, set(self.names()))
        _commit_listeners[self.spark] = self.folder.path, refresh_views

    def grown_since(self, derived_table: str) -> set[str] | None:
        """Return the upstream tables with appends that ``derived_table`` has not yet processed.

        Returns None if a full rebuild is required: either no upstream offsets are recorded, or an
        upstream table had a non-append change.
        """
        processed_offsets = (
            self._find(derived_table).follows if derived_table in self else {}
        )
        current_offsets = {
            name: _get_table_offset(self._find(name)) for name in processed_offsets
        }
        if not processed_offsets or any(
            current_offsets[name][0] != edition
            for name, (edition, _) in processed_offsets.items()
        ):
            return None
        return {
            name
            for name in processed_offsets
            if current_offsets[name] != processed_offsets[name]
        }

    def appended_since(self, derived_table: str) -> dict[str, DataFrame] | None:
        """Return each upstream table's unprocessed rows, or None if a full rebuild is required."""
        if self.grown_since(derived_table) is None:
            return None
        appended_dfs = {}
        for name, (_, processed_count) in self._find(derived_table).follows.items():
            if table := self._find(name) or (
                name in STORED_TABLES and Table.declared(name)
            ):
                new_batches = dict(islice(table.folders.items(), processed_count, None))
                appended_dfs[name] = table.rows_in(self.spark, new_batches)
        return appended_dfs

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace table ``name`` with ``df`` and return the committed table."""
        self.commit({name: Replace(df)})
        return self[name]

    def rewrite(self, names: Iterable[str]) -> None:
        """Compact each table into a single batch, using the currently configured bucket count."""
        parts = [part for name in names for part in self._parts(name) or [name]]
        self.commit(
            {name: Rewrite(self[name], self._find(name).bucket_by) for name in parts}
        )

    def put_in_buckets(self, names: Iterable[str]) -> None:
        """Rewrite any of the given tables that declare a bucket key but are not yet bucketed."""
        tables = filter(None, map(self._find, names))
        if unbucketed := [
            table.name
            for table in tables
            if table.layout.bucket_by and not table.buckets
        ]:
            self.rewrite(unbucketed)

    def commit(
        self, changes: Mapping[str, Change], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically apply all ``changes`` and record ``notes``.

        Uses optimistic concurrency control: jobs that modify different tables can commit in
        parallel. Raises ``ConflictError`` if another job changed the same tables or notes first.
        """
        written_tables = map_concurrently(
            self.spark, lambda item: self._write(*item), changes.items()
        )
        tables = dict(zip(changes, written_tables, strict=True))
        notes = dict(notes or {})
        for name, change in changes.items():
            table = tables[name]
            if not isinstance(change, Append | Rewrite):
                table = replace(table, follows={}, note=None)
            offsets = {
                upstream: _get_table_offset(
                    tables.get(upstream) or self._find(upstream)
                )
                for upstream in change.follows
            }
            note = table.note if change.note is None else change.note
            tables[name] = replace(table, follows=offsets or table.follows, note=note)

        base = self._state
        source = self._source and self._source.folder.path
        while True:
            state = _ManifestState(
                base.version + 1, source, base.tables | tables, base.notes | notes
            )
            try:
                self.folder.create_text(
                    _get_manifest_path(state.version), json.dumps(asdict(state))
                )
                break
            except FileExistsError:
                latest = self._newest_state()
            conflicts = latest.changed_since(base) & {*tables, *notes}
            if conflicts or latest.version == base.version:
                raise ConflictError(
                    f"could not commit to {self.folder.path}; changed: {conflicts}"
                )
            base = latest
        self._adopt(state)

    def _adopt(self, state: _ManifestState) -> None:
        changed_parts = state.changed_since(self._state) & state.tables.keys()
        changed_tables = {name.partition("/")[0] for name in changed_parts}
        self._opened = {
            name: self._opened[name]
            for name in self._opened.keys() - changed_tables - changed_parts
        }
        self._state = state
        watched_path, listener = _commit_listeners.get(self.spark, (None, None))
        if watched_path == self.folder.path:
            listener(self, changed_tables)

    def _newest_state(self) -> _ManifestState:
        """Load the latest manifest.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, stride = 0, 1
        while stride:
            if self.folder.holds(_get_manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return (
            _ManifestState.parse(self.folder.read_text(_get_manifest_path(version)))
            if version
            else _ManifestState()
        )

    def _written(self) -> dict[str, Table]:
        return (self._source._written() if self._source else {}) | self._state.tables

    def _parts(self, name: str) -> dict[str, Table]:
        return {
            part: table
            for part, table in self._written().items()
            if part.startswith(f"{name}/")
        }

    def _find(self, name: str) -> Table | None:
        if table := self._written().get(name):
            return table
        if parts := list(self._parts(name).values()):
            return replace(
                parts[0],
                folders={path: None for part in parts for path in part.folders},
            )
        if self._source:
            return self._source._find(name)
        if name in STORED_TABLES and self.folder.holds(f"{name}.parquet"):
            return Table.declared(name, f"{self.folder.path}/{name}.parquet")
        return None

    def _open(self, name: str) -> tuple[Table, DataFrame]:
        if name not in self._opened:
            table = self._find(name)
            if table is None:
                raise KeyError(f"no table {name!r} in {self.folder.path}")
            self._opened.setdefault(name, (table, table.scan(self.spark)))
        return self._opened[name]

    def _write(self, name: str, change: Change) -> Table:
        batch_dir = f"{BATCH}=v{self.version + 1:08d}-{uuid4().hex[:12]}"
        table = self._find(name) or Table(name, {})
        return table.after(change, f"{self.folder.path}/{name}/{batch_dir}")


def _get_table_offset(table: Table | None) -> list:
    return [table.edition, len(table.folders)] if table else [None, 0]


def _get_manifest_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
