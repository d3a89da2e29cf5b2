"""Atomic commits across multiple Parquet tables.

Plain Parquet has no transactions, but jobs must update stock, log and alerts atomically and must survive a
restart. Every write therefore goes to a new directory, and a small JSON manifest, renamed into place last, lists
the directories that make up each table. Readers see either the old snapshot or the new one. A failed job leaves
only unreferenced directories; nothing is ever overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.types import StructType

from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.operators.joins import filter_new_rows
from tillhouse.operators.ranking import top_per_key
from tillhouse.session import run_in_parallel, make_unique_path
from tillhouse.sources import layouts
from tillhouse.sources.files import StorageDirectory
from tillhouse.sources.layouts import (
    HashBucketLayout,
    MonthPartitionLayout,
    Layout,
    parse_layout,
)

VERSIONS_DIR = "_versions"
# Number of upsert patches that triggers compaction, which keeps reads cheap.
MAX_PATCHES = 16
# Number of appended parts per tier that triggers compaction. Without it, a stream would leave thousands of parts.
MERGED_PARTS = 32


class SchemaMismatchError(ValueError):
    """Raised when a change doesn't match its table's schema. Nothing is published."""


@dataclass(frozen=True)
class ParquetPart:
    """A reference to existing Parquet directories. Publishing it copies no data unless a layout requires a rewrite."""

    paths: tuple[str, ...]
    schema: StructType

    @classmethod
    def combined(cls, parts: Sequence[ParquetPart]) -> ParquetPart:
        """Combine parts that share a schema into a single part."""
        return cls(
            tuple(path for part in parts for path in part.paths), parts[0].schema
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*self.paths)

    def narrowed(self, columns: Sequence[str]) -> ParquetPart:
        """Return a part over the same files, projected to ``columns``."""
        return ParquetPart(
            self.paths, StructType([self.schema[name] for name in columns])
        )


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows, keeping its layout unless a new one is given."""

    table: str
    rows: DataFrame | ParquetPart
    layout: Layout | None = None


@dataclass(frozen=True)
class Append:
    """Append rows to the table. ``layout`` applies only if the table doesn't have one yet."""

    table: str
    rows: DataFrame | ParquetPart
    layout: Layout | None = None


@dataclass(frozen=True)
class Upsert:
    """Update or insert rows, which must be unique by key. Only these rows are written (merge-on-read)."""

    table: str
    rows: DataFrame | ParquetPart
    key: Sequence[str]

    @property
    def layout(self) -> Layout:
        return HashBucketLayout(self.key[0])


@dataclass(frozen=True)
class Drop:
    """Drop the table from the new version if it exists. Its data files are not deleted."""

    table: str


Change = Replace | Append | Upsert | Drop


def _apply_upsert(base_df: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    join_condition = [
        col(f"base.{name}").eqNullSafe(col(f"patch.{name}")) for name in key
    ]
    unchanged_df = base_df.alias("base").join(
        rows.alias("patch"), join_condition, "left_anti"
    )
    return unchanged_df.unionByName(rows.select(*base_df.columns))


def _validate_schema(change: Replace | Append | Upsert, schema: StructType) -> None:
    """Raise if a column changes type, or if any change other than ``Replace`` adds or removes columns."""
    old, new = (
        {field.name: field.dataType.simpleString() for field in s}
        for s in (schema, change.rows.schema)
    )
    columns = (
        old.keys() & new.keys()
        if isinstance(change, Replace)
        else old.keys() | new.keys()
    )
    mismatches = [
        f"{name} is {new.get(name)}, not {old.get(name)}"
        for name in columns
        if old.get(name) != new.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"the rows don't fit the table {change.table}: {'; '.join(sorted(mismatches))}"
        )


def _get_base_paths(entry: dict) -> list[str]:
    return [
        *entry["parts"],
        *chain.from_iterable(chain.from_iterable(entry["appended"])),
    ]


class Store:
    """A snapshot of the tables published in a directory, as of when this instance was opened or last published."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = StorageDirectory(spark, path)
        self.path = self._folder.path
        self._versions = StorageDirectory(spark, f"{self.path}/{VERSIONS_DIR}")
        manifest_files = self._versions.names("[0-9]*.json")
        manifest = (
            json.loads(self._versions.read_text(manifest_files[-1]))
            if manifest_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.marks: dict = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @classmethod
    def for_job(cls, spark: SparkSession, output_dir: str | None, job: str) -> Store:
        """Open the store in ``output_dir``, defaulting to a new store in the shared directory."""
        return cls(spark, output_dir or make_unique_path(spark, job))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def is_whole(self, table: str) -> bool:
        """Return whether the table had a full load (``Replace``). Otherwise it holds only incrementally added rows."""
        return table in self and self._tables[table]["whole"]

    def changed_in(self, table: str) -> int:
        """Return the version that last modified the table, or 0 if it is missing. Used to find stale derived tables."""
        return self._tables[table]["changed_in"] if table in self else 0

    def read(self, table: str) -> DataFrame:
        return self._read(self._entry(table))

    __getitem__ = read

    def read_for(self, table: str, batch: DataFrame) -> DataFrame:
        """Read the table, pruning buckets that can't contain any key in ``batch``."""
        entry = self._entry(table)
        layout = parse_layout(entry["layout"])
        if not isinstance(layout, HashBucketLayout) or layout.key not in batch.columns:
            return self._read(entry)
        return self._read(
            entry,
            set(
                layout.folders_for(
                    batch, [*_get_base_paths(entry), *chain(*entry["patches"])]
                )
            ),
        )

    def read_between(
        self, table: str, time_col: str, start: datetime, end: datetime
    ) -> DataFrame:
        """Read the table, pruning month partitions in which ``time_col`` can't be in ``[start, end)``."""
        entry = self._entry(table)
        layout = parse_layout(entry["layout"])
        if not isinstance(layout, MonthPartitionLayout) or layout.time != time_col:
            return self._read(entry)
        # An upsert may move a row to another month, so patches are never pruned.
        return self._read(
            entry,
            {
                *layout.folders_between(start, end, _get_base_paths(entry)),
                *chain(*entry["patches"]),
            },
        )

    def preview(
        self, change: Append | Upsert, batch: DataFrame | None = None
    ) -> DataFrame:
        """Return the table with ``change`` applied but not published, pruning buckets for ``batch`` if given."""
        rows = (
            change.rows.read(self.spark)
            if isinstance(change.rows, ParquetPart)
            else change.rows
        )
        if change.table not in self:
            return rows
        base_df = (
            self.read(change.table)
            if batch is None
            else self.read_for(change.table, batch)
        )
        return (
            _apply_upsert(base_df, rows, change.key)
            if isinstance(change, Upsert)
            else base_df.unionByName(rows)
        )

    def unseen(self, rows: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key isn't in ``table`` yet, for idempotent appends."""
        return (
            filter_new_rows(rows, self.read_for(table, rows.select(*key)), key)
            if table in self
            else rows
        )

    def write(self, table: str, rows: DataFrame) -> ParquetPart:
        """Stage rows for later steps of the job. They are not visible to other readers until published."""
        path = self._new_path(table)
        rows.write.parquet(path)
        return ParquetPart((path,), rows.schema)

    def written(self, change: Replace | Append | Upsert) -> Replace | Append | Upsert:
        """Return the change with its rows staged as Parquet, so that they can be read without recomputation."""
        return (
            change
            if isinstance(change.rows, ParquetPart)
            else replace(change, rows=self.write(change.table, change.rows))
        )

    def write_split(
        self, table: str, rows: DataFrame, *conditions: Column
    ) -> list[ParquetPart]:
        """Stage rows in a single pass into one part per condition, plus a final part for unmatched rows.

        Each row is assigned to the first condition it matches.
        """
        directory = StorageDirectory(self.spark, self._new_path(table))
        cases = [
            when(condition, i) for i, condition in enumerate([*conditions, lit(True)])
        ]
        rows.withColumn("side", coalesce(*cases)).write.parquet(
            directory.path, partitionBy="side"
        )
        return [
            ParquetPart((directory.make(f"side={i}"),), rows.schema)
            for i in range(len(cases))
        ]

    def start_over(self) -> None:
        """Reset the tables and marks for the next version. Readers see the current snapshot until the next publish."""
        self.marks, self._tables = {}, {}

    def publish(self, *changes: Change, **marks) -> None:
        """Commit all changes atomically. Changes to the same table are applied in order.

        ``marks`` are small JSON metadata values saved in the same commit, such as a stream's progress.
        """

        def apply_changes(table: str) -> tuple[str, dict | None]:
            table_changes = [change for change in changes if change.table == table]
            return table, reduce(self._apply, table_changes, self._tables.get(table))

        entries = dict(
            run_in_parallel(
                self.spark,
                apply_changes,
                dict.fromkeys(change.table for change in changes),
            )
        )
        manifest = {
            "version": self.version + 1,
            "marks": {**self.marks, **marks},
            "tables": {
                table: entry
                for table, entry in {**self._tables, **entries}.items()
                if entry
            },
        }
        self._versions.create_text(
            f"{manifest['version']:010d}.json", json.dumps(manifest)
        )
        self.version, self.marks, self._tables = (
            manifest["version"],
            manifest["marks"],
            manifest["tables"],
        )

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise KeyError(f"{self.path} has no table {table}; it has {self.tables}")
        return self._tables[table]

    def _new_path(self, table: str) -> str:
        return f"{self.path}/{table}/{uuid.uuid4().hex}"

    def _apply(self, current_entry: dict | None, change: Change) -> dict | None:
        """Stage one change and return the table's updated manifest entry, or None if it is dropped."""
        if isinstance(change, Drop):
            return None
        if current_entry:
            _validate_schema(change, StructType.fromJson(current_entry["schema"]))
        part = self.written(change).rows
        new_layout = change.layout and asdict(change.layout)
        old_layout = current_entry and current_entry["layout"]
        if current_entry is None or isinstance(change, Replace):
            entry = {
                "schema": part.schema.jsonValue(),
                "layout": new_layout or old_layout,
                "whole": isinstance(change, Replace),
            }
            entry.update(
                parts=self._arranged(change.table, part, entry, is_all=True),
                appended=[],
                patches=[],
            )
        elif isinstance(change, Append):
            entry = {**current_entry, "layout": old_layout or new_layout}
            entry["appended"] = self._add_part(
                change.table, entry, entry["appended"], part
            )
        else:
            entry = self._add_patch(
                change.table,
                {
                    **current_entry,
                    "layout": old_layout or new_layout,
                    "key": list(change.key),
                },
                part,
            )
        return {**entry, "changed_in": self.version + 1}

    def _arranged(
        self, table: str, part: ParquetPart, entry: dict, is_all: bool = False
    ) -> list[str]:
        """Rewrite ``part`` in the table's layout if needed and return its paths.

        A part no larger than one bucket is left as is, unless it is an entire month-partitioned table.
        """
        layout = parse_layout(entry["layout"])
        size = layout and self._folder.size_of(part.paths)
        if not size or (
            size <= layouts.BUCKET_BYTES
            and not (is_all and isinstance(layout, MonthPartitionLayout))
        ):
            return list(part.paths)
        directory = StorageDirectory(self.spark, self._new_path(table))
        layout.write(part.read(self.spark), directory.path, size)
        return [f"{directory.path}/{name}" for name in directory.names("*=*")]

    def _add_part(
        self, table: str, entry: dict, tiers: list[list[list[str]]], part: ParquetPart
    ) -> list[list[list[str]]]:
        """Add ``part`` to the first tier of appended parts. A full tier is compacted into the next."""
        first_tier, *higher_tiers = tiers or [[]]
        if len(first_tier) + 1 < MERGED_PARTS:
            return [[*first_tier, self._arranged(table, part, entry)], *higher_tiers]
        compacted = self.write(
            table,
            ParquetPart((*chain(*first_tier), *part.paths), part.schema).read(
                self.spark
            ),
        )
        return [[], *self._add_part(table, entry, higher_tiers, compacted)]

    def _add_patch(self, table: str, entry: dict, part: ParquetPart) -> dict:
        """Add an upsert patch, compacting once there are ``MAX_PATCHES``.

        Patches are compacted into the base data only if they total at least half its size, otherwise with each other.
        """
        patches = [*entry["patches"], self._arranged(table, part, entry)]
        if len(patches) < MAX_PATCHES:
            return {**entry, "patches": patches}
        sizes = [self._folder.size_of(paths) for paths in patches]
        if 2 * sum(sizes) >= self._folder.size_of(_get_base_paths(entry)):
            compacted = self.write(table, self._read({**entry, "patches": patches}))
            return {
                **entry,
                "parts": self._arranged(table, compacted, entry, is_all=True),
                "appended": [],
                "patches": [],
            }
        start_index = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])), -2
        )
        compacted = self.write(table, self._newest_rows(entry, patches[start_index:]))
        return {
            **entry,
            "patches": [
                *patches[:start_index],
                self._arranged(table, compacted, entry),
            ],
        }

    def _newest_rows(self, entry: dict, patches: Sequence[Sequence[str]]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        patch_dfs = [
            ParquetPart(tuple(paths), schema).read(self.spark) for paths in patches
        ]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        combined_df = union_all(
            df.withColumn("_patch", lit(i)) for i, df in enumerate(patch_dfs)
        )
        return top_per_key(
            combined_df, entry["key"], 1, [desc("_patch")], "_age"
        ).select(*schema.names)

    def _read(self, entry: dict, only: Collection[str] | None = None) -> DataFrame:
        path_groups = [_get_base_paths(entry), *entry["patches"]]
        base_paths, *patches = (
            [path for path in paths if only is None or path in only]
            for paths in path_groups
        )
        base_df = ParquetPart(
            tuple(base_paths), StructType.fromJson(entry["schema"])
        ).read(self.spark)
        if not any(patches):
            return base_df
        return _apply_upsert(
            base_df, self._newest_rows(entry, list(filter(None, patches))), entry["key"]
        )
