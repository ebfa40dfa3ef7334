"""A directory of declared tables with atomic multi-table commits.

Overwriting files in place would leave a partially written table if a job failed. Instead, Spark writes every
change to a new folder, and a small JSON manifest then lists the folders that make up each table. A
change is visible only once its manifest exists, and nothing is ever overwritten. A warehouse supports a
single writer at a time, and a writer can delete only the folders that it wrote itself.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.rows import Schema, conform_to_schema, to_ddl, empty_dataframe
from tillhouse.storage.files import Folder
from tillhouse.storage.scans import read_in_splits
from tillhouse.storage.scratch import PARQUET_CODEC, create_scratch_folder

Manifest = dict[str, Any]


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from a table's columns. Values are calendar periods, so cardinality is low.

    ``rebalance`` shuffles rows into a few well-sized files while still splitting a large partition across
    tasks. It is unnecessary if the input is already grouped by partition. Set ``only`` when all rows are known to
    belong to one partition; they are then written directly to its folder in input order.
    """

    name: str
    value: Callable[[], Column]
    rebalance: bool = True
    only: str | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. ``stamp`` names an audit column populated with the write timestamp."""

    layer: str
    name: str
    description: str
    columns: Schema
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    sort: tuple[str, ...] = ()
    stamp: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            row[0] for row in df.select(self.partitioning.value()).distinct().collect()
        )

    def read_files(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """Read the given folders of the table, or return an empty DataFrame if there are none."""

        def load(reader: DataFrameReader) -> DataFrame:
            return (
                reader.format(self.format)
                .options(**self.options)
                .schema(to_ddl(self.columns))
                .load(folders)
            )

        if not folders:
            return empty_dataframe(spark, self.columns)
        return (
            read_in_splits(spark, load)
            if self.format == "parquet"
            else load(spark.read)
        )

    def write_files(self, df: DataFrame, location: str) -> None:
        """Write ``df`` to a new folder using the table's schema, partitioning and sort order."""
        if self.stamp and self.stamp not in df.columns:
            df = df.withColumn(self.stamp, F.current_timestamp())
        df = conform_to_schema(df, self.columns)
        partition_columns = []
        if self.partitioning and self.partitioning.only:
            location = f"{location}/{self.partitioning.name}={self.partitioning.only}"
        elif self.partitioning:
            partition_columns = [self.partitioning.name]
            df = df.withColumn(self.partitioning.name, self.partitioning.value())
            if self.partitioning.rebalance:
                df = df.hint("rebalance", *partition_columns)
        if self.sort:
            df = df.sortWithinPartitions(*partition_columns, *self.sort)
        codec = {"compression": PARQUET_CODEC} if self.format == "parquet" else {}
        df.write.format(self.format).options(**{**codec, **self.options}).partitionBy(
            *partition_columns
        ).save(location)


@dataclass(frozen=True)
class Write:
    """A pending table write. It replaces the partitions in ``supersedes``, or the whole table if that is None."""

    table: Table
    rows: DataFrame | None
    supersedes: Collection[str] | None


def replace(table: Table, df: DataFrame) -> Write:
    """Build a write that replaces the table's contents with ``df``."""
    return Write(table, df, None)


def append(table: Table, df: DataFrame) -> Write:
    """Build a write that appends ``df`` to the table."""
    return Write(table, df, ())


def replace_partitions(
    table: Table, df: DataFrame, partitions: Collection[str]
) -> Write:
    """Build a write that replaces only the given partitions. Those with no rows in ``df`` become empty."""
    return Write(
        table, df.filter(table.partitioning.value().isin(*partitions)), partitions
    )


def drop(table: Table, partitions: Collection[str] | None = None) -> Write:
    """Build a write that truncates the given partitions, or the whole table, without writing or deleting files."""
    return Write(table, None, partitions)


def partition_of(folder: str) -> str:
    """Extract the partition value from a folder path."""
    return folder.rpartition("=")[2]


def _is_in_partitions(folder: str, partitions: Collection[str]) -> bool:
    """Return whether the folder belongs to ``partitions``. A 'yyyy-MM' month also matches its daily partitions."""
    return partition_of(folder) in partitions or partition_of(folder)[:7] in partitions


class Warehouse:
    """A collection of tables stored under ``root``, or in a scratch folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )
        self._manifests = Folder(spark, f"{self.root}/manifests")
        self._written: set[str] = set()

    def tables(self) -> list[Table]:
        """Return the table definitions recorded in the manifest, with enough metadata to read them."""
        metadata_fields = ("description", "columns", "format", "options")
        entries = sorted(self._load()["tables"].items())
        return [
            Table(*path.split("/"), **{name: entry[name] for name in metadata_fields})
            for path, entry in entries
        ]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.path in self._load()["tables"]

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the table's current data folders, optionally filtered by partition."""
        entry = self._load()["tables"].get(table.path)
        if entry is None:
            raise FileNotFoundError(
                f"The warehouse {self.root} has no table {table.path}."
            )
        matching_folders = (
            name
            for name in entry["folders"]
            if partitions is None or _is_in_partitions(name, partitions)
        )
        return [f"{self.root}/{name}" for name in matching_folders]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, unaffected by later commits. Partitions are pruned before file listing."""
        return table.read_files(self.spark, self.folders(table, partitions))

    def read_or_empty(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table doesn't exist, as on a job's first run."""
        return (
            self.read(table, partitions)
            if self.has(table)
            else table.read_files(self.spark, [])
        )

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view named ``<layer>_<name>``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(
                f"{table.layer}_{table.name.removeprefix(table.layer + '_')}"
            )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job committed atomically with its data."""
        return self._load()["marks"].get(name, default)

    def commit(
        self, *writes: Write, marks: Mapping[str, Any] | None = None
    ) -> list[list[str]]:
        """Run the writes concurrently, commit them atomically with ``marks``, and return each write's folders."""
        manifest = self._load()
        with ThreadPoolExecutor(max_workers=len(writes) or 1) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), write)
                for write in writes
            ]
        tables = dict(manifest["tables"])
        for write, future in zip(writes, futures):
            table = write.table
            existing_folders = (
                tables[table.path]["folders"]
                if table.path in tables and write.supersedes is not None
                else []
            )
            retained_folders = [
                name
                for name in existing_folders
                if not _is_in_partitions(name, write.supersedes)
            ]
            tables[table.path] = {
                "description": table.description,
                "columns": dict(table.columns),
                "format": table.format,
                "options": dict(table.options),
                "folders": retained_folders + future.result(),
            }
        self._save(
            {
                **manifest,
                "tables": tables,
                "marks": {**manifest["marks"], **(marks or {})},
            }
        )
        return [
            [f"{self.root}/{name}" for name in future.result()] for future in futures
        ]

    @contextmanager
    def draft(self) -> Iterator[Warehouse]:
        """Open a transaction whose staged commits are published atomically, and only if the block succeeds."""
        transaction = _InMemoryManifestWarehouse(self)
        yield transaction
        self._save(transaction._load())
        self._written |= transaction._written

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or failed writes, for a retention job to delete while no job is running."""
        unused = []
        for path, entry in self._load()["tables"].items():
            for write_folder in self._children(path):
                if any(
                    name.startswith(f"{write_folder}/") for name in entry["folders"]
                ):
                    unused += [
                        name
                        for name in self._children(write_folder)
                        if name not in entry["folders"]
                    ]
                elif write_folder not in entry["folders"]:
                    unused.append(write_folder)
        return [f"{self.root}/{name}" for name in unused]

    def free_superseded(self, table: Table) -> None:
        """Delete the table's folders that this instance wrote and the manifest no longer references.

        This invalidates DataFrames that read those folders. Other runs' folders are kept; see ``unused_folders``.
        """
        referenced_folders = {
            name
            for entry in self._load()["tables"].values()
            for name in entry["folders"]
        }
        for name in sorted(self._written - referenced_folders):
            if name.startswith(f"{table.path}/"):
                Folder(self.spark, f"{self.root}/{name}").remove()
                self._written.remove(name)

    def _children(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.root}/{folder}").names()
        ]

    def _write(self, write: Write) -> list[str]:
        if write.rows is None:
            return []
        folder = f"{write.table.path}/{uuid.uuid4().hex}"
        write.table.write_files(write.rows, f"{self.root}/{folder}")
        written_folders = (
            self._children(folder) if write.table.partitioning else [folder]
        )
        self._written.update(written_folders)
        return written_folders

    def _load(self) -> Manifest:
        # Versions are consecutive, so exponential search finds the latest without listing a stream's many commits.
        upper_bound = 1
        while self._manifests.holds(f"{upper_bound}.json"):
            upper_bound *= 2
        latest = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._manifests.holds(f"{n + 1}.json"),
        )
        if not latest:
            return {"version": 0, "tables": {}, "marks": {}}
        return json.loads(self._manifests.read_text(f"{latest}.json"))

    def _save(self, manifest: Manifest) -> None:
        version = manifest["version"] + 1
        text = json.dumps(
            {**manifest, "version": version}, indent=1, ensure_ascii=False
        )
        self._manifests.create_text(f"{version}.json", text)


class _InMemoryManifestWarehouse(Warehouse):
    """A warehouse that keeps its manifest in memory."""

    def __init__(self, base: Warehouse) -> None:
        super().__init__(base.spark, base.root)
        self._manifest = base._load()

    def _load(self) -> Manifest:
        return self._manifest

    def _save(self, manifest: Manifest) -> None:
        self._manifest = manifest
