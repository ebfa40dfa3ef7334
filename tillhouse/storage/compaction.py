"""Compact the many folders and small files that frequent loads produce, without changing any rows."""

from __future__ import annotations

import dataclasses
import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import functions as F

from tillhouse.operators.layout import ROWS_PER_TASK
from tillhouse.storage.warehouse import Table, Warehouse, Write, partition_of

MAX_FOLDERS = 32
TARGET_FILE_BYTES = 128 * 1024**2
_PARTITIONS_PER_COMMIT = 8


class PartitionFileStats(NamedTuple):
    """The count and total size in bytes of a partition's data files."""

    files: int
    size: int

    def files_needed(self, file_bytes: float) -> int:
        """Return the number of files of size ``file_bytes`` needed to store the partition."""
        return math.ceil(self.size / file_bytes)


def compact(
    warehouse: Warehouse, *tables: Table, max_folders: int = MAX_FOLDERS
) -> None:
    """Rewrite each partition, or unpartitioned table, that appends have spread over more than ``max_folders``."""
    for table in tables:
        counts = Counter(
            partition_of(folder) if table.partitioning else None
            for folder in warehouse.folders(table)
        )
        if fragmented := [
            partition for partition, count in counts.items() if count > max_folders
        ]:
            partitions = fragmented if table.partitioning else None
            warehouse.commit(
                Write(table, warehouse.read(table, partitions), partitions)
            )


def get_partition_file_stats(
    warehouse: Warehouse, table: Table, *, with_superseded: bool = False
) -> dict[str, PartitionFileStats]:
    """Return each partition's file count and size from a file listing, without opening the files."""
    folders = (
        [f"{warehouse.root}/{table.path}"]
        if with_superseded
        else warehouse.folders(table)
    )
    files_df = (
        warehouse.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders)
    )
    stats_df = files_df.groupBy(F.regexp_extract("path", "=([^/]*)/[^/]*$", 1)).agg(
        F.count("*"), F.sum("length")
    )
    return {
        partition: PartitionFileStats(*stats)
        for partition, *stats in sorted(stats_df.collect())
    }


def compact_small_files(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite each partition whose files average under half of ``target_bytes``, and return those partitions.

    Partitions are committed in batches, so an interrupted run keeps its progress and the next one resumes from there.
    Superseded files are freed where ``Warehouse.free_superseded`` allows it.
    """
    if not table.partitioning or target_bytes < 1:
        raise ValueError("Merging needs a partitioned table and a positive file size.")
    compacted: set[str] = set()
    # Compacted data compresses better, so the new files can still be too small. Each pass reduces the file count.
    while fragmented := _find_fragmented_partitions(warehouse, table, target_bytes):
        for start in range(0, len(fragmented), _PARTITIONS_PER_COMMIT):
            batch = fragmented[start : start + _PARTITIONS_PER_COMMIT]
            warehouse.commit(
                *(
                    _rewrite(warehouse, table, partition, num_files)
                    for partition, num_files in batch
                )
            )
        compacted.update(partition for partition, _ in fragmented)
    warehouse.free_superseded(table)
    return sorted(compacted)


def _find_fragmented_partitions(
    warehouse: Warehouse, table: Table, target_bytes: int
) -> list[tuple[str, int]]:
    """Return (partition, target file count) for each partition that has too many files."""
    return [
        (partition, stats.files_needed(target_bytes))
        for partition, stats in get_partition_file_stats(warehouse, table).items()
        if stats.files > stats.files_needed(target_bytes / 2)
    ]


def _rewrite(
    warehouse: Warehouse, table: Table, partition: str, num_files: int
) -> Write:
    """Build a write that range-partitions rows by the sort columns for data skipping, then by key to reduce skew.

    A full file has too many rows to sort in memory, so each task sorts and writes small ranges sequentially.
    """
    df = warehouse.read(table, [partition])
    num_ranges = num_files * max(1, math.ceil(df.count() / num_files / ROWS_PER_TASK))
    df = df.repartitionByRange(num_ranges, *table.sort, *(table.key or table.columns))
    df = df.sortWithinPartitions(*table.sort) if table.sort else df
    presorted_table = dataclasses.replace(
        table,
        sort=(),
        partitioning=dataclasses.replace(table.partitioning, only=partition),
    )
    return Write(presorted_table, df.coalesce(num_files), [partition])


def without_rebalance(table: Table) -> Table:
    """Return a copy of a partitioned table's definition that skips the shuffle: one file per task and partition."""
    return dataclasses.replace(
        table, partitioning=dataclasses.replace(table.partitioning, rebalance=False)
    )
