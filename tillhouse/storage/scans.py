"""Parquet scans with a bounded input split size, regardless of table size.

A sales row takes about a dozen bytes on disk and several hundred in memory. A task that sorts, hashes or buffers one
of Spark's default 128 MB splits would need gigabytes of memory and spill to disk.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

SPLIT_BYTES = 16 * 1024**2


def read_in_splits(
    spark: SparkSession, load: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read with ``load``, limiting each task to about ``SPLIT_BYTES`` of input. Row groups are never split."""
    df = load(spark.read)
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    if (
        size_bytes <= SPLIT_BYTES
        or size_bytes <= SPLIT_BYTES * df.rdd.getNumPartitions()
    ):
        return df
    # Split size is a session-level setting, so scan in a new session to leave the caller's config unchanged.
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    bytes_per_core = math.ceil(size_bytes / spark.sparkContext.defaultParallelism)
    scan_session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(SPLIT_BYTES, bytes_per_core)
    )
    scan_session.conf.set("spark.sql.files.openCostInBytes", SPLIT_BYTES // 32)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    # A union inherits the session of its left side, so the result stays in the caller's session.
    return df.limit(0).union(load(scan_session.read))
