"""Helpers for tuning the physical plan. None of them changes the data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of wide rows a task can hash and sort within a few hundred megabytes of memory.
ROWS_PER_TASK = 400_000
_MAX_PARTITIONS = 2**24


def prevent_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown past this point while still allowing column pruning.

    Pushdown can hurt in two ways. It inlines an expensive expression, such as record parsing, into every
    predicate that references it. It also makes plan branches differ, which prevents scan and shuffle reuse.
    Spark does not push filters past a nondeterministic predicate, so this adds one that is always true.
    """
    return rows.filter(F.expr("spark_partition_id() >= 0"))


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    The JVM does not JIT-compile methods over 8,000 bytes, a limit reached when casting all columns after joins.
    Codegen never spans a coalesce, and coalescing to more partitions than the input has merges nothing.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def ensure_parallelism(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition an input with too few partitions to use the cluster, ahead of expensive per-row work.

    Inputs that already have enough partitions are returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return prevent_filter_pushdown(rows.repartition(parallelism, *keys))


def allow_skew_split(rows: DataFrame) -> DataFrame:
    """Rebalance the small input or small result of a join so that AQE can split skewed partitions.

    AQE splits a skewed partition only if both join sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregation on the join keys, before or after the join,
    would otherwise prevent the split.
    """
    return rows.hint("rebalance")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is kept, so losing an executor only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
