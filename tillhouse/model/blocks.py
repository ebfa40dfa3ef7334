"""Partitioning by block: a range of consecutive sheet rows that are shuffled together.

Adjacent rows share their sheet, receipt, date and times. Co-locating them improves compression several times over, both
in the shuffle and in the output files, and lets a receipt's lines be aggregated within their partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.layout import ROWS_PER_TASK, prevent_filter_pushdown

_MIN_TASKS = 8
_BLOCK_ID_EXPR = "xxhash64(source_sheet, shiftright(source_row_number, 10))"


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks for a row count, keeping task size constant with at least one task per core."""
    return max(
        _MIN_TASKS,
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / ROWS_PER_TASK),
    )


def _aggregate_in_blocks(
    rows: DataFrame, source: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by block and apply ``aggregate`` to merge duplicates within each partition.

    The sheet rows of ``source`` are counted first to keep task size constant as the input grows. A block can exceed that
    size only through duplicates, so oversized blocks are pre-aggregated before repartitioning to avoid hot keys.
    """
    block_sizes = source.groupBy(F.expr(_BLOCK_ID_EXPR).alias("block")).count()
    oversized_blocks_expr = F.collect_list(
        F.when(F.col("count") > ROWS_PER_TASK, F.col("block"))
    )
    row_count, oversized_blocks = block_sizes.agg(
        F.coalesce(F.sum("count"), F.lit(0)), oversized_blocks_expr
    ).first()
    num_partitions = task_count(rows.sparkSession, row_count)
    rows = rows.select(F.expr(_BLOCK_ID_EXPR).alias("block"), "*")
    if oversized_blocks:
        is_oversized = F.col("block").isin(oversized_blocks)
        rows = rows.filter(~is_oversized).unionByName(
            aggregate(rows.filter(is_oversized))
        )
    return prevent_filter_pushdown(aggregate(rows.repartition(num_partitions, "block")))


def deduplicate_in_blocks(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Deduplicate ``rows``, adding and partitioning by ``block``. Each row must derive from a row of ``source``."""
    return _aggregate_in_blocks(rows, source, lambda df: df.distinct())


def sum_in_blocks(rows: DataFrame, source: DataFrame, weight: str) -> DataFrame:
    """Like ``deduplicate_in_blocks``, but sum the ``weight`` column across rows that match on all other columns."""

    def sum_weights(df: DataFrame) -> DataFrame:
        return df.groupBy(*(name for name in df.columns if name != weight)).agg(
            F.sum(weight).alias(weight)
        )

    return _aggregate_in_blocks(rows, source, sum_weights)
