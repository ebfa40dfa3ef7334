"""Helpers for collecting Spark shuffle metrics and generating synthetic receipt lines."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import create_df, make_sales_row


@dataclass
class ShuffleMetrics:
    size: int = 0
    rows: int = 0
    stored_size: int = 0
    scanned_per_task: float = 0
    received_per_task: float = 0


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect shuffle, output and scan metrics for jobs started in the block. Metrics are populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.size += stage.shuffleWriteBytes()
        metrics.rows += stage.shuffleWriteRecords()
        metrics.stored_size += stage.outputBytes()
        metrics.scanned_per_task = max(
            metrics.scanned_per_task, stage.inputRecords() / max(1, stage.numTasks())
        )
        metrics.received_per_task = max(
            metrics.received_per_task,
            stage.shuffleReadRecords() / max(1, stage.numTasks()),
        )


def generate_receipt_lines(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate raw sales rows for one sheet, with eight lines per receipt and a modifier on every fourth line."""
    date_expr = f"date_add(DATE'2026-01-20', int(id DIV 8 * 8 * 14 DIV {num_rows}))"
    column_exprs = {
        "accounting_date": f"string({date_expr})",
        "receipt_number": "string(id DIV 8 + 1000)",
        "opened_at": f"concat({date_expr}, ' 12:', 10 + id DIV 8 % 50)",
        "closed_at": f"concat({date_expr}, ' 13:', 10 + id DIV 8 % 47)",
        "dish_name": "concat(if(id % 4 = 3, '- Соус ', 'Суп '), pmod(hash(id), 40))",
        "net_amount": "string(if(id % 1000 = 1, -100, 100 + pmod(hash(id), 40)))",
    }
    template_df = create_df(spark, [make_sales_row(0)])
    literal_columns = (
        F.lit(make_sales_row(0)[name]).cast(sql_type).alias(name)
        for name, sql_type in template_df.dtypes
    )
    df = spark.range(0, num_rows, 1, spark.sparkContext.defaultParallelism).select(
        "id", *literal_columns
    )
    return df.withColumns(
        {
            "source_row_number": F.col("id"),
            **{k: F.expr(v) for k, v in column_exprs.items()},
        }
    ).drop("id")
