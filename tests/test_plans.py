"""Test the physical plan properties that determine job cost at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from tests.samples import create_df, make_sales_row
from tillhouse.jobs import JOBS
from tillhouse.model.star import fact_lines
from tillhouse.operators.layout import allow_skew_split


def explain(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def create_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set("spark.sql." + name.replace("_", "."), value)
    return session


@pytest.mark.parametrize(
    "job",
    [
        "line_type_summary",
        "reconcile_layers",
        "receipt_number_gaps",
        "receipt_number_reuse",
        "implied_discounts",
        "modifier_attachment",
        "sales_cube",
    ],
)
def test_plan_branches_share_one_raw_table_scan(spark, small_source, job):
    plan = explain(
        JOBS[job](
            create_session(
                spark, adaptive_enabled=False, autoBroadcastJoinThreshold=-1
            ),
            small_source,
        )
    )
    assert plan.count("raw_receipt_lines.parquet") == 1
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    "job",
    [
        "line_type_summary",
        "year_over_year_sales",
        "rolling_restaurant_sales",
        "daily_sales_anomalies",
    ],
)
def test_aggregate_reports_use_no_joins(spark, small_source, job):
    assert "Join" not in explain(JOBS[job](spark, small_source))


def test_skewed_receipt_is_distributed_across_partitions(spark):
    session = create_session(
        spark, adaptive_enabled=False, autoBroadcastJoinThreshold=-1
    )
    raw_df = create_df(session, [make_sales_row(0)]).withColumn(
        "source_row_number", F.explode(F.expr("sequence(1L, 40000L)"))
    )
    partition_sizes = [
        row[1]
        for row in fact_lines(raw_df).groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 12_000


def test_hot_key_is_split_in_a_join_with_an_aggregate(spark):
    session = create_session(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_advisoryPartitionSizeInBytes="10k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
    )
    skewed_df = session.range(100_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 20 = 0, id, 0)")
    )
    joined_df = skewed_df.join(
        allow_skew_split(skewed_df.groupBy("key").count()), "key", "left"
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in explain(joined_df)
