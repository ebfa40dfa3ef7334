"""Data quality checks for the manually maintained plan sheet."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import TOTAL_TYPE, coalesce_zero, total
from tillhouse.model.plan import REVISION_ORDER, cast_plan, get_valid_rows
from tillhouse.operators.ordered import row_block, running_totals
from tillhouse.sources.tables import PLAN_CHANNELS, read_raw_plan


def build_revision_history(raw_plan: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each day's plan. A version is valid from its load time until the next one's."""
    revision_window = Window.partitionBy("accounting_date").orderBy(*REVISION_ORDER)
    change = F.col("planned_total_amount") - F.lag("planned_total_amount").over(
        revision_window
    )
    return (
        get_valid_rows(raw_plan)
        .select(
            "accounting_date",
            F.row_number().over(revision_window).alias("revision"),
            "source_row_number",
            "planned_total_amount",
            change.cast(TOTAL_TYPE).alias("total_change"),
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(revision_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def plan_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every version of each day's plan with its validity interval."""
    return build_revision_history(read_raw_plan(spark, source_dir))


def check_totals(
    raw_plan: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Check each day's total against its channel sum, and each totals row against the days since the previous one."""
    is_label = F.expr(
        "coalesce(trim(accounting_date) <> '' AND accounting_date NOT RLIKE '[0-9]', false)"
    )
    rows = cast_plan(raw_plan.withColumn("is_totals", is_label)).filter(
        "is_totals OR accounting_date IS NOT NULL"
    )
    rows = rows.select(
        "source_row_number",
        F.col("is_totals").cast("int").alias("totals"),
        F.col("planned_total_amount").alias("stated_total"),
        sum(coalesce_zero(channel) for channel in PLAN_CHANNELS).alias("channel_sum"),
    )
    sectioned = running_totals(
        rows,
        [],
        row_block("source_row_number"),
        ["source_row_number"],
        {"totals": "totals"},
    )
    sectioned = sectioned.withColumn("section", F.expr("running_totals - totals"))
    day_sums = (
        sectioned.filter("totals = 0")
        .groupBy("section")
        .agg(total("stated_total").alias("day_sum"))
    )
    return (
        sectioned.join(day_sums, "section", "left")
        .select(
            "source_row_number",
            F.expr("if(totals = 1, 'totals', 'day') AS row_kind"),
            "stated_total",
            coalesce_zero(F.expr("if(totals = 1, day_sum, channel_sum)")).alias(
                "computed_total"
            ),
        )
        .withColumn(
            "difference", F.expr("stated_total - computed_total").cast(TOTAL_TYPE)
        )
        .withColumn(
            "is_consistent",
            F.coalesce(F.abs("difference") <= F.lit(tolerance), F.lit(False)),
        )
    )


def plan_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the plan sheet's channels sum to each day's total and its days sum to each totals row."""
    return check_totals(read_raw_plan(spark, source_dir))
