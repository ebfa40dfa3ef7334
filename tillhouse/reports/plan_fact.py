"""Plan vs. actual reports that extend the daily mart: by channel, by restaurant and month to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.cells import AMOUNT_OR_NULL
from tillhouse.functions.dates import year_month
from tillhouse.functions.keys import extract_restaurant
from tillhouse.functions.measures import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    total,
    sum_where,
)
from tillhouse.model.inputs import (
    read_fact_sums,
    read_mart,
    read_plan_fact,
    read_receipts,
)
from tillhouse.model.mart import actual_sales, compare_with_plan
from tillhouse.model.plan import get_valid_rows, get_latest_rows
from tillhouse.model.star import fact_lines
from tillhouse.operators.layout import prevent_filter_pushdown
from tillhouse.operators.ordered import magnitude_block, running_totals
from tillhouse.operators.rows import latest_per_key
from tillhouse.sources.landing import (
    PLAN_FILES,
    SALES_FILES,
    accepted_records,
    validate_landing_records,
)
from tillhouse.sources.tables import (
    PLAN_CHANNELS,
    PLAN_TARGETS,
    SALES_RECORD_COLUMNS,
    read_channels,
    read_landing_files,
    read_raw_plan,
)
from tillhouse.storage.catalog import CSV_OPTIONS
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Table, Warehouse, replace

UNMAPPED = "unmapped"
# Maps each channel with average targets in the plan to the group suffix of its target columns.
CHANNEL_GROUPS = {
    "restaurant": "restaurant",
    "delivery": "delivery",
    "banquet_own": "banquet",
    "banquet_cb": "banquet",
}

ACTUALS_EXPORT = Table(
    "exports",
    "actuals_in_plan_layout",
    "Actual sales per day and channel with monthly totals, laid out like the plan sheet.",
    {
        "period": "string",
        "row_kind": "string",
        **dict.fromkeys(("total_amount", *PLAN_CHANNELS, UNMAPPED), TOTAL_TYPE),
    },
    format="csv",
    options=CSV_OPTIONS,
)


def with_channel(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the ``plan_channel`` of each row's order type. Spark auto-broadcasts the lookup based on its file size."""
    channel_lookup = channels.filter("order_type_name <> ''")
    return df.join(channel_lookup, "order_type_name", "left").fillna(
        UNMAPPED, "plan_channel"
    )


def compare_channels(
    lines: DataFrame, plan_fact: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compare plan and actuals per date and channel; order types missing from the lookup go to 'unmapped'."""
    keys = ("accounting_date", "plan_channel")
    actual = actual_sales(with_channel(lines, channels), *keys)
    return compare_with_plan(actual, plan_fact, *keys, planned="planned_amount")


def channel_plan_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report planned vs. actual sales for each date and sales channel."""
    fact_sums = read_fact_sums(spark, source_dir, "order_type_name")
    return compare_channels(
        fact_sums, read_plan_fact(spark, source_dir), read_channels(spark, source_dir)
    )


def find_unmapped_order_types(fact_sums: DataFrame, channels: DataFrame) -> DataFrame:
    """Return sales per unmapped order type, suggesting a channel if a case-insensitive match is unambiguous."""
    sales = fact_sums.groupBy("order_type_name").agg(
        F.sum("line_count").alias("line_count"),
        total("net_amount").alias("net_amount"),
        F.max("accounting_date").alias("last_date"),
    )
    suggestions = channels.groupBy(F.upper("order_type_name").alias("spelling")).agg(
        F.expr(
            "CASE WHEN min(plan_channel) = max(plan_channel) THEN min(plan_channel) END AS suggested_channel"
        )
    )
    return (
        sales.join(
            channels.filter("order_type_name <> ''"), "order_type_name", "left_anti"
        )
        .join(suggestions, F.expr("upper(order_type_name) = spelling"), "left")
        .drop("spelling")
    )


def unmapped_order_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order types that map to no plan channel, so the lookup's maintainer can add them."""
    fact_sums = read_fact_sums(spark, source_dir, "order_type_name")
    return find_unmapped_order_types(fact_sums, read_channels(spark, source_dir))


def compare_restaurants(sales_records: DataFrame, plan_records: DataFrame) -> DataFrame:
    """Compare each restaurant's daily sales with its own plan and add its ``completion_rank`` for that date."""
    keys = ("restaurant", "accounting_date")
    # Landing records can share a row number without being duplicates, so distinguish them by a full-record hash.
    hashed_records = sales_records.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct(*SALES_RECORD_COLUMNS)), 256))
    )
    actual = actual_sales(fact_lines(hashed_records, "digest", "net_amount"), *keys)
    valid_plans = get_valid_rows(plan_records).withColumn(
        "restaurant", extract_restaurant("file_name")
    )
    latest_plan = latest_per_key(
        valid_plans, keys, ["source_row_number", "planned_total_amount"]
    )
    comparison = materialize(compare_with_plan(actual, latest_plan, *keys))
    rate = F.col("plan_completion_rate")
    ranked = running_totals(
        comparison,
        ["accounting_date"],
        magnitude_block("coalesce(plan_completion_rate, 0)"),
        [rate],
        {"rated": rate.isNotNull().cast("int")},
    )
    rank = F.when(rate.isNotNull(), F.expr("total_rated - running_rated + 1"))
    return ranked.select(*comparison.columns, rank.alias("completion_rank"))


def restaurant_plan_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report and rank each restaurant's daily sales vs. its own plan, reading directly from its landing files."""
    files = read_landing_files(spark, source_dir)
    sales, plan = (
        accepted_records(validate_landing_records(files, kind), kind)
        for kind in (SALES_FILES, PLAN_FILES)
    )
    return compare_restaurants(materialize(sales), prevent_filter_pushdown(plan))


def month_to_date(mart: DataFrame) -> DataFrame:
    """Compute month-to-date plan and actuals per mart date, and the sales still needed to meet the monthly plan."""
    month_window = Window.partitionBy(F.trunc("accounting_date", "month"))
    mtd_window = month_window.orderBy("accounting_date")
    shortfall = F.greatest(F.col("month_plan") - coalesce_zero("mtd_fact"), F.lit(0))
    return (
        mart.select(
            "accounting_date",
            F.sum("planned_total_amount")
            .over(mtd_window)
            .cast(TOTAL_TYPE)
            .alias("mtd_plan"),
            F.sum("fact_amount").over(mtd_window).cast(TOTAL_TYPE).alias("mtd_fact"),
            F.sum("planned_total_amount")
            .over(month_window)
            .cast(TOTAL_TYPE)
            .alias("month_plan"),
        )
        .withColumn("mtd_completion_rate", safe_divide("mtd_fact", "mtd_plan"))
        .withColumn(
            "remaining_amount",
            F.when(F.col("month_plan").isNotNull(), shortfall).cast(TOTAL_TYPE),
        )
        .withColumn(
            "required_per_day",
            safe_divide(
                "remaining_amount",
                F.datediff(F.last_day("accounting_date"), "accounting_date"),
            ),
        )
    )


def month_to_date_plan_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report progress towards each month's plan and the daily sales still needed to meet it."""
    return month_to_date(read_mart(spark, source_dir))


def _target(measure: str) -> Column:
    """Return the planned average ``measure`` for the row's channel group, or null if the sheet has no such column."""
    target_columns = {
        group: f"avg_{measure}_{group}" for group in CHANNEL_GROUPS.values()
    }
    return F.coalesce(
        *(
            F.when(
                F.col("channel_group") == group, AMOUNT_OR_NULL.value_or_null(column)
            )
            for group, column in target_columns.items()
            if column in PLAN_TARGETS
        )
    )


def compare_averages(
    receipts: DataFrame, raw_plan: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compare average amounts per receipt and per guest with the plan's targets, by date and channel group."""
    group_map = F.map_from_arrays(
        F.lit(list(CHANNEL_GROUPS)), F.lit(list(CHANNEL_GROUPS.values()))
    )
    has_guests = F.col("guest_qty") > 0
    avg_per_guest = safe_divide(
        sum_where(has_guests, "total_net_amount"), sum_where(has_guests, "guest_qty")
    )
    averages = (
        with_channel(receipts, channels)
        .withColumn("channel_group", group_map[F.col("plan_channel")])
        .filter("channel_group IS NOT NULL")
        .groupBy("accounting_date", "channel_group")
        .agg(
            F.count("*").alias("receipt_count"),
            safe_divide(F.sum("total_net_amount"), F.count("*")).alias("avg_check"),
            avg_per_guest.alias("avg_per_guest"),
        )
    )
    return averages.join(get_latest_rows(raw_plan), "accounting_date", "left").select(
        *averages.columns,
        _target("check").alias("target_check"),
        _target("guest").alias("target_per_guest"),
    )


def average_check_vs_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the average amount per receipt and per guest vs. the plan's targets."""
    receipts = read_receipts(
        spark, source_dir, "order_type_id", "order_type_name", "guest_qty", "net_amount"
    )
    return compare_averages(
        receipts, read_raw_plan(spark, source_dir), read_channels(spark, source_dir)
    )


def pivot_by_channel(lines: DataFrame, channels: DataFrame) -> DataFrame:
    """Pivot sales to one column per channel, with one row per day and a totals row after each month."""
    channel = F.col("plan_channel")
    daily_sales = (
        with_channel(lines, channels)
        .groupBy("accounting_date", channel)
        .agg(total("net_amount").alias("amount"))
    )
    return (
        daily_sales.withColumn("month", year_month("accounting_date"))
        .groupingSets(
            [["month", "accounting_date"], ["month"]], "month", "accounting_date"
        )
        .agg(
            F.expr("coalesce(CAST(accounting_date AS string), month) AS period"),
            F.expr("if(accounting_date IS NULL, 'totals', 'day') AS row_kind"),
            total("amount").alias("total_amount"),
            *(
                sum_where(channel == name, "amount").alias(name)
                for name in PLAN_CHANNELS
            ),
            sum_where(~channel.isin(*PLAN_CHANNELS), "amount").alias(UNMAPPED),
        )
        .orderBy("month", F.asc_nulls_last("accounting_date"))
        .drop("month", "accounting_date")
    )


def actuals_in_plan_layout(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export actual sales as CSV in the wide layout of the plan sheet, for the plan's maintainers."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact_sums = read_fact_sums(spark, source_dir, "order_type_name")
    warehouse.commit(
        replace(
            ACTUALS_EXPORT,
            pivot_by_channel(fact_sums, read_channels(spark, source_dir)),
        )
    )
    return warehouse.read(ACTUALS_EXPORT)
