"""Menu reports: best sellers, ABC classification and modifier attach rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import pack_key
from tillhouse.functions.measures import safe_divide, total
from tillhouse.model.inputs import read_fact_lines
from tillhouse.operators.ordered import forward_fill, magnitude_block, running_totals
from tillhouse.operators.rows import top_per_key
from tillhouse.storage.scratch import materialize

NO_PARENT = "none"


def best_sellers(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` dishes by sales per month and category, with their share of category sales."""
    group_keys = ["accounting_month", "category_name"]
    dish_sales = materialize(
        lines.filter("dish_id IS NOT NULL")
        .groupBy(*group_keys, "dish_id", "dish_name")
        .agg(
            total("net_amount").alias("net_amount"), total("dish_qty").alias("dish_qty")
        )
    )
    category_sales = dish_sales.groupBy(group_keys).agg(
        F.sum("net_amount").alias("category_amount")
    )
    share = safe_divide("net_amount", "category_amount").alias("category_share")
    return (
        top_per_key(dish_sales, group_keys, [F.desc("net_amount"), "dish_id"], count)
        .join(category_sales, group_keys)
        .select(
            *group_keys,
            "position",
            "dish_id",
            "dish_name",
            "net_amount",
            "dish_qty",
            share,
        )
    )


def top_dishes_per_category(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Report the best-selling dishes per category and month."""
    lines = read_fact_lines(
        spark,
        source_dir,
        "dish_id",
        "dish_name",
        "category_name",
        "dish_qty",
        "net_amount",
    )
    return best_sellers(lines, count)


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each restaurant's dishes by sales and classify each by the cumulative share of higher-ranked dishes."""
    dish_sales = materialize(
        lines.filter("dish_id IS NOT NULL")
        .groupBy("restaurant", "dish_id")
        .agg(total("net_amount").alias("net_amount"))
        .filter("net_amount > 0")
    )
    ranked = running_totals(
        dish_sales,
        ["restaurant"],
        magnitude_block("-net_amount"),
        [F.desc("net_amount"), "dish_id"],
        {"amount": "net_amount", "dishes": F.lit(1)},
    ).withColumns(
        {
            name: F.col(name).cast("decimal(30,4)")
            for name in ("running_amount", "total_amount")
        }
    )
    return ranked.select(
        *dish_sales.columns,
        F.col("running_dishes").alias("position"),
        safe_divide("running_amount", "total_amount").alias("cumulative_share"),
        F.expr(
            f"""CASE WHEN (running_amount - net_amount) * 100 < total_amount * {a_percent} THEN 'A'
                     WHEN (running_amount - net_amount) * 100 < total_amount * {b_percent} THEN 'B'
                     ELSE 'C' END AS abc_class"""
        ),
    )


def menu_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each restaurant's dishes as A, B or C by their share of sales."""
    return abc_classes(read_fact_lines(spark, source_dir, "dish_id", "net_amount"))


def attach_modifiers(lines: DataFrame) -> DataFrame:
    """Compute attach rates per modifier and parent dish (the preceding dish on the same receipt, sheet and date)."""
    version_keys = ["receipt_id", "source_sheet", "accounting_date"]
    sold_lines = lines.filter(
        "dish_qty > 0 AND coalesce(dish_id, modifier_id) IS NOT NULL"
    )
    line_items = sold_lines.withColumn("receipt_id", pack_key("receipt_id")).selectExpr(
        *version_keys,
        "source_row_number",
        "modifier_id",
        "CASE WHEN modifier_id IS NOT NULL THEN net_amount END AS net_amount",
        "CASE WHEN dish_id IS NOT NULL THEN struct(dish_id, source_row_number) END AS parent",
    )
    modifier_stats = (
        forward_fill(line_items, version_keys, "source_row_number", "parent")
        .filter("modifier_id IS NOT NULL")
        .groupBy(
            F.coalesce("parent.dish_id", F.lit(NO_PARENT)).alias("dish_id"),
            "modifier_id",
        )
        .agg(
            F.count("*").alias("modifier_lines"),
            total("net_amount").alias("modifier_amount"),
            F.count_distinct("source_sheet", "parent.source_row_number").alias(
                "parent_lines"
            ),
        )
    )
    dish_line_counts = sold_lines.groupBy("dish_id").count()
    return (
        modifier_stats.join(dish_line_counts, "dish_id", "left")
        .withColumn("attach_rate", safe_divide("parent_lines", "count"))
        .drop("count")
    )


def modifier_attachment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the modifiers ordered with each dish and the share of the dish's lines that include them."""
    return attach_modifiers(
        read_fact_lines(
            spark, source_dir, "dish_id", "modifier_id", "dish_qty", "net_amount"
        )
    )
