"""Market basket analysis of dishes ordered together. A basket is the set of dishes sold on one receipt."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.model.inputs import read_fact_lines
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.storage.scratch import materialize


def _select_basket_items(lines: DataFrame) -> DataFrame:
    return lines.filter("dish_id IS NOT NULL AND dish_qty > 0").selectExpr(
        "receipt_id AS basket", "dish_id AS item"
    )


def _build_baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (``basket``, ``item``) rows from the fact lines, and the number of baskets."""
    basket_items = materialize(_select_basket_items(lines).distinct())
    return basket_items, basket_items.select("basket").distinct().count()


def pair_affinity(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for dish pairs that co-occur in at least ``min_baskets`` baskets."""
    basket_items, basket_count = _build_baskets(lines)
    return (
        frequent_pairs(basket_items, min_baskets)
        .withColumnsRenamed({"item_a": "dish_a", "item_b": "dish_b"})
        .withColumns(
            {
                "confidence_a_to_b": safe_divide("pair_count", "count_a"),
                "confidence_b_to_a": safe_divide("pair_count", "count_b"),
                "lift": safe_divide("pair_count", "count_a")
                * safe_divide(F.lit(basket_count), "count_b"),
            }
        )
    )


def dish_pair_affinity(
    spark: SparkSession, source_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Report pairs of dishes that are ordered together, with confidence and lift."""
    return pair_affinity(
        read_fact_lines(spark, source_dir, "dish_id", "dish_qty"), min_baskets
    )


def frequent_sets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more dishes that meet both the ``min_baskets`` and ``min_support`` thresholds.

    Infrequent dishes are pruned before items are aggregated into baskets. This bounds the size of every basket,
    including the standing receipt's, to the mean basket size divided by ``min_support``.
    """
    # Materialize without repartitioning or deduplicating, so baskets are counted and aggregated map-side first.
    basket_items = materialize(_select_basket_items(lines))
    basket_count = basket_items.select("basket").distinct().count()
    threshold = max(min_baskets, math.ceil(basket_count * min_support))
    frequent_items = (
        basket_items.distinct()
        .groupBy("item")
        .count()
        .filter(F.col("count") >= threshold)
    )
    rank_expr = "row_number() OVER (ORDER BY count DESC, item) - 1 AS rank"
    item_ranks = F.broadcast(materialize(frequent_items.selectExpr("item", rank_expr)))
    baskets = (
        basket_items.join(item_ranks, "item")
        .groupBy("basket")
        .agg(F.collect_set("rank").alias("ranks"))
    )
    return (
        frequent_itemsets(baskets, threshold)
        .withColumn("rank", F.explode("ranks"))
        .join(item_ranks, "rank")
        .groupBy("ranks", "count")
        .agg(F.collect_list("item").alias("items"))
        .select(
            F.array_join(F.sort_array("items"), "|").alias("dish_ids"),
            F.size("items").alias("set_size"),
            F.col("count").alias("basket_count"),
            safe_divide("count", F.lit(basket_count)).alias("support"),
        )
    )


def frequent_dish_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sets of two or more dishes that are often ordered together, as candidates for set menus."""
    return frequent_sets(read_fact_lines(spark, source_dir, "dish_id", "dish_qty"))
