"""Exact co-occurrence counts for frequent item pairs, avoiding pair explosion on very large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.layout import allow_skew_split
from tillhouse.storage.scratch import materialize

# One bit per basket in a 64-bit mask, excluding the sign bit.
_MAX_BITMASK_BASKETS = 63
_TILE_SIZE = 256


def _get_frequent_items(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return items in at least ``min_count`` baskets, with their ``count`` and a ``mask`` of their ranked baskets."""
    mask = F.expr("coalesce(bit_or(shiftleft(1L, size_rank)), 0) AS mask")
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("count"), mask)
        .filter(F.col("count") >= min_count)
    )


def _rank_largest_baskets(basket_items: DataFrame) -> DataFrame:
    """Add a zero-based ``size_rank``, largest basket first; null outside the top ``_MAX_BITMASK_BASKETS``."""
    basket_sizes = (
        basket_items.groupBy("basket").count().orderBy(F.desc("count"), "basket")
    )
    largest_ids = F.lit(
        [row.basket for row in basket_sizes.take(_MAX_BITMASK_BASKETS)]
    ).cast(f"array<{dict(basket_items.dtypes)['basket']}>")
    position = F.array_position(largest_ids, F.col("basket")).cast("int")
    return basket_items.withColumn("size_rank", F.when(position > 0, position - 1))


def _count_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """For each item pair, sum the ``weight`` of the baskets that contain both items.

    Baskets are split into chunks of about 256 items, and each pair of chunks forms one tile. Tiles of large
    baskets are repartitioned across the cluster; single-chunk baskets skip that shuffle.
    """
    chunk_counts = (
        basket_items.groupBy("basket")
        .agg(F.ceil(F.count("*") / _TILE_SIZE).alias("chunks"))
        .filter("chunks > 1")
    )
    chunks = materialize(
        basket_items.join(allow_skew_split(chunk_counts), "basket", "left")
        .fillna({"chunks": 1})
        .groupBy(
            "basket",
            "weight",
            "chunks",
            F.expr("pmod(xxhash64(item), chunks) AS chunk"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    left_chunks = chunks.filter("chunks > 1").withColumn(
        "partner", F.explode(F.expr("sequence(0, chunks - 1)"))
    )
    right_chunks = left_chunks.selectExpr(
        "basket", "partner AS chunk", "chunk AS partner", "items AS others"
    )
    tiles = (
        left_chunks.join(right_chunks, ["basket", "chunk", "partner"])
        .select("weight", "items", "others")
        .repartition(basket_items.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        tiles.unionByName(
            chunks.filter("chunks = 1").selectExpr("weight", "items", "items AS others")
        )
        .withColumn("item_a", F.explode("items"))
        .withColumn("item_b", F.explode("others"))
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("weight"))
    )


def frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return all pairs (``item_a`` < ``item_b``) that occur in at least ``min_count`` baskets.

    The result includes ``pair_count``, ``count_a`` and ``count_b``. ``basket_items`` must contain distinct
    (``basket``, ``item``) rows and is scanned several times.

    Membership in the largest baskets is stored as a bitmask per item, so a pair's count in those baskets is
    the bit count of the ANDed masks. These baskets must still generate candidate pairs that occur nowhere
    else. However, a frequent pair always occurs outside the ``min_count - 1`` largest baskets of either item,
    so each item is pruned from those during candidate generation. A basket containing the whole menu then
    generates no candidates but is still counted exactly.
    """
    ranked = _rank_largest_baskets(basket_items)
    frequent_items = materialize(_get_frequent_items(ranked, min_count))
    larger_basket_count = F.expr("bit_count(mask & (shiftleft(1L, size_rank) - 1))")
    candidate_items = (
        ranked.join(frequent_items, "item")
        .filter(F.isnull("size_rank") | (larger_basket_count >= min_count - 1))
        .selectExpr("basket", "item", "if(size_rank IS NULL, 1, 0) AS weight")
    )
    pairs = _count_basket_pairs(candidate_items)
    for side in "ab":
        pairs = pairs.join(
            frequent_items.toDF(*(f"{name}_{side}" for name in frequent_items.columns)),
            f"item_{side}",
        )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "weight + bit_count(mask_a & mask_b) AS pair_count",
        "count_a",
        "count_b",
    ).filter(F.col("pair_count") >= min_count)
