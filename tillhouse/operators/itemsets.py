"""Frequent itemset mining in the style of parallel FP-growth, using aggregated rows instead of FP-trees.

Items are encoded as frequency ranks, with 0 the most frequent. Each itemset is mined from the conditional pattern
base of its least frequent item: the more frequent items of every basket containing that item. Identical patterns
are aggregated, so the base for rank r has at most 2**r rows regardless of the item's support. Each task holds only
one pattern base at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the ``ranks`` and ``count`` of each itemset of size two or more found in at least ``min_count`` baskets.

    Each input row is one basket, with a ``ranks`` array of distinct small integers.
    """

    def mine_pattern_base(pattern_base: pa.Table) -> pa.Table:
        patterns = pattern_base["pattern"].combine_chunks()
        weights = pattern_base["count"].to_numpy()

        def extend_itemset(
            itemset: list[int], pattern_ids: np.ndarray, ranks: np.ndarray
        ) -> Iterator[dict]:
            counts = np.bincount(ranks, weights[pattern_ids])
            is_frequent = counts[ranks] >= min_count
            pattern_ids = pattern_ids[is_frequent]
            ranks = ranks[is_frequent]
            for rank in np.unique(ranks).tolist():
                yield {"ranks": [*itemset, rank], "count": int(counts[rank])}
                in_prefix = (ranks < rank) & np.isin(
                    pattern_ids, pattern_ids[ranks == rank]
                )
                yield from extend_itemset(
                    [*itemset, rank], pattern_ids[in_prefix], ranks[in_prefix]
                )

        suffix_rank = pattern_base["rank"][0].as_py()
        itemsets = extend_itemset(
            [suffix_rank],
            patterns.value_parent_indices().to_numpy(),
            patterns.flatten().to_numpy(),
        )
        return pa.Table.from_pylist(
            list(itemsets),
            pa.schema({"ranks": pa.list_(pa.int32()), "count": pa.int64()}),
        )

    return (
        baskets.select(F.sort_array("ranks").alias("ranks"))
        .select("ranks", F.posexplode("ranks").alias("place", "rank"))
        .filter("place > 0")
        .groupBy("rank", F.slice("ranks", 1, F.col("place")).alias("pattern"))
        .count()
        .groupBy("rank")
        .applyInArrow(mine_pattern_base, "ranks array<int>, count bigint")
    )
