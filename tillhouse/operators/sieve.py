"""Exact semi and anti joins that use a Bloom filter to shuffle only candidate rows.

A bounded-size Bloom filter is built from the right side's join keys and broadcast. Rows it rejects cannot match and
skip the shuffle; the rest go through a regular join. A very large key set only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import conform_to_schema

# The Bloom filter has at most 2**20 64-bit words, and each key sets three bits in one word.
_WORD_BITS = 20


def split_by_candidate_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches of ``wanted`` and definite non-matches. Equal ``keys`` stay together."""
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*keys)
    word_index = F.expr(f"_digest & {2**_WORD_BITS - 1}")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {_WORD_BITS + 6 * i}) & 63))"
        for i in range(3)
    )
    bloom_filter = (
        conform_to_schema(wanted, {name: dtypes[name] for name in keys})
        .select(key_hash.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(F.expr(f"bit_or({mask_sql}) AS _bits"))
    )
    joined = rows.withColumn("_digest", key_hash).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    may_match = F.expr(f"(({mask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return joined.filter(may_match).select(*rows.columns), joined.filter(
        ~may_match
    ).select(*rows.columns)


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``keys`` occur in ``wanted``, which is scanned twice. Null keys never match."""
    candidates, _ = split_by_candidate_keys(rows, wanted, keys)
    return candidates.join(wanted, list(keys), "left_semi").select(*rows.columns)


def anti_join(rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no match in ``unwanted``, including rows with null keys. Both inputs are scanned twice."""
    candidates, unmatched = split_by_candidate_keys(rows, unwanted, keys)
    return unmatched.unionByName(candidates.join(unwanted, list(keys), "left_anti"))
