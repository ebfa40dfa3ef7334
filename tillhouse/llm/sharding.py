"""Size-balanced sharding using histogram sort (Kalé and Krishnan, ICPP 1993).

Sampling only estimates the split points of a sorted corpus and is inaccurate when a few texts are very large. This
module instead counts the exact bytes below each candidate boundary, using only keys and sizes. Each pass probes the
key intervals that still contain a split point until every split is within tolerance. The documents are then shuffled
once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.frames import (
    store,
    task_count,
    unnest_input_columns,
    nest_input_columns,
)

_KEY_BYTES = 16
_PROBES_PER_CUT = 16
_MAX_RANGES = 50_000


class _KeyInterval(NamedTuple):
    """A histogram bin whose smallest and largest observed keys are ``low`` and ``high``."""

    low: bytes
    high: bytes
    size: int
    rows: int

    def holds_one_text(self) -> bool:
        """Return whether all rows in the interval have the same text hash."""
        return self.low[: _KEY_BYTES // 2] == self.high[: _KEY_BYTES // 2]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    range_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (contiguous 0-based index in the shard).

    Rows are ordered by text hash, then ``doc_id`` hash, giving a deterministic pseudo-random order in which duplicate
    texts are adjacent. Each shard boundary is within ``tolerance`` (a fraction of the shard size) of its ideal offset,
    or else at the nearest boundary between two texts. A group of duplicate texts is split only if its total size
    exceeds the largest document and balancing requires it.

    Each shard is further partitioned into ranges of about ``range_bytes``, one per task, which affects the result only
    within the tolerance. Roughly a dozen intervals per range are collected to the driver, and ranges are enlarged as
    needed to cap their number at 50,000.

    Each row is returned once. Null text has size 1. Rows with the same text and ``doc_id`` go to the same shard and
    get consecutive slots in unspecified order. Small inputs may leave some shards empty, and empty input leaves all of
    them empty. A text is never split, even if it is larger than a shard. Input columns are preserved unless they share
    a name with an output column.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashes = (
        F.lpad(F.hex(F.xxhash64(name)), _KEY_BYTES, "0") for name in ("text", "doc_id")
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keyed_docs = nest_input_columns(docs, key=F.unhex(F.concat(*hashes)), size=size)
    sizes = store(keyed_docs.select("key", "size"))

    intervals = _build_histogram(sizes, [])
    total_size = sum(interval.size for interval in intervals)
    max_doc_size = sizes.agg(F.max("size")).first()[0]
    ranges_per_shard = min(
        task_count(total_size / num_shards, range_bytes),
        task_count(_MAX_RANGES, num_shards),
    )
    split_indices = np.arange(1, num_shards * ranges_per_shard)
    targets = total_size * (split_indices / (num_shards * ranges_per_shard))
    max_errors = (
        total_size
        / num_shards
        * np.where(
            split_indices % ranges_per_shard == 0, tolerance, 0.25 / ranges_per_shard
        )
    )
    while probes := _refine_probes(intervals, targets, max_errors, max_doc_size):
        intervals = _build_histogram(sizes, probes)

    boundary_indices = _nearest_boundaries(intervals, targets)
    splitters = [
        intervals[index].low for index in boundary_indices if index < len(intervals)
    ]
    row_offsets = lengths_to_offsets([interval.rows for interval in intervals])[
        [0, *boundary_indices]
    ]
    first_slots = row_offsets - row_offsets[::ranges_per_shard].repeat(ranges_per_shard)
    partitioned = (
        keyed_docs.withColumn("place", _lookup_range("key", splitters, first_slots))
        .select("row", "key", "size", "place.*")
        .repartitionById(num_shards * ranges_per_shard, "range")
    )
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return unnest_input_columns(
        partitioned,
        size=F.col("size"),
        shard=F.expr(f"cast(range div {ranges_per_shard} AS int)"),
        slot=F.col("first_slot") + index_in_range,
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _lookup_range(
    key_column: str, boundaries: Sequence[bytes], first_slots: np.ndarray
) -> Column:
    """Look up a key's ``range`` (the number of boundaries at or below it) and that range's ``first_slot``."""

    @F.arrow_udf("range int, first_slot long")
    def find_ranges(keys: pa.Array) -> pa.Array:
        ranges = np.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], np.int32
        )
        return pa.StructArray.from_arrays(
            [ranges, first_slots[ranges]], ["range", "first_slot"]
        )

    return find_ranges(key_column)


def _build_histogram(sizes: DataFrame, probes: Sequence[bytes]) -> list[_KeyInterval]:
    """Aggregate sizes and row counts between sorted probes, returning the non-empty intervals in key order."""
    histogram = sizes.groupBy(
        _lookup_range("key", probes, np.zeros(len(probes) + 1, np.int64))["range"]
    ).agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    return sorted(_KeyInterval(*values) for _, *values in histogram.collect())


def _nearest_boundaries(
    intervals: Sequence[_KeyInterval], targets: np.ndarray
) -> np.ndarray:
    """Return the index of the interval boundary closest to each target byte offset."""
    offsets = lengths_to_offsets([interval.size for interval in intervals])
    return np.searchsorted((offsets[:-1] + offsets[1:]) / 2, targets)


def _refine_probes(
    intervals: Sequence[_KeyInterval],
    targets: np.ndarray,
    max_errors: np.ndarray,
    max_doc_size: int,
) -> list[bytes]:
    """Return the boundaries around each target, plus new probes for splits that are outside tolerance.

    Returns an empty list once no such split can be improved.
    """
    if not intervals:
        return []
    offsets = lengths_to_offsets([interval.size for interval in intervals])
    interval_indices = np.searchsorted(offsets, targets, "right") - 1
    exceeds_tolerance = (
        np.abs(offsets[_nearest_boundaries(intervals, targets)] - targets) > max_errors
    )
    probes = set()
    for index, num_splits in Counter(
        interval_indices[exceeds_tolerance].tolist()
    ).items():
        interval = intervals[index]
        low, high = int.from_bytes(interval.low, "big"), int.from_bytes(
            interval.high, "big"
        )
        if low < high and (
            interval.size > max_doc_size or not interval.holds_one_text()
        ):
            num_probes = num_splits * _PROBES_PER_CUT
            probes.update(
                (high - (high - low) * i // num_probes).to_bytes(_KEY_BYTES, "big")
                for i in range(num_probes)
            )
    enclosing_boundaries = {
        interval.low
        for index in interval_indices
        for interval in intervals[index : index + 2]
    }
    return sorted(probes | enclosing_boundaries) if probes else []
