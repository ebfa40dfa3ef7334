"""Best-fit packing of documents into training sequences, with a tree merge of the residuals.

Each partition packs its own pieces using best-fit decreasing and emits the sequences that are nearly full.
Underfull sequences from several partitions are shuffled to one task, where each becomes an item in the next best-fit
pass. This repeats until no two of them fit together. Only these residuals are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    split_bytes,
    expand_ranges,
    flatten_bytes,
    lengths_to_offsets,
    returning_memory,
    iter_sorted_groups,
)
from tillhouse.llm.frames import store, task_count, normalised_text
from tillhouse.llm.token_ids import ID_TYPE, EncoderFactory
from tillhouse.operators.rows import union_all

_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, load long"
_PARTITION_SHIFT = 36


@dataclass(frozen=True)
class Packing:
    """Settings for sequence packing and per-task buffering.

    A sequence is nearly full once it reaches the fraction ``full_share`` of ``capacity``. Each task packs about
    ``task_tokens`` tokens at a time, and the merge tree shrinks by a factor of up to ``fan_in`` per level. An underfull
    sequence is finalised only when its remaining capacity cannot fit the globally smallest underfull sequence.
    """

    capacity: int = 1024
    full_share: float = 0.99
    task_tokens: int = 12_000_000
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError(
                "Packing needs a capacity of at least 1 and a fan-in of at least 2."
            )


def pack_documents(
    docs: DataFrame, encoder_factory: EncoderFactory, config: Packing = Packing()
) -> DataFrame:
    """Tokenise each document and pack its token ids into sequences of bounded length.

    Only documents longer than the capacity are split; every piece is full except possibly the first. Returns one row
    per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (within the document), ``length``, ``ids``,
    ``sequence_id`` and ``offset`` (within the sequence, contiguous from 0). Assignment depends on the partitioning.

    Every row is packed, including duplicate rows and those with a null or duplicate ``doc_id``. Null text is treated as
    empty, text without tokens produces no pieces, and other columns are ignored. Pieces of equal length are placed in
    input order. Empty input returns no pieces.
    """

    @returning_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        encode = encoder_factory()
        buffer = []
        buffered_tokens = 0
        for batch in batches:
            pieces = _split_documents(
                batch["doc_id"], encode(batch["text"]), config.capacity, next_id
            )
            next_id += len(pieces)
            lengths = pieces["length"].to_numpy()
            is_short = lengths < config.capacity
            yield pieces.filter(~is_short)
            buffer.append(pieces.filter(is_short))
            buffered_tokens += lengths[is_short].sum()
            if buffered_tokens >= config.task_tokens:
                yield from _merge_sequences(buffer, config)
                buffer, buffered_tokens = [], 0
        if buffered_tokens:
            yield from _merge_sequences(buffer, config)

    def pack_residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in iter_sorted_groups(batches, "node"):
            yield from _merge_sequences([pieces.drop_columns("node")], config)

    texts = docs.select(F.col("doc_id").cast("long"), normalised_text().alias("text"))
    packed = store(texts.mapInArrow(pack_partition, _SCHEMA))
    is_underfull = F.col("load") < min(config.full_share, 1) * config.capacity
    n_partitions = (
        packed.filter(is_underfull)
        .select(F.shiftright("sequence_id", _PARTITION_SHIFT))
        .distinct()
        .count()
    )
    finalised = []
    while True:
        load_counts = dict(
            packed.filter(is_underfull & (F.col("offset") == 0))
            .groupBy("load")
            .count()
            .collect()
        )
        max_open_load = config.capacity - min(load_counts, default=0)
        open_load_counts = {
            load: n_sequences
            for load, n_sequences in load_counts.items()
            if load <= max_open_load
        }
        if sum(open_load_counts.values()) < 2:
            return union_all([*finalised, packed]).drop("load")
        is_open = is_underfull & (F.col("load") <= max_open_load)
        finalised.append(packed.filter(~is_open))
        open_tokens = sum(
            load * n_sequences for load, n_sequences in open_load_counts.items()
        )
        n_partitions = max(
            task_count(n_partitions, config.fan_in),
            task_count(open_tokens, config.task_tokens),
        )
        # The smallest sequence fits with any open one and each level uses a new hash salt, so it eventually merges.
        partition_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(len(finalised))), F.lit(n_partitions)
        )
        residuals = packed.filter(is_open).withColumn("node", partition_id)
        shuffled = residuals.repartitionById(
            n_partitions, F.col("node").cast("int")
        ).sortWithinPartitions("node")
        packed = store(shuffled.mapInArrow(pack_residuals, _SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, largest first, into the fullest bin that fits. Return each item's bin (its first item) and offset."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _split_documents(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, first_id: int
) -> pa.RecordBatch:
    """Split documents into pieces of at most ``capacity`` tokens, assigning each piece its own sequence."""
    data, byte_offsets = flatten_bytes(token_ids)
    token_counts = np.diff(byte_offsets) // ID_TYPE.itemsize
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": split_bytes(
                data, lengths_to_offsets(ends - starts) * ID_TYPE.itemsize
            ),
            "sequence_id": first_id + np.arange(len(doc_indices)),
            "offset": np.zeros(len(doc_indices), np.int64),
            "load": ends - starts,
        }
    )


def _merge_sequences(
    batches: list[pa.RecordBatch], config: Packing
) -> Iterator[pa.RecordBatch]:
    """Run one best-fit pass, treating each sequence as an item. A merged sequence keeps the id of its first item."""
    pieces = pa.Table.from_batches(batches)
    sequence_ids, item_indices = np.unique(
        pieces["sequence_id"].to_numpy(), return_inverse=True
    )
    sizes = np.bincount(item_indices, pieces["length"].to_numpy()).astype(np.int64)
    bins, offsets = best_fit_decreasing(sizes, config.capacity)
    loads = np.bincount(bins, sizes).astype(np.int64)

    updated_columns = {
        "sequence_id": sequence_ids[bins[item_indices]],
        "offset": pieces["offset"].to_numpy() + offsets[item_indices],
        "load": loads[bins[item_indices]],
    }
    yield from pa.table(
        {name: updated_columns.get(name, pieces[name]) for name in pieces.column_names}
    ).to_batches()
