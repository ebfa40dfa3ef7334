"""Distributed byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks, which separate tasks pre-tokenise independently.
A chunk may start in the middle of a pre-token, but once it reaches a boundary shared with the previous chunk,
all later boundaries match. Chunks are aligned at that boundary, and BPE merges are then applied to their pre-tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import split_bytes, flatten_bytes, lengths_to_offsets
from tillhouse.llm.frames import (
    document_key,
    store,
    unnest_input_columns,
    normalised_text,
    nest_input_columns,
)

# The pre-tokenisation regex that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Splitter = Callable[[str], list[str]]

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_PRE_TOKEN_CACHE_SIZE = 150_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64
# Truncation can change a chunk's last two pre-tokens, e.g. a truncated "'ll" becomes "'" and "l".
_UNSTABLE_PRE_TOKENS = 2


@dataclass(frozen=True)
class Vocabulary:
    """Rank file contents and a split pattern. The pattern must match every character and must not use lookbehind."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local file with one base64 token and rank per line. Its contents are serialised with the tasks."""
        return cls(Path(path).read_bytes(), pattern)

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its id, which is also its merge priority."""
        fields = self.rank_file.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


def _make_splitter(pattern: str) -> Splitter:
    """Build a function that splits text into the same pre-tokens as tiktoken.

    The ``regex`` module may support a newer Unicode version than tiktoken, which treats the new letters and digits as
    unassigned. These characters are masked with a permanently unassigned code point before matching.
    """
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=_LETTER_OR_DIGIT, mergeable_ranks=byte_ranks, special_tokens={}
    )
    supported_chars = bytes(probe.encode_ordinary(all_chars)).decode()
    unsupported_chars = frozenset(
        regex.findall(_LETTER_OR_DIGIT, all_chars)
    ).difference(supported_chars)
    mask_table = dict.fromkeys(map(ord, unsupported_chars), 0xFFFF)
    compiled = regex.compile(pattern)

    def split(text: str) -> list[str]:
        if text.isascii() or unsupported_chars.isdisjoint(text):
            return compiled.findall(text)
        bounds = accumulate(
            map(len, compiled.findall(text.translate(mask_table))), initial=0
        )
        return [text[start:end] for start, end in pairwise(bounds)]

    return split


class _PreTokenCache(dict):
    """Cache of packed token ids per pre-token, computed on first lookup. Most pre-tokens in a text repeat."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merger = tiktoken.Encoding(
            "one piece",
            pat_str=r"[\s\S]+",
            mergeable_ranks=vocabulary.ranks(),
            special_tokens={},
        )

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._merger.encode_ordinary(piece)).tobytes()
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, texts: Iterable[Sequence[str]]) -> pa.Array:
        """Return a list of token ids for each pre-tokenised text."""
        packed = [b"".join(map(self.__getitem__, pre_tokens)) for pre_tokens in texts]
        data, offsets = flatten_bytes(pa.array(packed, pa.large_binary()))
        return pa.ListArray.from_arrays(
            pa.array(offsets // 4, pa.int32()), data.view(np.int32)
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add an ``ids`` column with each document's token ids. Special token strings are encoded as ordinary text.

    A text that fits in one chunk is encoded without a shuffle. If two chunks share no boundary because a
    pre-token spans their overlap, the whole text falls back to single-chunk encoding. The ids therefore
    never depend on ``chunk_chars`` or ``overlap``.

    Returns one row per input row, including duplicates and rows without a ``doc_id``. Null or empty text yields no ids.
    Identical pairs within a pre-token merge leftmost first. An existing ``ids`` column is overwritten; other columns
    are preserved. Empty input returns no rows.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    split = _make_splitter(vocabulary.pattern)

    @F.arrow_udf("array<int>")
    def encode_single_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _PreTokenCache(vocabulary)
        for texts in batches:
            yield cache.encode(map(split, texts.to_pylist()))

    is_long = F.length(normalised_text()) > chunk_chars + overlap
    short_docs = docs.filter(~is_long).withColumn(
        "ids", encode_single_chunk(normalised_text())
    )

    long_docs = nest_input_columns(
        docs.filter(is_long), key=document_key(), text=normalised_text()
    )
    chunks = store(
        _pre_tokenise_chunks(
            long_docs.select("key", "text"), split, chunk_chars, overlap
        )
    )
    encoded = _encode_aligned_chunks(
        chunks.join(
            _align_chunk_boundaries(chunks, chunk_chars, overlap), ["key", "chunk"]
        ),
        vocabulary,
    )
    fallback_ids = encode_single_chunk(
        F.when(F.col("ids").isNull(), F.col("text")).otherwise("")
    )
    return short_docs.union(
        unnest_input_columns(
            long_docs.join(encoded, "key", "left"), ids=F.coalesce("ids", fallback_ids)
        )
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated raw bytes. A slice of a text's ids may not decode to valid UTF-8.

    A null list decodes to empty bytes. Null and unknown ids are skipped.
    """

    @F.arrow_udf("binary")
    def concatenate_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = {rank: token for token, rank in vocabulary.ranks().items()}
        unk_id = max(id_to_token) + 1
        tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(unk_id + 1)],
            pa.large_binary(),
        )
        for id_lists in batches:
            flat_ids = id_lists.flatten().fill_null(unk_id).to_numpy()
            data, offsets = flatten_bytes(
                tokens.take(
                    np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
                )
            )
            yield split_bytes(
                data,
                offsets[
                    lengths_to_offsets(
                        pc.list_value_length(id_lists).fill_null(0).to_numpy()
                    )
                ],
            )

    return concatenate_tokens(ids)


def _pre_tokenise_chunks(
    texts: DataFrame, split: Splitter, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return one row per ``chunk`` of each text, with pre-token offsets in ``bounds``, relative to the chunk start."""

    @F.arrow_udf("array<string>")
    def split_into_chunks(batch: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + chunk_chars + overlap]
                for start in range(0, len(text) - overlap, chunk_chars)
            ]
            for text in batch.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    @F.arrow_udf("array<int>")
    def pre_tokenise(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                lengths_to_offsets(list(map(len, split(text))))
                for text in batch.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    chunks = texts.select(
        "key", F.posexplode_outer(split_into_chunks("text")).alias("chunk", "text")
    )
    # The shuffle that deduplicates chunks from duplicate rows also distributes each text across the cluster.
    return chunks.dropDuplicates(["key", "chunk"]).withColumn(
        "bounds", pre_tokenise("text")
    )


def _align_chunk_boundaries(
    chunks: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return the ``first`` and ``last`` offsets to encode per chunk. Texts with any unaligned chunk are dropped."""
    stable_bounds = F.slice(
        "bounds", 1, F.greatest(F.size("bounds") - _UNSTABLE_PRE_TOKENS, F.lit(0))
    )
    overlap_bounds = F.filter(stable_bounds, lambda bound: bound >= chunk_chars)
    overlaps = chunks.select(
        "key",
        "chunk",
        F.element_at("bounds", -1).alias("length"),
        F.filter("bounds", lambda bound: bound <= overlap).alias("head"),
        F.transform(overlap_bounds, lambda bound: bound - chunk_chars).alias("tail"),
    )
    doc_window = Window.partitionBy("key")
    ordered_window = doc_window.orderBy("chunk")
    first_shared_bound = F.array_min(
        F.array_intersect("head", F.lag("tail").over(ordered_window))
    )
    return (
        overlaps.withColumn(
            "first", F.when(F.col("chunk") == 0, 0).otherwise(first_shared_bound)
        )
        .withColumn(
            "last",
            F.coalesce(F.lead("first").over(ordered_window) + chunk_chars, "length"),
        )
        .withColumn("holds", F.bool_and(F.col("first").isNotNull()).over(doc_window))
        .filter("holds")
        .select("key", "chunk", "first", "last")
    )


def _encode_aligned_chunks(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    @F.arrow_udf("array<int>")
    def encode_pre_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = _PreTokenCache(vocabulary)
        for texts, bounds in batches:
            yield cache.encode(
                [
                    text[start:end]
                    for start, end in pairwise(offsets.values.to_numpy().tolist())
                ]
                for text, offsets in zip(texts.to_pylist(), bounds)
            )

    aligned_bounds = F.filter(
        "bounds", lambda bound: bound.between(F.col("first"), F.col("last"))
    )
    encoded = chunks.select(
        "key", "chunk", encode_pre_tokens("text", aligned_bounds).alias("ids")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return encoded.groupBy("key").agg(F.flatten(sorted_chunks["ids"]).alias("ids"))
