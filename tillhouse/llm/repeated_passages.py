"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer: the position whose next eight bytes
have the lowest hash, among those followed by a quarter-window prefix (the *lead*). The anchor depends only on the
window's content, so equal windows have the same anchor offset and only suffixes starting at anchors need sorting:
about 1 in 150 for 400-byte windows. Each suffix carries the bytes covered by its windows as two strings that start
with the lead: ``forward`` continues after it, and ``backward`` continues in reverse from the anchor. Two windows are
equal if their corresponding prefixes of both strings match.

1. Drop suffixes whose lead is unique, since none of their windows can repeat.
2. Range-partition the remaining suffixes by their leading bytes using sampled splitters. Ties are broken by document,
   so a passage shared by most documents is spread across many buckets.
3. Sort each bucket with multikey quicksort and find repeated windows from the common prefixes of adjacent suffixes.
4. Resolve matches across buckets. A window can match in another bucket only if it shares a prefix with its own
   bucket's first or last suffix. These candidates are sorted again by ``backward``, and the few that lie on a
   boundary in both sort orders are compared directly.

Word-level matching uses the same algorithm after replacing each word with a fixed-width hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import HASH_MULTIPLIER, returning_memory, find_run_starts
from tillhouse.llm.frames import (
    document_key,
    setting,
    store,
    task_count,
    text_bytes,
    unnest_input_columns,
    working_space,
    nest_input_columns,
)
from tillhouse.llm.string_sort import SortedStrings
from tillhouse.operators.layout import allow_skew_split
from tillhouse.operators.rows import union_all

# The suffix sample is collected on the driver. Spark's default of 100 per partition assumes much shorter keys.
_SAMPLE_SIZE_CONFIG_KEY = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
_SAMPLES_PER_SPLITTER = 12
_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)
_PREFIX_SCHEMA = pa.schema(
    {"key": pa.binary(), "lead": pa.int64(), "count": pa.int64()}
)
# Each row holds a suffix awaiting comparison, a repeated span from ``start`` to ``end``, or both.
_SUFFIX_SCHEMA = (
    "key binary, anchor long, forward binary, backward binary, start long, end long"
)
_SUFFIX_TYPE = pa.struct(
    {
        "key": pa.binary(),
        "anchor": pa.int64(),
        "forward": pa.binary(),
        "backward": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RUNS_SCHEMA = "array<struct<start: long, end: long>>"
_RUNS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_SCHEMA = f"removed_spans {_RUNS_SCHEMA}, kept_bytes binary, kept_text string"
_REMOVAL_TYPE = pa.struct(
    {"removed_spans": _RUNS_TYPE, "kept_bytes": pa.binary(), "kept_text": pa.string()}
)


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of ``size`` symbols, where each symbol is ``width`` bytes."""

    size: int
    width: ClassVar[int] = 1

    @property
    def length(self) -> int:
        return self.size * self.width

    @property
    def lead(self) -> int:
        return max(8, self.size // 4 * self.width)

    @property
    def places(self) -> int:
        """Number of candidate anchor positions in a window."""
        return (self.length - self.lead) // self.width + 1

    def encode(self, text: bytes) -> bytes:
        """Encode a text as fixed-width symbols."""
        return text

    def anchors(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the byte offsets (first window start, anchor, last window end) for each anchor in a text."""
        width = self.width
        num_windows = len(text) // width - self.size + 1
        for base in range(0, num_windows, _WINDOWS_PER_STEP):
            count = min(_WINDOWS_PER_STEP, num_windows - base)
            ngrams = np.ndarray(
                count + self.places - 1, "<u8", text, base * width, (width,)
            )
            minimizers = (ngrams * HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
                base, base + len(ngrams), dtype=np.uint64
            )
            while len(minimizers) > count:
                step = min(len(ngrams) - len(minimizers) + 1, len(minimizers) - count)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            starts = find_run_starts(minimizers)
            ends = np.append(starts[1:], count) + base + self.size - 1
            yield from zip(
                *(
                    (offsets * width).tolist()
                    for offsets in (
                        starts + base,
                        minimizers[starts] & _POSITION_MASK,
                        ends,
                    )
                )
            )


class _WordWindows(_Windows):
    """Sliding windows over 64-bit word hashes."""

    width = 8

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(xxhash.xxh3_64_digest, text.split()))


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_suffixes: int = 30_000,
    min_words: int | None = None,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Matches may overlap or occur within one document, but never span documents. All occurrences are removed, including
    the first. Adds ``removed_spans`` (merged spans as ``start`` and ``end`` byte offsets), ``kept_bytes`` (the
    remaining bytes) and ``kept_text`` (the remaining text, excluding characters split by a span boundary).
    ``bucket_suffixes`` limits memory per task and does not affect the result.

    A passage of many short words can fall below ``min_bytes``. If ``min_words`` is set, a second search adds
    ``repeated_word_spans``: the merged spans, as word offsets into the input, covered by repeated passages of that
    many words. These are reported but not removed. Words are split on any run of ASCII whitespace and compared by
    64-bit hash.

    Each row is treated as a document and returned once regardless of ``doc_id``, so duplicate rows match each other.
    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts are not truncated.
    Input columns are preserved unless they share a name with an output column. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("Repeated passages are at least 8 bytes long.")
    if min_words is not None and min_words < 1:
        raise ValueError("Repeated passages are at least one word long.")
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    spans_per_text = _collect_spans_per_text(
        texts, _Windows(min_bytes), bucket_suffixes
    )
    annotated = (
        nest_input_columns(docs, key=document_key())
        .join(spans_per_text, "key", "left")
        .withColumn("text", F.col("row")["text"])
    )
    output_columns = {name: F.col("cut")[name] for name in _REMOVAL_TYPE.names}
    if min_words is not None:
        spans_per_text = _collect_spans_per_text(
            texts, _WordWindows(min_words), bucket_suffixes
        )
        word_spans = F.arrow_udf(_to_word_spans, _RUNS_SCHEMA)(
            F.flatten(F.sort_array("spans"))
        )
        annotated = annotated.join(
            spans_per_text.select("key", word_spans.alias("word_runs")), "key", "left"
        )
        output_columns["repeated_word_spans"] = F.coalesce("word_runs", F.array())
    # Mark the UDF nondeterministic so it runs once; otherwise Spark inlines it into every downstream filter on its output.
    remove_spans_udf = F.arrow_udf(_remove_spans, _REMOVAL_SCHEMA).asNondeterministic()
    deduplicated = annotated.withColumn(
        "cut", remove_spans_udf(text_bytes(), F.flatten(F.sort_array("spans")))
    )
    return unnest_input_columns(deduplicated, **output_columns)


def _collect_spans_per_text(
    texts: DataFrame, windows: _Windows, bucket_suffixes: int
) -> DataFrame:
    """Collect the repeated ``spans`` of each text as byte offsets into its encoding, omitting texts with none."""
    with working_space(texts.sparkSession) as store_result:
        spans = _find_repeated_spans(
            texts.filter(F.length("text") >= windows.size), windows, bucket_suffixes
        )
        return store_result(
            spans.groupBy("key").agg(
                F.collect_set(F.array("start", "end")).alias("spans")
            )
        )


def _find_repeated_spans(
    texts: DataFrame, windows: _Windows, bucket_suffixes: int
) -> DataFrame:
    """Return possibly overlapping spans (``key``, ``start``, ``end``) that cover exactly the repeated windows."""
    stages = [
        store(
            _build_anchored_suffixes(
                texts.join(store(_find_repeated_prefixes(texts, windows)), "key"),
                windows,
            )
        )
    ]
    for direction in ("forward", "backward"):
        suffixes = stages[-1].filter("anchor IS NOT NULL")
        buckets = suffixes.repartitionByRange(
            task_count(suffixes.count(), bucket_suffixes), direction, "key", "anchor"
        )
        with setting(
            texts.sparkSession, _SAMPLE_SIZE_CONFIG_KEY, str(_SAMPLES_PER_SPLITTER)
        ):
            stages.append(store(_sort_buckets(buckets, direction, windows)))
    stages.append(
        _compare_boundary_suffixes(stages[-1].filter("anchor IS NOT NULL"), windows)
    )
    return union_all(
        stage.filter("start IS NOT NULL").select("key", "start", "end")
        for stage in stages
    )


def _find_repeated_prefixes(texts: DataFrame, windows: _Windows) -> DataFrame:
    """Collect each text's prefix hashes (``leads``) that repeat in the corpus, omitting texts with none."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_len = windows.lead
        for batch in batches:
            row_indices, hashes, counts = [], [], []
            for row_index, text in enumerate(
                map(windows.encode, batch["text"].to_pylist())
            ):
                text_counts = Counter(
                    text[anchor : anchor + prefix_len]
                    for _, anchor, _ in windows.anchors(text)
                )
                row_indices += [row_index] * len(text_counts)
                hashes += map(_hash_prefix, text_counts)
                counts += text_counts.values()
            keys = batch["key"].take(pa.array(row_indices, pa.int64()))
            yield pa.record_batch(
                {"key": keys, "lead": hashes, "count": counts}, schema=_PREFIX_SCHEMA
            )

    prefix_counts = store(
        texts.mapInArrow(count_prefixes, "key binary, lead long, count long")
    )
    repeated_prefixes = (
        prefix_counts.groupBy("lead")
        .agg(F.sum("count").alias("total"))
        .filter("total > 1")
    )
    matches = prefix_counts.join(
        allow_skew_split(repeated_prefixes), "lead", "left_semi"
    )
    return matches.groupBy("key").agg(F.collect_set("lead").alias("leads"))


def _hash_prefix(lead: bytes) -> int:
    return xxhash.xxh3_64_intdigest(lead) >> 1


def _build_anchored_suffixes(texts: DataFrame, windows: _Windows) -> DataFrame:
    """Build the anchored suffixes whose prefixes occur more than once.

    At most two copies of a suffix are emitted per batch. Further copies are known duplicates and are emitted directly
    as spans, which keeps large duplicate groups and periodic texts out of the shuffle.
    """

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_len = windows.lead
        for batch in batches:
            rows, suffix_counts = [], Counter()
            for key, text, prefix_hashes in zip(
                *(batch[name].to_pylist() for name in ("key", "text", "leads"))
            ):
                text, repeated_hashes, duplicate_spans = (
                    windows.encode(text),
                    set(prefix_hashes),
                    [],
                )
                for start, anchor, end in windows.anchors(text):
                    prefix = text[anchor : anchor + prefix_len]
                    if _hash_prefix(prefix) not in repeated_hashes:
                        continue
                    suffix = text[anchor:end], prefix + text[start:anchor][::-1]
                    if suffix_counts[suffix] < 2:
                        suffix_counts[suffix] += 1
                        rows.append((key, anchor, *suffix, None, None))
                    else:
                        _merge_spans(duplicate_spans, [(start, end)])
                rows += [
                    (key, None, None, None, start, end)
                    for start, end in duplicate_spans
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _SUFFIX_TYPE))

    return texts.mapInArrow(extract_suffixes, _SUFFIX_SCHEMA)


def _sort_buckets(buckets: DataFrame, direction: str, windows: _Windows) -> DataFrame:
    """Sort each bucket and return its repeated spans, plus the suffixes that may match in another bucket."""

    @returning_memory
    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            suffixes = pa.concat_batches(buffered)
            buffered.clear()
            yield _compare_neighbours(suffixes, direction, windows)

    return buckets.select("key", "anchor", "forward", "backward").mapInArrow(
        sort_bucket, _SUFFIX_SCHEMA
    )


def _compare_neighbours(
    suffixes: pa.RecordBatch, direction: str, windows: _Windows
) -> pa.RecordBatch:
    count = len(suffixes)
    forward = SortedStrings(suffixes["forward"])
    backward = SortedStrings(suffixes["backward"])
    boundary_lcp = (forward if direction == "forward" else backward).shared_with_ends()
    # Every window of a suffix covers its anchor, so the repeated windows form one span and only its endpoints are needed.
    min_offsets = np.full(count, windows.length)
    max_offsets = np.full(count, -1)
    on_boundary = np.zeros(count, bool)
    for offset in range(0, windows.places * windows.width, windows.width):
        forward_len = windows.length - offset
        backward_len = windows.lead + offset
        rows = np.flatnonzero(
            (forward.lengths >= forward_len) & (backward.lengths >= backward_len)
        )
        group_ids = (
            forward.prefix_classes(forward_len)[rows] * count
            + backward.prefix_classes(backward_len)[rows]
        )
        order = np.argsort(group_ids)
        rows = rows[order]
        group_starts = find_run_starts(group_ids[order])
        group_sizes = np.diff(group_starts, append=len(rows))
        repeated = rows[(group_sizes > 1).repeat(group_sizes)]
        min_offsets[repeated], max_offsets[repeated] = (
            np.minimum(min_offsets[repeated], offset),
            offset,
        )
        first_rows = rows[group_starts]
        on_boundary[
            first_rows[
                boundary_lcp[first_rows]
                >= (forward_len if direction == "forward" else backward_len)
            ]
        ] = True

    anchors = suffixes["anchor"].to_numpy()
    is_unique = max_offsets < 0
    candidates = suffixes.take(pa.array(np.arange(count), mask=~on_boundary))
    trimmed = [
        suffix and suffix[:lcp]
        for suffix, lcp in zip(candidates[direction].to_pylist(), boundary_lcp)
    ]
    columns = {name: candidates[name] for name in candidates.schema.names} | {
        "key": suffixes["key"],
        direction: pa.array(trimmed, pa.binary()),
        "start": pa.array(anchors - max_offsets, mask=is_unique),
        "end": pa.array(anchors - min_offsets + windows.length, mask=is_unique),
    }
    return pa.record_batch(columns).filter(on_boundary | ~is_unique)


def _compare_boundary_suffixes(suffixes: DataFrame, windows: _Windows) -> DataFrame:
    """Find repeated windows among the few suffixes per bucket that lie on a boundary in both sort orders."""
    offset = F.col("back")
    offset_range = F.sequence(
        windows.length - F.length("forward"), F.length("backward") - windows.lead
    )
    window_spec = Window.partitionBy(
        F.substring("forward", 1, windows.length - offset),
        F.substring("backward", 1, windows.lead + offset),
    )
    return (
        suffixes.withColumn("back", F.explode(offset_range))
        .filter(offset % windows.width == 0)
        .withColumn("copies", F.count("*").over(window_spec))
        .filter("copies > 1")
        .selectExpr(
            "key", "anchor - back AS start", f"anchor - back + {windows.length} AS end"
        )
    )


def _merge_spans(
    merged: list[tuple[int, int]], spans: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Add ``spans``, which must be sorted by start, to ``merged`` in place, combining overlapping or adjacent spans."""
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(texts: pa.Array, span_ends: pa.Array) -> pa.Array:
    rows = []
    for text, offsets in zip(texts.to_pylist(), span_ends.to_pylist()):
        spans = _merge_spans([], zip(offsets[::2], offsets[1::2])) if offsets else []
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        rows.append(
            (
                spans,
                b"".join(segments),
                "".join(segment.decode(errors="ignore") for segment in segments),
            )
        )
    return pa.array(rows, _REMOVAL_TYPE)


def _to_word_spans(span_ends: pa.Array) -> pa.Array:
    word_offsets = (
        [offset // _WordWindows.width for offset in offsets]
        for offsets in span_ends.to_pylist()
    )
    return pa.array(
        [
            _merge_spans([], zip(offsets[::2], offsets[1::2]))
            for offsets in word_offsets
        ],
        _RUNS_TYPE,
    )
