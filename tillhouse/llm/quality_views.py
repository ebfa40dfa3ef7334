"""Hashed feature sets for the two document views used in co-training.

The *content* view encodes word presence, ignoring frequency and position. The *page* view encodes source, language,
size and layout, and has no lexical features.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import HASH_MULTIPLIER, sorted_distinct
from tillhouse.llm.frames import text_bytes
from tillhouse.llm.logistic import FEATURE_HASH_BITS
from tillhouse.llm.text_statistics import TextStatistics

VIEWS = ("content", "page")

_PUNCTUATION = string.punctuation.encode()
_WORDS_ONLY_TABLE = bytes(
    ord(" ") if byte in _PUNCTUATION else byte for byte in range(256)
).lower()
_PUNCTUATION_ONLY_TABLE = bytes(
    byte if byte in _PUNCTUATION else ord(" ") for byte in range(256)
)
# Also hash each word's 4-, 6- and 8-byte prefixes so that inflected forms share features.
_STEM_MASKS = np.array([[(1 << 8 * length) - 1] for length in (4, 6, 8)], np.uint64)
_LEVELS = 12


def document_views() -> Column:
    """Build a struct of both views from ``text``, ``lang`` and ``source``, packed for ``FeatureSets.unpack``."""

    @F.arrow_udf("content binary, page binary")
    def extract_features(
        texts: pa.Array, languages: pa.Array, sources: pa.Array
    ) -> pa.Array:
        texts = texts.to_pylist()
        page_features = map(
            _page_features, texts, languages.to_pylist(), sources.to_pylist()
        )
        views = (
            pa.array(features, pa.binary())
            for features in (map(_content_features, texts), page_features)
        )
        return pa.StructArray.from_arrays(list(views), VIEWS)

    return extract_features(
        text_bytes(), F.col("lang").cast("string"), F.col("source").cast("string")
    )


def _content_features(text: bytes) -> bytes:
    tokens = list(
        {
            *text.translate(_WORDS_ONLY_TABLE).split(),
            *text.translate(_PUNCTUATION_ONLY_TABLE).split(),
        }
    )
    token_hashes = np.fromiter(
        map(zlib.crc32, tokens), np.uint64, len(tokens)
    ) << np.uint64(32)
    stems = np.array(tokens, "S8").view("<u8") & _STEM_MASKS
    hashes = np.append(stems, token_hashes) * HASH_MULTIPLIER
    hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return sorted_distinct(
        (hashes >> np.uint64(64 - FEATURE_HASH_BITS)).astype(np.uint32)
    ).tobytes()


def _page_features(text: bytes, language: str | None, source: str | None) -> bytes:
    names = [
        f"lang {language!r}",
        f"source {source!r}",
        *_layout_levels(TextStatistics.of(text)),
    ]
    return np.array(
        sorted(
            {zlib.crc32(name.encode()) >> (32 - FEATURE_HASH_BITS) for name in names}
        ),
        np.uint32,
    ).tobytes()


def _layout_levels(stats: TextStatistics) -> Iterator[str]:
    """Yield one feature per level each metric reaches (thermometer encoding) so a linear model can learn thresholds."""
    n_words, n_chars, n_lines = (
        max(1, count) for count in (stats.n_words, stats.word_chars, stats.n_lines)
    )
    metrics = {
        "size": math.log2(n_words),
        "line length": math.log2(n_words / n_lines + 1),
        "word length": min(2 * n_chars / n_words, 2 * _LEVELS),
        "symbols": _LEVELS * math.sqrt(stats.n_symbols / n_chars),
        "capitals": _LEVELS * math.sqrt(stats.n_capitals / n_chars),
        "non-letters": _LEVELS * math.sqrt(stats.n_non_letters / n_chars),
        "repeated lines": _LEVELS * math.sqrt(stats.n_dup_lines / n_lines),
        "repeated words": _LEVELS * math.sqrt(stats.n_repeat_words / n_words),
    }
    return (
        f"{name} {level}"
        for name, value in metrics.items()
        for level in range(int(value))
    )
