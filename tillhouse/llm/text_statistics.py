"""Language-independent character, word and line counts for a text."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import find_run_starts, hash_windows


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_CONTINUATION_BYTE = np.arange(256) >> 6 == 0b10
_BYTE_CLASSES = np.array(
    [
        ~_byte_class(string.whitespace) & ~_IS_CONTINUATION_BYTE,
        _byte_class("#*$%&|<>"),
        _byte_class(string.ascii_uppercase),
        _byte_class(string.punctuation + string.digits),
    ],
    np.int64,
)


class TextStatistics(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters in #*$%&|<>
    n_capitals: int  # A to Z
    n_non_letters: int  # ASCII digits and punctuation
    n_lines: int
    n_dup_lines: int  # duplicates of an earlier line
    n_repeat_words: int  # words in a trigram that occurs more than once

    @classmethod
    def of(cls, text: bytes) -> TextStatistics:
        """Compute statistics over an entire UTF-8 encoded text."""
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        char_counts = _BYTE_CLASSES @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        return cls(
            len(words),
            *char_counts.tolist(),
            len(lines),
            len(lines) - len(set(lines)),
            _count_repeated_words(words),
        )


def text_statistics(text: Column) -> Column:
    """Compute ``TextStatistics`` for a non-null binary column, returned as a struct of longs."""

    @F.arrow_udf(", ".join(f"{name} long" for name in TextStatistics._fields))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct(dict.fromkeys(TextStatistics._fields, pa.int64()))
        return pa.array(map(TextStatistics.of, texts.to_pylist()), struct_type)

    return compute_statistics(text)


def _count_repeated_words(words: list[bytes]) -> int:
    trigram_hashes = hash_windows(words, 3)
    order = np.argsort(trigram_hashes)
    counts = np.diff(find_run_starts(trigram_hashes[order]), append=len(order))
    starts = order[(counts > 1).repeat(counts)]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return int(is_repeated.sum())
