"""Encode text with a byte-level tokenizer loaded from JSON, packing token ids as bytes for slicing and storage."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import split_bytes, flatten_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
# Called once per task. Returns a function that encodes non-null texts as binary values of packed ``ID_TYPE`` ids.
EncoderFactory = Callable[[], Callable[[pa.Array], pa.Array]]

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def byte_level_encoder(tokenizer_path: str, eos_token_id: int) -> EncoderFactory:
    """Return a factory for encoders that tokenise each text and append ``eos_token_id``.

    Special-token strings are treated as plain text. The file is read on the driver and serialised with the tasks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_words or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            f"{tokenizer_path} is not a byte-level tokenizer that keeps its input as it is."
        )
    return lambda: _WordEncoder(tokenizer_json, eos_token_id).encode


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their tokenisation.

    Boundaries fall before a word's leading space, after a single line feed, and between an ASCII letter and a
    following ASCII non-letter.
    """
    is_ascii = data < 0x80
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > ord(" ")) & ~np.logical_or.reduce(
        [data == lead_byte for lead_byte in _UNICODE_SPACE_LEAD_BYTES]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[2:-1] |= (
        is_ascii[:-2] & is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _WordEncoder:
    """Encoder that caches token ids per word to avoid tokenising repeated words."""

    def __init__(self, tokenizer_json: str, eos_token_id: int) -> None:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._end_id = eos_token_id
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        boundaries = _word_boundaries(data, text_offsets)
        words = split_bytes(data, boundaries).dictionary_encode()
        encoded_words = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        token_offsets = (
            id_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        ids_with_eos = np.insert(ids.view(ID_TYPE), token_offsets[1:], self._end_id)
        return split_bytes(
            ids_with_eos.view(np.uint8),
            (token_offsets + np.arange(len(token_offsets))) * ID_TYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        cache_misses = [word for word in words if word not in self._known]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        encoded_words = list(map(self._known.__getitem__, words))
        for word in cache_misses:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del self._known[word]
        return encoded_words

    def _learn(self, words: list[bytes]) -> None:
        texts = list(map(bytes.decode, words))
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        encoded_words = split_bytes(
            ids.view(np.uint8), token_offsets * ID_TYPE.itemsize
        )
        self._known.update(zip(words, encoded_words.to_numpy(zero_copy_only=False)))
