"""Language identification using a string kernel and kernel ridge regression (Ionescu et al., EMNLP 2014).

The blended spectrum presence-bits kernel counts the distinct character n-grams, up to a maximum length, that two
texts share, normalised to 1 for identical texts. The Nystroem approximation expresses each language's one-versus-rest
function as a linear combination of kernel values against a few landmark texts. Tasks accumulate the normal equations,
so only those small matrices are collected and solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sorted_distinct
from tillhouse.llm.frames import (
    hash_fraction,
    store,
    task_count,
    unnest_input_columns,
    normalised_text,
    nest_input_columns,
)
from tillhouse.operators.rows import top_per_key

UNDETERMINED = "und"
_HASH_BITS = 20
# 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_NGRAMS_PER_MATMUL = 1 << 16
_TEXTS_PER_MATMUL = 64
_ROWS_PER_MATMUL = 8192
_TRAINING_TEXTS_PER_TASK = 1000
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters for training on at most ``max_texts`` labelled texts, ``landmarks`` of which form the basis.

    Both budgets are split equally across languages, with a minimum of one per language.
    """

    longest_gram: int = 4
    max_texts: int = 8000
    landmarks: int = 256
    ridge: float = 0.05


def hash_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct hash slots of all character n-grams in the lower-cased, space-padded text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, max_ngram_length):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length:])
            * _HASH_MULTIPLIER
        )
    return sorted_distinct(np.concatenate(hashes) >> (32 - _HASH_BITS))


@dataclass(frozen=True)
class _NgramMatrix:
    """A row-sparse matrix with one row per n-gram hash in ``slots``; all other rows are implicitly zero."""

    slots: np.ndarray
    values: np.ndarray
    longest_gram: int

    def multiply(self, texts: list[str]) -> np.ndarray:
        """Multiply the texts' L2-normalised presence vectors by this matrix, one block of texts at a time."""
        slot_to_row = np.full(1 << _HASH_BITS, len(self.slots), np.int32)
        slot_to_row[self.slots] = np.arange(len(self.slots))
        products, block, ngram_count = [], [], 0
        for text in texts:
            block.append(slot_to_row[hash_ngrams(text, self.longest_gram)])
            ngram_count += len(block[-1])
            if ngram_count >= _NGRAMS_PER_MATMUL or len(block) == _TEXTS_PER_MATMUL:
                products.append(self._multiply_block(block))
                block, ngram_count = [], 0
        return np.vstack([*products, self._multiply_block(block)])

    def _multiply_block(self, rows_per_text: list[np.ndarray]) -> np.ndarray:
        presence = np.zeros((len(rows_per_text), len(self.slots) + 1), bool)
        for bits, rows in zip(presence, rows_per_text):
            bits[rows] = True
        product = np.zeros((len(rows_per_text), self.values.shape[1]))
        for start in range(0, len(self.slots), _ROWS_PER_MATMUL):
            values = self.values[start : start + _ROWS_PER_MATMUL]
            product += np.matmul(
                presence[:, start : start + len(values)], values, dtype=np.float32
            )
        return product / np.sqrt([len(rows) for rows in rows_per_text]).reshape(-1, 1)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the sorted ``languages`` and the product of landmark presence vectors and dual weights.

    The product is precomputed before scoring because it is much smaller than the landmarks themselves.
    """

    languages: tuple[str, ...]
    weights: _NgramMatrix | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its confidence ``score``, the regression output clipped to [0, 1].

        Reads only ``text``, untruncated. Ties go to the language that sorts first. Null or letterless text gets ``und``
        with score 0, as does all text if the model had no training data. Returns one row per input row, including
        duplicates. Input columns are preserved unless an output has the same name. Empty input returns no rows.
        """

        @F.arrow_udf("lang_pred string, score double")
        def classify(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            predictions = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.weights:
                valid_indices = [
                    i for i, text in enumerate(texts) if _LETTER.search(text)
                ]
                outputs = self.weights.multiply([texts[i] for i in valid_indices])
                predictions[valid_indices] = np.array(self.languages, object)[
                    outputs.argmax(axis=1)
                ]
                scores[valid_indices] = outputs.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
            )

        classified = nest_input_columns(docs, result=classify(normalised_text()))
        return unnest_input_columns(
            classified, lang_pred=F.col("result.lang_pred"), score=F.col("result.score")
        )


def fit_language_model(
    labelled: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on deduplicated (``text``, ``lang``) pairs, skipping rows with a null language or no letters."""
    valid_docs = labelled.select("lang", normalised_text().alias("text"))
    valid_docs = valid_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER.pattern)
    )
    counts = dict(
        valid_docs.groupBy("lang").agg(F.approx_count_distinct("text")).collect()
    )
    if not counts:
        return LanguageModel((), None)
    languages = tuple(sorted(counts))
    sample = store(
        _sample_per_language(
            valid_docs, counts, max(1, config.max_texts // len(languages))
        )
    )

    landmark_docs = sample.filter(
        F.col("position") <= max(1, config.landmarks // len(languages))
    )
    packed_hashes = landmark_docs.select(
        _packed_ngram_hashes("text", config.longest_gram)
    ).collect()
    landmark_slots = [
        np.frombuffer(slots, np.uint32) for (slots,) in sorted(packed_hashes)
    ]
    slots = sorted_distinct(np.concatenate(landmark_slots))
    presence = np.column_stack(
        [np.isin(slots, text_slots) for text_slots in landmark_slots]
    )
    landmarks = _NgramMatrix(slots, presence, config.longest_gram)
    scales = 1 / np.sqrt(presence.sum(axis=0))

    blocks = np.array_split(presence, task_count(len(slots), _ROWS_PER_MATMUL))
    landmark_kernel = sum(
        np.matmul(block.T, block, dtype=np.float32) for block in blocks
    ) * np.outer(scales, scales)
    gram_matrix, rhs = np.hsplit(
        _normal_equations(sample, landmarks, scales, languages), [len(landmark_slots)]
    )
    dual_weights = np.linalg.lstsq(
        gram_matrix + config.ridge * landmark_kernel, rhs, rcond=1e-12
    )[0]
    weights = np.vstack(
        [block @ (dual_weights * scales[:, None]) for block in blocks]
    ).astype(np.float32)
    return LanguageModel(languages, _NgramMatrix(slots, weights, config.longest_gram))


def _sample_per_language(
    docs: DataFrame, counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample each language's lowest-hash texts, ranked in ``position``. A prefilter keeps the shuffle small."""
    rates = F.create_map(
        *(
            F.lit(x)
            for lang, n in counts.items()
            for x in (lang, (1.2 * max_per_language + 30) / n)
        )
    )
    candidates = docs.filter(hash_fraction("text") < rates[F.col("lang")]).distinct()
    return top_per_key(candidates, ["lang"], [hash_fraction("text")], max_per_language)


def _packed_ngram_hashes(text_col: str, max_ngram_length: int) -> Column:
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_ngrams(text, max_ngram_length).tobytes()
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )

    return pack(text_col)


def _normal_equations(
    sample: DataFrame,
    landmarks: _NgramMatrix,
    scales: np.ndarray,
    languages: tuple[str, ...],
) -> np.ndarray:
    """Compute K'[K Y], where K is the text-by-landmark kernel matrix and Y holds the one-hot language labels."""
    shape = len(scales), len(scales) + len(languages)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernels = landmarks.multiply(batch["text"].to_pylist()) * scales
            one_hot = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            total += kernels.T @ np.hstack([kernels, one_hot])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partitioned = sample.repartition(
        task_count(sample.count(), _TRAINING_TEXTS_PER_TASK)
    )
    partial_sums = partitioned.mapInArrow(sum_products, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("cell")["value"].to_numpy().reshape(shape)
