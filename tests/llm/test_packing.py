"""Test that sequence packing preserves every token, respects capacity, leaves no gaps and needs little padding."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import corpora
from tillhouse.llm import jobs
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.packing import (
    Packing,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tillhouse.llm.token_ids import byte_level_encoder


@pytest.fixture(scope="module")
def tokenise():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def sequence_loads(pieces, capacity):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def create_sized_documents(spark, sizes, num_partitions):
    """Create documents of the given sizes that repeat ``chr(doc_id)``, plus one document with null text."""
    rows = [(doc_id, chr(doc_id) * size) for doc_id, size in enumerate(sizes)]
    return corpora.create_documents_df(spark, [*rows, (-1, None)], num_partitions)


def make_char_encoder():
    return lambda: lambda texts: pa.array(
        [text.encode("utf-32-le") for text in texts.to_pylist()]
    )


def test_job_packs_every_token_of_sample_and_edge_cases(
    spark, tmp_path, medium_source, tokenise
):
    rows = (
        corpora.read_documents(medium_source)
        + corpora.make_edge_case_documents()
        + [(1, " a" * 1023), (2, " a" * 1024)]
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = tokenise(text)
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    pieces = jobs.packed_pieces(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    lengths = sequence_loads(pieces, 1024)
    assert len(lengths) <= 1.01 * sum(lengths) / 1024


def test_per_word_encoding_matches_whole_text_tokenisation(tokenise):
    rng = random.Random(1)
    fragments = [
        "'ll",
        "'",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "the",
        "é",
        "語",
        "12",
        "!",
        " ",
        " ",
        " ",
        "\x85",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(5000)]
    encode = byte_level_encoder(get_tokenizer_path("byte_bpe_50k.json"), 2)()
    assert encode(pa.array(texts)).to_pylist() == [
        tokenise(text).tobytes() for text in texts
    ]


def test_rejects_tokenizer_with_normalisation():
    with pytest.raises(ValueError, match="byte-level"):
        byte_level_encoder(get_tokenizer_path("word_bpe_49k.json"), 2)


def test_best_fit_chooses_the_fullest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 4, 5, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([3, 1, 3, 3, 1], [9, 0, 5, 0, 7])


def test_tree_merge_combines_residuals_across_partitions(spark):
    sizes = [random.Random(doc_id).randint(1, 9) for doc_id in range(120)]
    docs = corpora.with_conflicting_columns(
        create_sized_documents(spark, sizes, 40), "sequence_id", "offset", "open"
    )
    packed_df = pack_documents(
        docs, make_char_encoder(), Packing(capacity=64, task_tokens=140, fan_in=2)
    )
    assert (
        len(sequence_loads(packed_df.collect(), 64)) <= math.ceil(sum(sizes) / 64) + 2
    )
    sequences = assemble_sequences(packed_df).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(120)
    )
    assert all(
        np.array_equal(
            np.frombuffer(row.ids, "<u4"), np.repeat(row.doc_ids, row.lengths)
        )
        for row in sequences
    )


def test_tree_merge_terminates_when_no_pieces_fit_together(spark):
    packed_df = pack_documents(
        create_sized_documents(spark, [6] * 200, 4),
        make_char_encoder(),
        Packing(capacity=10, task_tokens=60, fan_in=4),
    )
    assert sequence_loads(packed_df.collect(), 10) == [6] * 200


def test_leaves_no_mergeable_underfilled_sequences(spark):
    rows = [(doc_id, "a" * size) for doc_id, size in enumerate([6] * 8 + [4] * 8)]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 16), "doc_id long, text string"
    )
    packed_df = pack_documents(
        docs, make_char_encoder(), Packing(capacity=10, task_tokens=48, fan_in=16)
    )
    lengths = sorted(sequence_loads(packed_df.collect(), 10))
    assert sum(lengths) == 80
    assert lengths[0] + lengths[1] > 10
