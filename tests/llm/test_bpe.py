"""Test that chunked BPE encoding matches tiktoken on whole texts and that decoding restores the input."""

import random
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from tests.llm import corpora
from tillhouse.llm import bpe, jobs
from tillhouse.llm.corpus import get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def digest(text):
    return sha256(text.encode()).hexdigest()


def make_reference_encoder(vocabulary):
    ranks = vocabulary.ranks()
    encoding = tiktoken.Encoding(
        "whole", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_round_trip_job_matches_reference_on_edge_cases(spark, tmp_path, vocabulary):
    rows = corpora.make_edge_case_documents()
    encode = make_reference_encoder(vocabulary)
    expected = [
        (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(text or ""),
        )
        for doc_id, text, *_ in rows
        for token_ids in [encode(text)]
    ]
    actual = jobs.token_round_trip(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize(
    "pattern, chunk_chars, overlap",
    [
        (bpe.SPLIT_PATTERN, 40, 24),
        (bpe.SPLIT_PATTERN, 7, 7),
        (r"\p{N}{1,3}| ?\P{N}", 31, 16),
    ],
    ids=["wide overlap", "narrow overlap", "digits in threes"],
)
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, vocabulary, pattern, chunk_chars, overlap
):
    rng = random.Random(1)
    # U+088F is a letter only in recent versions of Unicode.
    fragments = [
        "'ll",
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "the",
        "é",
        "語",
        "🙂",
        "1234567",
        "!!",
        " ",
        "࢏'s",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(150)]
    texts += [
        "x" * 500,
        " " * 300 + "a",
        "7" * 200,
        corpora.generate_text(1, 40) + "=" * 99 + corpora.generate_text(2, 40),
    ]
    vocabulary = bpe.Vocabulary(vocabulary.rank_file, pattern)
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, enumerate(texts)), "ids"
    )
    actual = (
        bpe.encode(docs, vocabulary, chunk_chars, overlap).orderBy("doc_id").collect()
    )
    assert [row.ids for row in actual] == list(
        map(make_reference_encoder(vocabulary), texts)
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_chunks_align_unless_a_pre_token_spans_the_overlap(spark):
    texts_df = spark.createDataFrame(
        [("prose", corpora.generate_text(1, 200)), ("run", "x" * 900)],
        "key string, text string",
    )
    chunks_df = bpe._pre_tokenise_chunks(
        texts_df, bpe._make_splitter(bpe.SPLIT_PATTERN), 100, 40
    )
    boundaries = bpe._align_chunk_boundaries(chunks_df, 100, 40).collect()
    assert {row.key for row in boundaries} == {"prose"}
    assert sum(row.last - row.first for row in boundaries) == len(
        corpora.generate_text(1, 200)
    )


def test_decode_returns_raw_bytes_and_skips_invalid_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks()[b"\xc3"]
    letter_id = vocabulary.ranks()[b"a"]
    ids_df = spark.createDataFrame(
        [([lead_byte_id],), (None,), ([],), ([None, -1, letter_id, 10**8],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == [b"\xc3", b"", b"", b"a"]
