"""Test removed byte spans and repeated word spans against a brute-force sliding-window count."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpora
from tillhouse.llm import jobs
from tillhouse.llm.repeated_passages import find_repeated_passages
from tillhouse.llm.string_sort import SortedStrings, multikey_quicksort


def brute_force_byte_dedup(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removed_mask[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(bounds[::2], bounds[1::2])), np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def brute_force_word_spans(texts, length):
    """Yield the word spans covered by repeated passages for each text."""
    texts = [tuple((text or "").encode().split()) for text in texts]
    window_counts = Counter(
        words[start : start + length]
        for words in texts
        for start in range(len(words) - length + 1)
    )
    for words in texts:
        repeated_mask = np.zeros(len(words), bool)
        for start in range(len(words) - length + 1):
            if window_counts[words[start : start + length]] > 1:
                repeated_mask[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(repeated_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(bounds[::2], bounds[1::2]))


def test_job_matches_brute_force_on_sample_and_edge_cases(
    spark, tmp_path, small_source
):
    at_threshold = corpora.generate_text(71, 99)[:400]
    below_threshold = corpora.generate_text(72, 99)[:399]
    boundary_cases = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        at_threshold[:200],
        at_threshold[200:],
        "z" * 400,
        "y" * 401,
    ]
    rows = corpora.read_documents(small_source) + corpora.make_edge_case_documents()
    rows += enumerate([*boundary_cases, "ab" * 40_000], 8000)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text, *_), (spans, kept_bytes) in zip(
            rows, brute_force_byte_dedup([row[1] for row in rows], 400)
        )
    ]
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_word_spans([row[1] for row in rows], 51)
    ]
    expected = [
        (*row, count, row[2] > 0 or count > 0)
        for row, count in zip(expected, repeated_word_counts)
    ]
    actual = jobs.repeated_passage_removal(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert [row[2] for row in expected[-9:]] == [400, 400, 0, 0, 0, 0, 0, 401, 80_000]


@pytest.mark.parametrize("length", [8, 21, 40])
def test_matches_are_found_across_bucket_boundaries(spark, length):
    rng = random.Random(length)

    def generate_noise(max_length):
        return "".join(rng.choices("ab\0c", k=rng.randint(0, max_length)))

    passages = [
        corpora.generate_text(seed, 20)[: length + delta]
        for seed, delta in enumerate((-7, -4, -2, 9))
    ]
    texts = [
        generate_noise(20) + rng.choice(passages) + generate_noise(20)
        for _ in range(300)
    ]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, enumerate(texts)), "kept_bytes"
    )
    actual = (
        find_repeated_passages(docs, length, bucket_suffixes=1200 // length)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed_spans, row.kept_bytes) for row in actual] == list(
        brute_force_byte_dedup(texts, length)
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_kept_text_drops_partial_utf8_characters(spark):
    docs = corpora.create_documents_df(
        spark, [(1, "aé shared text ä1"), (2, "bĩ shared text ö2")]
    )
    actual = find_repeated_passages(docs, 8).orderBy("doc_id").collect()
    assert [(row.kept_bytes, row.kept_text) for row in actual] == [
        (b"a\xc3\xa41", "a1"),
        (b"b\xc4\xb62", "b2"),
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=4, max_size=4), min_size=1, max_size=50
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert np.array(rows)[multikey_quicksort(np.array(rows))].tolist() == sorted(rows)


@given(
    st.lists(st.text("a\0", max_size=18).map(str.encode), min_size=1, max_size=12),
    st.integers(1, 18),
)
def test_prefix_classes_distinguish_null_bytes_from_end_of_string(strings, length):
    class_ids = SortedStrings(pa.array(strings)).prefix_classes(length)
    prefixes = [
        (string[:length], class_id)
        for string, class_id in zip(strings, class_ids)
        if len(string) >= length
    ]
    assert all(
        (left == right) == (left_class == right_class)
        for left, left_class in prefixes
        for right, right_class in prefixes
    )


def test_job_removes_passages_by_byte_length_and_reports_input_size(spark, tmp_path):
    short_passage, long_passage = (
        " ".join(f"{stem}{n:02}" for n in range(60)) for stem in ("ab", "cdefgh")
    )
    rows = list(
        enumerate(
            [
                f"1{short_passage}2",
                f"3{short_passage}4",
                f"5{long_passage}6",
                f"7{long_passage}8",
                "left alone",
            ]
        )
    )
    actual_df = jobs.repeated_passage_removal(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).orderBy("doc_id")
    assert actual_df.select("n_bytes", "n_removed").collect() == [
        (301, 0),
        (301, 0),
        (541, 539),
        (541, 539),
        (10, 0),
    ]


def test_job_reports_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    below_threshold, at_threshold = (
        " ".join(f"{stem}{n}" for n in range(count))
        for stem, count in (("a", 50), ("b", 51))
    )
    texts = [
        f"1 {below_threshold} 2",
        f"3 {below_threshold} 4",
        f"5 {at_threshold} 6",
        f"7 {at_threshold} 8",
        at_threshold.replace(" ", "\r\n"),
        "left alone",
    ]
    actual_df = jobs.repeated_passage_removal(
        spark, corpora.write_source(tmp_path, documents=list(enumerate(texts)))
    )
    assert actual_df.orderBy("doc_id").collect() == [
        (
            doc_id,
            len(text),
            0,
            0,
            sha256(text.encode()).hexdigest(),
            num_repeated_words,
            num_repeated_words > 0,
        )
        for doc_id, (text, num_repeated_words) in enumerate(
            zip(texts, [0, 0, 51, 51, 51, 0])
        )
    ]


@pytest.mark.parametrize("length", [1, 6])
def test_word_matches_are_found_across_bucket_boundaries(spark, length):
    rng = random.Random(length)
    passages = [
        corpora.generate_text(seed, length + delta)
        for seed, delta in enumerate((-1, 0, 4))
    ]
    texts = [
        f"{corpora.generate_text(n, 3)} {rng.choice(passages)} {corpora.generate_text(n + 300, 3)}"
        for n in range(10, 310)
    ]
    texts += ["x " * length, "y " * (length + 1), None]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, enumerate(texts)), "repeated_word_spans"
    )
    actual = (
        find_repeated_passages(docs, bucket_suffixes=900 // length**2, min_words=length)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.repeated_word_spans for row in actual] == list(
        brute_force_word_spans(texts, length)
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_long_texts_below_min_words_have_no_repeated_word_spans(spark):
    docs = corpora.create_documents_df(
        spark, enumerate(["a" * 60, "a" * 60, " " * 60, " " * 60])
    )
    assert [
        row.repeated_word_spans
        for row in find_repeated_passages(docs, min_words=2).collect()
    ] == [[]] * 4
