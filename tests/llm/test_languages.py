"""Test that language identification matches n-gram kernel ridge regression and is accurate on held-out texts."""

import zlib

import numpy as np
import pytest

from tests.llm import corpora
from tillhouse.llm import jobs
from tillhouse.llm.languages import LanguageTrainingConfig, fit_language_model

SYLLABLES = {"aa": "ka ti mo ru", "bb": "sch ei un dt", "cc": "на то ри ск"}


def test_held_out_accuracy_without_label_leakage(spark, tmp_path, medium_source):
    ground_truth = corpora.read_documents(medium_source)
    held_out = {
        doc_id: lang
        for doc_id, _, lang, _ in ground_truth
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = [
        (doc_id, text, "xx" if doc_id in held_out else lang)
        for doc_id, text, lang, _ in ground_truth
    ]
    rows += corpora.make_edge_case_documents()
    actual = jobs.predicted_languages(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).collect()
    assert len(actual) == len(rows)
    assert {
        row.doc_id
        for row in actual
        if row.held_out and 0 <= row.doc_id < len(ground_truth)
    } == set(held_out)
    assert (
        np.mean(
            [
                row.lang_pred == held_out[row.doc_id]
                for row in actual
                if row.doc_id in held_out
            ]
        )
        >= 0.97
    )
    assert all(
        row.lang_pred != "xx" and 0 <= row.score <= 1 and row.held_out is not None
        for row in actual
    )
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        None,
    }


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    def kernel(left, right):
        return (
            len(extract_ngrams(left) & extract_ngrams(right))
            / (len(extract_ngrams(left)) * len(extract_ngrams(right))) ** 0.5
        )

    train_rows = [
        (0, corpora.generate_text(seed, 4, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(6)
    ]
    test_texts = [
        corpora.generate_text(9, 2, syllables) + " kaeiто"
        for syllables in SYLLABLES.values()
    ]
    gram_matrix = np.array(
        [[kernel(left[1], right[1]) for right in train_rows] for left in train_rows]
    )
    dual_coefs = np.linalg.solve(
        gram_matrix + 0.05 * np.eye(len(train_rows)),
        [[row[2] == lang for lang in SYLLABLES] for row in train_rows],
    )
    expected = (
        np.array([[kernel(text, row[1]) for row in train_rows] for text in test_texts])
        @ dual_coefs
    )

    model = fit_language_model(
        corpora.create_documents_df(spark, train_rows * 2),
        LanguageTrainingConfig(longest_gram=3, ridge=0.05),
    )
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, enumerate(test_texts)), "score"
    )
    actual = model.predict(docs).orderBy("doc_id").collect()
    assert [row.lang_pred for row in actual] == list(SYLLABLES)
    assert [row.score for row in actual] == pytest.approx(
        expected.max(axis=1), abs=1e-4
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_uses_end_of_long_text_and_marks_numeric_text_undetermined(spark):
    train_rows = [
        (0, corpora.generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    model = fit_language_model(
        corpora.create_documents_df(spark, train_rows),
        LanguageTrainingConfig(max_texts=30, landmarks=9),
    )
    texts = [
        "1 " * 200_000 + corpora.generate_text(99, 30, SYLLABLES["cc"]).upper(),
        "12 + 3½",
    ]
    actual = (
        model.predict(corpora.create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in actual] == ["cc", "und"]


def test_predicts_undetermined_when_there_are_no_labels(spark):
    docs = corpora.create_documents_df(spark, [(1, "some words", None)])
    assert tuple(
        fit_language_model(docs).predict(docs).select("lang_pred", "score").first()
    ) == ("und", 0)
