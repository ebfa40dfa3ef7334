"""Test the co-training classifier's held-out accuracy and the exchange of pseudo-labels between its views."""

import numpy as np
import pyarrow.parquet as pq

from tests.llm import corpora
from tillhouse.llm import jobs
from tillhouse.llm.cotraining import CoTrainingConfig, fit_quality_model


def test_held_out_accuracy_and_calibration(spark, tmp_path, medium_source):
    labels = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_source}/labels.parquet").to_pylist()
    ]
    held_out = [row for row in labels if row[0] % 4 == 0]
    edge_case_labels = [
        (9001, None, None),
        (None, 1, 0),
        (9005, 1, 0),
        (9005, 1, None),
        (77_777, 0, 1),
    ]
    rows = corpora.read_documents(medium_source) + corpora.make_edge_case_documents()
    source_dir = corpora.write_source(
        tmp_path,
        documents=rows,
        labels=[row for row in labels if row[0] % 4] + edge_case_labels,
    )
    actual = jobs.quality_scores(spark, source_dir).collect()
    assert len(actual) == len(rows)
    assert all(
        0 <= row.quality_score <= 1
        and 0 <= row.toxic_score <= 1
        and row.kept is not None
        for row in actual
    )

    scores = {row.doc_id: row for row in actual}
    assert (
        np.mean(
            [
                (scores[doc_id].quality_score >= 0.5) == quality
                for doc_id, quality, _ in held_out
            ]
        )
        >= 0.97
    )
    assert (
        np.mean(
            [
                (scores[doc_id].quality_score - quality) ** 2
                for doc_id, quality, _ in held_out
            ]
        )
        <= 0.03
    )
    assert (
        np.mean(
            [
                scores[doc_id].kept
                for doc_id, quality, toxic in held_out
                if quality and not toxic
            ]
        )
        >= 0.97
    )


def test_content_view_learns_new_words_from_page_view_pseudo_labels(spark):
    def make_spam(seed, phrase):
        return f"{corpora.generate_text(seed, 40)} {phrase}"

    known_phrase = "cheap pills offer"
    new_phrase = "casino bonus jackpot"
    labelled = [(n, corpora.generate_text(n, 43), "en", "press") for n in range(150)]
    labelled += [(n, make_spam(n, known_phrase), "en", "farm") for n in range(150, 300)]
    unlabelled = [
        (n, corpora.generate_text(n, 43), "en", "press") for n in range(300, 500)
    ]
    unlabelled += [(n, make_spam(n, new_phrase), "en", "farm") for n in range(500, 700)]
    docs = corpora.create_documents_df(spark, labelled + unlabelled)
    labels_df = spark.createDataFrame(
        corpora.table("labels", [(n, int(n < 150), None) for n in range(300)])
    )
    test_docs = corpora.create_documents_df(
        spark,
        [
            (1, make_spam(801, new_phrase), "en", "other"),
            (2, corpora.generate_text(802, 43), "en", "other"),
        ],
    )

    def fit_and_predict(exchanges):
        model = fit_quality_model(
            corpora.with_conflicting_columns(docs, "quality", "views"),
            labels_df,
            CoTrainingConfig(exchanges),
        )
        actual = (
            model.score(corpora.with_conflicting_columns(test_docs, "kept"))
            .orderBy("doc_id")
            .collect()
        )
        corpora.assert_conflicting_columns_preserved(actual)
        return [row.kept for row in actual]

    assert (fit_and_predict(0), fit_and_predict(1)) == ([True, True], [False, True])


def test_pseudo_labels_transfer_rare_spam_pattern_between_views(spark):
    # The spam phrases are synthetic test data.
    def make_spam(seed, phrase):
        return f"{corpora.generate_text(seed, 40)} {phrase}"

    rows = [(n, make_spam(n, "cheap pills offer"), "en", "farm") for n in range(150)]
    rows += [(n, corpora.generate_text(n, 43), "en", "press") for n in range(150, 4000)]
    rows += [
        (n, make_spam(n, "casino bonus jackpot"), "en", "farm")
        for n in range(4000, 4040)
    ]
    labels_df = spark.createDataFrame(
        corpora.table("labels", [(n, int(n >= 150), None) for n in range(300)])
    )
    model = fit_quality_model(
        corpora.create_documents_df(spark, rows),
        labels_df,
        CoTrainingConfig(exchanges=1, max_pseudo=100),
    )
    test_rows = [
        (1, make_spam(5001, "casino bonus jackpot"), "en", "other"),
        (2, corpora.generate_text(5002, 43), "en", "other"),
    ]
    actual = (
        model.score(corpora.create_documents_df(spark, test_rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [False, True]


def test_toxic_words_are_learned_from_a_bounded_sample(spark):
    rows = [
        (n, corpora.generate_text(n, 60) + " grumblewort" * (n % 5 == 0))
        for n in range(900)
    ]
    labels_df = spark.createDataFrame(
        corpora.table("labels", [(n, 1, int(n % 5 == 0)) for n in range(600)])
    )
    docs = corpora.create_documents_df(spark, rows)
    scored_df = fit_quality_model(
        docs, labels_df, CoTrainingConfig(exchanges=1, max_labelled=200, max_pseudo=50)
    ).score(docs)
    assert all(row.kept == (row.doc_id % 5 != 0) for row in scored_df.collect())


def test_keeps_all_documents_when_there_are_no_labels(spark, tmp_path):
    actual = jobs.quality_scores(
        spark,
        corpora.write_source(tmp_path, documents=corpora.make_edge_case_documents()),
    ).collect()
    assert {row[1:] for row in actual} == {(0.5, 0.5, True)}
