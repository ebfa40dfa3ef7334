"""Test text statistics against a reference, and robust detection of outliers that a classical estimator would mask."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.llm import corpora
from tillhouse.llm import jobs, outliers


def reference_text_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_job_matches_reference_statistics_and_filters_by_quality(
    spark, tmp_path, medium_source
):
    rows = (
        corpora.read_documents(medium_source)
        + corpora.make_edge_case_documents()
        + [(8000, "a a a a\n \n \nb <\r\nb <\nb <")]
    )
    actual = jobs.quality_outliers(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (row[0], *reference_text_statistics(row[1])) for row in rows
    )
    assert all(row.kept is False for row in actual if row.base_failed)

    kept_by_id = {row.doc_id: row.kept for row in actual if not row.base_failed}
    labels = [
        row
        for row in pq.read_table(f"{medium_source}/labels.parquet").to_pylist()
        if row["doc_id"] in kept_by_id
    ]
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"]]) >= 0.93
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.05
    )


def test_detects_outliers_per_language_and_source(spark):
    def make_tabular_text(seed):
        return corpora.generate_text(seed, 80).replace(" ", " | ")

    rows = [(n, corpora.generate_text(n, 80), "en", None) for n in range(200)]
    rows += [(n, make_tabular_text(n), "en", "tables") for n in range(200, 240)]
    outlier_rows = [
        (901, make_tabular_text(1), "en", None),
        (902, corpora.generate_text(2, 80), "en", "tables"),
    ]
    small_group_rows = [
        (903, make_tabular_text(3), "en", "rare"),
        (904, corpora.generate_text(4, 80), "en", "rare"),
        (905, make_tabular_text(5), None),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, rows + outlier_rows + small_group_rows),
        "kept",
        "vector",
        "n_words",
    )
    actual = outliers.detect_outliers(docs).collect()
    assert sorted(row.doc_id for row in actual if not row.kept) == [901, 902, 903]
    assert [row.doc_id for row in actual if row.distance is None] == [905]


def test_low_variance_feature_is_scaled_by_its_own_dispersion(spark):
    rows = [
        (n, corpora.generate_text(n, 80).replace(" ", ", ", 8 + n % 4))
        for n in range(200)
    ]
    # Synthetic cases: an outlier with far too many commas, and an inlier with a single symbol.
    rows += [
        (901, corpora.generate_text(1, 80).replace(" ", ", ", 45)),
        (902, rows[2][1].replace(",", "&", 1)),
    ]
    actual = outliers.detect_outliers(
        corpora.create_documents_df(spark, rows)
    ).collect()
    assert [row.doc_id for row in actual if not row.kept] == [901]


def test_robust_estimate_matches_sort_based_concentration_steps(spark, monkeypatch):
    monkeypatch.setattr(outliers, "_BROADCAST_MODELS", 0)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 6)) @ (np.eye(6) + 0.5)
    vectors[:400] = rng.normal(size=(400, 6)) + [9, -9, 0, 0, 0, 0]
    inliers = vectors[400:]
    for _ in range(30):
        centred = vectors - inliers.mean(axis=0)
        inliers = vectors[
            np.argsort(
                (centred @ np.linalg.inv(np.cov(inliers.T)) * centred).sum(axis=1)
            )[:1500]
        ]

    vectors_df = spark.createDataFrame(
        [(1, row) for row in vectors.tolist()], "population long, vector array<double>"
    )
    model = outliers.fit_populations(
        vectors_df, outliers.OutlierConfig(least_spread=1e-6, tolerance=1e-4)
    ).first()
    assert np.allclose(model.centre, inliers.mean(axis=0), atol=0.05)
    assert not np.allclose(model.centre, vectors.mean(axis=0), atol=1)
    covariance = np.cov(inliers.T) * outliers._trimming_correction(0.75)
    assert abs(model.log_determinant - np.linalg.slogdet(covariance)[1]) < 0.02
