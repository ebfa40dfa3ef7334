"""Tests for clustering spelling variants of dish names. The misspellings are synthetic."""

from unicodedata import normalize

from tests.samples import NBSP
from tillhouse.quality.dish_names import cluster_names


def test_clusters_names_transitively_within_edit_distance_one(spark):
    long_name = "без лука " * 300
    clusters = [
        [
            "Чай с мёдом",
            f"{NBSP}ЧАЙ{NBSP}{NBSP}с\t\nмёдом{NBSP}",
            normalize("NFD", "чай с мёдом"),
            "Чай с медом",
        ],
        ["щи🍲", "щи", "и", NBSP],
        [long_name + "!", long_name + "?"],
        # Transposing adjacent characters counts as two edits.
        ["Борщ"],
        ["Брощ"],
    ]
    counts = [
        (name, 2 if name == names[0] else 1) for names in clusters for name in names
    ]
    rows = cluster_names(
        spark.createDataFrame(counts, "dish_name string, line_count long")
    ).collect()
    assert {row.dish_name: row[2:] for row in rows} == {
        name: (names[0], len(names)) for names in clusters for name in names
    }
