"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from tests.llm import corpora
from tillhouse.llm import jobs, linking, near_duplicates
from tillhouse.llm.near_duplicates import (
    MultiIndex,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, threshold_percent):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    components = {doc_id: doc_id for doc_id, _ in shingled_docs}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [doc for doc in shingled_docs if doc[0] is not None and doc[1]], 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        if 100 * intersection_size >= threshold_percent * (
            len(left_shingles) + len(right_shingles) - intersection_size
        ):
            min_id, max_id = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return Counter(
        (doc_id, len(doc_shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, doc_shingles in shingled_docs
    )


def test_job_matches_brute_force_on_sample_and_edge_cases(
    spark, tmp_path, small_source
):
    words = corpora.generate_text(5, 104).split()
    borderline_rows = [
        (8001, " ".join(words)),
        (8002, " ".join(words[:89])),
        (8003, " ".join(words[16:])),
    ]
    short_rows = [
        (8004, "One  Two"),
        (8005, "one\ttwo"),
        (8006, "one two three"),
        (8007, "É"),
        (8008, "é"),
    ]
    rows = (
        corpora.read_documents(small_source)
        + corpora.make_edge_case_documents()
        + borderline_rows
        + short_rows
    )
    actual = jobs.near_duplicate_groups(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows, 85)
    components = {row.doc_id: row.component_id for row in actual}
    assert [components[doc_id] for doc_id in range(8001, 8009)] == [
        8001,
        8001,
        8003,
        8004,
        8004,
        8006,
        8007,
        8008,
    ]


def test_large_groups_and_chains_stay_connected_with_small_tiles(spark):
    base_text = corpora.generate_text(1, 100)
    chain = [corpora.generate_text(2, 100)]
    for step in range(40):
        chain.append(corpora.make_near_duplicate(chain[-1], step, 2))
    texts = (
        [
            corpora.make_near_duplicate(base_text, seed, 1 + seed % 4)
            for seed in range(150)
        ]
        + chain
        + [corpora.generate_text(3, 60)] * 100
    )
    random.Random(1).shuffle(texts)
    actual = (
        find_near_duplicates(
            corpora.create_documents_df(spark, enumerate(texts)), block_rows=16
        )
        .drop("key")
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(
        list(enumerate(texts)), 80
    )


@pytest.mark.parametrize(
    "index",
    [MultiIndex.for_similarity(0.85), MultiIndex(5, 8, 2, 4, 0), MultiIndex(9, 4, 0)],
)
def test_signatures_within_radius_share_a_bucket_for_any_mismatch_positions(
    spark, index
):
    rng, signatures = np.random.default_rng(1), []
    base_signature = rng.integers(
        0, 1 << index.bits, (index.chunks, index.chunk_symbols), np.uint16
    )
    for _ in range(200):
        signature = base_signature ^ (
            rng.integers(0, 1 << index.bits, base_signature.shape, np.uint16)
            * (rng.random(base_signature.shape) < 0.3)
        )
        mismatches = np.tile(
            np.arange(index.chunk_symbols) <= index.chunk_errors, (index.chunks, 1)
        )
        borderline_chunk, *identical_chunks = rng.choice(
            index.chunks, index.spare_chunks + 1, replace=False
        )
        mismatches[borderline_chunk, 0] = mismatches[identical_chunks] = False
        assert mismatches.sum() == index.radius
        signatures += [
            signature.tobytes(),
            (signature ^ rng.permuted(mismatches, axis=1)).tobytes(),
        ]
    nodes_df = spark.createDataFrame(
        enumerate(signatures), "node long, signature binary"
    )
    entry_counts = Counter(
        (row.group, row.node // 2)
        for row in near_duplicates._build_index_entries(nodes_df, index).collect()
    )
    assert {
        pair_id for (_, pair_id), count in entry_counts.items() if count == 2
    } == set(range(200))


def test_shared_boilerplate_causes_few_bucket_collisions(spark):
    passage = corpora.generate_text(0, 60)
    index = MultiIndex.for_similarity(0.85)
    docs = corpora.create_documents_df(
        spark,
        [(n, f"{corpora.generate_text(n, 110)} {passage}") for n in range(1, 3001)],
    )
    nodes_df = near_duplicates._compute_signatures(docs, 5, index).withColumnRenamed(
        "doc_id", "node"
    )
    assert (
        near_duplicates._build_index_entries(
            nodes_df, replace(index, spare_chunks=0)
        ).count()
        > 1000
    )
    assert near_duplicates._build_index_entries(nodes_df, index).count() < 30


def test_prunes_non_duplicates_sharing_boilerplate_from_hot_buckets(spark, monkeypatch):
    passage = corpora.generate_text(0, 100)
    node_counts = []
    rows = [(n, f"{corpora.generate_text(n, 30)} {passage}") for n in range(1, 401)]
    rows += [(401, passage), (402, f"{passage} and so on"), (403, f"{rows[0][1]} too")]
    original_prune = near_duplicates._without_the_too_original

    def prune_and_record_counts(entries_df, *args):
        remaining_df = original_prune(entries_df, *args)
        node_counts.extend(
            df.select("node").distinct().count() for df in (entries_df, remaining_df)
        )
        return remaining_df

    monkeypatch.setattr(
        near_duplicates, "_without_the_too_original", prune_and_record_counts
    )
    actual = (
        find_near_duplicates(corpora.create_documents_df(spark, rows), 85)
        .drop("key")
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows, 85)
    assert node_counts[0] > 390 and node_counts[1] == 4


def test_assigns_no_tiles_when_all_members_match_group_representative(spark):
    members_df = spark.range(5000).selectExpr(
        "0L AS group", "id AS node", "0.01D AS weight", "false AS stray"
    )
    assert linking._assign_tiles(members_df).isEmpty()
    assert (
        linking._assign_tiles(
            members_df.withColumn("stray", members_df.node == 7)
        ).count()
        < 2 * 5000
    )


def test_finds_connected_components_across_tasks(spark):
    node_ids = random.Random(1).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*zip(node_ids, node_ids[1:]), (100, 101)], "node long, other long"
    )
    assert dict(
        linking.find_connected_components(edges_df, links_per_task=16).collect()
    ) == dict.fromkeys(range(1, 60), 0) | {101: 100}


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = corpora.generate_text(1, 200)
    rows = [
        (3, text),
        *[(2, corpora.make_near_duplicate(text, 1, 1))] * 2,
        (4, None),
        (5, ""),
        (None, text),
    ]
    actual = drop_near_duplicates(
        corpora.with_conflicting_columns(
            corpora.create_documents_df(spark, rows), "kept"
        )
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter([2, 4, 5, None])
    assert {row.kept for row in actual} == {"kept"}
    corpora.assert_conflicting_columns_preserved(actual)
