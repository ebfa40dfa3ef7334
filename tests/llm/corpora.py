"""Helpers for building small test corpora. All texts, identifiers and credentials here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Intermediate column names used by the operators, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "chunk",
    "node",
    "group",
    "spans",
    "cut",
    "result",
    "range",
    "place",
    "copy",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "an be co du el fi go hu in ja ka lo"
) -> str:
    """Generate reproducible random text with two to four syllables per word."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a copy of ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering null, blank and very long texts, duplicate rows, and null, negative and reused IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (None, generate_text(9004, 90)),
        (None, None, None, None),
        (9005, generate_text(9005, 90)),
        (9005, generate_text(9005, 90)),
        (9006, generate_text(9006, 70), None),
        (9006, generate_text(9007, 70), "en", None),
        (-9008, "Ünï çödé 日本語 🙂\x00 <|endoftext|> it'll  \n\n  do  　x \x1c\x85"),
        (2**62, generate_text(9009, 30_000)),
    ]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema. For documents, ``lang`` defaults to "en" and ``source`` to "web"."""
    if name == "documents":
        rows = [
            (
                *row,
                *("en", "web")[len(row) - 2 :],
                None if row[1] is None else len(row[1]),
            )
            for row in rows
        ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table("documents", rows)).repartition(num_partitions)


def write_source(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the source tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def read_documents(source_dir: str) -> list[tuple]:
    return [
        tuple(row.values())[:4]
        for row in pq.read_table(f"{source_dir}/documents.parquet").to_pylist()
    ]


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )
