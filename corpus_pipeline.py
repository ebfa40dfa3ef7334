"""Build packed training sequences from raw documents: filter, deduplicate, remove repeated passages, mask PII, pack.

Each stage's output is written as Parquet to the shared scratch directory and read by the next stage, so losing an
executor only reruns tasks of the current stage. Each stage documents how it handles null, empty and duplicate rows.
Extra columns pass through until packing, and an empty corpus produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages
from tillhouse.llm.corpus import read_table
from tillhouse.llm.frames import working_space

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("minhash_near_dedup", stages.keep_one_of_each_group),
    ("suffix_array_dedup", stages.remove_repeated_passages),
    ("pii", stages.mask_personal_data),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed pieces. ``sf_dir`` must contain ``documents`` and their ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with working_space(spark) as persist_output:
            docs = persist_output(stage(spark, docs, sf_dir))
    return docs
