"""Input table readers and path resolution for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.frames import use_small_batches


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``source``, and cap the session's Arrow batch size to handle long texts."""
    use_small_batches(spark)
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Give the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)
