"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.storage.files import Folder
from tillhouse.storage.scans import read_in_splits

# Hashed IDs make up most of a stored line. The default codec cannot compress them, while zstd halves their size.
PARQUET_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted on application exit, and return its path."""
    return Folder(spark, shared_folder(spark)).create_temporary_child(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, truncating lineage and giving joins accurate size statistics."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    df.write.parquet(path, compression=PARQUET_CODEC)
    return read_in_splits(spark, lambda reader: reader.schema(df.schema).parquet(path))
