"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import shared_folder

BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WORKING_FOLDER: ContextVar[str | None] = ContextVar("working_folder", default=None)


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes to bound Python worker memory. Results are unaffected."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def normalised_text() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def text_bytes() -> Column:
    """Return ``normalised_text`` as UTF-8 bytes."""
    return normalised_text().cast("binary")


def document_key() -> Column:
    """Return a 16-byte surrogate key from id and text, so that null or duplicate ids don't conflate documents."""
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":",
                F.col("doc_id").cast("string"),
                F.xxhash64(normalised_text()).cast("string"),
            )
        )
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a value in [0, 1), for sampling that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def task_count(total_size: float, max_per_task: float) -> int:
    """Return the number of tasks (at least one) needed so that each handles at most ``max_per_task``."""
    return max(1, math.ceil(total_size / max_per_task))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config for the actions run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame by writing it to the shared scratch directory and reading it back.

    The table survives executor loss, so its upstream shuffle files are released immediately. It is retained until
    the enclosing ``working_space`` exits or, if there is none, until the application ends.
    """
    return _materialise_to(_WORKING_FOLDER.get(), df)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialised in the block on exit. Yields a function to materialise a result in the outer scope."""
    outer_folder = _WORKING_FOLDER.get()
    with Folder(spark, shared_folder(spark)).working_child("work") as folder:
        token = _WORKING_FOLDER.set(folder)
        try:
            yield lambda df: _materialise_to(outer_folder, df)
        finally:
            _WORKING_FOLDER.reset(token)


def _materialise_to(folder: str | None, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = (
        Folder(spark, folder or shared_folder(spark)).create_temporary_child("corpus")
        + "/data"
    )
    with setting(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def nest_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add intermediate ``columns``, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_input_columns(nested_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``nest_input_columns`` and add ``result_cols``, replacing any input column of the same name."""
    new_cols = dict(result_cols)
    input_names = nested_df.schema["row"].dataType.names
    input_cols = [
        (
            new_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in new_cols
            else F.col("row")[name].alias(name)
        )
        for name in input_names
    ]
    return nested_df.select(
        *input_cols, *(column.alias(name) for name, column in new_cols.items())
    )
