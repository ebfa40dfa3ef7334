"""Pipeline stages that turn raw documents into training sequences. Each takes a session, documents and the source path.

All stages read full texts without truncation and return no rows for empty input. All except packing preserve the input
schema, so a column whose name collides with an operator's output passes through unchanged, as do nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, get_tokenizer_path
from tillhouse.llm.cotraining import fit_quality_model
from tillhouse.llm.frames import (
    unnest_input_columns,
    use_small_batches,
    nest_input_columns,
)
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.repeated_passages import find_repeated_passages
from tillhouse.llm.sanitisation import sanitise
from tillhouse.llm.token_ids import byte_level_encoder

END_OF_DOCUMENT = 2
# Lower bound on the size of fifty words of prose, in bytes.
PASSAGE_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Filter out malformed or toxic documents with a classifier co-trained on ``docs`` and the source's labels.

    Null text is scored as empty and stays null if kept. A null language or source is treated as a regular value, and a
    row with a null id is unlabelled. Duplicate rows are kept or dropped together, and score thresholds are inclusive.
    """
    model = fit_quality_model(docs, read_table(spark, source, "labels"))
    return unnest_input_columns(
        model.score(_wrap_row(docs, "lang", "source")).filter("kept"),
        text=F.col("text"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the one with the smallest id.

    Rows with the same id and text are reduced to one. Otherwise, rows with null or blank text or a null id are all kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove every duplicated passage and drop documents left blank as a result. Null text stays null.

    All occurrences are removed, including those in duplicate rows, regardless of id. Empty and short texts are
    unchanged. ``n_chars``, if present, is recomputed from the new text.
    """
    use_small_batches(spark)
    deduplicated = find_repeated_passages(_wrap_row(docs, "doc_id"), PASSAGE_BYTES)
    return _unwrap_with_text(
        deduplicated.filter(r"size(removed_spans) = 0 OR kept_text RLIKE '\\S'"),
        F.col("kept_text"),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Mask personal identifiers and the terms that disclose them. No documents are dropped, and null text stays null.

    Masking depends only on the text, so duplicate rows get the same result. Text without identifiers, including empty
    text, is unchanged. Overlapping spans are merged. ``n_chars``, if present, is recomputed from the new text.
    """
    use_small_batches(spark)
    return _unwrap_with_text(sanitise(_wrap_row(docs)), F.col("sanitised_text"))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise each text, append the end-of-document id and pack the result with ``pack_documents``.

    Null or empty text yields one chunk containing only that id, and long text is split into chunks. Every row is
    packed, even if its id is null or duplicated. Other columns are dropped.
    """
    use_small_batches(spark)
    return pack_documents(
        docs,
        byte_level_encoder(
            get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), END_OF_DOCUMENT
        ),
    )


def _wrap_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose ``text`` and ``columns`` to an operator, nesting the input row in a struct to avoid name collisions."""
    nested = nest_input_columns(
        docs, **{name: F.col(name) for name in ("text", *columns)}
    )
    return nested.withColumn("row", F.col("row").withField("text", F.lit("")))


def _unwrap_with_text(nested: DataFrame, new_text: Column) -> DataFrame:
    text = F.when(F.col("text").isNotNull(), new_text)
    length_column = (
        {"n_chars": F.length(text).cast("long")}
        if "n_chars" in nested.schema["row"].dataType.names
        else {}
    )
    return unnest_input_columns(nested, text=text, **length_column)
