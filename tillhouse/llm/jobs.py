"""Jobs that run the corpus operators on a source directory. Large outputs are summarised by size and checksum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.corpus import read_table, get_tokenizer_path
from tillhouse.llm.cotraining import fit_quality_model
from tillhouse.llm.languages import fit_language_model
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.outliers import detect_outliers
from tillhouse.llm.repeated_passages import find_repeated_passages
from tillhouse.llm.sanitisation import sanitise
from tillhouse.llm.search import quantise, top_inner_products
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.stages import pack_sequences

_PII_KINDS = ("email", "ip", "card", "phone")


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again."""
    vocabulary = bpe.Vocabulary.read(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode(
        read_table(spark, source, "documents").select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, source: str, percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, source, "documents"), percent).drop(
        "key"
    )


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each piece's sequence and offset."""
    pieces = pack_sequences(
        spark, read_table(spark, source, "documents"), source, tokenizer_dir
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's PII matches by kind, and list all spans that sanitisation would redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def quality_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag outliers using the base rules and each document's distance from others of the same language and source."""
    return detect_outliers(read_table(spark, source, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def predicted_languages(spark: SparkSession, source: str, folds: int = 5) -> DataFrame:
    """Predict every document's language. Folds are assigned by id checksum, and one is held out for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    docs = read_table(spark, source, "documents")
    predictions = fit_language_model(docs.filter(fold != 0)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, source: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by bytes. ``grown_shard`` is null, as adding a shard moves every boundary."""
    return assign_shards(
        read_table(spark, source, "documents").select("doc_id", "text"), shards
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passage_removal(
    spark: SparkSession, source: str, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Remove all repeated passages of at least ``min_bytes``, and summarise each document's remaining text.

    ``n_repeated_words`` counts words in repeated passages of at least ``min_words``, even those too short to remove.
    ``has_repeats`` is true if the document contains a passage of either kind.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )

    n_removed = sum_span_lengths("removed_spans")
    n_repeated_words = sum_span_lengths("repeated_word_spans")
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return find_repeated_passages(docs, min_bytes, min_words=min_words).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
        ((n_removed > 0) | (n_repeated_words > 0)).alias("has_repeats"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality and toxicity with a classifier co-trained from the labelled subset."""
    docs = read_table(spark, source, "documents")
    model = fit_quality_model(docs, read_table(spark, source, "labels"))
    return model.score(docs).select("doc_id", "quality_score", "toxic_score", "kept")


_JOBS = (
    token_round_trip,
    near_duplicate_groups,
    nearest_embeddings,
    packed_pieces,
    personal_data_spans,
    quality_outliers,
    predicted_languages,
    balanced_shards,
    repeated_passage_removal,
    quality_scores,
)
JOBS = {job.__name__: job for job in _JOBS}
