"""Redaction of PII and the terms that disclose it (Sánchez and Batet, JASIST 2016).

The identifiers in a text are its protected entities. Masking them is not enough if the text retains a quasi-identifier,
such as a surname or street that only co-occurs with one of them. A term's *disclosure* score for an entity is their
pointwise mutual information (PMI) divided by the entity's information content, both computed from corpus-wide document
frequencies: 0 if they are independent, 1 if the term implies the entity. A term that reaches the threshold is
generalised to a short prefix if the prefix scores below the threshold, and is redacted otherwise.

Every term in a text is scored against every identifier in that text. Most identifiers occur in a single text, where
any rare word would appear to imply them, so the counts are smoothed. A lower threshold applies to the few words on
either side of an identifier, where its owner is usually named.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import returning_memory
from tillhouse.llm.frames import (
    store,
    unnest_input_columns,
    normalised_text,
    working_space,
    nest_input_columns,
)
from tillhouse.llm.identifiers import Span, find_identifiers
from tillhouse.operators.layout import allow_skew_split

_TERM = re.compile(r"[^\W\d_]+")
_STEM_LETTERS = 2
_ELLIPSIS = "…"
_REDACTION_MARKER = "[REDACTED]"
_MAX_BUFFERED_TERMS = 500_000
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_RESULT_TYPE = pa.struct(
    {"pii_spans": pa.list_(_SPAN_TYPE), "sanitised_text": pa.string()}
)
_STRING_LIST_TYPE = pa.list_(pa.string())
_SENSITIVE_TYPE = pa.struct(
    {
        "key": pa.binary(),
        "mentions": pa.list_(
            pa.struct({"entity": pa.string(), "near": _STRING_LIST_TYPE})
        ),
        "terms": _STRING_LIST_TYPE,
    }
)
_SENSITIVE_SCHEMA = "key binary, mentions array<struct<entity: string, near: array<string>>>, terms array<string>"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, replacement: string>>"
)


@dataclass(frozen=True)
class DisclosureConfig:
    """Score thresholds at which a term is considered to disclose an entity.

    ``threshold`` applies anywhere in a text; within ``near_words`` of the identifier, ``near_threshold`` is sufficient.
    For an identifier that occurs once, a word reaches 0.85 if it occurs in about 1 of 100 documents, 7 of a million or
    20 of a billion. It reaches 0.95 if it is unique to that document in a corpus of more than 2²⁰.
    """

    threshold: float = 0.95
    near_threshold: float = 0.85
    near_words: int = 4


def find_disclosing_terms(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs whose ``disclosure`` score reaches the threshold.

    Terms are lower-case words or their generalisations. P(entity | term) is smoothed by counting one extra document
    that contains only the term, which down-weights pairs with little evidence.
    """
    return _find_disclosing_terms(_build_entity_term_pairs(docs, config), config)


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact PII, adding ``pii_spans`` (``kind``, ``start``, ``end``, ``replacement``) and ``sanitised_text``.

    Identifier spans are listed first, ordered by kind and start. Any other terms that disclose one of the document's
    own identifiers follow with kind ``term``, so documents without identifiers are unchanged. Overlapping spans are
    replaced together, using the replacement of the span that starts first.

    Each row, including duplicates, counts as a document and is returned once; ``doc_id`` is not used. Null text is
    treated as empty, long texts are not truncated, and thresholds are inclusive. Input columns are preserved unless
    they share a name with an output column. Empty input returns no rows.
    """
    with working_space(docs.sparkSession) as store_result:
        pairs = store(_build_entity_term_pairs(docs, config))
        disclosing_pairs = pairs.join(
            store(_find_disclosing_terms(pairs, config)),
            ["entity", "term"],
            "left_semi",
        )
        terms_per_text = store_result(
            disclosing_pairs.groupBy("key").agg(
                F.collect_set("term").alias("disclosing")
            )
        )
    redact_udf = F.arrow_udf(
        _rewrite, f"pii_spans {_SPANS_SCHEMA}, sanitised_text string"
    )
    redacted = (
        nest_input_columns(
            docs.filter(_may_contain_pii()), key=_text_key(), text=normalised_text()
        )
        .join(terms_per_text, "key", "left")
        .withColumn("result", redact_udf("text", "disclosing"))
    )
    unchanged = nest_input_columns(
        docs.filter(~_may_contain_pii()), text=normalised_text()
    )
    return unnest_input_columns(
        redacted, **{name: F.col("result")[name] for name in _RESULT_TYPE.names}
    ).union(
        unnest_input_columns(
            unchanged,
            pii_spans=F.array().cast(_SPANS_SCHEMA),
            sanitised_text=F.col("text"),
        )
    )


def _may_contain_pii() -> Column:
    return normalised_text().rlike("[0-9@]")


def _text_key() -> Column:
    return F.unhex(F.md5(normalised_text()))


def _generalise_term(term: str) -> str:
    return term[:_STEM_LETTERS] + _ELLIPSIS


def _extract_terms(text: str) -> set[str]:
    """Return the distinct lower-cased words in a text, plus their generalisations."""
    terms = set(map(str.lower, set(_TERM.findall(text))))
    return terms | {
        stem + _ELLIPSIS for stem in {term[:_STEM_LETTERS] for term in terms}
    }


def _mask_spans(text: str, spans: list[Span]) -> str:
    return _replace_spans(
        text,
        [
            span._replace(replacement=" " * (span.end - span.start))
            for span in _merge_overlapping_spans(spans)
        ],
    )


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _replace_spans(text: str, disjoint_spans: list[Span]) -> str:
    ends = [0, *(span.end for span in disjoint_spans)]
    return (
        "".join(
            text[end : span.start] + span.replacement
            for end, span in zip(ends, disjoint_spans)
        )
        + text[ends[-1] :]
    )


def _extract_context_terms(
    text: str, spans: list[Span], near_words: int
) -> tuple[list[tuple[str, list[str]]], list[str]]:
    """Return each entity in a text with its nearby terms, and all terms outside the identifier spans."""
    masked_text = _mask_spans(text, spans)
    starts = [*(word.start() for word in _TERM.finditer(masked_text)), len(text)]
    nearby_terms = defaultdict(set)
    for span in spans:
        index = bisect_left(starts, span.start)
        context = masked_text[
            starts[max(index - near_words, 0)] : starts[
                min(index + near_words, len(starts) - 1)
            ]
        ]
        nearby_terms[
            _normalise_identifier(span.kind, text[span.start : span.end])
        ] |= _extract_terms(context)
    return [(entity, list(terms)) for entity, terms in nearby_terms.items()], list(
        _extract_terms(masked_text)
    )


def _find_sensitive_texts(docs: DataFrame, near_words: int) -> DataFrame:
    """Return ``key``, ``copies``, entity ``mentions`` and other ``terms`` for each distinct text with identifiers."""

    def extract_mentions_and_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                if spans := list(find_identifiers(text)):
                    rows.append((key, *_extract_context_terms(text, spans, near_words)))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _SENSITIVE_TYPE))

    return (
        docs.filter(_may_contain_pii())
        .select(_text_key().alias("key"), normalised_text().alias("text"))
        .mapInArrow(extract_mentions_and_terms, _SENSITIVE_SCHEMA)
        .groupBy("key")
        .agg(
            F.count("*").alias("copies"),
            F.first("mentions").alias("mentions"),
            F.first("terms").alias("terms"),
        )
    )


def _normalise_identifier(kind: str, value: str) -> str:
    """Return a canonical key for an identifier so that formatting variants compare equal."""
    return f"{kind}:{re.sub('[^0-9]', '', value) if kind in ('card', 'phone') else value.lower()}"


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the documents containing each term, pre-aggregating within each task before the shuffle."""

    @returning_memory
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush_counts() -> pa.RecordBatch:
            terms = pa.array(counts.keys(), pa.string())
            doc_counts = pa.array(counts.values(), pa.int64())
            counts.clear()
            return pa.record_batch({"term": terms, "documents": doc_counts})

        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(_extract_terms(text))
            if len(counts) >= _MAX_BUFFERED_TERMS:
                yield flush_counts()
        yield flush_counts()

    partial_counts = docs.select(normalised_text().alias("text")).mapInArrow(
        count_terms, "term string, documents long"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _build_entity_term_pairs(docs: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Build each text's candidate (``entity``, ``term``) pairs, flagging terms that occur ``near`` the entity.

    A pair's co-occurrence count cannot exceed the smaller of its two document frequencies. Pairs that miss both
    thresholds even at this upper bound are pruned, which keeps common words out of the pair shuffle without affecting
    the result.
    """
    sensitive_texts = store(_find_sensitive_texts(docs, config.near_words))
    mentions = sensitive_texts.select("key", "copies", F.inline("mentions"))
    entity_counts = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    terms = sensitive_texts.select("key", F.explode("terms").alias("term")).join(
        allow_skew_split(_compute_document_frequencies(docs)), "term"
    )
    max_score = _disclosure_score(F.least("with_entity", "with_term"))
    return (
        mentions.join(allow_skew_split(entity_counts), "entity")
        .withColumn("information", F.log(docs.count() / F.col("with_entity")))
        .join(terms, "key")
        .filter(max_score >= min(config.threshold, config.near_threshold))
        .withColumn("near", F.array_contains("near", F.col("term")))
    )


def _disclosure_score(cooccurrence_count: Column) -> Column:
    mutual_information = F.col("information") + F.log(
        cooccurrence_count / (F.col("with_term") + 1)
    )
    return F.try_divide(mutual_information, F.col("information"))


def _find_disclosing_terms(pairs: DataFrame, config: DisclosureConfig) -> DataFrame:
    threshold = F.least(
        F.lit(config.threshold), F.when(F.col("near"), config.near_threshold)
    )
    return (
        pairs.groupBy("entity", "information", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.bool_or("near").alias("near"))
        .withColumn("disclosure", _disclosure_score(F.col("with_both")))
        .filter(F.col("disclosure") >= threshold)
        .select("entity", "term", "disclosure")
    )


def _rewrite(texts: pa.Array, disclosing: pa.Array) -> pa.Array:
    rows = []
    for text, terms in zip(texts.to_pylist(), disclosing.to_pylist()):
        spans = list(find_identifiers(text))
        if terms:
            spans += _find_term_spans(_mask_spans(text, spans), set(terms))
        rows.append((spans, _replace_spans(text, _merge_overlapping_spans(spans))))
    return pa.array(rows, _RESULT_TYPE)


def _find_term_spans(text: str, disclosing: set[str]) -> Iterator[Span]:
    for match in _TERM.finditer(text):
        if (term := match[0].lower()) in disclosing:
            stem_is_safe = (
                len(term) > _STEM_LETTERS and _generalise_term(term) not in disclosing
            )
            yield Span(
                "term",
                *match.span(),
                _generalise_term(match[0]) if stem_is_safe else _REDACTION_MARKER,
            )
