"""Tests for regex-based PII detection and corpus-based masking of terms that disclose PII.

All addresses, numbers, names and secrets here are synthetic.
"""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm import corpora
from tillhouse.llm import jobs
from tillhouse.llm.identifiers import find_identifiers
from tillhouse.llm.sanitisation import DisclosureConfig, find_disclosing_terms, sanitise


def passes_luhn(found):
    digits = [int(digit) for digit in reversed(re.sub("[ -]", "", found))]
    checksum = sum(
        digit if index % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for index, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 8 <= len(re.findall("[0-9]", found)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_identifiers_match_reference_patterns_on_random_text():
    rng = random.Random(1)
    fragments = [
        *"a_@.1 -(é٣",
        "b.c",
        ".1",
        ".25",
        "256",
        "0007",
        "+1",
        "4111 1111",
        "11111111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(20_000)
    ]
    assert {kind for text in texts for kind, *_ in reference_pii_spans(text)} == set(
        REFERENCE_PII_PATTERNS
    )
    for text in texts:
        assert [
            span[:3]
            for span in find_identifiers(text)
            if span.kind in REFERENCE_PII_PATTERNS
        ] == reference_pii_spans(text)


def test_detects_identifiers_in_adjacent_numbers():
    for numbers in ("+1 (555) 555-0100 4111111111111111", "4111111111111111 12345"):
        assert [span[:3] for span in find_identifiers(f"a {numbers} b")] == [
            ("numbers", 2, 2 + len(numbers))
        ]
    assert not list(find_identifiers("1990 1991 1992 1993 1994 1995"))


def test_scans_long_character_runs_without_excessive_backtracking():
    text = "a" * 300_000 + " @ " + "7" * 300_000 + " " + "0" * 9000 + ".1.2.3"
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


def test_job_reports_pii_spans_for_sample_and_edge_case_rows(
    spark, tmp_path, medium_source
):
    rows = corpora.read_documents(medium_source) + corpora.make_edge_case_documents()
    rows += [
        (1, "🙂 1.2.3.4@a.example +1 (555) 555-0100, 4111-1111-1111-1111, 1.2.3.256")
    ] * 2
    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = reference_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_PATTERNS
        ]
        expected[
            doc_id,
            *counts,
            sha256(",".join("%s:%d:%d" % span for span in spans).encode()).hexdigest(),
        ] += 1
    actual = jobs.personal_data_spans(
        spark, corpora.write_source(tmp_path, documents=rows)
    ).collect()
    assert Counter(row[:6] for row in actual) == expected
    assert "email:2:19,ip:2:9,card:39:58,phone:20:37" in {row.spans for row in actual}


@pytest.fixture(scope="module")
def office(spark):
    """Build a corpus where two names occur only near one email address; only one shares a prefix with a common word."""
    email_texts = [
        f"Ask Zyxwell at Anvilgate, the desk: zy@mail.example {corpora.generate_text(seed, 5)}"
        for seed in range(9)
    ]
    duplicate_texts = ["Qwopper has the number +1 555 555 0100"] * 9
    background_texts = [
        f"Ask at the desk {corpora.generate_text(seed, 30)}" for seed in range(100, 282)
    ]
    return corpora.create_documents_df(
        spark, enumerate(email_texts + duplicate_texts + background_texts)
    )


def test_disclosure_is_mutual_information_over_information_content(office):
    expected = math.log((9 / 10) / (9 / 200)) / -math.log(9 / 200)
    scores = dict(
        find_disclosing_terms(office)
        .filter("entity = 'email:zy@mail.example'")
        .drop("entity")
        .collect()
    )
    document_level_terms = find_disclosing_terms(
        office, DisclosureConfig(near_words=0)
    ).collect()
    assert sorted(row.term for row in document_level_terms) == sorted(
        [*scores, "qwopper", "qw…", "has", "ha…", "number", "nu…"]
    )
    assert scores == pytest.approx(
        {"zyxwell": expected, "zy…": expected, "anvilgate": expected}
    )
    assert find_disclosing_terms(
        office,
        DisclosureConfig(threshold=expected + 0.001, near_threshold=expected + 0.001),
    ).isEmpty()


def test_generalises_terms_when_safe_and_redacts_otherwise(office):
    actual = (
        sanitise(corpora.with_conflicting_columns(office, "pii_spans"))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        actual[0].sanitised_text
        == f"Ask [REDACTED] at An…, the desk: [EMAIL] {corpora.generate_text(0, 5)}"
    )
    assert [span[:3] for span in actual[0].pii_spans] == [
        ("email", 36, 51),
        ("term", 4, 11),
        ("term", 15, 24),
    ]
    assert actual[9].sanitised_text == "[REDACTED] [REDACTED] the [REDACTED] [PHONE]"
    assert all(
        row.sanitised_text == row.text and not row.pii_spans for row in actual[18:]
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_masks_name_near_single_occurrence_identifier_at_lower_threshold(spark):
    email_text = "Quillon said to write to the desk of Wrenfold at wf@mail.example or to the desk of Xanthe"
    background_texts = [
        f"Who said to write at the desk of {corpora.generate_text(seed, 3)} or not"
        for seed in range(150)
    ]
    actual = (
        sanitise(
            corpora.create_documents_df(
                spark, enumerate([email_text, *background_texts])
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    masked_text = (
        "Quillon said to write to the desk of Wr… at [EMAIL] or to the desk of Xanthe"
    )
    assert [row.sanitised_text for row in actual] == [masked_text, *background_texts]


def test_scores_distant_words_for_single_occurrence_identifier(spark):
    email_text = (
        "Quillon said to write to the desk at wf@mail.example or to the desk of Xanthe"
    )
    docs_df = corpora.create_documents_df(
        spark, enumerate([email_text, *["said to write at the desk of or"] * 150])
    )
    scores = dict(
        find_disclosing_terms(docs_df, DisclosureConfig(threshold=0.86))
        .drop("entity")
        .collect()
    )
    assert scores == pytest.approx(
        dict.fromkeys(
            ["quillon", "qu…", "xanthe", "xa…"], 1 - math.log(2) / math.log(151)
        )
    )


def test_masks_distant_name_cooccurring_with_email_in_only_two_documents(spark):
    email_texts = [
        "Quillon said to write to the desk at q@mail.example",
        "q@mail.example or write to the desk of Quillon",
    ]
    docs_df = corpora.create_documents_df(
        spark,
        enumerate([*email_texts, *["said to write at the quiet desk of or"] * 8000]),
    )
    assert [
        row.sanitised_text
        for row in sanitise(docs_df)
        .filter("size(pii_spans) > 0")
        .orderBy("doc_id")
        .collect()
    ] == [
        "Qu… said to write to the desk at [EMAIL]",
        "[EMAIL] or write to the desk of Qu…",
    ]


def test_fully_masks_overlapping_spans_and_secrets(spark):
    texts = [
        "to 10.0.0.1@a.example.",
        'token = "00ff00ff00ff00ff00ff" ok',
        "version 2.0",
        None,
    ]
    actual = (
        sanitise(corpora.create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised_text for row in actual] == [
        "to [EMAIL].",
        'token = "[SECRET]" ok',
        "version 2.0",
        "",
    ]
