"""Pattern-based detection of PII and secrets in a single text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A match from code point ``start`` to ``end`` (exclusive), with its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in found.split(".")
    )


def _is_card_number(found: str) -> bool:
    digits = _digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _contains_phone_or_card(found: str) -> bool:
    if found.startswith("+"):
        return len(_digits(found)) > 15
    return not _is_card_number(found) and any(
        part.isdigit() and _is_card_number(part) for part in found.split()
    )


class _PiiPattern(NamedTuple):
    clue: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]


# The ``found`` group captures the identifier. A final alternative outside it consumes a run that cannot start a match,
# to avoid rescanning the run from every character. ``clue`` is a cheap prefilter regex with no false negatives.
_PII_PATTERNS = {
    "email": _PiiPattern(
        "@",
        re.compile(
            r"(?P<found>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": _PiiPattern(
        r"\.[0-9]+\.[0-9]",
        re.compile(r"(?P<found>[0-9]+(?:\.[0-9]+){3})|[0-9]+"),
        _is_ip_address,
    ),
    "card": _PiiPattern(
        r"[0-9](?:[ -]?[0-9]){15}",
        re.compile(r"(?P<found>[0-9](?:[ -]?[0-9])+)"),
        _is_card_number,
    ),
    "phone": _PiiPattern(
        r"\+[0-9]",
        re.compile(r"(?P<found>\+[0-9][ ().0-9-]+[0-9])"),
        lambda found: 8 <= len(_digits(found)) <= 15,
    ),
    "numbers": _PiiPattern(
        r"[0-9][ ().0-9-]{15}",
        re.compile(r"(?P<found>\+?[0-9][ ().0-9-]*[0-9])"),
        _contains_phone_or_card,
    ),
    "secret": _PiiPattern(
        r"""[=:] {0,8}["']?[\w+/-]{16}""",
        re.compile(
            r"""(?i)(?:token|secret|password|api[_-]?key)["']? {0,8}[=:] {0,8}["']?(?P<found>[\w+/-]{16,})"""
        ),
        lambda found: bool(re.search("[0-9]", found)),
    ),
}
IDENTIFIER_KINDS = tuple(_PII_PATTERNS)


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation, in ``IDENTIFIER_KINDS`` order.

    IP octets must be at most 255, card numbers need 16 to 19 digits and a valid Luhn checksum, and phone numbers need
    8 to 15 digits. An invalid match is discarded entirely; if a phone or card number is invalid only because of
    adjacent numbers, the whole run is reported as ``numbers``. A secret is a long value containing a digit, assigned to
    a token, key or password. Matches of different kinds may overlap. Every identifier contains a digit or an ``@``.
    """
    for kind, rule in _PII_PATTERNS.items():
        if re.search(rule.clue, text):
            for match in rule.pattern.finditer(text):
                if match["found"] and rule.is_valid(match["found"]):
                    yield Span(kind, *match.span("found"), f"[{kind.upper()}]")
