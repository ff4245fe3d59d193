"""Regex detection of structured PII: email and IP addresses, card and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII entity's kind and its code point offsets, ``start`` inclusive and ``end`` exclusive."""

    kind: str
    start: int
    end: int


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_email(match: re.Match) -> bool:
    return match["rest"] is not None


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return match["rest"] is not None and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_digits(match)) <= 15


# Regex and validator for each kind. The email and IP patterns also match a prefix without its
# ``rest`` group: consuming it whole keeps matching linear-time on long runs of letters or digits.
_PII_PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(
            r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
        ),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PII_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, without retrying shorter matches.

    Spans of the same kind never overlap, but spans of different kinds may.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
