"""Detect personal data (PII) in standard formats using regexes and check digit validation."""

from typing import NamedTuple

import regex

# (*SKIP) is only an optimisation: retrying inside a run that failed to match takes quadratic time.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
PATTERN_KINDS = tuple(_PATTERNS)


class Span(NamedTuple):
    """A text span in code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether a number ends in a valid Luhn check digit."""
    undoubled = map(int, digits[::-2])
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(undoubled) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return those that pass validation.

    Spans are ordered by kind, then by start offset.
    """
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, matched_text: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in matched_text.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = "".join(filter(str.isdigit, matched_text))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15
