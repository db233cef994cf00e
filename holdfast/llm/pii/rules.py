"""Rule-based detection of fixed-format PII: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator

from holdfast.llm.spans import Span
from holdfast.llm.texts import Texts

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", candidate)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(candidate: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", candidate)) <= 15


_NUMERIC_RULES = {
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails outwards from the `@`; matching the local part first is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def find_by_rule(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind, dropping any that fail validation."""
    numeric_spans = (
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _NUMERIC_RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [*_find_emails(text), *numeric_spans]


def find_in_batch(texts: Texts) -> list[list[Span]]:
    """Return the rule matches for each text. Texts without a digit or `@` skip the Python scan."""
    spans_by_row = {row: find_by_rule(text) for row, text in texts.matching("[0-9@]")}
    return [spans_by_row.get(row, []) for row in range(len(texts))]
