"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

# Java regex for prefiltering: text that does not match cannot contain an identifier.
PREFILTER_PATTERN = (
    r"[@+0-9](?:(?<=@)[A-Za-z0-9-]|(?<=\+)[0-9]|\.[0-9]++\.[0-9]|(?:[\x20-]?[0-9]){15})"
)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each identifier's (kind, start, end) in code points, ordered by kind and then start.

    Matches are leftmost and non-overlapping within a kind. A match that fails validation is
    dropped without retrying a shorter one. Runs in time linear in the text length.
    """
    yield from (("email", *span) for span in _find_emails(text))
    numeric_rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def canonicalize(kind: str, written: str) -> str:
    """Normalize an identifier: digits only for card and phone numbers, lowercase otherwise."""
    return _digits(written) if kind in ("card", "phone") else written.lower()


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find email spans by scanning back from each domain; a forward scan is O(n²) on long words."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()


def _digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _is_ip(written: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in written.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""
    digits = _digits(written)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(written: str) -> bool:
    return 8 <= len(_digits(written)) <= 15
