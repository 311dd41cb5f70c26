"""Regex detection of PII in standard formats: email and IP addresses, card and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without trying a shorter one. Worst-case running time is linear in the text length.
"""

import re
import string
from collections.abc import Iterator

from yearling.llm.tagger import Span

KINDS = ["email", "ip", "card", "phone"]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str, checksums: bool = True) -> list[Span]:
    """Return PII spans sorted by start, then kind. `checksums=False` skips the card Luhn check."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip_address(m[0])]
        spans += [
            ("card", *m.span())
            for m in _CARD.finditer(text)
            if _is_card(m[0], checksums)
        ]
        spans += [
            ("phone", *m.span()) for m in _PHONE.finditer(text) if _is_phone(m[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain first to avoid quadratic scans of long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip_address(candidate: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in candidate.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(candidate: str, verify_checksum: bool) -> bool:
    digits = extract_digits(candidate)
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and (luhn_sum % 10 == 0 or not verify_checksum)


def _is_phone(candidate: str) -> bool:
    return 10 <= len(extract_digits(candidate)) <= 15
