"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, using leftmost non-overlapping matches. A match that fails
validation is dropped, and none of its substrings are retried. All searches run in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` character spans by kind (email, ip, card, phone), then start."""
    yield from (("email", *span) for span in _find_email_spans(text))
    rules = (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each domain to avoid rescanning long words."""
    prev_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            prev_end = domain.end()


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    numbers = [int(char) for char in reversed(match) if char in digits]
    checksum = sum(numbers[::2]) + sum(
        sum(divmod(2 * number, 10)) for number in numbers[1::2]
    )
    return 16 <= len(numbers) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(char in digits for char in match) <= 15
