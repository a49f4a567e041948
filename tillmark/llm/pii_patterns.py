"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers.

Each kind is matched independently, leftmost first and without overlap. A match that fails
validation is dropped, and its substrings are not retried. Matching takes linear time on any input.
"""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_AT_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

# The digit sum of twice each digit, for the Luhn check.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield the kind, start byte and end byte of every valid match."""
    for start, end in _find_email_spans(text):
        yield "email", start, end
    if not any(digit in text for digit in b"0123456789"):
        return
    for kind, (pattern, is_valid) in _NUMERIC_RULES.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def fails_validation(kind: str, candidate: bytes) -> bool:
    """Return whether a candidate fits its kind's pattern but is invalid, e.g. an order number."""
    if kind not in _NUMERIC_RULES:
        return False
    pattern, is_valid = _NUMERIC_RULES[kind]
    return pattern.fullmatch(candidate) is not None and not is_valid(candidate)


def _find_email_spans(text: bytes) -> Iterator[tuple[int, int]]:
    """Find emails by scanning back from each domain; starting at each letter would be quadratic."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_BYTES)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(match: bytes) -> bytes:
    return match.translate(None, b" ().+-")


def _is_valid_ip(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all(len(octet) <= 3 and int(octet or b"0") <= 255 for octet in octets)


def _is_valid_card(match: bytes) -> bool:
    digits = [byte - ord("0") for byte in reversed(_extract_digits(match))]
    checksum = sum(digits[::2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_valid_phone(match: bytes) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


_NUMERIC_RULES = {
    "ip": (_IP, _is_valid_ip),
    "card": (_CARD, _is_valid_card),
    "phone": (_PHONE, _is_valid_phone),
}
