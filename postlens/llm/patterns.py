"""Personal data that has a fixed form: e-mail and IP addresses, payment cards, phone numbers.

Each finder gives the leftmost non-overlapping matches of its kind in time
linear in the text.  A match that fails its check is dropped as a whole.
"""

from __future__ import annotations

import re
import string

KINDS = ("email", "ip", "card", "phone")

LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
NOT_DIGITS = {ord(c): None for c in " -().+"}
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[int, int, str]


def emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def ips(text: str) -> list[Span]:
    small = lambda part: len(part := part.lstrip("0")) < 4 and int(part or 0) < 256
    return [(*m.span(), "ip") for m in IP.finditer(text) if all(map(small, m[0].split(".")))]


def cards(text: str) -> list[Span]:
    return [(*m.span(), "card") for m in CARD.finditer(text) if len(m[0]) <= 40 and 12 <= len(d := m[0].translate(NOT_DIGITS)) <= 19 and luhn(d)]


def phones(text: str) -> list[Span]:
    return [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


def find(text: str) -> list[Span]:
    """All spans (start, end, kind), by start and then by the order of KINDS."""
    found = emails(text) if "@" in text else []
    if DIGIT.search(text):
        found += ips(text) + cards(text) + (phones(text) if "+" in text else [])
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))
