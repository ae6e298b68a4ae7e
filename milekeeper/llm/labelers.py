"""Candidate PII span detection, and the weak labelers that vote on each span.

A labeler returns 1 (PII), -1 (not PII) or 0 (abstain).
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# A match of these kinds that passes validation is treated as PII regardless of the votes.
HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_VALIDATED_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Looser patterns, whose matches are left to the trained classifier. All of them require a digit.
_IDENTIFIER_PATTERN = re.compile(
    r"""(?<![\w-])(?:
        (?P<national_id>\d{3}-\d{2}-\d{4})
      | (?P<local_phone>(?:\(\d{3}\)\ ?|\d{3}[ .-])\d{3}[ .-]\d{4})
      | (?P<birth_date>\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})
      | (?P<account>[A-Z]{2}\d\d(?:\ ?[A-Z\d]{4}){3,7}(?:\ ?\d{1,3})?|\d(?:[ -]?\d){7,18})
      | (?P<secret>(?=[A-Za-z_-]*+\d)[\w-]{20,}+)
    )(?![\w-])""",
    re.VERBOSE | re.ASCII,
)
_DIGIT_PATTERN = re.compile("[0-9]")
_FULL_NAME_PATTERN = re.compile(
    r"[A-ZÀ-Ý](?<!\w\w)[a-zß-ÿ]++(?=( [A-ZÀ-Ý][a-zß-ÿ]++)\b)"
)
_OBFUSCATED_AT_PATTERN = re.compile(r"[\[(]at[\])]")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
)

PII_KINDS = (
    *HIGH_CONFIDENCE_KINDS,
    *_IDENTIFIER_PATTERN.groupindex,
    "spelled_email",
    "name",
)

# High-precision formats that rarely match anything else.
_STRICT_PATTERNS = {
    "email": r".+\.[A-Za-z]{2,}",
    "ip": r"(\d{1,3}\.){3}\d{1,3}",
    "card": r"(\d{4}[ -]?){3}\d{4}",
    "phone": r"\+\d{1,3}[ .-].+",
    "national_id": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "local_phone": r"(\([2-9]\d\d\) ?|[2-9]\d\d-)\d{3}-\d{4}",
    "spelled_email": r".+[. )\]][a-z]{2,}",
}

# Gazetteers: common given and family names, email providers, and well-known API key prefixes.
_GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara carlos carmen claire daniel david elena elizabeth
    emily emma françois hans isabel james jane javier jean jennifer john josé juan julia klaus laura
    linda luis manuel maria marie maría mary michael mohammed nathalie olivia patricia paul peter
    pierre priya richard robert sabine sarah sophie stefan susan thomas ursula wei william
    wolfgang""".split()
)
_FAMILY_NAMES = frozenset(
    """becker bernard brown chen davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález johnson jones khan kim lópez martin martínez meyer miller moreau müller nguyen patel
    pérez rodríguez schmidt schneider singh smith sánchez taylor wagner wang weber williams
    wilson""".split()
)
_EMAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail orange outlook proton yahoo".split()
)
_API_KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# Context keywords that precede each PII kind, in English, French, German and Spanish.
_EMAIL_KEYWORDS = "contact correo courriel email kontakt mail write"
_PHONE_KEYWORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_KEYWORDS_BY_KIND = {
    "email": _EMAIL_KEYWORDS,
    "ip": "address client host ip login",
    "card": "card carte karte mastercard tarjeta visa",
    "phone": _PHONE_KEYWORDS,
    "national_id": "security social ssn taxpayer",
    "local_phone": _PHONE_KEYWORDS,
    "birth_date": "birth birthday born dob geboren nacido nacimiento naissance",
    "account": "account card compte cuenta iban konto passport",
    "secret": "apikey bearer key password passwort secret token",
    "spelled_email": _EMAIL_KEYWORDS,
    "name": "dear dr frau herr madame monsieur mr mrs ms name señor señora sincerely",
}

# Context keywords that precede non-personal identifiers and names.
_NON_PII_KEYWORDS = frozenset(
    "build checksum commit invoice isbn order serial sha sku version".split()
)

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 40, 3
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A span in code points, end exclusive, with its text and the lower-cased words around it."""

    kind: str
    start: int
    end: int
    value: str
    before: list[str]
    after: list[str]


def find_candidate_spans(text: str) -> list[Candidate]:
    """Return the high-confidence spans, plus any ambiguous spans that do not overlap them."""
    spans, ambiguous = list(_find_high_confidence_spans(text)), list(
        _find_ambiguous_spans(text)
    )
    if ambiguous:
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        spans += [
            (kind, start, end)
            for kind, start, end in ambiguous
            if 1 not in covered[start:end]
        ]
    return [_build_candidate(text, *span) for span in spans]


def strict_form(span: Candidate) -> int:
    return int(
        span.kind in _STRICT_PATTERNS
        and bool(re.fullmatch(_STRICT_PATTERNS[span.kind], span.value))
    )


def check_digits(span: Candidate) -> int:
    """Vote using the Luhn checksum for card-like numbers and the mod-97 checksum for IBANs."""
    if span.kind not in ("card", "account"):
        return 0
    compact = re.sub("[ -]", "", span.value)
    if compact.isdigit():
        return 0 if len(compact) < 13 else 1 if _passes_luhn(compact) else -1
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 1 if int(number) % 97 == 1 else -1


def placeholder(span: Candidate) -> int:
    """Vote against placeholder values such as 000-00-0000, and names that repeat one word."""
    if span.kind == "name":
        return -int(len(set(span.value.split())) == 1)
    return -int(len(set(filter(str.isalnum, span.value))) <= 2)


def known_beginning(span: Candidate) -> int:
    if span.kind == "name":
        return int(span.value.split()[0].lower() in _GIVEN_NAMES)
    return int(span.kind == "secret" and span.value.startswith(_API_KEY_PREFIXES))


def known_ending(span: Candidate) -> int:
    words = _WORD_PATTERN.findall(span.value.lower())
    if span.kind == "name":
        return int(words[-1] in _FAMILY_NAMES)
    return int(
        span.kind.endswith("email") and not _EMAIL_PROVIDERS.isdisjoint(words[-3:])
    )


def personal_context(span: Candidate) -> int:
    preceding_words = span.before[-1:] if span.kind == "name" else span.before
    return int(
        any(word in _KEYWORDS_BY_KIND[span.kind].split() for word in preceding_words)
    )


def impersonal_context(span: Candidate) -> int:
    return -int(not _NON_PII_KEYWORDS.isdisjoint(span.before[-2:]))


LABELERS = (
    strict_form,
    check_digits,
    placeholder,
    known_beginning,
    known_ending,
    personal_context,
    impersonal_context,
)


def _find_high_confidence_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    # Scanning backwards from each domain keeps the search linear, even in a huge run of letters.
    prev_end = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain_match.start()
        while start > prev_end and text[start - 1] in _EMAIL_LOCAL_CHARS:
            start -= 1
        if start < domain_match.start():
            prev_end = domain_match.end()
            yield "email", start, prev_end
    if first_digit := _DIGIT_PATTERN.search(text):
        for kind, pattern in _VALIDATED_PATTERNS.items():
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                (kind, *match.span()) for match in matches if _is_valid(kind, match[0])
            )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = "".join(filter(str.isdigit, value))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_ambiguous_spans(text: str) -> Iterator[tuple[str, int, int]]:
    if _DIGIT_PATTERN.search(text):
        yield from (
            (match.lastgroup, *match.span())
            for match in _IDENTIFIER_PATTERN.finditer(text)
        )
    if _OBFUSCATED_AT_PATTERN.search(text):
        yield from (
            ("spelled_email", *match.span())
            for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text)
        )
    yield from (
        ("name", match.start(), match.end(1))
        for match in _FULL_NAME_PATTERN.finditer(text)
    )


def _build_candidate(text: str, kind: str, start: int, end: int) -> Candidate:
    before = _WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    after = _WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    return Candidate(
        kind, start, end, text[start:end], before[-_CONTEXT_WORDS:], after[:1]
    )
