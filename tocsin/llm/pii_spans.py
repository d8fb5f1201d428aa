"""Rule-based PII matching, candidate span generation and feature extraction for the PII model.

All searches run in time linear in the text length, regardless of content.
"""

from __future__ import annotations

import heapq
import ipaddress
import re
from bisect import bisect
import string
from collections import deque
from collections.abc import Iterator

from tocsin.llm.spans import Span

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "ssn", "iban")

# Strict rule patterns. An email is a domain match plus the local-part characters preceding it.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose candidate patterns: obfuscated or internationalized emails, IPv6, defanged IPv4 and IBANs.
_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
_LOOSE_EMAIL = rf"[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}}"
_CANDIDATE_PATTERNS = (
    ("email", re.compile(rf"(?i)(?<![\w.+-])(?=({_LOOSE_EMAIL}))")),
    (
        "ip",
        re.compile(r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
    ),
    (
        "ip",
        re.compile(
            r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3})(?![0-9])"
        ),
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ),
)
_DIGIT_GROUP = re.compile(r"\(\+?[0-9]{1,5}\)|\+?\b[0-9]++\b")
_GROUP_SEPARATORS = ("", " ", "-", ".", "/", " - ", " / ")
_MAX_GROUPS = 6
_DIGIT_COUNTS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(12, 20),
    "ssn": range(9, 10),
}

# Spans never cross lines, and each contains a digit, an email "at", or two IPv6 colons.
_PREFILTER_PATTERN = re.compile(rf"(?i)[0-9]|{_AT}|:[a-f]{{0,4}}:")

# Context keywords that indicate each PII kind, followed by those that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "server", "address", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "build",
    "tracking",
    "ticket",
    "part",
    "sku",
    "total",
    "price",
    "population",
    "date",
    "time",
    "pages",
    "doi",
    "patent",
    "hash",
)
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(keywords)})\b")
    for kind, keywords in {**CONTEXT_KEYWORDS, "harmless": NON_PII_KEYWORDS}.items()
}
_CONTEXT_CHARS = 40

_COMMON_TLDS = re.compile(
    r"(?i)\b(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|ca)$"
)
_DATE = re.compile(
    r"\b(?:19|20)\d\d[-./](?:[01]?\d|(?:19|20)\d\d)\b|[-./]\d\d?[-./](?:19|20)\d\d"
)
_LINE_BREAK = re.compile("\n")
_DIGITS = re.compile("[0-9]+")


def find_spans(text: str) -> tuple[list[Span], Iterator[Span]]:
    """Return the rule-based spans and the candidate spans that they do not fully cover."""
    lines = list(_prefilter_lines(text))
    rule_spans = [span for line in lines for span in _find_rule_spans(text, *line)]
    covered = bytearray(len(text) if lines else 0)
    for span in rule_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    candidates = (span for line in lines for span in _find_candidates(text, *line))
    return rule_spans, (
        span for span in candidates if covered.find(0, span.start, span.end) >= 0
    )


def features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    before = (
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
        .lower()
        .rjust(_CONTEXT_CHARS)
    )
    after = text[span.end : span.end + _CONTEXT_CHARS].lower()
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    widths = list(map(len, groups))
    keyword_patterns = _KEYWORD_PATTERNS[span.kind], _KEYWORD_PATTERNS["harmless"]
    proximity = [
        max((match.end() for match in pattern.finditer(before)), default=0)
        for pattern in keyword_patterns
    ]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or -1),
        sum(map(str.isalpha, value)),
        len(groups),
        *(widths[0], widths[len(widths) // 2], widths[-1], min(widths), max(widths)),
        *map(value.count, (" ", "-", ".", "/", "(", "[", "+", ":", "@", "dot")),
        _is_well_formed(span.kind, value, digits),
        bool(_DATE.search(value)),
        bool(_DIGITS.search(before[-3:])),
        bool(_DIGITS.search(after[:3])),
        before[-1:] in tuple("-./#=_"),
        after[:1] in tuple("-/%_"),
        any(symbol in before[-2:] + after[:2] for symbol in "$€£"),
        *proximity,
        proximity[0] > proximity[1],
        *(bool(pattern.search(after)) for pattern in keyword_patterns),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN without spaces; 1 means its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _prefilter_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", end, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


def _find_rule_spans(text: str, start: int, end: int) -> Iterator[Span]:
    search_start = start
    for domain in _EMAIL_DOMAIN.finditer(text, start, end):
        local_start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        search_start = domain.start() + 1
        if local_start < domain.start():
            yield Span("email", local_start, domain.end())
            search_start = domain.end()
    for match in _IP.finditer(text, start, end):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text, start, end):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text, start, end):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield candidates line by line: loose pattern matches first, then numeric candidates."""

    def find_matches(kind: str, pattern: re.Pattern) -> Iterator[Span]:
        return (
            Span(kind, *match.span(1), False)
            for match in pattern.finditer(text, start, end)
        )

    line_breaks = [match.start() for match in _LINE_BREAK.finditer(text, start, end)]
    span_iters = *(
        find_matches(*entry) for entry in _CANDIDATE_PATTERNS
    ), _find_number_candidates(text, start, end)
    return heapq.merge(*span_iters, key=lambda span: bisect(line_breaks, span.start))


def _find_number_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield runs of adjacent digit groups whose digit count fits a phone number, card or SSN."""
    window = deque(maxlen=_MAX_GROUPS)
    for last in _DIGIT_GROUP.finditer(text, start, end):
        if window and text[window[0].end() : last.start()] not in _GROUP_SEPARATORS:
            window.clear()
        window.appendleft(last)
        digit_count = 0
        for first in window:
            digit_count += len(first[0].strip("(+)"))
            for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items():
                if digit_count in valid_counts:
                    yield Span(kind, first.start(), last.end(), False)


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    match kind:
        case "email":
            return bool(_COMMON_TLDS.search(value))
        case "card":
            return passes_luhn(digits) and digits[0] in "23456"
        case "phone":
            return digits[0] == "0" or len(digits.removeprefix("1")) == 10
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
    try:
        return bool(ipaddress.ip_address(re.sub(r"[\[\]()]", "", value)))
    except ValueError:
        return False
