"""Brute-force reference implementations used to verify the operators."""

import re
import string
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

from tests import plain

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PUNCTUATION_TO_SPACE = str.maketrans(string.punctuation, " " * len(string.punctuation))
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    num_shingles = max(len(words) - width + 1, 1) if words else 0
    return {tuple(words[start : start + width]) for start in range(num_shingles)}


def jaccard_components(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= min_similarity * (len(a) + len(b) - len(a & b))
    ]
    components = plain.components(range(len(rows)), edges)
    min_doc_ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            min_doc_ids[components[i]] = min(
                doc_id, min_doc_ids.get(components[i], doc_id)
            )
    return [
        (doc_id, len(shingle_sets[i]), min_doc_ids.get(components[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def find_contained_items(rows, items, width=5, threshold=0.8):
    def normalize_char(char):
        if unicodedata.category(char)[0] in "PZ":
            return " "
        return (
            f" {char} "
            if unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)
            else char
        )

    def normalize(text):
        return "".join(
            map(normalize_char, (text or "").lower().translate(_PUNCTUATION_TO_SPACE))
        )

    item_sets = [
        (item_id, item_set)
        for item_id, text in items
        if (item_set := shingles(normalize(text), width))
    ]
    widths = {len(shingle) for _, item_set in item_sets for shingle in item_set}
    for doc_id, text in rows:
        normalized = normalize(text)
        doc_set = {
            shingle for length in widths for shingle in shingles(normalized, length)
        }
        scores = [
            (len(item_set & doc_set) / len(item_set), item_id)
            for item_id, item_set in item_sets
        ]
        matches = [
            (containment, item_id)
            for containment, item_id in scores
            if containment >= threshold
        ]
        matched_ids = sorted({item_id for _, item_id in matches})
        yield doc_id, bool(matches), matched_ids, max(
            (containment for containment, _ in matches), default=0.0
        )


def remove_repeats(rows, length):
    def sliding_windows(data):
        return (data[start : start + length] for start in range(len(data) - length + 1))

    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(window) for data in encoded_texts for window in sliding_windows(data)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data)):
            if counts[hash(window)] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        removed_spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), removed_spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def repeated_words(rows, length):
    def sliding_windows(words):
        return (
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        )

    word_lists = [
        re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for _, text in rows
    ]
    counts = Counter(
        hash(window) for words in word_lists for window in sliding_windows(words)
    )
    for words in word_lists:
        duplicate_mask = bytearray(len(words))
        for start, window in enumerate(sliding_windows(words)):
            if counts[hash(window)] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        yield [match.span() for match in re.finditer(b"\1+", duplicate_mask)]


def personal_spans(text):
    def extract_digits(match):
        return [int(char) for char in match[0] if char in string.digits]

    def is_luhn_valid(digits):
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    return _find_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        card=(
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )


def secret_spans(text):
    key_pattern = "(?ai:(password|passwd|secret|token|api_?key))"
    return _find_spans(
        text,
        assign=(
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            lambda match: len(match[2]) >= 8,
        ),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 32),
    )


def runs(values):
    return [len(list(run)) for _, run in groupby(values)]


def _find_spans(text, **detectors):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
