"""Synthetic labelled sentences for training the PII model without annotated data.

All content is randomly generated: PII in common formats, and non-PII values that resemble it. You
can use your own annotated texts instead, or union them with these.
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.batches import Batches, map_batches
from tocsin.llm.pii_spans import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    passes_luhn,
)

# Format placeholders: # = digit, N = digit 2-9, X = hex digit, L = uppercase letter, W = word,
# Y = year, M = month or hour, T = top-level domain.
_PII_FORMATS = {
    "email": (
        "W [at] W [dot] T",
        "W.W[at]W[dot]T",
        "W (at) W (dot) T",
        "W.W(at)W.T",
        "W## at W dot T",
        "W at W dot T",
        "W.W @ W.T",
        "W@W[.]T",
        "Wé@W.T",
        "W.Wü@WöW.T",
        "W {at} W.T",
    ),
    "ip": (
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2XXX:XXX::XXXX:XXX:XXXX",
        "2XXX:XXX:XX::#",
        "fe80::XXXX:XXXX:XXXX:XXXX",
        "1##[.]N#[.]1##[.]N",
        "N#.1##.N[.]N#",
    ),
    "card": (
        "4###.####.####.####",
        "5###.####.####.####",
        "4###/####/####/####",
        "37##.######.#####",
        "4### - #### - #### - ####",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###############",
    ),
    "phone": (
        "(N##) N##-####",
        "(N##)N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "1-8##-N##-####",
        "1 (N##) N##-####",
        "N##-####",
        "0N# #### ####",
        "07### ######",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N#/#######",
        "(0N##) ######",
        "0N## ### ## ##",
        "00N# N## ### ####",
        "+N#/N##/#######",
        "(+N#) N## ### ###",
        "6## ## ## ##",
    ),
    "ssn": ("4##-N#-N###", "1##-#N-###N", "0N#-N#-N###", "5## N# N###", "7##-1#-1###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "DE00##################",
        "GB00 LLLL #### #### #### ##",
        "GB00LLLL##############",
        "FR00 #### #### #### #### #### ###",
        "ES00####################",
    ),
}

# Bare digits count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("N##N######", "0N#########"),
    "ssn": ("4##N#N###",),
}

_NON_PII_FORMATS = (
    "Y-M-M",
    "M.M.Y",
    "M/M/Y",
    "Y-M-M M:M:M",
    "M:M:M",
    "Y-Y",
    "Y Y Y Y",
    "N.#.####.###",
    "#.#.#",
    "N##.N##.9##.N",
    "N ### ###",
    "N#.###.###",
    "N ### ### ###",
    "$N######.##",
    "N### ### €",
    "N#.######",
    "0.#########",
    "978-#-###-#####-#",
    "978##########",
    "#######",
    "#########",
    "##########",
    "############",
    "################",
    "################",
    "###################",
    "#####-####",
    "N###-N###",
    "N# N## # N### N#",
    "## ## N## N# ## #",
    "#.## #.## #.## #.##",
    "10.####/#######",
    "XX:XX:XX:XX:XX:XX",
    "XXXXXXXX-####-####-####-XXXXXXXXXXXX",
    "#:##:##",
    "LL##LLLL########",
    "LL## #### #### ####",
    "LLL-###-####",
    "W at W.W",
    "W at W.T",
    "W at N#.##",
    "W @ N#.##",
    "W at the dot W",
)

_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "de",
    "fr",
    "es",
    "io",
    "co.uk",
    "example",
)
_LINKING_WORDS = (": ", " ", " is ", " number ", " no. ", " me on ", ". ", " = ")


def generate_labelled_sentences(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of synthetic ``text`` and ground-truth ``spans``, deterministic per seed."""

    def generate_batches(batches: Batches) -> Batches:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for batch in batches:
            rngs = (Random(f"{seed}/{row_id}") for row_id in batch["id"].to_pylist())
            texts, spans = zip(*map(_generate_sentence, rngs))
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, pa.list_(span_type))}
            )

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_batches(spark.range(count), generate_batches, schema)


def _generate_sentence(draw: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(draw.randint(1, 3)):
        text += _fill_template(draw, "W " * draw.randint(0, 8))
        kind = draw.choice([*_PII_FORMATS, "phone"]) if draw.random() < 0.5 else None
        has_keyword = draw.random() < 0.5
        if has_keyword:
            keyword = draw.choice(CONTEXT_KEYWORDS[kind] if kind else NON_PII_KEYWORDS)
            text += draw.choice((keyword, keyword.title())) + draw.choice(
                _LINKING_WORDS
            )
        if kind:
            value = _generate_pii_value(draw, kind, has_keyword)
            spans.append((kind, len(text), len(text) + len(value)))
        else:
            value = _fill_template(draw, draw.choice(_NON_PII_FORMATS))
        suffixes = (" ", " ", ". ", ", ", "\n", *[" M/N# "] * 3 * (kind == "card"))
        text += value + _fill_template(draw, draw.choice(suffixes))
    return text, spans


def _generate_pii_value(draw: Random, kind: str, has_keyword: bool) -> str:
    if has_keyword and kind in _CONTEXT_DEPENDENT_FORMATS and draw.random() < 0.3:
        return _fill_template(draw, draw.choice(_CONTEXT_DEPENDENT_FORMATS[kind]))
    value = _fill_template(draw, draw.choice(_PII_FORMATS[kind]))
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value


def _fill_template(draw: Random, template: str) -> str:
    generators = {
        "#": lambda: draw.choice(string.digits),
        "N": lambda: draw.choice(string.digits[2:]),
        "X": lambda: draw.choice(string.hexdigits[:16]),
        "L": lambda: draw.choice(string.ascii_uppercase),
        "W": lambda: "".join(
            draw.choices(string.ascii_lowercase, k=draw.randint(2, 9))
        ),
        "Y": lambda: str(draw.randint(1950, 2030)),
        "M": lambda: f"{draw.randint(1, 12):02}",
        "T": lambda: draw.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
