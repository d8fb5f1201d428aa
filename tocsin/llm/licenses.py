"""License detection by sentence matching, using only built-in Spark functions.

Implements the method of German, Manabe and Inoue ("A sentence-matching method for automatic license
identification of source code files", 2010). Each text is split into sentences, each sentence is
normalised and mapped to a known sentence ID, and ordered rules are matched against the resulting
ID sequence. Runs in a single scan with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.documents import select_texts
from tocsin.llm.license_rules import (
    CLAUSES,
    LICENSE_KEYWORDS,
    GRANT_SUFFIX,
    GRANT_PREFIX,
    GRANTS,
    NEGATION,
    LICENSE_RULES,
)
from tocsin.operators.columns import compute_once

_UNKNOWN_SENTENCE_ID = "?"

# Sentence delimiters: a period (except in "v. 2"), a colon at end of line, or a line with no words.
_SENTENCE_END = (
    r"\.(?<!\bv\.)[^\s\p{L}\p{N}]{0,8}\s|:[ \t\r]{0,8}\n|\n[^\p{L}\p{N}\n]*+\n"
)


def scan_licenses(docs: DataFrame, max_gap: int = 3) -> DataFrame:
    """Return ``(doc_id, license, category, licenses, sentences)`` for each document.

    ``licenses`` lists all matches in rule order, strictest grant first, and ``license`` is the
    first match. ``sentences`` lists the IDs of the known sentences found. ``license`` and
    ``category`` are null if the text is null, empty or has no license.

    Up to ``max_gap`` unknown sentences are allowed between consecutive sentences of a rule. If
    several rules match at the same sentence, the first takes precedence. A phrase like "licensed
    under" may appear anywhere in a sentence, unless a negation or condition precedes it.
    """
    gap = f"(?: {re.escape(_UNKNOWN_SENTENCE_ID)}){{0,{max_gap}}} "
    patterns = [gap.join(map(re.escape, rule.sentences)) for rule in LICENSE_RULES]
    any_rule = F.lit(rf"(?<!\S)(?:{'|'.join(patterns)})(?!\S)")
    matches = F.array_distinct(
        F.regexp_extract_all(F.array_join("sequence", " "), any_rule, 0)
    )
    rule_indices = F.transform(
        matches, lambda match: _first_matching_key(match, dict(enumerate(patterns)))
    )

    df = select_texts(docs).withColumn("text", F.lower("text"))
    df = compute_once(df, sequence=_sentence_ids(F.col("text"))).drop("text")
    df = compute_once(df, rules=F.array_sort(rule_indices))
    names = F.lit([rule.license for rule in LICENSE_RULES])
    categories = F.lit([r.category for r in LICENSE_RULES])
    return df.select(
        "doc_id",
        F.get(names, F.get("rules", 0)).alias("license"),
        F.get(categories, F.get("rules", 0)).alias("category"),
        F.array_distinct(F.transform("rules", lambda idx: F.get(names, idx))).alias(
            "licenses"
        ),
        F.array_except("sequence", F.lit([_UNKNOWN_SENTENCE_ID, ""])).alias(
            "sentences"
        ),
    )


def _sentence_ids(text: Column) -> Column:
    """Map lowercase text to an array of sentence IDs.

    A line break can either wrap a sentence or end it, so the text is split both ways. The two
    sequences are separated by an empty ID, which no rule can match across.
    """
    wrapped_ids, line_ids = (
        F.transform(_split_normalised_sentences(text, delimiter), _classify_sentence)
        for delimiter in (_SENTENCE_END, _SENTENCE_END + r"|\n")
    )
    has_keyword = F.exists(F.lit(list(LICENSE_KEYWORDS)), text.contains)
    return F.when(has_keyword, F.concat(wrapped_ids, F.lit([""]), line_ids)).otherwise(
        F.array()
    )


def _split_normalised_sentences(text: Column, delimiter: str) -> Column:
    def normalise(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
        return F.replace(words, F.lit("licenc"), F.lit("licens"))

    return F.array_remove(F.transform(F.split(text, delimiter), normalise), "")


def _classify_sentence(sentence: Column) -> Column:
    negation_pos = F.regexp_instr(sentence, F.lit(f"{NEGATION}|$"))

    def matches_grant(pattern: str) -> Column:
        start = F.regexp_instr(
            sentence, F.lit(f"{GRANT_PREFIX}{pattern}{GRANT_SUFFIX}$")
        )
        return start.between(1, negation_pos)

    first_grant = F.coalesce(
        *(F.when(matches_grant(pattern), name) for name, pattern in GRANTS.items())
    )
    grant_id = F.when(sentence.rlike(GRANT_PREFIX), first_grant)
    is_clause = sentence.rlike(f"^(?:{'|'.join(CLAUSES.values())})$")
    return F.coalesce(
        grant_id,
        F.when(is_clause, _first_matching_key(sentence, CLAUSES)),
        F.lit(_UNKNOWN_SENTENCE_ID),
    )


def _first_matching_key(value: Column, patterns: Mapping[object, str]) -> Column:
    """Return the key of the first pattern that fully matches ``value``."""
    return F.coalesce(
        *(
            F.when(value.rlike(f"^(?:{pattern})$"), key)
            for key, pattern in patterns.items()
        )
    )
