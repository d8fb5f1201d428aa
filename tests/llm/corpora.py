"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from functools import cache

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "key kept keep_id digest node size data home piece spans score lang_pred row salt token_ids "
    "sequence rules host shard"
).split()


def random_text(seed, num_words):
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 11))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with up to ``num_edits`` words replaced at random."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


@cache
def awkward_rows():
    """Return edge cases: null or duplicate ids, duplicate rows, and empty, unusual or long text."""
    base_text = random_text("story", 300)
    long_text = random_text("long", 120_000)
    return [
        (1, base_text),
        (2, base_text.replace("a", "A")),
        (3, replace_random_words(base_text, 0, 2)),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, "twice the same row"),
        (7, "twice the same row"),
        (8, "one id"),
        (8, "with two texts"),
        (None, base_text),
        (None, "no id"),
        (None, None),
        (9, "É 😀 \0 <|endoftext|> İ ſ K"),
        (10, "é 😀 \0 <|endoftext|> İ ſ K"),
        (11, long_text),
        (12, long_text[:-500] + " another ending"),
        (-(2**63), "ä" * 70_000),
        (2**63 - 1, "?! 42"),
    ]


def documents(spark, rows):
    """Build a documents DataFrame that includes all of ``CONFLICTING_COLUMNS``.

    Each row is a ``(doc_id, text)`` tuple or just a text, in which case its index is the id.
    """
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sorted_rows(rows):
    """Return rows as a sorted list of tuples for order-independent, null-safe comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
