"""Whitespace handling, title normalization and word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the separators U+001C to U+001F. Spark's ``trim`` only removes U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only whitespace. Never null."""
    return empty_if_null(strip(text)) == ""


def title_key(title: Column | str = "title") -> Column:
    """Return the stripped, lowercased title as a deduplication key, or null if it is blank."""
    return F.lower(null_if_empty(strip(title)))


def words(text: Column | str) -> Column:
    """Split ``text`` into lowercase alphanumeric tokens, preserving order."""
    # Tokenize first: lowercasing can add a combining mark, which would split a word in two.
    tokens = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return F.transform(tokens, lambda token: F.lower(token))
