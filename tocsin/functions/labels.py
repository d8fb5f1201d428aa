"""Crisis labels: prompt construction, response parsing and validation of stored labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.text import strip
from tocsin.taxonomy import CARD_STYLES, DEFAULT_CARD_STYLE, LABELS, NO_CRISIS

INSTRUCTION = (
    "Decide which kind of crisis the text reports. A text unrelated to any crisis gets none.\n"
    f"Answer with exactly one label from this list: {', '.join(LABELS)}.\n\n"
)


def build_prompt(text: Column | str, instruction: str = INSTRUCTION) -> Column:
    """Build the zero-shot prompt for ``text``, which is stripped but never truncated."""
    return F.concat(F.lit(f"{instruction}Text: "), strip(text))


def extract_label(answer: Column | str) -> Column:
    """Extract the leftmost label from a model's answer, defaulting to ``none``.

    Answers are truncated after a few tokens and often verbose, so labels also match inside words.
    """
    return allowed_or_none(F.regexp_extract(F.lower(answer), "|".join(LABELS), 0))


def is_valid_label(label: Column | str = "crisis_type") -> Column:
    """Check whether ``label`` exactly matches a known label, including ``none``. Never null."""
    return F.coalesce(label, F.lit("")).isin(*LABELS)


def allowed_or_none(label: Column) -> Column:
    """Return ``label`` if it is a known label, otherwise ``none``."""
    return F.when(label.isin(*LABELS), label).otherwise(NO_CRISIS)


def is_crisis(label: str = "crisis_type") -> Column:
    """Check that ``label`` is not null, empty or ``none``. Used for chart counts. Never null."""
    return F.col(label).isNotNull() & (F.col(label) != NO_CRISIS) & (F.col(label) != "")


def is_crisis_or_unlabelled(label: str = "crisis_type") -> Column:
    """Check that ``label`` is not ``none``. Used to filter feeds, which keep unlabelled posts."""
    return ~F.col(label).eqNullSafe(NO_CRISIS)


def card_style(label: Column | str = "crisis_type") -> Column:
    """Return a struct of the ``icon`` and ``color`` used to display ``label``."""

    def to_struct(icon: str, color: str) -> Column:
        return F.struct(F.lit(icon).alias("icon"), F.lit(color).alias("color"))

    styles = F.map_from_arrays(
        F.lit(list(CARD_STYLES)),
        F.array(*(to_struct(*style) for style in CARD_STYLES.values())),
    )
    return F.coalesce(F.try_element_at(styles, label), to_struct(*DEFAULT_CARD_STYLE))
