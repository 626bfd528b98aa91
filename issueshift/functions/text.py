"""Text shaping: descriptions, wiki blocks, Latin-1 narrowing, keywords, defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Section titles appended to a composed ticket description, in order.
STEPS_TITLE = "Steps to Reproduce"
ADDITIONAL_TITLE = "Additional Information"

# Any character that is not Unicode white space.
_NON_BLANK = r"(?U)\S"


def section(title: str, body: Column) -> Column:
    """``'\\n\\n=== title ===\\n' + body`` when body holds a non-blank character, else ''."""
    return F.when(F.coalesce(body.rlike(_NON_BLANK), F.lit(False)),
                  F.concat(F.lit(f"\n\n=== {title} ===\n"), body)).otherwise(F.lit(""))


def compose_description(description: Column, steps: Column, additional: Column) -> Column:
    """Description followed by the non-blank steps and additional-information sections."""
    return F.concat(F.coalesce(description, F.lit("")), section(STEPS_TITLE, steps),
                    section(ADDITIONAL_TITLE, additional))


def preformat(text: Column) -> Column:
    """Wrap text as a preformatted wiki block."""
    return F.concat(F.lit("{{{\n"), text, F.lit("\n}}}"))


def latin1(text: Column) -> Column:
    """Replace every code point above U+00FF with one '?'."""
    return F.regexp_replace(text, r"[^\x{0000}-\x{00FF}]", "?")


def empty_to(text: Column, default: str) -> Column:
    """``default`` when text is NULL or exactly ''."""
    return F.when(text.isNull() | (text == ""), F.lit(default)).otherwise(text)


def blank_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
