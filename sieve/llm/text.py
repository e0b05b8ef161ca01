"""Column expressions for the words of a text.

White space is space, tab, line feed, vertical tab, form feed and carriage return; everything
else belongs to a word.  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def filled(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order, unchanged."""
    trimmed = F.btrim(filled(text), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN))


def without(text: Column, characters: str) -> Column:
    """The text with every one of ``characters`` deleted."""
    return F.translate(filled(text), characters, "")
