"""Number parsing for numeric-looking text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import col_, strip


def parse_number(c) -> Column:
    """Double of a trimmed value with thousands separators removed; null if it is no number."""
    return F.regexp_replace(strip(col_(c)), ",", "").try_cast("double")


def is_number_text(c) -> Column:
    return parse_number(c).isNotNull()


def parse_amount(c) -> Column:
    """Decimal(18,2) of a money string: trimmed, ',' removed, a leading '₹' or 'Rs.' (and the
    spaces after it) removed; null when what is left is no number."""
    s = F.regexp_replace(strip(col_(c)), ",", "")
    s = F.regexp_replace(s, r"^(₹|Rs\.)\s*", "")
    return s.try_cast("decimal(18,2)")


def amount_needs_cleaning(c) -> Column:
    """The raw amount needs ',' or currency-symbol removal, or does not parse at all."""
    s = strip(col_(c))
    return col_(c).isNotNull() & (s.contains(",") | s.rlike(r"^(₹|Rs\.)") | parse_amount(c).isNull())


def clean_double(c) -> Column:
    """Doubles with NaN read as missing."""
    return F.when(F.isnan(col_(c)), F.lit(None).cast("double")).otherwise(col_(c).cast("double"))
