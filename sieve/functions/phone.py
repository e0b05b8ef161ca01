"""Phone number shapes: digit extraction, national normalisation, format buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import col_, is_blank_or_null, strip


def digits_only(c) -> Column:
    """All digits of the value, in order; '' becomes null."""
    d = F.regexp_replace(col_(c), "[^0-9]", "")
    return F.when(d == "", F.lit(None)).otherwise(d)


def national_phone(c) -> Column:
    """Ten-digit national number: digits only, a leading 91 on 12 digits or 0 on 11 digits
    dropped; null unless exactly ten digits remain."""
    d = F.regexp_replace(col_(c), "[^0-9]", "")
    trimmed = (
        F.when((F.length(d) == 12) & d.startswith("91"), F.substring(d, 3, 10))
        .when((F.length(d) == 11) & d.startswith("0"), F.substring(d, 2, 10))
        .otherwise(d)
    )
    return F.when(F.length(trimmed) == 10, trimmed)


def phone_bucket(c) -> Column:
    """'empty', 'e164' (+ and 11-15 digits), 'national' (10 digits, or 11 with a leading 0), or
    'invalid'."""
    v = strip(col_(c))
    d = F.regexp_replace(col_(c), "[^0-9]", "")
    n = F.length(d)
    plus = v.startswith("+")
    return (
        F.when(is_blank_or_null(c), "empty")
        .when(plus & n.between(11, 15), "e164")
        .when(~plus & ((n == 10) | ((n == 11) & d.startswith("0"))), "national")
        .otherwise("invalid")
    )
