"""The date rule: parse free-form date strings from the landing zone.

A value is trimmed and tried against the formats below, in order; the first format whose
shape matches and that yields a real calendar date wins.  No match, or the dummy date
1900-01-01, gives null.  Offsets are applied, so results are UTC instants.  Each format is a
shape test (``rlike``) guarding ``try_to_timestamp``, all inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import col_, strip

# Accepted date formats, in order of preference: (shape, Spark datetime pattern).
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ssXXX"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ssXXX"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
]

DUMMY_DATE = dt.date(1900, 1, 1)
# Reference time for "future" checks on the landing data.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def parse_date(c) -> Column:
    """Timestamp of a date string by the date rule (null when no format applies)."""
    s = strip(col_(c))
    parsed = F.coalesce(*[F.when(s.rlike(shape), F.try_to_timestamp(s, F.lit(fmt))) for shape, fmt in DATE_FORMATS])
    return F.when(F.to_date(parsed) == F.lit(DUMMY_DATE), F.lit(None).cast("timestamp")).otherwise(parsed)


def as_timestamp(c, dtype: str) -> Column:
    """A column compared as a timestamp: strings by the date rule, dates and timestamps as is."""
    if dtype == "string":
        return parse_date(c)
    return col_(c).cast("timestamp")


def impossible_date(c) -> Column:
    """Shaped yyyy-MM-dd or dd-MM-yyyy (digits) but naming a day or month that does not exist."""
    s = strip(col_(c))
    iso = s.rlike(r"^\d{4}-\d{2}-\d{2}$")
    dmy = s.rlike(r"^\d{2}-\d{2}-\d{4}$")
    y = F.when(iso, F.substring(s, 1, 4)).when(dmy, F.substring(s, 7, 4)).cast("int")
    m = F.when(iso, F.substring(s, 6, 2)).when(dmy, F.substring(s, 4, 2)).cast("int")
    d = F.when(iso, F.substring(s, 9, 2)).when(dmy, F.substring(s, 1, 2)).cast("int")
    real = F.try_to_timestamp(F.format_string("%04d-%02d-%02d", y, m, d), F.lit("yyyy-MM-dd"))
    return (iso | dmy) & real.isNull()
