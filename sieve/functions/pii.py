"""Personal-data patterns and masks, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.phone import digits_only
from sieve.functions.text import col_, strip

# Patterns searched anywhere inside free text, by kind of personal data.  They begin with one character
# of what comes first: a run there would be tried from each of its characters, in quadratic time.
FREE_TEXT_PATTERNS = {
    "email": r"(?U)[^@\s]@[^@\s]+\.[A-Za-z]{2,}",
    "phone": r"(?U)\d[\d -]{8,}\d",
    "aadhaar": r"(?U)\b\d{4} ?\d{4} ?\d{4}\b",
    "pan": r"(?U)\b[A-Z]{5}\d{4}[A-Z]\b",
}

# Whole-value patterns that make a column's content personal data (tested on trimmed values).
COLUMN_PATTERNS = ["email", "phone", "aadhaar", "pan", "gstin"]

# Column-name keywords that mark a column as sensitive.
SENSITIVE_NAME_KEYWORDS = ["email", "phone", "mobile", "aadhaar", "pan", "gst", "ssn", "card"]


def column_pattern_match(kind: str, c) -> Column:
    """Whole-value match of a trimmed value against one personal-data pattern."""
    v = strip(col_(c))
    if kind == "email":
        return v.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")
    if kind == "phone":
        return F.regexp_replace(v, r"[ \-()+]", "").rlike(r"^[0-9]{10,13}$")
    if kind == "aadhaar":
        return F.regexp_replace(v, " ", "").rlike(r"^[0-9]{12}$")
    if kind == "pan":
        return v.rlike(r"^[A-Za-z]{5}[0-9]{4}[A-Za-z]$")
    if kind == "gstin":
        return v.rlike(r"^[0-9]{2}[A-Za-z]{5}[0-9]{4}[A-Za-z][0-9A-Za-z][Zz][0-9A-Za-z]$")
    raise ValueError(f"unknown pattern {kind}")


def mask_email(c) -> Column:
    """First two characters of the local part, '***@', then the domain; '***' without '@'."""
    v = strip(col_(c))
    local = F.substring_index(v, "@", -1)
    at = F.length(v) - F.length(local)  # position of the last '@'
    local_part = F.substring(v, 1, at - 1)
    masked = F.concat(F.substring(local_part, 1, 2), F.lit("***@"), local)
    return F.when(col_(c).isNull(), F.lit(None)).when(~v.contains("@"), F.lit("***")).otherwise(masked)


def mask_phone(c) -> Column:
    """'***' followed by the last four digits."""
    d = F.regexp_replace(col_(c), "[^0-9]", "")
    return F.when(col_(c).isNull(), F.lit(None)).otherwise(F.concat(F.lit("***"), F.substring(d, -4, 4)))


def mask_secret(c) -> Column:
    return F.when(col_(c).isNull(), F.lit(None)).otherwise(F.lit("***"))


def mask_name(c) -> Column:
    """First and last two characters around '***'; four characters or fewer become '***'."""
    v = col_(c)
    masked = F.concat(F.substring(v, 1, 2), F.lit("***"), F.substring(v, -2, 2))
    return F.when(v.isNull(), F.lit(None)).when(F.length(v) <= 4, F.lit("***")).otherwise(masked)


def phone_hash(c) -> Column:
    d = digits_only(c)
    return F.when(d.isNull(), F.lit(None)).otherwise(F.sha2(d, 256))
