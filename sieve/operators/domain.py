"""Checks against reference tables (state codes, mail domains).

Reference tables are joined, not collected.  They are broadcast only after their row count
has been checked against a bound; above it the join is left to the planner (sort-merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions import ids
from sieve.functions.text import is_blank, strip

# Largest reference table broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


EMAIL_PATTERN = r"^[^@\s]+@[^@\s]*\.[^@\s]+$"


def email_checks(contacts: DataFrame, mail_domains: DataFrame) -> DataFrame:
    """Format, disposable domain and normalisation need of every non-null e-mail."""
    e = F.lower(strip(F.col("email")))
    rows = contacts.where(F.col("email").isNotNull()).select(
        "contact_id",
        "email",
        e.alias("e"),
        F.when(e.contains("@"), F.substring_index(e, "@", -1)).alias("domain"),
    )
    disposable = bounded_broadcast(
        mail_domains.where(F.col("is_disposable")).select(F.lower(F.col("domain")).alias("d_domain")).distinct()
    )
    return rows.join(disposable, rows["domain"] == disposable["d_domain"], "left").select(
        "contact_id",
        "email",
        F.col("e").rlike(EMAIL_PATTERN).alias("valid_format"),
        "domain",
        F.col("d_domain").isNotNull().alias("disposable"),
        (F.col("email") != F.col("e")).alias("needs_normalising"),
    )


def india_ids(contacts: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Aadhaar, PAN and GSTIN validity of every contact row, with the GSTIN state prefix and
    GSTIN/PAN consistency."""
    prefixes = bounded_broadcast(state_codes.select(F.col("gst_prefix").alias("p_prefix")).distinct())
    gstin = ids.remove_spaces(F.col("gstin"))
    pan = ids.remove_spaces(F.col("pan"))
    base = contacts.select(
        "contact_id",
        ids.aadhaar_valid("aadhaar").alias("aadhaar_ok"),
        ids.pan_valid("pan").alias("pan_ok"),
        ids.gstin_valid("gstin").alias("gstin_ok"),
        F.substring(gstin, 1, 2).alias("g_prefix"),
        (F.substring(gstin, 3, 10) == pan).alias("g_pan"),
    )
    joined = base.join(prefixes, base["g_prefix"] == prefixes["p_prefix"], "left")
    return joined.select(
        "contact_id",
        "aadhaar_ok",
        "pan_ok",
        "gstin_ok",
        F.when(F.col("gstin_ok"), F.col("p_prefix").isNotNull()).alias("gstin_state_ok"),
        F.when(F.col("gstin_ok"), F.col("g_pan")).alias("gstin_pan_ok"),
    )


def invalid_codes(df: DataFrame, dataset: str, column: str, reference: DataFrame, ref_column: str) -> DataFrame:
    """Stored values whose upper-cased trimmed form is not in the reference list, with counts."""
    ref = bounded_broadcast(reference.select(F.col(ref_column).alias("ref_value")).distinct())
    v = F.upper(strip(F.col(column)))
    present = df.where(F.col(column).isNotNull() & ~is_blank(F.col(column))).select(F.col(column).alias("value"), v.alias("v"))
    counts = present.groupBy("value", "v").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(ref, counts["v"] == ref["ref_value"], "left_anti").select(
        F.lit(dataset).alias("dataset"), "value", "rows"
    )
