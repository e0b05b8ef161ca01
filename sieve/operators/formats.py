"""Formats of identifiers by column name, repeated identifiers, and ranges that depend on a kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Formats of identifier columns, matched without regard to letter case.
COLUMN_FORMATS = {
    "partner_uuid": r"^[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$",
    "website": r"^https?://",
    "ifsc_code": r"^[A-Z]{4}0[A-Z0-9]{6}$",
    "cin_no": r"^[UL][0-9]{5}[A-Z]{2}[0-9]{4}[A-Z]{3}[0-9]{6}$",
}

# Plausible readings by kind: (least, most), both allowed.
READING_RANGES = {
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
    "temperature": (-100.0, 60.0),
    "humidity": (0.0, 100.0),
    "percentage": (0.0, 100.0),
}


def identifier_problems(df: DataFrame, key: str, unique: list[str], formats: dict[str, str] = COLUMN_FORMATS) -> DataFrame:
    """(key, column_name, problem, value): 'invalid' where a column of ``df`` that the catalogue
    names doesn't have its format, 'duplicate' where another key has the same value in one of the
    ``unique`` columns.  Nulls are no problem here."""
    named = [c for c in df.columns if c in formats]
    wrong = [F.when(~F.col(c).rlike(f"(?i){formats[c]}"), F.struct(F.lit(c).alias("column_name"), F.lit("invalid").alias("problem"), F.col(c).alias("value"))) for c in named]
    found = df.select(key, F.inline(F.array_compact(F.array(*wrong))))
    for c in unique:
        values = df.select(key, F.col(c).alias("value")).where("value is not null")
        shared = values.groupBy("value").agg(F.min(key).alias("least"), F.max(key).alias("most")).where("least < most")
        found = found.unionByName(values.join(shared, "value").select(key, F.lit(c).alias("column_name"), F.lit("duplicate").alias("problem"), "value"))
    return found.distinct()


def outside_range(df: DataFrame, kind: Column, reading: Column, ranges: dict[str, tuple[float, float]] = READING_RANGES) -> DataFrame:
    """Rows of ``df`` whose reading lies outside the range of its kind, with min_allowed and
    max_allowed.  Missing readings and unknown kinds are never outside."""
    bound = lambda i: F.element_at(F.create_map(*[F.lit(v) for k, r in ranges.items() for v in (k, r[i])]), kind)
    outside = ~F.isnan(reading) & ((reading < bound(0)) | (reading > bound(1)))
    return df.where(outside).select("*", bound(0).alias("min_allowed"), bound(1).alias("max_allowed"))
