"""Semantic typing of string columns: what kind of thing each column holds.

All detectors are ratios of pattern matches over every non-null value, computed in one
aggregation per table; the best match decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions.dates import parse_date
from sieve.functions.ids import GSTIN_PATTERN, PAN_PATTERN, remove_spaces
from sieve.functions.phone import phone_bucket
from sieve.functions.text import strip
from sieve.operators.metrics import per_value, stack_values, string_columns
from sieve.operators.profile import BOOLEAN_TOKENS

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[1-5][0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}$"
URL_PATTERN = r"^(?i)(https?|ftp)://[^\s/$.?#].[^\s]*$"
IP_PATTERN = r"^((25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(25[0-5]|2[0-4]\d|1?\d?\d)$"

# Date-format shapes, tested in this order on trimmed values.
DATE_SHAPES = [
    ("iso_datetime", r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"),
    ("iso_date", r"^\d{4}-\d{2}-\d{2}$"),
    ("dash_dmy", r"^\d{2}-\d{2}-\d{4}$"),
    ("slash_2_2_4", r"^\d{2}/\d{2}/\d{4}$"),
    ("slash_ymd", r"^\d{4}/\d{2}/\d{2}$"),
]


# Kinds of values from the most to the least specific; of equal match rates, the first wins.
SEMANTIC_KINDS = ["uuid", "email", "url", "ip_address", "date", "national_id", "boolean_like", "phone", "numeric_id"]


def semantic_types(df: DataFrame, dataset: str, columns: list[str] | None = None, least_rate: float = 0.5) -> DataFrame:
    """Semantic type per string column: the kind that most of its non-null values match.

    Where no kind reaches ``least_rate``, a column of several words per value is free text and
    any other is categorical.  Columns without values are unknown."""
    columns = columns if columns is not None else string_columns(df)

    def metrics(value: Column) -> dict[str, Column]:
        v, compact = strip(value), F.upper(remove_spaces(value))
        matches = {
            "uuid": v.rlike(UUID_PATTERN),
            "email": v.rlike(r"^[^@\s]+@[^@\s]+$"),
            "url": v.rlike(URL_PATTERN),
            "ip_address": v.rlike(IP_PATTERN),
            "date": parse_date(value).isNotNull(),
            "national_id": compact.rlike(r"^[2-9][0-9]{11}$") | compact.rlike(PAN_PATTERN) | compact.rlike(GSTIN_PATTERN),
            "boolean_like": F.lower(v).isin(BOOLEAN_TOKENS),
            "phone": phone_bucket(value).isin("e164", "national"),
            "numeric_id": v.rlike(r"^[0-9]+$"),
        }
        return {"n": F.count(value), "spaces": F.avg(F.regexp_count(v, F.lit(r"\s+"))), **{k: F.count_if(value.isNotNull() & m) for k, m in matches.items()}}

    types = {"n": "bigint", "spaces": "double", **{k: "bigint" for k in SEMANTIC_KINDS}}
    out = per_value(df, columns, metrics, types, dataset)
    rates = [F.struct(F.coalesce(F.try_divide(k, "n"), F.lit(0.0)).alias("rate"), F.lit(-i).alias("order"), F.lit(k).alias("kind")) for i, k in enumerate(SEMANTIC_KINDS)]
    best = out.withColumn("best", F.array_max(F.array(*rates)))
    semantic = (
        F.when(F.col("n") == 0, "unknown")
        .when(F.col("best.rate") >= least_rate, F.col("best.kind"))
        .when(F.col("spaces") >= 4, "free_text")
        .otherwise("categorical")
    )
    return best.select("dataset", "column_name", semantic.alias("semantic_type"), F.col("best.rate").alias("best_match_rate"), F.col("n").alias("non_null"))


def date_format_counts(df: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Count per date column which format shape each trimmed non-null value has."""

    def shape(c: str) -> Column:
        v = strip(F.col(c))
        out = F.when(F.col(c).isNull(), F.lit(None))
        for name, pattern in DATE_SHAPES:
            out = out.when(v.rlike(pattern), name)
        return out.otherwise("other")

    stacked = stack_values(df, columns, shape).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", F.col("value").alias("format")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        "format",
        "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy("column_name"))).alias("pct"),
    )


def phone_buckets(df: DataFrame, dataset: str, column: str = "phone") -> DataFrame:
    """Rows per phone format bucket (e164, national, invalid, empty)."""
    return (
        df.groupBy(phone_bucket(column).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(dataset).alias("dataset"), "bucket", "count")
    )
