"""Profiling jobs over the landing tables.

Each job takes a Spark session and the folder holding the landing tables and returns a
DataFrame; nothing is collected.  Multi-table jobs union per-table results, each of which is
a single scan of its table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import profile, semantics, treatment
from sieve.operators.metrics import string_columns, union_all
from sieve.sources.landing import LANDING_TABLES, read_table

ASSESSED_TABLES = ["contacts", "order_headers", "order_lines", "product_feed"]
TEXT_TABLES = ["contacts", "order_headers", "product_feed"]

# Free-form date columns of the landing tables.
DATE_STRING_COLUMNS = {
    "contacts": ["joined_date"],
    "order_headers": ["order_date", "ship_date", "closed_date"],
    "product_feed": ["launched_on"],
}

# Low-cardinality category columns used to look for nulls that concentrate in one category.
CATEGORY_COLUMNS = {
    "contacts": ["state_code", "is_active"],
    "order_headers": ["status", "channel", "currency"],
}

CORRELATION_COLUMNS = ["qty", "unit_price", "discount_pct", "tax_rate", "line_amount"]


def landing_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls, null fraction, exact distinct count and key candidacy of every column."""
    return union_all([profile.column_profile(read_table(spark, base, t), t) for t in LANDING_TABLES])


def landing_numeric_stats(spark: SparkSession, base: str) -> DataFrame:
    """Distribution statistics of every numeric column of the assessed tables."""
    return union_all([profile.numeric_profile(read_table(spark, base, t), t) for t in ASSESSED_TABLES])


def order_lines_approx_profile(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based profile of the largest table: approximate distincts and quantiles."""
    return profile.approximate_profile(read_table(spark, base, "order_lines"))


def landing_duplicate_values(spark: SparkSession, base: str) -> DataFrame:
    """Per column, rows whose value occurs more than once."""
    return union_all([profile.duplicate_value_rows(read_table(spark, base, t), t) for t in TEXT_TABLES])


def landing_top_values(spark: SparkSession, base: str) -> DataFrame:
    """Top five values of every string column with counts and share of rows."""
    return union_all([profile.top_values(read_table(spark, base, t), t) for t in TEXT_TABLES])


def landing_scalar_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Scalar kinds (empty, int, float, bool, str) of the raw values of string columns."""
    return union_all([profile.scalar_kinds(read_table(spark, base, t), t) for t in TEXT_TABLES])


def landing_semantic_types(spark: SparkSession, base: str) -> DataFrame:
    """Semantic type of every string column."""
    return union_all([semantics.semantic_types(read_table(spark, base, t), t) for t in TEXT_TABLES])


def landing_type_hints(spark: SparkSession, base: str) -> DataFrame:
    """Numeric-, datetime- or boolean-like hints for every string column."""
    return union_all([profile.type_hints(read_table(spark, base, t), t) for t in TEXT_TABLES])


def landing_date_formats(spark: SparkSession, base: str) -> DataFrame:
    """Date format shapes used by the values of each date-string column, most used first."""
    frames = [semantics.date_format_counts(read_table(spark, base, t), t, cols) for t, cols in DATE_STRING_COLUMNS.items()]
    return union_all(frames).orderBy(F.desc("count"), "dataset", "column_name", "format")


def contact_phone_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Phone numbers of contacts and contact changes by format bucket."""
    return union_all([semantics.phone_buckets(read_table(spark, base, t), t) for t in ["contacts", "contact_changes"]])


def landing_null_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Columns whose nulls concentrate in one category value."""
    return union_all([profile.null_concentration(read_table(spark, base, t), t, cats) for t, cats in CATEGORY_COLUMNS.items()])


def landing_data_volume(spark: SparkSession, base: str) -> DataFrame:
    """Estimated in-memory bytes of every column."""
    return union_all([profile.data_volume(read_table(spark, base, t), t) for t in LANDING_TABLES])


def landing_mode_and_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Mode share, longest text and wide-table flag per column."""
    return union_all([profile.mode_and_extremes(read_table(spark, base, t), t) for t in ASSESSED_TABLES])


def landing_priority_samples(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """All columns of each landing table, the most telling first, with up to ``k`` sample values."""
    frames = []
    for t in LANDING_TABLES:
        df = read_table(spark, base, t)
        ranked = profile.priority_columns(df).join(profile.sample_values(df, df.columns, k), "column_name", "left")
        frames.append(ranked.select(F.lit(t).alias("dataset"), "column_name", "priority", "rank", "samples"))
    return union_all(frames)


def landing_column_treatments(spark: SparkSession, base: str) -> DataFrame:
    """What each landing column holds, how sensitive it is and how its missing values may be filled."""
    return union_all([treatment.column_treatments(read_table(spark, base, t), t) for t in LANDING_TABLES])


def landing_low_variance(spark: SparkSession, base: str) -> DataFrame:
    """Near-constant columns of the assessed tables."""
    return union_all([profile.low_variance(read_table(spark, base, t), t) for t in ASSESSED_TABLES]).drop("rows")


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and n for every unordered pair of numeric columns, in one aggregation; pairs
    use rows where both values are present and not NaN."""
    pairs = [tuple(sorted(p)) for p in combinations(columns, 2)]
    exprs = []
    for i, (a, b) in enumerate(pairs):
        ok = F.col(a).isNotNull() & ~F.isnan(F.col(a)) & F.col(b).isNotNull() & ~F.isnan(F.col(b))
        xa, xb = F.when(ok, F.col(a).cast("double")), F.when(ok, F.col(b).cast("double"))
        exprs += [
            F.count(xa).alias(f"n{i}"),
            F.corr(xa, xb).alias(f"r{i}"),
            F.var_samp(xa).alias(f"va{i}"),
            F.var_samp(xb).alias(f"vb{i}"),
        ]
    one = df.agg(*exprs)
    rows = [
        F.struct(
            F.lit(a).alias("col_a"),
            F.lit(b).alias("col_b"),
            F.col(f"n{i}").alias("n"),
            F.when((F.col(f"n{i}") >= 2) & (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0), F.col(f"r{i}")).alias("r"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return one.select(F.inline(F.array(*rows)))


def order_lines_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation matrix of the numeric order-line columns."""
    return correlations(read_table(spark, base, "order_lines"), CORRELATION_COLUMNS)


def string_columns_of(spark: SparkSession, base: str, table: str) -> list[str]:
    return string_columns(read_table(spark, base, table))


# Reference SQL (DuckDB dialect) of the correlation job, used by the tests as a second opinion.
ORDER_LINE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       count(*) FILTER (WHERE ok) AS n,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_samp({a}) FILTER (WHERE ok) > 0 AND var_samp({b}) FILTER (WHERE ok) > 0
            THEN corr({a}, {b}) FILTER (WHERE ok) END AS r
FROM (SELECT *, {a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b}) AS ok FROM order_lines)"""
    for a, b in [tuple(sorted(p)) for p in combinations(CORRELATION_COLUMNS, 2)]
)
