"""Column profiling: counts, distincts, numeric statistics, value frequencies, type hints.

Every profile is one aggregation per table (see ``metrics.per_column``) or one grouped
count over the stacked (column, value) form; both pre-aggregate map-side, so hot values and
wide tables cost little shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.dates import parse_date
from sieve.functions.numbers import parse_number
from sieve.functions.text import strip
from sieve.operators.metrics import (
    dtypes,
    for_each_column,
    numeric_columns,
    per_column,
    per_value,
    stack_values,
    string_columns,
)
from sieve.operators.quantiles import exact_quantiles
from sieve.sources.landing import spark_type_name

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)

# Lower-case tokens read as booleans when hinting a column's type.
BOOLEAN_TOKENS = ["true", "false", "yes", "no", "y", "n", "1", "0", "t", "f", "on", "off"]


def numeric_value(c: str, dtype: T.DataType) -> Column:
    """The column as double with NaN treated as missing."""
    x = F.col(c).cast("double")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
    return x


def column_profile(df: DataFrame, dataset: str) -> DataFrame:
    """Rows, nulls, null fraction, exact distinct non-null count and key candidacy per column.

    Values are stacked as text (doubles normalised so that -0.0 and 0.0 are one value) and
    counted per (column, value) — a map-side combined aggregation — then per column."""
    types = dtypes(df)

    def as_text(c: str) -> Column:
        x = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            x = x + F.lit(0.0)
        return x.cast("string")

    freq = stack_values(df, df.columns, as_text).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    out = freq.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )
    out = for_each_column(out, df.columns)
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(spark_type_name(types[c])))])
    return out.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        F.element_at(type_map, F.col("column_name")).alias("data_type"),
        "row_count",
        "null_count",
        (F.try_divide(F.col("null_count"), F.col("row_count"))).alias("null_fraction"),
        "distinct_count",
        ((F.col("null_count") == 0) & (F.col("distinct_count") == F.col("row_count"))).alias("candidate_key"),
    )


def numeric_profile(df: DataFrame, dataset: str, columns: list[str] | None = None) -> DataFrame:
    """n, min, max, mean, median, sample std, p5, p95, adjusted skew, excess kurtosis and zeros
    per numeric column, over non-null, non-NaN values; quantiles interpolate linearly.

    Columns are stacked as doubles and aggregated per column, so the columns of a table are
    profiled in parallel tasks after one shuffle of partial aggregates."""
    columns = columns if columns is not None else numeric_columns(df)
    types = dtypes(df)
    stacked = stack_values(df, columns, lambda c: numeric_value(c, types[c]))
    x = F.col("value")
    out = stacked.groupBy("column_name").agg(
        F.count(x).alias("n"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.skewness(x).alias("g1"),
        F.kurtosis(x).alias("kurtosis"),
        F.count_if(x == 0).alias("zeros"),
    )
    out = for_each_column(out, columns)
    quantiles = exact_quantiles(df, {c: numeric_value(c, types[c]) for c in columns}, [0.05, 0.5, 0.95])
    by_column = F.create_map(*[v for c, q in quantiles.items() for v in (F.lit(c), F.array(*map(F.lit, q or [None] * 3)).cast("array<double>"))])
    out = out.withColumn("q", F.element_at(by_column, F.col("column_name")))
    n = F.col("n")
    return out.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        n.cast("bigint").alias("n"),
        "min",
        "max",
        "mean",
        F.when(n > 0, F.col("q")[1]).alias("median"),
        F.when(n >= 3, F.col("std")).alias("std"),
        F.when(n >= 8, F.col("q")[0]).alias("p5"),
        F.when(n >= 8, F.col("q")[2]).alias("p95"),
        F.when(n >= 8, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew"),
        "kurtosis",
        F.col("zeros").cast("bigint").alias("zeros"),
    )


def approximate_profile(df: DataFrame, relative_sd: float = 0.01, accuracy: int = 1000) -> DataFrame:
    """Approximate distinct count (HyperLogLog++) and approximate p5/median/p95 (Greenwald-Khanna
    sketches) per column — constant memory per column, for very large tables.  With the
    defaults a 5 % distinct-count error is five standard errors away, and quantile ranks are
    within 1/``accuracy`` of n.

    Columns are stacked and grouped by name, so each column owns one sketch in a hash
    aggregation instead of every sketch sitting in one very wide aggregation buffer."""
    types = dtypes(df)

    def as_text(c: str) -> Column:
        x = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            x = x + F.lit(0.0)
        return x.cast("string")

    distinct = stack_values(df, df.columns, as_text).groupBy("column_name").agg(
        F.approx_count_distinct("value", relative_sd).cast("bigint").alias("approx_distinct"))
    numeric = [c for c in df.columns if isinstance(types[c], NUMERIC_TYPES)]
    out = distinct
    if numeric:
        quantiles = stack_values(df, numeric, lambda c: numeric_value(c, types[c])).groupBy("column_name").agg(
            F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("q"))
        out = distinct.join(quantiles, "column_name", "left")
    else:
        out = distinct.withColumn("q", F.lit(None).cast("array<double>"))
    return out.select(
        "column_name",
        "approx_distinct",
        F.col("q")[0].alias("approx_p5"),
        F.col("q")[1].alias("approx_median"),
        F.col("q")[2].alias("approx_p95"),
    )


def priority_columns(df: DataFrame) -> DataFrame:
    """(column_name, priority, rank) of all columns, the most telling first: priority is the
    share of rows with a value times the share of distinct ones among the values, so keys come
    first and constant or empty columns last."""
    counts = value_frequencies(df, df.columns).groupBy("column_name").agg(
        F.sum("count").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0)).alias("filled"),
        F.count_if(F.col("value").isNotNull() & (F.col("count") > 0)).alias("distinct"),
    )
    varied = F.coalesce(F.try_divide(F.col("distinct") - F.when(F.col("distinct") == 1, 1).otherwise(0), F.col("filled")), F.lit(0.0))
    scored = counts.select("column_name", F.round(F.try_divide("filled", "rows") * varied, 4).alias("priority"))
    return scored.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("priority"), "column_name")))


def sample_values(df: DataFrame, columns: list[str], k: int = 20) -> DataFrame:
    """Up to ``k`` distinct non-null values per column (smallest first, as text).  The
    row-number filter lets Spark keep at most ``k`` rows per column and task before the
    final sort, so a column with many values never gathers in one task."""
    freq = value_frequencies(df, columns, include_null=False)
    ranked = freq.withColumn("_r", F.row_number().over(Window.partitionBy("column_name").orderBy("value"))).where(F.col("_r") <= k)
    return ranked.groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("samples"))


def value_frequencies(df: DataFrame, columns: list[str], include_null: bool = True) -> DataFrame:
    """(column_name, value, count) for every value of every column, values as text."""
    stacked = stack_values(df, columns)
    if not include_null:
        stacked = stacked.where(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def duplicate_value_rows(df: DataFrame, dataset: str) -> DataFrame:
    """Rows whose value occurs in two or more rows of the column (nulls form one group)."""
    freq = value_frequencies(df, df.columns)
    repeated = freq.groupBy("column_name").agg(F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).cast("bigint").alias("duplicate_value_rows"))
    return for_each_column(repeated, df.columns).select(F.lit(dataset).alias("dataset"), "column_name", "duplicate_value_rows")


def top_values(df: DataFrame, dataset: str, columns: list[str] | None = None, k: int = 5) -> DataFrame:
    """Top-k non-null values per column by count (ties by value), with share of table rows."""
    columns = columns if columns is not None else string_columns(df)
    freq = value_frequencies(df, columns, include_null=False)
    rows = df.count()
    ranked = freq.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.col("value").cast("binary"))),
    ).where(F.col("rank") <= k)
    return ranked.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        F.col("rank").cast("int"),
        "value",
        "count",
        (F.col("count") / F.lit(rows)).alias("share") if rows else F.lit(None).cast("double").alias("share"),
    )


def data_volume(df: DataFrame, dataset: str) -> DataFrame:
    """Estimated bytes per column: UTF-8 bytes of strings, fixed widths for other types."""
    widths = {T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.IntegerType: 4,
              T.BooleanType: 1, T.DateType: 4, T.FloatType: 4, T.ShortType: 2}

    def metrics(c, t):
        if isinstance(t, T.StringType):
            return {"bytes": F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0))}
        return {"bytes": F.count(F.col(c)) * F.lit(widths.get(type(t), 8))}

    return per_column(df, df.columns, metrics, {"bytes": "bigint"}, dataset)


def mode_and_extremes(df: DataFrame, dataset: str, wide_limit: int = 200) -> DataFrame:
    """Mode share of non-null values, longest text length and a very-wide-table flag."""
    freq = value_frequencies(df, df.columns, include_null=False)
    modes = freq.groupBy("column_name").agg(F.max("count").alias("mode_count"), F.sum("count").alias("non_null"))
    types = dtypes(df)

    def metrics(c, t):
        return {"max_length": F.max(F.length(F.col(c)))} if isinstance(t, T.StringType) else {}

    lengths = per_column(df, df.columns, metrics, {"max_length": "bigint"})
    wide = len(df.columns) > wide_limit
    return lengths.join(modes, "column_name", "left").select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        (F.try_divide(F.col("mode_count"), F.col("non_null"))).alias("mode_share"),
        "max_length",
        F.lit(wide).alias("wide_table"),
    )


def low_variance(df: DataFrame, dataset: str, min_rows: int = 50, max_distinct: int = 2, min_share: float = 0.98,
                 freq: DataFrame | None = None) -> DataFrame:
    """Near-constant columns: at most ``max_distinct`` non-null values, one holding ``min_share``;
    ``rows`` counts the rows with that value.  ``freq`` holds the value frequencies of all columns,
    if they are known already."""
    freq = value_frequencies(df, df.columns, include_null=False) if freq is None else freq.where(F.col("value").isNotNull())
    # per column: distinct values, non-null rows and the dominant value (most rows, then the
    # smaller text) — all aggregates, so a column with many values never sits in one task
    stats = freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.sum("count").alias("non_null"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    ).where(F.col("distinct") <= max_distinct)
    rows = df.count()
    share = F.try_divide(-F.col("top.neg"), F.col("non_null"))
    out = stats.where(share >= min_share).select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        F.col("top.value").alias("dominant_value"),
        share.alias("share"),
        (-F.col("top.neg")).alias("rows"),
    )
    return out if rows > min_rows else out.limit(0)


def scalar_kinds(df: DataFrame, dataset: str, columns: list[str] | None = None) -> DataFrame:
    """Count trimmed non-null values per scalar kind: empty, int, float, bool, str."""
    columns = columns if columns is not None else string_columns(df)

    def kind(c: str) -> Column:
        v = strip(F.col(c))
        return (
            F.when(F.col(c).isNull(), F.lit(None))
            .when(v == "", "empty")
            .when(v.rlike(r"^[+-]?\d+$"), "int")
            .when(v.rlike(r"^[+-]?(\d+\.\d*|\.\d+|\d+(\.\d*)?[eE][+-]?\d+)$"), "float")
            .when(F.lower(v).isin("true", "false"), "bool")
            .otherwise("str")
        )

    stacked = stack_values(df, columns, kind).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", F.col("value").alias("kind")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        "kind",
        "count",
        (F.col("count") / F.sum("count").over(Window.partitionBy("column_name"))).alias("share"),
    )


def type_hints(df: DataFrame, dataset: str, columns: list[str] | None = None) -> DataFrame:
    """What each string column really holds: numeric-like, datetime-like, boolean-like, string."""
    columns = columns if columns is not None else string_columns(df)

    def metrics(value: Column) -> dict[str, Column]:
        v = strip(value)
        present = value.isNotNull() & (v != "")
        return {
            "n": F.count_if(present),
            "num": F.count_if(present & parse_number(value).isNotNull()),
            "date": F.count_if(present & parse_date(value).isNotNull() & v.rlike("[-/]")),
            "bool": F.count_if(present & F.lower(v).isin(BOOLEAN_TOKENS)),
        }

    out = per_value(df, columns, metrics, {"n": "bigint", "num": "bigint", "date": "bigint", "bool": "bigint"}, dataset)
    n = F.col("n")
    num_rate, date_rate, bool_rate = F.try_divide(F.col("num"), n), F.try_divide(F.col("date"), n), F.try_divide(F.col("bool"), n)
    return out.select(
        "dataset",
        "column_name",
        num_rate.alias("num_rate"),
        date_rate.alias("date_rate"),
        bool_rate.alias("bool_rate"),
        F.when(n == 0, "unknown")
        .when(bool_rate >= 0.8, "boolean_like")
        .when(num_rate > 0.8, "numeric_like")
        .when(date_rate > 0.8, "datetime_like")
        .otherwise("string")
        .alias("hint"),
    )


def null_concentration(df: DataFrame, dataset: str, categories: list[str], min_group: int = 20, threshold: float = 0.8) -> DataFrame:
    """Columns whose nulls concentrate in one category value (missing not at random).

    One pass: the category columns are stacked, then one grouped aggregation counts rows and
    nulls of every column per (category column, value)."""
    stacked = df.select(
        "*",
        F.inline(F.array(*[F.struct(F.lit(g).alias("category_column"), F.col(g).cast("string").alias("category_value")) for g in categories])),
    )
    others = df.columns
    grouped = stacked.groupBy("category_column", "category_value").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in others]
    ).where(F.col("rows") >= min_group)
    long = grouped.select(
        "category_column",
        "category_value",
        "rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls")) for c in others])),
    ).where(F.col("column_name") != F.col("category_column"))
    w = Window.partitionBy("column_name", "category_column").orderBy(
        F.desc(F.try_divide(F.col("nulls"), F.col("rows"))), F.col("category_value").asc_nulls_last()
    )
    worst = long.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    return worst.where(F.try_divide(F.col("nulls"), F.col("rows")) > threshold).select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        "category_column",
        "category_value",
        (F.try_divide(F.col("nulls"), F.col("rows"))).alias("mnar_rate"),
    )
