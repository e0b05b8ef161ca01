"""Distribution and table-level checks (two-pass: statistics, then rows).

Statistics of all columns of a table come from one aggregation; its single row is read as
scalars that the row pass uses as literals, so no check runs a job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import text as tx
from sieve.functions.dates import as_timestamp
from sieve.operators.metrics import dtypes, numeric_columns, one_row, per_column, string_columns, union_all
from sieve.operators.profile import numeric_value, value_frequencies
from sieve.operators.quantiles import exact_quantiles

# Lower-case spellings read as a boolean in a text column.
BOOLEAN_SPELLINGS = ["true", "false", "yes", "no", "y", "n", "1", "0", "t", "f", "on", "off", "active", "inactive"]

# Fragments that make a frequent value look like a placeholder.
PLACEHOLDER_FRAGMENTS = ["xxx", "000", "test", "dummy", "sample"]


def iqr_outlier_rows(df: DataFrame, dataset: str, values: dict[str, Column], row_key: Column,
                     k: float = 1.5, min_n: int = 20, max_share: float = 0.3) -> DataFrame:
    """Rows outside [q1 - k·iqr, q3 + k·iqr] per value column (linear-interpolated quartiles).

    The check applies to a column only when n >= ``min_n``, iqr > 0 and outliers are fewer
    than ``max_share`` of n.  ``values`` maps column names to double expressions (NaN = null).
    Pass 1 reads the quartiles, pass 2 counts outliers, pass 3 emits the outlying rows; the
    statistics between passes are scalars."""
    names = list(values)
    base = df.select(row_key.cast("string").alias("row_key"), *[values[c].alias(f"x{i}") for i, c in enumerate(names)])
    stats = one_row(base.agg(*[F.count(f"x{i}").alias(f"n{i}") for i in range(len(names))]))
    quartiles = exact_quantiles(base, {f"x{i}": F.col(f"x{i}") for i in range(len(names))}, [0.25, 0.75])
    outside = {}
    for i in range(len(names)):
        q = quartiles[f"x{i}"]
        if q is None or stats[f"n{i}"] < min_n or q[1] - q[0] <= 0:
            continue
        lo, hi = q[0] - k * (q[1] - q[0]), q[1] + k * (q[1] - q[0])
        outside[i] = (F.col(f"x{i}") < F.lit(lo)) | (F.col(f"x{i}") > F.lit(hi))
    counts = one_row(base.agg(*[F.count_if(p).alias(f"o{i}") for i, p in outside.items()])) if outside else {}
    active = [i for i in outside if counts[f"o{i}"] < max_share * stats[f"n{i}"]]
    empty = base.where(F.lit(False)).select(
        F.lit(dataset).alias("dataset"), F.lit(None).cast("string").alias("column_name"), "row_key", F.lit(None).cast("double").alias("value"))
    if not active:
        return empty
    rows = F.array(*[F.when(outside[i], F.struct(F.lit(names[i]).alias("column_name"), F.col(f"x{i}").alias("value"))) for i in active])
    return base.select("row_key", F.explode(F.array_compact(rows)).alias("o")).select(
        F.lit(dataset).alias("dataset"), "o.column_name", "row_key", "o.value"
    )


def zscore_outliers(df: DataFrame, dataset: str, columns: list[str] | None = None, z: float = 4.0,
                    min_n: int = 20, max_share: float = 0.05) -> DataFrame:
    """Per numeric column, values more than ``z`` sample standard deviations from the mean."""
    columns = columns if columns is not None else numeric_columns(df)
    types = dtypes(df)
    xs = [numeric_value(c, types[c]) for c in columns]
    stats = one_row(df.agg(*[e for i, x in enumerate(xs) for e in (
        F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"))]))
    tests = {i: F.abs(x - F.lit(stats[f"m{i}"])) / F.lit(stats[f"s{i}"]) > z
             for i, x in enumerate(xs) if stats[f"s{i}"] not in (None, 0.0)}
    counts = one_row(df.agg(*[F.count_if(t).alias(f"o{i}") for i, t in tests.items()])) if tests else {}
    rows = []
    for i, c in enumerate(columns):
        n, outliers = stats[f"n{i}"], counts.get(f"o{i}", 0)
        if n >= min_n and outliers < max_share * n:
            rows.append((dataset, c, n, stats[f"m{i}"], stats[f"s{i}"], outliers))
    schema = "dataset string, column_name string, n bigint, mean double, std double, outliers bigint"
    return df.sparkSession.createDataFrame(rows, schema)


def numeric_shape(df: DataFrame, dataset: str) -> DataFrame:
    """Mixed precision, round-number excess and integers stored as floats, per double column."""
    types = dtypes(df)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]

    def metrics(c, t):
        x = numeric_value(c, t)
        return {
            "n": F.count(x),
            "ints": F.count_if(x == F.round(x)),
            "r1000": F.count_if((x % 1000 == 0) & (x != 0)),
            "r100": F.count_if((x % 100 == 0) & (x != 0)),
        }

    out = per_column(df, cols, metrics, {"n": "bigint", "ints": "bigint", "r1000": "bigint", "r100": "bigint"}, dataset)
    n = F.col("n")
    int_share = F.try_divide(F.col("ints"), n)
    return out.select(
        "dataset",
        "column_name",
        "n",
        int_share.alias("int_share"),
        F.coalesce(int_share.between(0.2, 0.8), F.lit(False)).alias("precision_anomaly"),
        F.coalesce((n >= 50) & ((F.try_divide(F.col("r1000"), n) > 0.3) | (F.try_divide(F.col("r100"), n) > 0.5)), F.lit(False)).alias("round_anomaly"),
        F.coalesce((n >= 10) & (int_share == 1), F.lit(False)).alias("integer_as_float"),
    )


def date_distribution(df: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Span, January-1 clumping, month-end clumping and weekend share of date columns."""
    types = dtypes(df)

    def metrics(c, t):
        ts = as_timestamp(c, types[c].simpleString())
        d = F.to_date(ts)
        return {
            "n": F.count(ts),
            "span_days": F.floor((F.unix_micros(F.max(ts)) - F.unix_micros(F.min(ts))) / F.lit(86400 * 1_000_000)),
            "jan1": F.count_if((F.month(d) == 1) & (F.dayofmonth(d) == 1)),
            "month_end": F.count_if(F.last_day(d) == d),
            "weekend": F.count_if(F.dayofweek(d).isin(1, 7)),
        }

    out = per_column(df, columns, metrics, {"n": "bigint", "span_days": "double", "jan1": "bigint", "month_end": "bigint", "weekend": "bigint"}, dataset)
    n = F.col("n")
    span = F.col("span_days") / 365.25
    jan1, me, we = F.try_divide(F.col("jan1"), n), F.try_divide(F.col("month_end"), n), F.try_divide(F.col("weekend"), n)
    return out.select(
        "dataset",
        "column_name",
        "n",
        span.alias("span_years"),
        F.coalesce((n >= 10) & (span > 50), F.lit(False)).alias("wide_span"),
        jan1.alias("jan1_share"),
        F.coalesce((n >= 20) & (jan1 > 0.2), F.lit(False)).alias("jan1"),
        me.alias("month_end_share"),
        F.coalesce(me > 0.3, F.lit(False)).alias("month_end"),
        we.alias("weekend_share"),
        F.coalesce(we > 0.15, F.lit(False)).alias("weekend"),
    )


def string_length_outliers(df: DataFrame, dataset: str, z: float = 4.0, min_n: int = 20, max_share: float = 0.1) -> DataFrame:
    """Text values longer than mean + z·std of their column's lengths."""
    cols = string_columns(df)
    stats = one_row(df.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(F.col(c)).alias(f"n{i}"), (F.avg(F.length(c)) + z * F.stddev_samp(F.length(c))).alias(f"l{i}"),
        F.max(F.length(c)).alias(f"m{i}"))]))
    limited = {i: stats[f"l{i}"] for i in range(len(cols)) if stats[f"l{i}"] is not None}
    counts = one_row(df.agg(*[F.count_if(F.length(cols[i]) > F.lit(lim)).alias(f"o{i}") for i, lim in limited.items()])) if limited else {}
    rows = []
    for i, c in enumerate(cols):
        n, long_values = stats[f"n{i}"], counts.get(f"o{i}", 0)
        if n >= min_n and long_values < max_share * n:
            rows.append((dataset, c, n, stats[f"l{i}"], long_values, stats[f"m{i}"]))
    schema = "dataset string, column_name string, n bigint, limit double, long_values bigint, max_length bigint"
    return df.sparkSession.createDataFrame(rows, schema)


def case_variants(df: DataFrame, dataset: str, min_values: int = 10, freq: DataFrame | None = None) -> DataFrame:
    """Values that differ only by letter case, with their spellings, per string column.
    ``freq`` holds the value frequencies of all columns, if they are known already."""
    cols = string_columns(df)
    freq = value_frequencies(df, cols, include_null=False) if freq is None else freq.where(F.col("value").isNotNull() & F.col("column_name").isin(cols))
    counts = per_column(df, cols, lambda c, t: {"n": F.count(F.col(c))}, {"n": "bigint"}).where(F.col("n") >= min_values)
    groups = freq.groupBy("column_name", F.lower("value").alias("lower_value")).agg(
        F.sort_array(F.collect_list("value")).alias("spellings"), F.sum("count").cast("bigint").alias("rows")
    ).where(F.size("spellings") >= 2)
    return groups.join(F.broadcast(counts.select("column_name")), "column_name").select(
        F.lit(dataset).alias("dataset"), "column_name", "lower_value", "spellings", "rows"
    )


def ambiguous_booleans(df: DataFrame, dataset: str, min_variants: int = 3, min_coverage: float = 0.8) -> DataFrame:
    """Boolean-like text columns written with several true/false spellings."""

    def metrics(c, t):
        v = tx.strip(F.col(c))
        token = F.col(c).isNotNull() & F.lower(v).isin(BOOLEAN_SPELLINGS)
        return {
            "n": F.count(F.col(c)),
            "covered": F.count_if(token),
            "variants": F.sort_array(F.collect_set(F.when(token, v))),
        }

    out = per_column(df, string_columns(df), metrics, {"n": "bigint", "covered": "bigint", "variants": "array<string>"})
    coverage = F.try_divide(F.col("covered"), F.col("n"))
    return out.where((F.size("variants") >= min_variants) & (coverage >= min_coverage)).select(
        "column_name", "variants", coverage.alias("coverage")
    )


def systematic_placeholders(df: DataFrame, dataset: str, min_values: int = 20, top: int = 5, min_share: float = 0.05,
                            freq: DataFrame | None = None) -> DataFrame:
    """Frequent values (top five of a column) that look like placeholders, with their ``rows``.
    ``freq`` holds the value frequencies of all columns, if they are known already."""
    cols = string_columns(df)
    freq = value_frequencies(df, cols, include_null=False) if freq is None else freq.where(F.col("value").isNotNull() & F.col("column_name").isin(cols))
    # non-null rows per column come from an aggregate (one row per column, broadcast); the
    # top-k filter on the window lets Spark keep only k rows per column and task
    totals = freq.groupBy("column_name").agg(F.sum("count").alias("non_null"))
    ranked = freq.withColumn(
        "rn", F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.col("value")))
    ).where(F.col("rn") <= top).join(F.broadcast(totals), "column_name")
    looks = F.lit(False)
    for frag in PLACEHOLDER_FRAGMENTS:
        looks = looks | F.lower("value").contains(frag)
    share = F.try_divide(F.col("count"), F.col("non_null"))
    return ranked.where((F.col("non_null") >= min_values) & (F.col("rn") <= top) & (share > min_share) & looks).select(
        F.lit(dataset).alias("dataset"), "column_name", "value", share.alias("share"), F.col("count").alias("rows")
    )


def functional_dependency(df: DataFrame, name: str, determinant: Column, dependent: Column) -> DataFrame:
    """Determinant values mapping to more than one dependent value.

    Two-level aggregation: (determinant, dependent) pairs are pre-aggregated map-side first,
    so a hot determinant shuffles one row per distinct dependent, not one per row."""
    pairs = df.select(determinant.alias("determinant"), dependent.alias("dependent")).where(
        F.col("determinant").isNotNull() & F.col("dependent").isNotNull()
    )
    by_pair = pairs.groupBy("determinant", "dependent").agg(F.count(F.lit(1)).alias("rows"))
    return by_pair.groupBy("determinant").agg(
        F.count(F.lit(1)).alias("distinct_dependents"), F.sum("rows").cast("bigint").alias("rows")
    ).where(F.col("distinct_dependents") > 1).select(F.lit(name).alias("dependency"), "determinant", "distinct_dependents", "rows")


def union(frames: list[DataFrame]) -> DataFrame:
    return union_all(frames)
