"""Per-column metrics in one pass.

The core rule of the profiler: every metric of every column of a table is computed in a
single aggregation (one scan, one tiny shuffle of partial aggregates), and the one-row
result is turned into one row per column inside Spark with ``inline`` — nothing is
collected to the driver and no job runs per column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MetricFn = Callable[[str, T.DataType], dict[str, Column]]


def dtypes(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.ShortType, T.FloatType))]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def per_column(
    df: DataFrame,
    columns: list[str],
    metric_fn: MetricFn,
    out_types: dict[str, str],
    dataset: str | None = None,
    table_metrics: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per column with the metrics ``metric_fn`` defines, from one aggregation.

    ``metric_fn(column, type)`` returns aggregate expressions keyed by metric name; missing
    metrics are null.  ``table_metrics`` are table-wide aggregates repeated on every row.
    Output columns: dataset (if given), column_name, the metrics in ``out_types`` order.
    """
    types = dtypes(df)
    exprs: list[Column] = []
    table_metrics = table_metrics or {}
    for k, e in table_metrics.items():
        exprs.append(e.alias(f"t__{k}"))
    present: list[set[str]] = []
    for i, c in enumerate(columns):
        ms = metric_fn(c, types[c])
        present.append(set(ms))
        for k, e in ms.items():
            exprs.append(e.alias(f"c{i}__{k}"))
    if not columns:
        raise ValueError("no columns to profile")
    one_row = df.agg(*exprs)
    rows = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias("column_name")]
        for k, typ in out_types.items():
            if k in table_metrics:
                v = F.col(f"t__{k}")
            elif k in present[i]:
                v = F.col(f"c{i}__{k}")
            else:
                v = F.lit(None)
            fields.append(v.cast(typ).alias(k))
        rows.append(F.struct(*fields))
    out = one_row.select(F.inline(F.array(*rows)))
    if dataset is not None:
        out = out.select(F.lit(dataset).alias("dataset"), "*")
    return out


def per_value(
    df: DataFrame,
    columns: list[str],
    metric_fn: Callable[[Column], dict[str, Column]],
    out_types: dict[str, str],
    dataset: str | None = None,
) -> DataFrame:
    """One row per column with metrics of its values, for checks that are the same for every
    column (text checks on string columns).

    The columns are stacked into (column_name, value) and aggregated by column_name, so each
    predicate appears once in the plan however many columns there are; partial aggregation
    leaves one row per column and task for the shuffle."""
    stacked = stack_values(df, columns)
    ms = metric_fn(F.col("value"))
    out = for_each_column(stacked.groupBy("column_name").agg(*[ms[k].cast(t).alias(k) for k, t in out_types.items()]), columns)
    if dataset is not None:
        out = out.select(F.lit(dataset).alias("dataset"), "*")
    return out


def for_each_column(found: DataFrame, columns: list[str]) -> DataFrame:
    """``found`` with one row for each of ``columns``.  A table without rows leaves none to group; its counts are 0 and
    all other figures null."""
    names = found.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    figures = [F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) if t == "bigint" else F.col(c) for c, t in found.dtypes if c != "column_name"]
    return names.join(F.broadcast(found), "column_name", "left").select("column_name", *figures)


def stack_values(df: DataFrame, columns: list[str], value: Callable[[str], Column] | None = None) -> DataFrame:
    """Long form (column_name, value) of the given columns, one row per input row and column.

    Used for per-value counting; the later ``groupBy`` pre-aggregates map-side, so a hot
    value costs one row per task in the shuffle, not one per occurrence.
    """
    value = value or (lambda c: F.col(c).cast("string"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def one_row(df: DataFrame) -> dict:
    """The single row of an aggregate without grouping keys, read on the driver.

    Table statistics (counts, means, quantiles, bounds) are a handful of scalars; reading
    them once and using them as literals keeps the row pass a plain filter or projection."""
    row = df.first()
    return row.asDict(recursive=True) if row is not None else {}


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
