"""Drift between loads, profile snapshots and version diffs.

Daily profiles count each value by load day and column; comparing a
day with the previous load day is a ``lag`` over the per-column series, which is small
(one row per day and column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.operators.metrics import dtypes, union_all

_PROFILE = "struct<null_share:double,types:array<string>,numbers:bigint,mean:double,std:double>"


def daily_profile(df: DataFrame, day: Column, columns: list[str], mean_columns: list[str]) -> DataFrame:
    """(batch_date, column_name, rows, nulls, distinct, mean) per load day and column."""
    types = dtypes(df)

    def as_text(c: str) -> Column:
        x = F.col(c)
        return (x + F.lit(0.0) if isinstance(types[c], (T.DoubleType, T.FloatType)) else x).cast("string")  # -0.0 is 0.0

    # each value is counted with its day and column first, so no task holds wide rows or sets of values;
    # columns are read one by one, so a task holds the values of one column of its part of the table
    dated = df.withColumn("batch_date", day)
    values = union_all([dated.select("batch_date", F.lit(i).alias("i"), as_text(c).alias("value")) for i, c in enumerate(columns)])
    counted = values.groupBy("batch_date", "i", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counted.groupBy("batch_date", "i").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"), F.count("value").alias("distinct"))
    wanted = [(i, c) for i, c in enumerate(columns) if c in mean_columns]
    if wanted:
        number = lambda c: F.col(c).cast("double")
        means = dated.groupBy("batch_date").agg(*[F.avg(F.when(~F.isnan(number(c)), number(c))).alias(f"m{i}") for i, c in wanted])
        means = means.select("batch_date", F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"m{i}").alias("mean")) for i, _ in wanted])))
        counts = counts.unionByName(means, allowMissingColumns=True).groupBy("batch_date", "i").agg(*[F.max(c).alias(c) for c in ("rows", "nulls", "distinct", "mean")])
    else:
        counts = counts.withColumn("mean", F.lit(None).cast("double"))
    name = F.element_at(F.array(*map(F.lit, columns)), F.col("i") + 1)
    return counts.select("batch_date", "rows", name.alias("column_name"), "nulls", "distinct", "mean")


def day_over_day(profile: DataFrame, row_change: float = 0.15, null_change: float = 0.08,
                 distinct_change: float = 0.25, min_prev_distinct: int = 10, mean_change: float = 0.20) -> DataFrame:
    """Drift flags of each day against the previous load day, per column."""
    w = Window.partitionBy("column_name").orderBy("batch_date")
    p = profile
    for c in ["rows", "nulls", "distinct", "mean"]:
        p = p.withColumn(f"prev_{c}", F.lag(c).over(w))
    p = p.where(F.col("prev_rows").isNotNull())
    null_rate, prev_null_rate = F.try_divide(F.col("nulls"), F.col("rows")), F.try_divide(F.col("prev_nulls"), F.col("prev_rows"))
    rel_rows = F.try_divide(F.abs(F.col("rows") - F.col("prev_rows")), F.col("prev_rows"))
    return p.select(
        "batch_date",
        "column_name",
        rel_rows.alias("row_change"),
        (rel_rows > row_change).alias("row_drift"),
        (F.abs(null_rate - prev_null_rate) > null_change).alias("null_drift"),
        ((F.col("prev_distinct") > min_prev_distinct)
         & (F.try_divide(F.abs(F.col("distinct") - F.col("prev_distinct")), F.col("prev_distinct")) > distinct_change)).alias("distinct_drift"),
        F.coalesce(
            (F.col("prev_mean") != 0) & (F.try_divide(F.abs(F.col("mean") - F.col("prev_mean")), F.abs(F.col("prev_mean"))) > mean_change),
            F.lit(False),
        ).alias("mean_drift"),
    )


def drift_scores(flags: DataFrame, high_row_change: float = 0.30) -> DataFrame:
    """Per day: findings (true flags) and score = 100 - 35/18/8 by worst severity -
    min(20, 2 x findings).  Row drift above ``high_row_change`` is high; row and null drift
    are otherwise medium; distinct and mean drift are low."""
    f = flags.select(
        "batch_date",
        F.inline(F.array(
            F.struct(F.col("row_drift").alias("flag"),
                     F.when(F.col("row_change") > high_row_change, 3).otherwise(2).alias("sev")),
            F.struct(F.col("null_drift").alias("flag"), F.lit(2).alias("sev")),
            F.struct(F.col("distinct_drift").alias("flag"), F.lit(1).alias("sev")),
            F.struct(F.col("mean_drift").alias("flag"), F.lit(1).alias("sev")),
        )),
    )
    per_day = f.groupBy("batch_date").agg(
        F.count_if("flag").alias("findings"), F.max(F.when(F.col("flag"), F.col("sev"))).alias("worst")
    )
    penalty = F.when(F.col("worst") == 3, 35).when(F.col("worst") == 2, 18).when(F.col("worst") == 1, 8).otherwise(0)
    return per_day.select(
        "batch_date", F.col("findings").cast("bigint"),
        (F.lit(100.0) - penalty - F.least(F.lit(20), 2 * F.col("findings"))).cast("double").alias("score"),
    )


def _json_type(value: Column) -> Column:
    """JSON type of a variant; null for a JSON null."""
    schema = F.schema_of_variant(value)
    named = [("STRING", "string"), ("BOOLEAN", "boolean"), ("ARRAY", "array"), ("OBJECT", "object")]
    kind = F.when(schema == "VOID", F.lit(None))
    for prefix, name in named:
        kind = kind.when(schema.startswith(prefix), name)
    return F.when(schema.isNotNull(), kind.otherwise("number"))


def json_field_profile(feed: DataFrame, period: Column, payload: Column) -> DataFrame:
    """(period, previous, next, field, null_share, types, numbers, mean, std) of the JSON objects
    in a feed.  Objects inside them are replaced by their own fields, one level deep."""
    parsed = feed.select(period.alias("period"), F.try_parse_json(payload).try_cast("map<string,variant>").alias("fields")).where("fields is not null")
    by_period = Window.orderBy("period")  # one row for each period
    periods = parsed.groupBy("period").agg(F.count(F.lit(1)).alias("payloads")).select(
        "*", F.lag("period").over(by_period).alias("previous"), F.lead("period").over(by_period).alias("next")
    )
    inner = F.when(_json_type(F.col("value")) == "object", F.col("value").try_cast("map<string,variant>"))
    top = parsed.select("period", F.explode("fields").alias("field", "value")).withColumn("inner", inner)
    own = F.transform(F.map_entries("inner"), lambda e: F.struct(F.concat_ws(".", F.col("field"), e["key"]).alias("field"), e["value"].alias("value")))
    fields = top.select("period", F.inline(F.coalesce(own, F.array(F.struct("field", "value")))))
    typed = fields.select("period", "field", _json_type(F.col("value")).alias("type"), F.try_variant_get("value", "$", "double").alias("x"))
    number = F.when(F.col("type") == "number", F.col("x"))
    stats = typed.groupBy("period", "field").agg(
        F.count("type").alias("filled"), F.array_sort(F.collect_set("type")).alias("types"),
        F.count(number).alias("numbers"), F.avg(number).alias("mean"), F.stddev_samp(number).alias("std"),
    )
    return stats.join(periods, "period").withColumn("null_share", 1 - F.col("filled") / F.col("payloads")).drop("filled", "payloads")


def json_field_drift(profile: DataFrame, null_change: float = 0.08, mean_change: float = 0.20, std_change: float = 0.25, min_numbers: int = 3) -> DataFrame:
    """Each period of a ``json_field_profile`` against the one before, per field: fields added or
    removed, and changed types, null shares, means and deviations, with a severity."""
    found = F.struct("null_share", "types", "numbers", "mean", "std")
    sides = F.array(
        F.when(F.col("previous").isNotNull(), F.struct(F.col("period").alias("period"), found.alias("now"), F.lit(None).cast(_PROFILE).alias("before"))),
        F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("period"), F.lit(None).cast(_PROFILE).alias("now"), found.alias("before"))),
    )
    paired = profile.select("field", F.inline(F.array_compact(sides))).groupBy("period", "field").agg(F.max("now").alias("now"), F.max("before").alias("before"))

    def moved(metric: str, limit: float) -> Column:
        old, new = F.col(f"before.{metric}"), F.col(f"now.{metric}")
        enough = (F.col("before.numbers") >= min_numbers) & (F.col("now.numbers") >= min_numbers)
        return enough & (F.abs(old) > 0.00001) & (F.abs(new - old) > limit * F.abs(old))

    both_filled = (F.size("before.types") > 0) & (F.size("now.types") > 0)
    flags = {
        "type_drift": both_filled & (F.col("before.types") != F.col("now.types")),
        "null_drift": F.abs(F.col("now.null_share") - F.col("before.null_share")) > null_change,
        "mean_drift": moved("mean", mean_change),
        "std_drift": moved("std", std_change),
    }
    schema_drift = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
    flagged = paired.select("period", "field", schema_drift.alias("schema_drift"), *[F.coalesce(f, F.lit(False)).alias(c) for c, f in flags.items()])
    severity = F.when(F.col("schema_drift").isNotNull(), "high").when(F.col("type_drift") | F.col("null_drift") | F.col("mean_drift"), "medium")
    return flagged.withColumn("severity", severity.when(F.col("std_drift"), "low").otherwise("none"))


def version_diff(a: DataFrame, b: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(key, change, changed_fields) for rows removed (A only), added (B only) or changed
    (some field differs, null-safe) between two versions of a keyed table."""
    aa = a.select(key, F.struct(*fields).alias("a"))
    bb = b.select(key, F.struct(*fields).alias("b"))
    j = aa.join(bb, key, "full_outer")
    diff = F.array_compact(F.array(*[F.when(~F.col(f"a.{f}").eqNullSafe(F.col(f"b.{f}")), F.lit(f)) for f in fields]))
    change = F.when(F.col("b").isNull(), "removed").when(F.col("a").isNull(), "added").when(F.size(diff) > 0, "changed")
    return j.select(
        key, change.alias("change"),
        F.when(change == "changed", F.array_sort(diff)).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    ).where(F.col("change").isNotNull())
