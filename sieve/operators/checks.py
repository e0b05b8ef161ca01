"""Row-level quality checks: predicates counted per column in one aggregation per table.

A check is a Column predicate; counts of many checks over many columns of one table are
``count_if`` aggregates of the same scan.  Lists of violating rows are plain filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import text as tx
from sieve.functions.dates import DEFAULT_AS_OF, impossible_date, parse_date
from sieve.functions.numbers import parse_number
from sieve.functions.pii import COLUMN_PATTERNS, FREE_TEXT_PATTERNS, SENSITIVE_NAME_KEYWORDS, column_pattern_match
from sieve.operators.metrics import dtypes, for_each_column, per_column, per_value, stack_values, string_columns, union_all

HYGIENE_CHECKS = ["padded", "blank", "empty", "double_space", "html", "punct_only", "control", "non_ascii", "mojibake"]

# Date strings that mean "no date" rather than a malformed date.
DATE_PLACEHOLDERS = ["0000-00-00", "1900-01-01", "9999-12-31"]


def hygiene_predicates(c) -> dict[str, Column]:
    col = tx.col_(c)
    return {
        "padded": tx.is_padded(col),
        "blank": tx.is_blank(col),
        "empty": col == "",
        "double_space": tx.has_double_space(col),
        "html": tx.has_html(col),
        "punct_only": tx.is_punct_only(col),
        "control": tx.has_control(col),
        "non_ascii": tx.has_non_ascii(col),
        "mojibake": tx.has_mojibake(col),
    }


def text_hygiene(df: DataFrame, dataset: str, columns: list[str] | None = None) -> DataFrame:
    """Counts of text hygiene problems per string column (over non-null values)."""
    columns = columns if columns is not None else string_columns(df)

    def metrics(v):
        return {k: F.count_if(v.isNotNull() & p) for k, p in hygiene_predicates(v).items()}

    return per_value(df, columns, metrics, {k: "bigint" for k in HYGIENE_CHECKS}, dataset)


def placeholder_and_sentinels(df: DataFrame, dataset: str) -> DataFrame:
    """Placeholder tokens in string columns and sentinel numbers in numeric and numeric-text columns."""

    types = dtypes(df)
    numeric_types = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)
    strings = [c for c in df.columns if isinstance(types[c], T.StringType)]
    numbers = [c for c in df.columns if isinstance(types[c], numeric_types)]
    out_types = {"placeholders": "bigint", "sentinels": "bigint"}
    frames = []
    if strings:
        frames.append(per_value(df, strings, lambda v: {
            "placeholders": F.count_if(tx.is_placeholder(v)),
            "sentinels": F.count_if(tx.strip(v).try_cast("double").isin(tx.SENTINEL_NUMBERS)),
        }, out_types, dataset))
    if numbers:
        stacked = stack_values(df, numbers, lambda c: F.col(c).cast("double"))
        found = stacked.groupBy("column_name").agg(
            F.lit(0).cast("bigint").alias("placeholders"),
            F.count_if(F.col("value").isin(tx.SENTINEL_NUMBERS)).cast("bigint").alias("sentinels"),
        )
        frames.append(for_each_column(found, numbers).select(F.lit(dataset).alias("dataset"), "column_name", "placeholders", "sentinels"))
    others = [c for c in df.columns if c not in strings and c not in numbers]
    frames.append(df.sparkSession.createDataFrame([(dataset, c, 0, 0) for c in others],
                                                  "dataset string, column_name string, placeholders bigint, sentinels bigint"))
    return union_all(frames)


def date_validity(df: DataFrame, dataset: str, columns: list[str], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unparseable, impossible, future and ancient values of date-string columns."""

    def metrics(c, t):
        present = F.col(c).isNotNull() & (tx.strip(F.col(c)) != "")
        preds = date_validity_predicates(c, as_of)
        return {"non_null": F.count_if(present), **{k: F.count_if(p) for k, p in preds.items()}}

    return per_column(df, columns, metrics, {k: "bigint" for k in ["non_null", *DATE_VALIDITY_CHECKS]}, dataset)


def long_counts(one_row: DataFrame, dataset: str, specs: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row frame of counts named ``{column}__{check}`` into (dataset, column_name,
    check, violations) rows, omitting zeros."""
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check"), F.col(alias).cast("bigint").alias("violations"))
        for c, k, alias in specs
    ]
    return one_row.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*rows))).where(F.col("violations") > 0)


def numeric_predicate(df: DataFrame, c: str, check: str) -> Column:
    """Row predicate of a numeric check on column ``c``: non_numeric, negative, zero_id,
    implausible_age or implausible_percentage.  Nulls and NaN never violate."""
    if isinstance(dtypes(df)[c], T.StringType):
        x = parse_number(c)
    else:
        x = F.col(c).cast("double")
        x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
    if check == "non_numeric":
        return F.col(c).isNotNull() & (tx.strip(F.col(c)) != "") & parse_number(c).isNull()
    if check == "negative":
        return x < 0
    if check == "zero_id":
        return x == 0
    if check == "implausible_age":
        return (x < 0) | (x > 150)
    if check == "implausible_percentage":
        return (x < 0) | (x > 100)
    raise ValueError(check)


def numeric_violations(df: DataFrame, dataset: str, checks: list[tuple[str, str]]) -> DataFrame:
    """Counts of numeric row checks (column, check), zero counts omitted."""
    exprs, specs = [], []
    for i, (c, check) in enumerate(checks):
        exprs.append(F.count_if(numeric_predicate(df, c, check)).alias(f"v{i}"))
        specs.append((c, check, f"v{i}"))
    return long_counts(df.agg(*exprs), dataset, specs)


DATE_VALIDITY_CHECKS = ["unparseable", "impossible", "future", "ancient"]


def date_validity_predicates(c: str, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, Column]:
    """Row predicates of the date validity checks on a date-string column."""
    v = tx.strip(F.col(c))
    present = F.col(c).isNotNull() & (v != "")
    parsed = parse_date(c)
    impossible = present & impossible_date(c)
    return {
        "unparseable": present & parsed.isNull() & ~impossible_date(c) & ~v.isin(DATE_PLACEHOLDERS),
        "impossible": impossible,
        "future": present & (parsed > F.lit(as_of + dt.timedelta(days=1))),
        "ancient": present & (parsed < F.lit(dt.datetime(1900, 1, 1))),
    }


def digit_patterns(df: DataFrame, dataset: str, min_values: int = 10) -> DataFrame:
    """Digit-only values and leading-zero numbers in string columns."""

    def metrics(value):
        v = tx.strip(value)
        return {
            "non_null": F.count(value),
            "digits_only": F.count_if(v.rlike(r"^\d+$")),
            "leading_zero": F.count_if(v.rlike(r"^0\d+$")),
        }

    out = per_value(df, string_columns(df), metrics, {"non_null": "bigint", "digits_only": "bigint", "leading_zero": "bigint"}, dataset)
    return out.where((F.col("non_null") >= min_values) & ((F.col("digits_only") > 0) | (F.col("leading_zero") > 0))).select(
        "dataset", "column_name", "non_null", "digits_only", "leading_zero", (F.try_divide(F.col("digits_only"), F.col("non_null"))).alias("share")
    )


def date_order_violations(df: DataFrame, dataset: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows whose later date precedes the earlier one, per (earlier, later) column pair."""
    types = dtypes(df)

    def ts(c):
        return parse_date(c) if isinstance(types[c], T.StringType) else F.col(c).cast("timestamp")

    exprs = [F.count_if(ts(b) < ts(a)).alias(f"p{i}") for i, (a, b) in enumerate(pairs)]
    rows = [
        F.struct(F.lit(a).alias("earlier_column"), F.lit(b).alias("later_column"), F.col(f"p{i}").cast("bigint").alias("violations"))
        for i, (a, b) in enumerate(pairs)
    ]
    return df.agg(*exprs).select(F.lit(dataset).alias("dataset"), F.inline(F.array(*rows)))


def sensitive_columns(df: DataFrame, dataset: str) -> DataFrame:
    """Sensitive string columns: a personal-data keyword in the name, or >= 30 % of values
    matching a personal-data pattern."""

    def metrics(value):
        ms = {"non_null": F.count(value)}
        for k in COLUMN_PATTERNS:
            ms[k] = F.count_if(value.isNotNull() & column_pattern_match(k, value))
        return ms

    out = per_value(df, string_columns(df), metrics, {"non_null": "bigint", **{k: "bigint" for k in COLUMN_PATTERNS}}, dataset)
    rates = [F.try_divide(F.col(k), F.col("non_null")) for k in COLUMN_PATTERNS]
    best_rate = F.greatest(*rates)
    best = F.lit(None).cast("string")
    for k, r in reversed(list(zip(COLUMN_PATTERNS, rates))):
        best = F.when(r == best_rate, F.lit(k)).otherwise(best)
    name = F.lower(F.col("column_name"))
    name_hit = F.lit(False)
    for kw in SENSITIVE_NAME_KEYWORDS:
        name_hit = name_hit | name.contains(kw)
    return out.select(
        "dataset",
        "column_name",
        name_hit.alias("name_hit"),
        best.alias("best_pattern"),
        best_rate.alias("match_rate"),
        (name_hit | F.coalesce(best_rate >= 0.3, F.lit(False))).alias("sensitive"),
    )


def free_text_pii(df: DataFrame, dataset: str, column: str, high_ratio: float = 0.10) -> DataFrame:
    """Share of values of a free-text column containing each kind of personal data."""
    exprs = [F.count(F.col(column)).alias("non_null")]
    exprs += [F.count_if(F.col(column).rlike(p)).alias(k) for k, p in FREE_TEXT_PATTERNS.items()]
    rows = [F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("hits")) for k in FREE_TEXT_PATTERNS]
    out = df.agg(*exprs).select("non_null", F.inline(F.array(*rows)))
    ratio = F.try_divide(F.col("hits"), F.col("non_null"))
    return out.select(
        F.lit(dataset).alias("dataset"),
        F.lit(column).alias("column_name"),
        "kind",
        "hits",
        ratio.alias("ratio"),
        F.when(ratio > high_ratio, "HIGH").when(F.col("hits") > 0, "LOW").otherwise("NONE").alias("level"),
    )


def name_format(df: DataFrame, dataset: str, column: str = "full_name", min_values: int = 10) -> DataFrame:
    """'Last, First' versus 'First Last' mix in a name column."""
    v = tx.strip(F.col(column))
    out = df.agg(F.count(F.col(column)).alias("n"), F.count_if(v.contains(",")).alias("comma"))
    return out.select(
        F.lit(dataset).alias("dataset"),
        "n",
        "comma",
        ((F.col("n") >= min_values) & (F.col("comma") > 0) & (F.col("comma") < F.col("n"))).alias("flagged"),
    )


def mixed_numeric_text(df: DataFrame, dataset: str, low: float = 0.2, high: float = 0.8) -> DataFrame:
    """String columns whose numeric share lies strictly between ``low`` and ``high``; ``rows``
    counts the values that are no numbers."""

    def metrics(value):
        v = tx.strip(value)
        present = value.isNotNull() & (v != "")
        return {"n": F.count_if(present), "num": F.count_if(present & parse_number(value).isNotNull())}

    out = per_value(df, string_columns(df), metrics, {"n": "bigint", "num": "bigint"}, dataset)
    rate = F.try_divide(F.col("num"), F.col("n"))
    return out.where((rate > low) & (rate < high)).select("dataset", "column_name", rate.alias("parse_rate"), (F.col("n") - F.col("num")).alias("rows"))


def mixed_date_formats(df: DataFrame, dataset: str, columns: list[str], min_values: int = 10, tz_share: float = 0.05) -> DataFrame:
    """Columns mixing ISO, US and EU date shapes, or mixing values with and without zone marks."""

    def metrics(c, t):
        v = tx.strip(F.col(c))
        return {
            "n": F.count(F.col(c)),
            "iso": F.count_if(v.rlike(r"^\d{4}-\d{2}-\d{2}")),
            "us": F.count_if(v.rlike(r"^\d{2}/\d{2}/\d{4}")),
            "eu": F.count_if(v.rlike(r"^\d{2}-\d{2}-\d{4}")),
            "tz_marked": F.count_if(v.rlike(r"(Z|[+-]\d{2}:\d{2})$")),
        }

    out = per_column(df, columns, metrics, {k: "bigint" for k in ["n", "iso", "us", "eu", "tz_marked"]}, dataset)
    n = F.col("n")
    active = (F.col("iso") > 0).cast("int") + (F.col("us") > 0).cast("int") + (F.col("eu") > 0).cast("int")
    tz_minor = F.least(F.col("tz_marked"), n - F.col("tz_marked"))
    return out.select(
        "dataset",
        "column_name",
        "iso",
        "us",
        "eu",
        ((n >= min_values) & (active >= 2)).alias("mixed_formats"),
        "tz_marked",
        ((n >= min_values) & (tz_minor / n > tz_share)).alias("tz_inconsistent"),
    )


def conditional_requirements(df: DataFrame, dataset: str, rules: dict[str, Column]) -> DataFrame:
    """Violation counts of named row predicates (True = violation)."""
    rows = [F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations")) for i, name in enumerate(rules)]
    exprs = [F.count_if(pred).alias(f"r{i}") for i, pred in enumerate(rules.values())]
    return df.agg(*exprs).select(F.inline(F.array(*rows))).select("rule", F.lit(dataset).alias("dataset"), "violations")


def name_tokens(df: DataFrame, dataset: str, columns: list[str], caps_min: int = 5, caps_max_share: float = 0.9,
                repeat_min: int = 10) -> DataFrame:
    """All-caps values among mixed-case ones and values whose first word repeats ("Hema Hema
    Rao"), per name-like column."""

    def metrics(value):
        v = tx.strip(value)
        words = F.split(F.lower(v), r"\s+")
        return {
            "n": F.count(value),
            "all_caps": F.count_if((F.upper(v) == v) & (F.lower(v) != v)),
            "repeated_token": F.count_if((F.size(words) >= 2) & (words[0] == words[1]) & (words[0] != "")),
        }

    out = per_value(df, columns, metrics, {"n": "bigint", "all_caps": "bigint", "repeated_token": "bigint"}, dataset)
    share = F.try_divide(F.col("all_caps"), F.col("n"))
    return out.select(
        "dataset", "column_name", "n", "all_caps", share.alias("all_caps_share"), "repeated_token",
        F.coalesce((F.col("n") > caps_min) & (share > 0) & (share < caps_max_share), F.lit(False)).alias("mixed_case_flag"),
        F.coalesce((F.col("n") >= repeat_min) & (F.col("repeated_token") > 0), F.lit(False)).alias("repeated_token_flag"),
    )


def union_checks(frames: list[DataFrame]) -> DataFrame:
    return union_all(frames)
