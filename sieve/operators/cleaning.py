"""Cleaning steps as column expressions and DataFrame transforms.

A cleaning plan is data: an ordered list of ``Step(action, column, params)``.  ``apply_steps``
folds the steps into one ``select`` per step; Catalyst collapses consecutive projections, so a
whole plan runs as one whole-stage-codegen pass.  Steps needing a table statistic (median,
quartiles) compute it with one aggregation and join the one-row result back by broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions import pii
from sieve.functions import text as tx
from sieve.functions.dates import DEFAULT_AS_OF, parse_date
from sieve.functions.numbers import clean_double, parse_amount
from sieve.functions.phone import digits_only, national_phone
from sieve.operators.metrics import one_row
from sieve.operators.quantiles import exact_quantiles
from sieve.session import cut_lineage

# Lower-case spellings read as true / false.
TRUE_TOKENS = ["true", "yes", "y", "1", "t", "on", "active"]
FALSE_TOKENS = ["false", "no", "n", "0", "f", "off"]
# Spellings mapped to 1 by standardize_boolean (everything else maps to 0).
FLAG_TRUE_TOKENS = ["true", "yes", "y", "1", "t", "active"]


@dataclass(frozen=True)
class Step:
    """One cleaning step of a plan: an action applied to a column with parameters."""

    action: str
    column: str | None = None
    params: dict = field(default_factory=dict)


def to_boolean(c) -> Column:
    v = F.lower(tx.strip(tx.col_(c)))
    return F.when(v.isin(TRUE_TOKENS), True).when(v.isin(FALSE_TOKENS), False)


def boolean_flag(c) -> Column:
    return F.when(F.lower(tx.strip(tx.col_(c))).isin(FLAG_TRUE_TOKENS), 1).otherwise(0)


def sanitize_email(c, pattern: str = r"^[^@\s]+@[^@\s]*\.[^@\s]+$") -> Column:
    e = F.lower(tx.strip(tx.col_(c)))
    return F.when(e.rlike(pattern), e)


def clean_name(c) -> Column:
    """Control characters removed, trimmed, inner white space collapsed."""
    return tx.collapse_ws(F.regexp_replace(tx.col_(c), r"[\x{00}-\x{1F}\x{7F}]", " "))


def nullify_values(c, values: list) -> Column:
    return F.when(tx.col_(c).isin(values), F.lit(None)).otherwise(tx.col_(c))


def nullify_trimmed_values(c, values: list[str]) -> Column:
    return F.when(tx.strip(tx.col_(c)).isin(values), F.lit(None)).otherwise(tx.col_(c))


def nullify_placeholders(c, tokens: list[str] | None = None) -> Column:
    return F.when(tx.is_placeholder(c, tokens), F.lit(None)).otherwise(tx.col_(c))


def nullify_dummy_and_future(ts: Column, as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """Null for dates on 1 January (dummy dates) or after the as-of date."""
    d = F.to_date(ts)
    bad = ((F.month(d) == 1) & (F.dayofmonth(d) == 1)) | (d > F.lit(as_of.date()))
    return F.when(bad, F.lit(None).cast("timestamp")).otherwise(ts)


def replace_map(c, mapping: dict[str, str]) -> Column:
    """Replace trimmed values case-insensitively through ``mapping``; others kept trimmed."""
    v = tx.strip(tx.col_(c))
    m = F.create_map(*[x for k, val in mapping.items() for x in (F.lit(k.lower()), F.lit(val))])
    return F.coalesce(F.element_at(m, F.lower(v)), v)


def in_domain(c, domain: list[str]) -> Column:
    return F.lower(tx.strip(tx.col_(c))).isin(domain)


def with_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Attach exact medians (linear interpolation over non-null, non-NaN values) of ``columns``
    as ``_median_<c>`` literals."""
    medians = exact_quantiles(df, {c: clean_double(c) for c in columns}, [0.5])
    return df.withColumns({f"_median_{c}": F.lit(q[0] if q else None).cast("double") for c, q in medians.items()})


def fill_with_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls and NaN of ``columns`` replaced by the column median; ``is_missing_<c>`` flags."""
    out = with_medians(df, columns)
    for c in columns:
        missing = clean_double(c).isNull()
        out = out.withColumn(f"is_missing_{c}", missing).withColumn(c, F.when(missing, F.col(f"_median_{c}")).otherwise(F.col(c)))
    return out.drop(*[f"_median_{c}" for c in columns])


def fill_missing(df: DataFrame, means: list[str], constants: dict[str, object], keys: list[str]) -> DataFrame:
    """Missing values (null, NaN) filled by each column's own strategy: the mean of its finite
    values, or a constant.  Business ``keys`` are never filled but flagged as ``is_missing_<c>``."""
    finite = {c: F.when(F.abs(clean_double(c)) < float("inf"), F.col(c)) for c in means}
    found = one_row(df.agg(*[F.avg(x).alias(c) for c, x in finite.items()])) if means else {}
    types = dict(df.dtypes)
    present = lambda c: clean_double(c) if types[c] in ("double", "float") else F.col(c)
    filled = {c: F.coalesce(present(c), F.lit(v).cast(types[c])) for c, v in {**found, **constants}.items()}
    return df.withColumns({**filled, **{f"is_missing_{c}": present(c).isNull() for c in keys}})


def with_iqr_bounds(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Attach ``_lo``, ``_hi`` (q1 - k·iqr, q3 + k·iqr) and ``_median`` of a numeric column."""
    q = exact_quantiles(df, {column: clean_double(column)}, [0.25, 0.5, 0.75])[column]
    lo, hi, median = (None, None, None) if q is None else (q[0] - k * (q[2] - q[0]), q[2] + k * (q[2] - q[0]), q[1])
    return df.withColumns({name: F.lit(v).cast("double") for name, v in [("_lo", lo), ("_hi", hi), ("_median", median)]})


def treat_outliers(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Clip to IQR bounds, cap to the median, and flag, for one column (NaN read as null)."""
    out = with_iqr_bounds(df, column, k)
    x = clean_double(column)
    outside = (x < F.col("_lo")) | (x > F.col("_hi"))
    return out.select(
        *df.columns,
        F.when(x.isNotNull(), F.least(F.greatest(x, F.col("_lo")), F.col("_hi"))).alias("clipped"),
        F.when(outside, F.col("_median")).otherwise(x).alias("capped"),
        F.coalesce(outside, F.lit(False)).alias(f"{column}_outlier_flagged"),
    )


def referential_modes(child: DataFrame, parent_keys: DataFrame, key: str, unknown: str = "UNKNOWN") -> dict[str, DataFrame]:
    """Orphan handling: flag, reject_orphans, null_fill_fk, unknown_member.

    ``parent_keys`` holds the distinct parent keys in column ``key``; the child is joined to it
    once (left join with a marker) and every mode is a projection of that join, which is written for them.
    Tasks keep their share of the parent keys and let the child's rows pass, however many have one key or none."""
    marked = child.join(parent_keys.select(F.col(key), F.lit(True).alias("_has_parent")).hint("shuffle_hash"), key, "left")
    is_orphan = F.col(key).isNotNull() & F.col("_has_parent").isNull()
    flagged = cut_lineage(marked.withColumn("is_orphan", is_orphan).drop("_has_parent"), "orphans")
    return {
        "flag": flagged,
        "reject_orphans": flagged.where(~F.col("is_orphan")),
        "null_fill_fk": flagged.withColumn(key, F.when(F.col("is_orphan"), F.lit(None)).otherwise(F.col(key))),
        "unknown_member": flagged.withColumn(key, F.when(F.col("is_orphan"), F.lit(unknown)).otherwise(F.col(key))),
    }


def split_by_flags(df: DataFrame, flags: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): a row is quarantined when any flag column is true."""
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f).eqNullSafe(True)
    return df.where(~any_flag), df.where(any_flag)


def column_step(action: str, c: str, params: dict) -> Column:
    """The column expression of a per-column step."""
    col = F.col(c)
    if action == "trim":
        return tx.strip(col)
    if action == "collapse_whitespace":
        return tx.collapse_ws(col)
    if action == "lowercase":
        return F.lower(col)
    if action == "uppercase":
        return F.upper(col)
    if action == "sanitize_email":
        return sanitize_email(col)
    if action == "normalize_phone":
        return national_phone(col)
    if action == "phone_digits":
        return digits_only(col)
    if action == "hash_phone":
        return pii.phone_hash(col)
    if action == "mask_phone":
        return pii.mask_phone(col)
    if action == "parse_dates":
        return parse_date(col)
    if action == "parse_amount":
        return parse_amount(col)
    if action == "coerce_numeric":
        return F.regexp_replace(tx.strip(col), ",", "").try_cast(params.get("type", "double"))
    if action == "cast_type":
        return col.try_cast(params["type"])
    if action == "replace_sentinel_values":
        return nullify_values(col, params["values"])
    if action == "zero_to_null":
        return nullify_values(col, [0])
    if action == "placeholder_to_null":
        return nullify_placeholders(col, params.get("tokens"))
    if action == "standardize_boolean":
        return boolean_flag(col)
    if action == "to_boolean":
        return to_boolean(col)
    if action == "nullify_punctuation":
        empty = ~col.rlike(r"[\p{L}\p{N}]") | F.lower(col).isin(params.get("tokens", []))
        return F.when(~empty, col)
    if action == "remove_tags":
        return tx.without_tags(col)
    if action == "strip_markup":
        return tx.strip_markup(col)
    if action == "regex_replace":
        return F.regexp_replace(col, params.get("pattern", r"[^\w\s]"), params.get("replacement", ""))
    if action == "replace_values":
        return replace_map(col, params["mapping"])
    if action == "range_clip":
        lo, hi = params.get("min"), params.get("max")
        x = col.cast("double")
        if params.get("mode", "null") == "null":
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (x < lo)
            if hi is not None:
                bad = bad | (x > hi)
            return F.when(bad, F.lit(None)).otherwise(x)
        out = x
        if lo is not None:
            out = F.greatest(out, F.lit(lo))
        if hi is not None:
            out = F.least(out, F.lit(hi))
        return out
    if action == "mask_email":
        return pii.mask_email(col)
    if action == "mask_name":
        return pii.mask_name(col)
    if action == "mask_secret":
        return pii.mask_secret(col)
    raise ValueError(f"unknown column step {action}")


def apply_step(df: DataFrame, step: Step) -> DataFrame:
    """Apply one step; table-level steps (dedup, median fill, drop) change the frame shape."""
    a, c, p = step.action, step.column, step.params
    if a in ("noop", "review_manually"):
        return df
    if a in ("drop_column", "exclude_column"):
        return df.drop(c)
    if a == "fill_nulls_median":
        return fill_with_median(df, [c])
    if a == "flag_outliers":
        bounded = with_iqr_bounds(df, c, p.get("k", 1.5))
        x = clean_double(c)
        return bounded.withColumn(f"{c}_outlier_flagged", F.coalesce((x < F.col("_lo")) | (x > F.col("_hi")), F.lit(False))).drop("_lo", "_hi", "_median")
    if a == "parse_dates_safe":
        parsed = F.to_date(parse_date(c))
        return df.withColumn(f"is_invalid_{c}", ~tx.is_blank_or_null(c) & parsed.isNull()).withColumn(c, parsed)
    if a == "flag_domain_violation":
        return df.withColumn(f"{c}_domain_flag", F.col(c).isNotNull() & ~in_domain(c, p["values"]))
    if a == "enforce_domain":
        ok = in_domain(c, p["values"])
        if p.get("never_drop", False):
            return df.withColumn(c, F.when(ok, F.lower(tx.strip(c))))
        return df.where(ok).withColumn(c, F.lower(tx.strip(c)))
    if a == "at_least_one":
        present = F.lit(False)
        for col in p["columns"]:
            present = present | ~tx.is_blank_or_null(col)
        return df.where(present)
    return df.withColumn(c, column_step(a, c, p))


def apply_steps(df: DataFrame, steps: list[Step]) -> DataFrame:
    for s in steps:
        df = apply_step(df, s)
    return df
