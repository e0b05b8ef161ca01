"""Declarative quality rules: evaluation, conflicts and version diffs.

Rules live in a table (dataset, column_name, rule_type, params JSON, severity, enabled).  The
rule set is configuration, small by nature; its size is checked before it is read on the
driver, where each rule becomes a Column predicate.  All predicates of one dataset are then
counted in a single aggregation over that dataset.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import text as tx
from sieve.functions.assertions import Refused, as_condition
from sieve.functions.dates import as_timestamp
from sieve.functions.numbers import clean_double, parse_number
from sieve.operators.drift import version_diff
from sieve.operators.metrics import dtypes, one_row, union_all
from sieve.session import run_dir
from sieve.sources.landing import PRIMARY_KEYS, read_table
from sieve.sources.sinks import write_and_read

# Most rules a rule table may hold before evaluation refuses to plan it.
MAX_RULES = 10_000
VALUE_RULE_TYPES = ["one_of", "range", "regex", "not_null"]
SEVERITY_ORDER = {"high": 3, "medium": 2, "low": 1}
RULE_FIELDS = ["dataset", "column_name", "rule_type", "params", "severity", "enabled"]


def load_rules(rules: DataFrame, types: list[str] | None = None) -> list[dict]:
    """Enabled rules as dicts with parsed params, after checking the rule-set size."""
    enabled = rules.where(F.col("enabled"))
    if types is not None:
        enabled = enabled.where(F.col("rule_type").isin(types))
    if enabled.limit(MAX_RULES + 1).count() > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} enabled rules")
    out = []
    for r in enabled.orderBy("rule_id").collect():
        d = r.asDict()
        d["params"] = json.loads(d["params"] or "{}")
        out.append(d)
    return out


def value_text(c: str) -> Column:
    return tx.strip(F.col(c).cast("string"))


def rule_predicate(df: DataFrame, rule: dict) -> Column:
    """Row predicate of a rule violation (True = the row violates the rule)."""
    c, p, kind = rule["column_name"], rule["params"], rule["rule_type"]
    types = dtypes(df)
    v = value_text(c)
    if kind == "one_of":
        return v.isNotNull() & ~F.lower(v).isin([str(x).lower() for x in p["values"]])
    if kind == "range":
        x = parse_number(v)
        bad = F.lit(False)
        if p.get("min") is not None:
            bad = bad | (x < float(p["min"]))
        if p.get("max") is not None:
            bad = bad | (x > float(p["max"]))
        return v.isNotNull() & x.isNotNull() & ~F.isnan(x) & bad  # Spark orders NaN above all numbers
    if kind == "regex":
        return v.isNotNull() & ~v.rlike(f"^(?:{p['pattern']})")
    if kind == "not_null":
        return tx.is_blank_or_null(F.col(c).cast("string"))
    if kind == "conditional_not_null":
        when = F.lower(value_text(p["when_column"])) == str(p["when_value"]).lower()
        return F.coalesce(when, F.lit(False)) & tx.is_blank_or_null(F.col(c).cast("string"))
    if kind == "date_order":
        before = as_timestamp(p["before"], types[p["before"]].simpleString())
        after = as_timestamp(c, types[c].simpleString())
        return F.coalesce(after < before, F.lit(False))
    if kind == "mutual_exclusion":
        both = F.lit(True)
        for col in p["columns"]:
            both = both & F.col(col).isNotNull()
        return both
    if kind == "at_least_one":
        none = F.lit(True)
        for col in p["columns"]:
            none = none & tx.is_blank_or_null(F.col(col).cast("string"))
        return none
    if kind == "non_negative":
        return F.coalesce(parse_number(v) < 0, F.lit(False))
    if kind == "formula":
        return ~F.coalesce(F.expr(p["expr"]), F.lit(True))
    if kind == "assertion":  # unlike a formula, it has to hold where values are missing too
        return ~F.coalesce(F.expr(p["expr"]), F.lit(False))
    raise ValueError(f"rule type {kind} needs a grouped evaluation")


def grouped_rule_violations(df: DataFrame, rule: dict, spark: SparkSession, base: str) -> DataFrame:
    """Rows violating rules that need grouping: functional_dependency (determinant mapping to
    several dependents) and allowed_pairs (a pair other than the dominant pair of its value in
    the lookup dataset)."""
    c, p, kind = rule["column_name"], rule["params"], rule["rule_type"]
    if kind == "functional_dependency":
        dep = p["determines"]
        pairs = df.where(F.col(c).isNotNull() & clean_double(dep).isNotNull()) if dict(df.dtypes)[dep] == "double" else df.where(F.col(c).isNotNull() & F.col(dep).isNotNull())
        multi = pairs.groupBy(c, dep).agg(F.count(F.lit(1)).alias("_n")).groupBy(c).agg(F.count(F.lit(1)).alias("_k")).where("_k > 1")
        return pairs.join(multi.select(c), c, "left_semi")
    if kind == "allowed_pairs":
        pair = p["pair_column"]
        lookup = read_table(spark, base, p.get("lookup", rule["dataset"]))
        norm = lookup.select(F.lower(tx.strip(pair)).alias("_k"), F.upper(tx.strip(c)).alias("_v")).where("_k is not null and _v is not null")
        counts = norm.groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_n"))
        dominant = counts.withColumn("_r", F.row_number().over(Window.partitionBy("_k").orderBy(F.desc("_n"), "_v"))).where("_r = 1")
        keyed = df.withColumn("_k", F.lower(tx.strip(pair))).withColumn("_v", F.upper(tx.strip(c)))
        joined = keyed.join(dominant.select("_k", F.col("_v").alias("_dom")), "_k", "left")
        return joined.where(F.col("_v").isNotNull() & F.col("_dom").isNotNull() & (F.col("_v") != F.col("_dom"))).drop("_k", "_v", "_dom")
    raise ValueError(kind)


def rule_value_checks(spark: SparkSession, base: str) -> DataFrame:
    """Violation counts of the enabled one_of, range, regex and not_null rules."""
    rules = load_rules(read_table(spark, base, "quality_rules"), VALUE_RULE_TYPES)
    frames = []
    for ds in sorted({r["dataset"] for r in rules}):
        df = read_table(spark, base, ds)
        mine = [r for r in rules if r["dataset"] == ds]
        one = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(rule_predicate(df, r)).alias(f"r{r['rule_id']}") for r in mine])
        rows = F.array(*[
            F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), F.lit(ds).alias("dataset"), F.lit(r["column_name"]).alias("column_name"),
                     F.lit(r["rule_type"]).alias("rule_type"), F.col("rows").cast("bigint").alias("rows_checked"),
                     F.col(f"r{r['rule_id']}").cast("bigint").alias("violations"))
            for r in mine
        ])
        frames.append(one.select(F.inline(rows)))
    return union_all(frames)


def rule_violation_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every row that violates an enabled one_of, range, regex or not_null rule, once for each of them, ordered by rule,
    row key (the dataset's first column), text and number.  text_value is the value as stored, if the column is text;
    number_value is what a range rule compares.  All rules of a dataset are judged in one pass."""
    rules = load_rules(read_table(spark, base, "quality_rules"), VALUE_RULE_TYPES)
    frames = []
    for ds in sorted({r["dataset"] for r in rules}):
        df = read_table(spark, base, ds)
        types, violations = dtypes(df), []
        for r in (r for r in rules if r["dataset"] == ds):
            c = r["column_name"]
            number = parse_number(value_text(c)) if r["rule_type"] == "range" else F.lit(None).cast("double")
            violations.append(F.when(rule_predicate(df, r), F.struct(
                F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), F.lit(ds).alias("dataset"), F.lit(c).alias("column_name"), F.col(df.columns[0]).cast("string").alias("row_key"),
                (F.col(c) if isinstance(types[c], T.StringType) else F.lit(None).cast("string")).alias("text_value"), number.alias("number_value"),
            )))
        frames.append(df.select(F.inline(F.array_compact(F.array(*violations)))))
    return union_all(frames).orderBy("rule_id", "row_key", "text_value", "number_value")


# Assertions on the landing tables, checked unless others are given.
LANDING_ASSERTIONS = [
    ("contacts", "email.str.contains('@') and not email.str.endswith('.')"),
    ("contacts", "pan.str.match('^[A-Z]{5}[0-9]{4}[A-Z]$')"),
    ("order_headers", "currency.str.strip().isin(['INR', 'USD'])"),
    ("order_headers", "refund_amount.isnull() or discount_amount.isnull()"),
    ("order_lines", "line_amount <= qty * unit_price + 0.01"),
    ("product_feed", "title.apply(print)"),
]


def text_assertion_checks(spark: SparkSession, base: str, assertions: list[tuple[str, str]] = LANDING_ASSERTIONS, out_dir: str | None = None) -> DataFrame:
    """Check assertions (dataset, text), numbered from 1: status and the number of rows for which each isn't true.

    Texts that hold more than assertions may use are 'refused', and no part of them runs.  Violating rows are
    written below ``failed_rows``, a table for each dataset, with the number of the assertion."""
    out_dir = out_dir or run_dir(spark, "assertions")
    checked: dict[str, list[Column]] = {}
    status = []
    for number, (dataset, text) in enumerate(assertions, 1):
        try:
            holds = as_condition(text, read_table(spark, base, dataset))
            checked.setdefault(dataset, []).append(F.when(~F.coalesce(holds, F.lit(False)), F.lit(number)))
            status.append((number, dataset, "checked"))
        except Refused:
            status.append((number, dataset, "refused"))
    listed = spark.createDataFrame(status, "assertion_no int, dataset string, status string")
    found = [spark.createDataFrame([], "assertion_no int")]
    for dataset, failed in checked.items():
        rows = read_table(spark, base, dataset).select(F.explode(F.array_compact(F.array(*failed))).alias("assertion_no"), F.struct("*").alias("row"))
        found.append(write_and_read(rows, f"{out_dir}/failed_rows/{dataset}").select("assertion_no"))
    counts = union_all(found).groupBy("assertion_no").agg(F.count(F.lit(1)).alias("n"))
    violations = F.when(F.col("status") == "checked", F.coalesce("n", F.lit(0))).cast("bigint")
    return listed.join(counts, "assertion_no", "left").select("assertion_no", "dataset", "status", violations.alias("violations"))


def apply_quality_rules(spark: SparkSession, base: str, samples: int = 5) -> DataFrame:
    """Every enabled rule evaluated on its dataset: violations and up to ``samples`` sample
    rows (as JSON, smallest first) per rule."""
    rules = load_rules(read_table(spark, base, "quality_rules"))
    grouped_types = ("functional_dependency", "allowed_pairs")

    def sample_of(df: DataFrame, r: dict) -> Column:
        key = PRIMARY_KEYS.get(r["dataset"])
        cols = [x for x in [key, r["column_name"]] + list(r["params"].get("columns", [])) if x and x in df.columns]
        return F.to_json(F.struct(*dict.fromkeys(cols)), {"ignoreNullFields": "false"})

    violating = []
    for ds in sorted({r["dataset"] for r in rules}):
        df = read_table(spark, base, ds)
        row_rules = [r for r in rules if r["dataset"] == ds and r["rule_type"] not in grouped_types]
        if row_rules:
            # one scan per dataset: every row emits one (rule_id, sample) per rule it violates
            hits = F.array_compact(F.array(*[
                F.when(rule_predicate(df, r), F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), sample_of(df, r).alias("sample")))
                for r in row_rules
            ]))
            violating.append(df.select(F.inline(hits)))
        for r in rules:
            if r["dataset"] == ds and r["rule_type"] in grouped_types:
                bad = grouped_rule_violations(df, r, spark, base)
                violating.append(bad.select(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), sample_of(df, r).alias("sample")))
    all_bad = union_all(violating)
    counts = all_bad.groupBy("rule_id").agg(F.count(F.lit(1)).alias("violations"))
    top = all_bad.withColumn("_r", F.row_number().over(Window.partitionBy("rule_id").orderBy("sample"))).where(F.col("_r") <= samples)
    sampled = top.groupBy("rule_id").agg(F.sort_array(F.collect_list("sample")).alias("sample_rows"))
    meta = read_table(spark, base, "quality_rules").where("enabled").select("rule_id", "dataset", "column_name", "rule_type", "severity")
    return meta.join(counts, "rule_id", "left").join(sampled, "rule_id", "left").select(
        "rule_id", "dataset", "column_name", "rule_type", "severity",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce("sample_rows", F.array().cast("array<string>")).alias("sample_rows"),
    )


def suggest_rules(df: DataFrame, dataset: str, least_share: float = 0.9) -> list[dict]:
    """Cross-field rules that nearly all rows already keep: non_negative for number columns, and
    date_order for pairs of date columns of which one is seldom before the other.

    A text column counts as a date or number column if ``least_share`` of its values parse."""
    types = {c: t for c, t in dtypes(df).items() if t.simpleString() not in ("boolean",) and not isinstance(t, (T.ArrayType, T.StructType, T.MapType))}
    number = {c: parse_number(value_text(c)) for c, t in types.items() if "timestamp" not in t.simpleString()}
    date = {c: as_timestamp(c, t.simpleString()) for c, t in types.items() if t.simpleString() == "string" or "timestamp" in t.simpleString()}
    # every value is parsed once for all the counts that use it
    parsed = df.select(*types, *[x.alias(f"as_number_{c}") for c, x in number.items()], *[x.alias(f"as_date_{c}") for c, x in date.items()])
    first = one_row(parsed.agg(
        *[F.count(c).alias(f"n_{c}") for c in types],
        *[F.count(f"as_number_{c}").alias(f"number_{c}") for c in number],
        *[F.count_if(F.col(f"as_number_{c}") >= 0).alias(f"positive_{c}") for c in number],
        *[F.count(f"as_date_{c}").alias(f"date_{c}") for c in date],
    ))
    most = lambda part, whole: whole > 0 and part >= least_share * whole
    dates = [c for c in date if most(first[f"date_{c}"], first[f"n_{c}"])]
    pairs = [(a, b) for i, a in enumerate(dates) for b in dates[i + 1 :]]
    rules = []
    if pairs:
        moments = df.select(*[F.unix_micros(date[c]).alias(c) for c in dates])
        counts = one_row(moments.agg(*[F.count_if(sign * F.col(a) < sign * F.col(b)).alias(f"{name}_{i}")
                                       for i, (a, b) in enumerate(pairs) for name, sign in (("up", 1), ("down", -1))]))
        for i, (a, b) in enumerate(pairs):
            up, down = counts[f"up_{i}"], counts[f"down_{i}"]
            for before, after, kept in ((a, b, up), (b, a, down)):
                if most(kept, up + down):
                    rules.append({"column_name": after, "rule_type": "date_order", "params": {"before": before}})
    for c in number:
        if c not in dates and most(first[f"number_{c}"], first[f"n_{c}"]) and most(first[f"positive_{c}"], first[f"number_{c}"]):
            rules.append({"column_name": c, "rule_type": "non_negative", "params": {}})
    return [{"rule_id": i, "dataset": dataset, **r} for i, r in enumerate(rules, 1)]


def suggested_rule_checks(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the cross-field rules that each table suggests."""
    frames = []
    for t in ["contacts", "order_headers", "order_lines", "product_feed"]:
        df = read_table(spark, base, t)
        suggested = suggest_rules(df, t)
        if not suggested:
            continue
        types = dtypes(df)
        dates = {c for r in suggested if r["rule_type"] == "date_order" for c in (r["column_name"], r["params"]["before"])}
        # dates are parsed once for all the rules that compare them
        df = df.select(*[as_timestamp(c, t.simpleString()).alias(c) if c in dates else c for c, t in types.items()])
        one = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(rule_predicate(df, r)).alias(f"r{k}") for k, r in enumerate(suggested)])
        rows = F.array(*[
            F.struct(F.lit(t).alias("dataset"), F.lit(r["rule_type"]).alias("rule_type"), F.lit(r["column_name"]).alias("column_name"),
                     F.lit(r["params"].get("before")).cast("string").alias("related_column"),
                     F.col("rows").cast("bigint").alias("rows_checked"), F.col(f"r{k}").cast("bigint").alias("violations"))
            for k, r in enumerate(suggested)
        ])
        frames.append(one.select(F.inline(rows)))
    return union_all(frames)


def rule_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and overall: rules evaluated, rules passed (no violation) and the success
    percentage, from one evaluation of the rule table."""
    results = apply_quality_rules(spark, base)
    passed = (F.col("violations") == 0).cast("int")
    per_dataset = results.groupBy("dataset").agg(F.count(F.lit(1)).alias("evaluated"), F.sum(passed).alias("successful"))
    overall = results.agg(F.count(F.lit(1)).alias("evaluated"), F.sum(passed).alias("successful")).select(
        F.lit("all").alias("dataset"), "evaluated", "successful")
    out = per_dataset.unionByName(overall)
    return out.select(
        "dataset", F.col("evaluated").cast("bigint"), F.col("successful").cast("bigint"),
        F.round(F.try_divide(100.0 * F.col("successful"), F.col("evaluated")), 2).alias("success_percent"),
    )


def rule_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Columns receiving two or more different one_of / range / regex rules, with the rule
    that wins (highest severity, then smallest rule_id)."""
    rules = read_table(spark, base, "quality_rules").where(F.col("enabled") & F.col("rule_type").isin("one_of", "range", "regex"))
    sev = F.coalesce(F.element_at(F.create_map(*[x for k, v in SEVERITY_ORDER.items() for x in (F.lit(k), F.lit(v))]), F.col("severity")), F.lit(0))
    groups = rules.groupBy("dataset", "column_name").agg(
        F.array_sort(F.collect_set("rule_type")).alias("rule_types"),
        F.min(F.struct((-sev).alias("s"), F.col("rule_id").alias("id"))).alias("w"),
    )
    return groups.where(F.size("rule_types") >= 2).select("dataset", "column_name", "rule_types", F.col("w.id").alias("winner"))


def rule_set_diff(spark: SparkSession, base: str) -> DataFrame:
    """Diff of the full rule set against its enabled subset with range rules raised to high."""
    a = read_table(spark, base, "quality_rules")
    b = a.where("enabled").withColumn("severity", F.when(F.col("rule_type") == "range", F.lit("high")).otherwise(F.col("severity")))
    return version_diff(a, b, "rule_id", RULE_FIELDS)
