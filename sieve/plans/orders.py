"""Order-header load: cleanse, validate, quarantine, deduplicate, write, reconcile.

The cleaning plan is declared once (``ORDER_COLUMNS``: output column, source column and the
ordered actions that produce it).  The load, the column lineage report and the impact
preview all read that declaration, so they cannot drift apart.

Run flow (one scan of the raw table):
  raw -> typed/cleansed projection -> reasons array per row
      -> invalid rows: append to the quarantine table with their reasons
      -> valid rows: latest version per order_id (map-side combined max) -> clean table
      -> stage counts appended to the reconciliation table
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import text as tx
from sieve.functions.dates import parse_date
from sieve.operators.duplicates import latest_per_key
from sieve.operators.metrics import one_row
from sieve.plans.cleaning import ORDER_STATUSES
from sieve.plans.relationships import latest_orders
from sieve.session import run_dir
from sieve.sources.landing import read_table
from sieve.sources.sinks import append_table, write_and_read

AMOUNT_TYPE = "decimal(18,2)"


def _strip_symbols(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, ",", ""), r"^(₹|Rs\.)\s*", "")


# Actions of the order cleaning plan, by name.
ACTIONS = {
    "trim": tx.strip,
    "lower": F.lower,
    "upper": F.upper,
    "strip_symbols": _strip_symbols,
    "parse_decimal": lambda c: c.try_cast(AMOUNT_TYPE),
    "parse_date": parse_date,
}

# Clean order columns: (output column, source column, ordered actions).
ORDER_COLUMNS = [
    ("order_id", "order_id", ["trim"]),
    ("contact_id", "contact_id", []),
    ("parent_order_id", "parent_order_id", ["trim"]),
    ("order_ts", "order_date", ["trim", "parse_date"]),
    ("status", "status", ["trim", "lower"]),
    ("amount", "amount", ["trim", "strip_symbols", "parse_decimal"]),
    ("currency", "currency", ["trim", "upper"]),
    ("updated_at", "updated_at", []),
]

# Validation reasons of a raw order row, in report order.
REJECT_REASONS = ["pk_null", "non_numeric_amount", "negative_amount", "required_null", "bad_date", "invalid_status"]


def cleansed_expr(source: str, actions: list[str]) -> Column:
    c = F.col(source)
    for a in actions:
        c = ACTIONS[a](c)
    return c


def reasons(raw_prefix: str = "") -> Column:
    """Array of the validation reasons that apply to a raw order row (empty when valid)."""
    def r(c: str) -> Column:
        return F.col(f"{raw_prefix}{c}")

    def blank(c: str) -> Column:
        return r(c).isNull() | (tx.strip(r(c)) == "")

    amount = cleansed_expr(f"{raw_prefix}amount", ["trim", "strip_symbols", "parse_decimal"])
    status = F.lower(tx.strip(r("status")))
    checks = {
        "pk_null": blank("order_id"),
        "non_numeric_amount": ~blank("amount") & amount.isNull(),
        "negative_amount": amount < 0,
        "required_null": blank("status") | blank("order_date"),
        "bad_date": ~blank("order_date") & parse_date(r("order_date")).isNull(),
        "invalid_status": ~blank("status") & ~status.isin(ORDER_STATUSES),
    }
    return F.array_compact(F.array(*[F.when(checks[k], F.lit(k)) for k in REJECT_REASONS]))


def validated_orders(raw: DataFrame) -> DataFrame:
    """Raw rows with the cleansed columns (``c_*``) and their validation reasons.

    A row is valid when order_id is present, status is in the domain, amount is a
    non-negative number and the order timestamp parsed (amount null counts as invalid)."""
    cleansed = [cleansed_expr(src, acts).alias(f"c_{out}") for out, src, acts in ORDER_COLUMNS]
    missing_amount = F.col("amount").isNull() | (tx.strip("amount") == "")
    all_reasons = F.concat(reasons(), F.array_compact(F.array(F.when(missing_amount, F.lit("amount_missing")))))
    with_reasons = raw.select("*", *cleansed, all_reasons.alias("reasons"))
    valid = (
        (F.size("reasons") == 0)
        & F.col("c_amount").isNotNull()
        & F.col("c_order_ts").isNotNull()
        & F.col("c_order_id").isNotNull()
    )
    return with_reasons.withColumn("is_valid", valid)


def clean_orders(raw: DataFrame, validated: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean orders, invalid rows with reasons, valid rows) of raw order headers; pass the
    output of ``validated_orders`` (for instance a staged copy) to avoid validating twice."""
    v = validated if validated is not None else validated_orders(raw)
    valid = v.where("is_valid").select(*[F.col(f"c_{out}").alias(out) for out, _, _ in ORDER_COLUMNS], "ingested_at", "src_file")
    order = [F.col("updated_at"), F.col("ingested_at"), F.col("src_file"), F.col("status"), F.col("amount"), F.col("currency")]
    kept = latest_per_key(valid, F.col("order_id"), order).select(*[out for out, _, _ in ORDER_COLUMNS])
    invalid = v.where(~F.col("is_valid")).select(*raw.columns, "reasons")
    return kept, invalid, valid


def run_order_load(spark: SparkSession, raw: DataFrame, out_dir: str, run_id: str) -> dict[str, DataFrame]:
    """Load raw order headers into ``out_dir``: quarantine (append), clean orders (overwrite),
    reconciliation and run-log rows (append).  Returns the written tables.

    Validation (all parsing and pattern matching) runs once: its result is staged as a table
    and every output is derived from the staged files."""
    staged = write_and_read(validated_orders(raw), f"{out_dir}/orders_staging")
    clean, invalid, valid = clean_orders(raw, staged)
    append_table(invalid.withColumn("run_id", F.lit(run_id)), f"{out_dir}/orders_quarantine")
    written = write_and_read(clean, f"{out_dir}/orders_clean")
    quarantined = spark.read.parquet(f"{out_dir}/orders_quarantine").where(F.col("run_id") == run_id)
    stages = reconciliation(raw, quarantined, valid, written)
    append_table(stages.withColumn("run_id", F.lit(run_id)), f"{out_dir}/orders_reconciliation")
    log = stages.groupBy().pivot("stage", ["source", "quarantined", "deduplicated", "written"]).agg(F.first("row_count"))
    append_table(
        log.select(F.lit("orders").alias("table_name"), F.lit(run_id).alias("run_id"),
                   F.col("source").alias("read"), "quarantined", "deduplicated", "written"),
        f"{out_dir}/run_log",
    )
    return {"clean": written, "quarantine": quarantined, "reconciliation": stages}


def reconciliation(raw: DataFrame, quarantined: DataFrame, valid: DataFrame, written: DataFrame) -> DataFrame:
    """Stage counts of a load and whether source = quarantined + deduplicated + written;
    deduplicated = valid rows beyond the first of their order id, so a lost row leaves a gap."""
    n = {name: one_row(df.agg(F.count(F.lit(1)).alias("n")))["n"]
         for name, df in [("source", raw), ("quarantined", quarantined), ("valid", valid), ("written", written)]}
    n["deduplicated"] = n["valid"] - one_row(valid.agg(F.count_distinct("order_id").alias("n")))["n"]
    balanced = n["source"] == n["quarantined"] + n["deduplicated"] + n["written"]
    stages = ["source", "quarantined", "deduplicated", "written"]
    rows = [(name, i + 1, n[name], balanced) for i, name in enumerate(stages)]
    return raw.sparkSession.createDataFrame(rows, "stage string, stage_order int, row_count bigint, balanced boolean")


def clean_orders_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse raw order headers into a typed, deduplicated orders table (written), with
    invalid rows quarantined; returns the written clean table."""
    out_dir = out_dir or run_dir(spark, "orders_load")
    raw = read_table(spark, base, "order_headers")
    return run_order_load(spark, raw, out_dir, run_id=out_dir.rsplit("/", 1)[-1])["clean"]


def order_load_reconciliation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stage-by-stage counts of the order load and whether they balance."""
    out_dir = out_dir or run_dir(spark, "orders_load")
    raw = read_table(spark, base, "order_headers")
    return run_order_load(spark, raw, out_dir, run_id=out_dir.rsplit("/", 1)[-1])["reconciliation"]


def order_reject_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One reject row per failed rule of each raw order row, with the row as JSON; appended
    to the reject table with the run id."""
    out_dir = out_dir or run_dir(spark, "orders_rejects")
    run_id = out_dir.rsplit("/", 1)[-1]
    raw = read_table(spark, base, "order_headers")
    row_json = F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"})
    rejects = raw.select(F.explode(reasons()).alias("reason"), "order_id", row_json.alias("row_json"))
    append_table(rejects.withColumn("run_id", F.lit(run_id)), f"{out_dir}/orders_rejects")
    return spark.read.parquet(f"{out_dir}/orders_rejects").where(F.col("run_id") == run_id).drop("run_id")


def order_post_load_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Null counts and duplicate keys before and after the order load, per column."""
    raw = read_table(spark, base, "order_headers")
    clean = clean_orders_load(spark, base, out_dir)
    pairs = [(out, "order_date" if out == "order_ts" else out) for out, _, _ in ORDER_COLUMNS]
    before = one_row(raw.agg(*[F.count_if(F.col(src).isNull()).alias(out) for out, src in pairs]))
    after = one_row(clean.agg(*[F.count_if(F.col(out).isNull()).alias(out) for out, _ in pairs]))

    def dup_rows(df):
        by_key = df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        return one_row(by_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("d")))["d"]

    db, da = dup_rows(raw), dup_rows(clean)
    rows = [(o, before[o], after[o], db if o == "order_id" else 0, da if o == "order_id" else 0) for o, _ in pairs]
    out = spark.createDataFrame(rows, "column_name string, nulls_before bigint, nulls_after bigint, dup_before bigint, dup_after bigint")
    after_total = F.col("nulls_after") + F.col("dup_after")
    before_total = F.col("nulls_before") + F.col("dup_before")
    verdict = F.when(after_total < before_total, "improved").when(after_total > before_total, "regressed").otherwise("unchanged")
    return out.withColumn("verdict", verdict)


# Plan actions that address each kind of issue.
ISSUE_COVERAGE = {
    "padded": ["trim"], "blank": ["trim", "validate"], "empty": ["validate"], "double_space": ["collapse_whitespace"],
    "html": ["strip_markup"], "punct_only": ["nullify_punctuation"], "control": ["remove_control_characters"],
    "non_ascii": [], "mojibake": [], "non_numeric": ["parse_decimal", "validate"], "negative": ["validate"],
    "unparseable": ["parse_date", "validate"], "impossible": ["parse_date", "validate"], "future": ["nullify_future_dates"],
    "ancient": ["nullify_dummy_dates"], "dup_key_rows": ["dedup"], "orphan": ["flag_orphans"],
}


def order_plan_steps(spark: SparkSession) -> DataFrame:
    """The order cleaning plan as (dataset, column_name, action) rows on source columns:
    the column actions, deduplication on order_id and the validation of id, status,
    amount and order date (failing rows are quarantined)."""
    rows = [("order_headers", src, a) for _, src, acts in ORDER_COLUMNS for a in acts]
    rows += [("order_headers", "order_id", "dedup")]
    rows += [("order_headers", c, "validate") for c in ["order_id", "status", "amount", "order_date"]]
    return spark.createDataFrame(rows, "dataset string, column_name string, action string")


def order_plan_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Each issue found in the order headers and whether the order cleaning plan addresses
    it, with the covering actions."""
    from sieve.operators.scoring import plan_coverage
    from sieve.plans.scoring import landing_issues

    counts, _ = landing_issues(spark, base)
    found = counts.where((F.col("dataset") == "order_headers") & (F.col("rows") > 0)).select(
        "dataset", "column_name", "check", "severity", "rows")
    return plan_coverage(found, order_plan_steps(spark), ISSUE_COVERAGE)


def order_column_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Source column, source type, ordered actions and target type of each clean order column."""
    raw = read_table(spark, base, "order_headers")
    typed = raw.select(*[cleansed_expr(src, acts).alias(out) for out, src, acts in ORDER_COLUMNS])
    rows = [
        (out, src, raw.schema[src].dataType.simpleString(), acts, typed.schema[out].dataType.simpleString())
        for out, src, acts in ORDER_COLUMNS
    ]
    return spark.createDataFrame(rows, "column_name string, source_column string, source_type string, actions array<string>, target_type string")


def order_impact_preview(spark: SparkSession, base: str) -> DataFrame:
    """Rows each step of the order cleaning plan would change, in plan order (a dry run)."""
    raw = read_table(spark, base, "order_headers")
    trimmed = tx.strip("status")
    steps = [
        ("trim_status", F.col("status") != trimmed),
        ("lower_status", trimmed != F.lower(trimmed)),
        ("coerce_amount", F.col("amount").isNotNull() & (
            tx.strip("amount").contains(",") | tx.strip("amount").rlike(r"^(₹|Rs\.)")
            | cleansed_expr("amount", ["trim", "strip_symbols", "parse_decimal"]).isNull())),
        ("parse_order_date", F.col("order_date").isNotNull() & parse_date("order_date").isNull()),
    ]
    counts = one_row(raw.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(p).alias(name) for name, p in steps]))
    counts["dedup"] = counts["rows"] - one_row(latest_orders(raw).agg(F.count(F.lit(1)).alias("kept")))["kept"]
    names = [n for n, _ in steps] + ["dedup"]
    total = counts["rows"]
    rows = [(i + 1, n, counts[n], counts[n] / total if total else None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "step_order int, step string, rows_affected bigint, share double")
