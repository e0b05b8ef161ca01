"""Order-line loads: high-watermark increments, fact view, quarantine split, run log,
schema-checked append and export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import text as tx
from sieve.functions.numbers import clean_double
from sieve.operators import cleaning, duplicates
from sieve.operators.metrics import union_all
from sieve.plans.contacts import clean_contacts_load
from sieve.plans.orders import clean_orders_load
from sieve.session import run_dir
from sieve.sources.landing import PRIMARY_KEYS, read_table
from sieve.sources.sinks import append_table, append_with_schema_check, write_and_read, write_table

DEFAULT_WATERMARK = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Order-line columns that may never be null in the loaded target.
NON_NULLABLE_LINE_COLUMNS = ["line_id", "order_id", "line_no", "qty", "updated_at", "ingested_at"]


def read_watermark(spark: SparkSession, control_path: str, default: dt.datetime) -> dt.datetime:
    """The stored high watermark, or ``default`` when the control table is empty or absent."""
    try:
        row = spark.read.parquet(control_path).agg(F.max("watermark").alias("wm")).first()
    except Exception as err:  # the control table does not exist before the first run
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return default
    return row["wm"] if row and row["wm"] is not None else default


def incremental_load(spark: SparkSession, source: DataFrame, key: str, ts: str, target_path: str,
                     control_path: str, default: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Load rows with ``ts`` after the stored watermark, one per ``key``, into ``target_path``.

    The batch lands in its own partition (named after the watermark it starts from) written
    with dynamic partition overwrite, and the new watermark is stored only after that write
    commits.  A rerun after a failure starts from the same watermark and rewrites the same
    partition, so rows are neither lost nor duplicated.  Returns the rows of this run."""
    wm = read_watermark(spark, control_path, default)
    batch_id = wm.strftime("%Y%m%dT%H%M%S%f")
    batch = source.where(F.col(ts) > F.lit(wm)).dropDuplicates([key])
    (batch.withColumn("load_batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(target_path))
    schema = T.StructType([*batch.schema.fields, T.StructField("load_batch", T.StringType())])  # an empty first run leaves no files to infer it from
    loaded = spark.read.schema(schema).parquet(target_path).where(F.col("load_batch") == batch_id).drop("load_batch")
    new_wm = loaded.agg(F.max(ts).alias("wm")).first()["wm"]
    if new_wm is not None:
        control = spark.createDataFrame([(new_wm, batch_id)], "watermark timestamp, batch_id string")
        append_table(control, control_path)
    return loaded


def incremental_order_lines(spark: SparkSession, base: str, out_dir: str | None = None,
                            last_watermark: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Order lines ingested after the watermark, deduplicated and appended to the target."""
    out_dir = out_dir or run_dir(spark, "order_lines_incremental")
    lines = read_table(spark, base, "order_lines")
    return incremental_load(spark, lines, "line_id", "ingested_at", f"{out_dir}/order_lines_target",
                            f"{out_dir}/order_lines_watermark", last_watermark)


def latest_headers(orders: DataFrame) -> DataFrame:
    """Latest version of each trimmed non-null order id (updated_at, ingested_at, src_file)."""
    key = tx.strip("order_id")
    order = [F.col("updated_at"), F.col("ingested_at"), F.col("src_file"), F.col("status"), F.col("contact_id")]
    return duplicates.latest_per_key(orders.withColumn("order_id", key), F.col("order_id"), order)


def enriched_line_facts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Order-line facts with header attributes; orphan lines kept and flagged.  The fact table
    is written and its orphan count appended to the run log."""
    out_dir = out_dir or run_dir(spark, "order_line_facts")
    lines = read_table(spark, base, "order_lines").dropDuplicates(["line_id"])
    headers = latest_headers(read_table(spark, base, "order_headers")).select(
        F.col("order_id").alias("h_order_id"), "contact_id", F.lower(tx.strip("status")).alias("status")
    )
    joined = lines.join(headers, lines["order_id"] == headers["h_order_id"], "left")
    facts = joined.select(
        "line_id", "order_id", "sku", "qty", "unit_price", "line_amount", "contact_id", "status",
        (F.col("order_id").isNotNull() & F.col("h_order_id").isNull()).alias("is_orphan"),
    )
    written = write_and_read(facts, f"{out_dir}/fact_order_lines")
    append_table(written.agg(F.count_if("is_orphan").alias("orphan_lines")).withColumn("table_name", F.lit("fact_order_lines")),
                 f"{out_dir}/run_log")
    return written


def line_quarantine_split(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Flag order lines (bad qty, bad price, discount outside 0-100, repeated line_id) and
    write the clean and quarantine parts to separate tables."""
    out_dir = out_dir or run_dir(spark, "order_lines_split")
    lines = read_table(spark, base, "order_lines")
    flagged = duplicates.flag_repeats(lines, keys=["line_id"]).select(
        "*",
        ((F.col("qty") <= 0) | (F.col("qty") != F.round("qty"))).alias("is_invalid_qty"),
        (clean_double("unit_price").isNull() | (F.col("unit_price") < 0)).alias("is_invalid_price"),
        F.coalesce((F.col("discount_pct") < 0) | (F.col("discount_pct") > 100), F.lit(False)).alias("discount_domain_flag"),
    )
    flags = ["is_invalid_qty", "is_invalid_price", "discount_domain_flag", "_is_duplicate"]
    clean, quarantine = cleaning.split_by_flags(flagged, flags)
    write_table(clean, f"{out_dir}/order_lines_clean")
    write_table(quarantine, f"{out_dir}/order_lines_quarantine")
    parts = union_all([
        spark.read.parquet(f"{out_dir}/order_lines_clean").withColumn("part", F.lit("clean")),
        spark.read.parquet(f"{out_dir}/order_lines_quarantine").withColumn("part", F.lit("quarantine")),
    ])
    return parts.select("line_id", *flags, "part")


def table_run_log(spark: SparkSession, base: str, out_dir: str | None = None, etl_batch_id: str | None = None) -> DataFrame:
    """One audit row per loaded table: rows, null keys, duplicate-key rows, warning, batch id;
    appended to the run-log table."""
    out_dir = out_dir or run_dir(spark, "run_log")
    etl_batch_id = etl_batch_id or out_dir.rsplit("/", 1)[-1]
    frames = []
    for t in ["contacts", "order_headers", "order_lines", "product_feed"]:
        key = PRIMARY_KEYS[t]
        df = read_table(spark, base, t)
        by_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        stats = by_key.agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("dup_key_rows"),
        )
        frames.append(stats.select(
            F.lit(t).alias("table_name"),
            F.col("rows").cast("bigint"),
            F.col("null_keys").cast("bigint"),
            F.col("dup_key_rows").cast("bigint"),
            F.when(F.col("null_keys") > 0, "null_keys").when(F.col("dup_key_rows") > 0, "duplicate_keys").alias("warning"),
            F.lit(etl_batch_id).alias("etl_batch_id"),
        ))
    append_table(union_all(frames), f"{out_dir}/run_log")
    return spark.read.parquet(f"{out_dir}/run_log").where(F.col("etl_batch_id") == etl_batch_id)


def order_lines_schema_checked_append(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Append the 2026 order lines to a target holding the earlier ones, only if the batch
    matches the target schema and brings no nulls into non-nullable columns."""
    out_dir = out_dir or run_dir(spark, "order_lines_append")
    lines = read_table(spark, base, "order_lines")
    cutoff = F.lit(DEFAULT_WATERMARK)
    target_path = f"{out_dir}/order_lines_target"
    target = write_and_read(lines.where(F.col("ingested_at") < cutoff), target_path)
    batch = lines.where(~(F.col("ingested_at") < cutoff))
    return append_with_schema_check(target_path, target, batch, NON_NULLABLE_LINE_COLUMNS)


def export_clean_tables(spark: SparkSession, base: str, out_dir: str | None = None, fmt: str = "xml") -> DataFrame:
    """Write the cleaned orders and contacts to a folder in ``fmt``; formats Spark cannot
    write fall back to Parquet.  Returns (table_name, requested_format, written_format, path, rows)."""
    out_dir = out_dir or run_dir(spark, "export")
    tables = {
        "orders": clean_orders_load(spark, base, f"{out_dir}/work_orders"),
        "contacts": clean_contacts_load(spark, base, f"{out_dir}/work_contacts"),
    }
    rows = []
    for name, df in tables.items():
        path = f"{out_dir}/export/{name}"
        written = export_table(df, path, fmt, row_tag=name[:-1])
        rows.append((name, fmt, written, path))
    listing = spark.createDataFrame(rows, "table_name string, requested_format string, written_format string, path string")
    counts = union_all([
        spark.read.format(w).options(**({"rowTag": n[:-1]} if w == "xml" else {})).load(p)
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n, _, w, p in rows
    ])
    return listing.join(counts, "table_name")


def export_table(df: DataFrame, path: str, fmt: str, row_tag: str = "row") -> str:
    """Write one table in ``fmt`` (XML with a row tag); unsupported formats become Parquet."""
    fmt = fmt.lower()
    if fmt == "xml":
        df.write.mode("overwrite").format("xml").option("rowTag", row_tag).option("rootTag", f"{row_tag}s").save(path)
        return "xml"
    return write_table(df, path, mode="overwrite", fmt=fmt)
