"""Drift of daily order-header loads, drift scores and contact profile snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import drift
from sieve.session import run_dir
from sieve.sources.landing import read_table
from sieve.sources.sinks import append_table, write_and_read

ORDER_MEAN_COLUMNS = ["discount_amount", "refund_amount"]


def order_header_daily_drift(spark: SparkSession, base: str) -> DataFrame:
    """Row-count, null-rate, distinct-count and mean drift of each load day against the
    previous load day, per column (rows with any drift)."""
    orders = read_table(spark, base, "order_headers")
    profile = drift.daily_profile(orders, F.to_date("ingested_at"), orders.columns, ORDER_MEAN_COLUMNS)
    flags = drift.day_over_day(profile)
    any_drift = F.col("row_drift") | F.col("null_drift") | F.col("distinct_drift") | F.col("mean_drift")
    return flags.where(any_drift).drop("row_change")


def order_header_drift_scores(spark: SparkSession, base: str) -> DataFrame:
    """Drift score of each load day that has a previous load day."""
    orders = read_table(spark, base, "order_headers")
    profile = drift.daily_profile(orders, F.to_date("ingested_at"), orders.columns, ORDER_MEAN_COLUMNS)
    return drift.drift_scores(drift.day_over_day(profile))


def event_feed_drift(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each month's event feed against the month before, per payload field; drift of high and
    medium severity is appended to the issues table."""
    out_dir = out_dir or run_dir(spark, "event_feed_drift")
    events = read_table(spark, base, "landing_events")
    profile = drift.json_field_profile(events, F.to_date(F.date_trunc("month", "received_at")), F.col("payload"))
    found = write_and_read(drift.json_field_drift(profile).withColumnRenamed("period", "load_month"), f"{out_dir}/field_drift")
    append_table(found.where(F.col("severity").isin("high", "medium")), f"{out_dir}/issues")
    return found


def contact_profile_snapshots(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Append one profile fingerprint per load day of contacts to the snapshot table and read
    back the latest snapshot of each column."""
    out_dir = out_dir or run_dir(spark, "contact_snapshots")
    contacts = read_table(spark, base, "contacts")
    profile = drift.daily_profile(contacts, F.to_date("ingested_at"), contacts.columns, ["age"])
    snapshot = profile.select(
        "batch_date", "column_name", (F.try_divide(F.col("nulls"), F.col("rows"))).alias("null_pct"),
        F.col("distinct").alias("distinct_count"), "mean",
    )
    append_table(snapshot, f"{out_dir}/contact_profile_snapshots")
    stored = spark.read.parquet(f"{out_dir}/contact_profile_snapshots")
    latest = stored.groupBy("column_name").agg(F.max_by(F.struct("batch_date", "null_pct", "distinct_count", "mean"), "batch_date").alias("s"))
    return latest.select("column_name", "s.batch_date", "s.null_pct", "s.distinct_count", "s.mean")
