"""Structured Streaming jobs over the landing feeds.

Every job reads its table as a checkpointed file stream, processes micro-batches with
``foreachBatch`` and writes sinks keyed by batch id (dynamic partition overwrite), so a batch
replayed after a restart rewrites the same partition instead of adding rows.  State that must
survive batches (seen payloads, running maximum event time, open windows, current rows) lives
in tables under the job's folder and is bounded by a watermark where the rule allows it: each batch
writes it to one of two places and reads the other, so old versions don't pile up.
Jobs here run with ``trigger(availableNow=True)``: all input present is processed, then the
query stops; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.operators import scd
from sieve.plans.contacts import CONTACT_ATTRIBUTES, latest_contacts
from sieve.plans.events import is_json_object, parsed_payload
from sieve.session import ensure_utc, run_dir
from sieve.sources.landing import LANDING_SCHEMAS, read_table

HOUR_US = 3_600_000_000
LONG_AGO_US = -(2**60)  # before every event time


def stream_source(spark: SparkSession, base: str, name: str, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """A file stream over a landing table (a file or a folder of files) with its declared schema.
    A micro-batch takes up to ``max_files`` files, or files of up to ``max_bytes`` in all."""
    ensure_utc(spark)
    reader = spark.readStream.schema(LANDING_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # The one-character class makes the path a glob, which the file source accepts for a
    # single file as well as for a folder.
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler`` on every micro-batch of all available input, checkpointed."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent sink write: the batch's rows replace the batch's partition."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_sink(spark: SparkSession, path: str, schema: str, before_batch: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned sink (only batches before ``before_batch`` when given)."""
    try:
        df = spark.read.parquet(path)
    except Exception as err:  # a sink that received no batch yet has no files
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    return df.drop("batch_id")


def latest_state(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    """The newest complete state version of a batch-partitioned state table, or None."""
    try:
        df = spark.read.parquet(path)
    except Exception as err:  # no version written yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    last = df.agg(F.max("batch_id")).first()[0]
    return None if last is None else df.where(F.col("batch_id") == last).drop("batch_id")


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the state from two batches ago, which no replay can need any more."""
    df.write.mode("overwrite").parquet(f"{path}/place={batch_id % 2}")


def state_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The state that the batch before ``batch_id`` left; empty before the first one."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/place={(batch_id - 1) % 2}")


def event_route(payload) -> "F.Column":
    """'clean' when the payload is a JSON object with a string 'event' and an ISO
    'event_time', else 'quarantined'."""
    v = parsed_payload(payload)
    event = F.try_variant_get(v, "$.event", "variant")
    ts = F.try_variant_get(v, "$.event_time", "string")
    ok = (
        F.coalesce(is_json_object(v), F.lit(False))
        & F.coalesce(F.schema_of_variant(event) == "STRING", F.lit(False))
        & F.try_to_timestamp(ts).isNotNull()
    )
    return F.when(ok, "clean").otherwise("quarantined")


def stream_validate_landing_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Route every landing line to the clean or the quarantine sink; return lines per
    (source file, route) over everything the sinks hold."""
    out_dir = out_dir or run_dir(spark, "stream_validate")

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("route", event_route(F.col("payload")))
        write_batch(routed.where("route = 'clean'").drop("route"), f"{out_dir}/clean", batch_id)
        write_batch(routed.where("route = 'quarantined'").drop("route"), f"{out_dir}/quarantine", batch_id)

    run_batches(stream_source(spark, base, "landing_events"), handle, f"{out_dir}/_checkpoint")
    schema = "line_id bigint, src_file string, line_no bigint, payload string, received_at timestamp"
    clean = read_sink(spark, f"{out_dir}/clean", schema).select("src_file", F.lit("clean").alias("route"))
    bad = read_sink(spark, f"{out_dir}/quarantine", schema).select("src_file", F.lit("quarantined").alias("route"))
    return clean.unionByName(bad).groupBy("src_file", "route").agg(F.count(F.lit(1)).alias("lines"))


def stream_dedup_events(spark: SparkSession, base: str, out_dir: str | None = None,
                        horizon: dt.timedelta = dt.timedelta(days=1), max_files: int | None = None) -> DataFrame:
    """Drop re-delivered lines (same payload received within ``horizon`` of an earlier one),
    keeping the first delivery.  The dedup state holds the payloads of the last ``horizon`` of
    receive time only, one row each."""
    out_dir = out_dir or run_dir(spark, "stream_dedup")
    state_path, sink = f"{out_dir}/_seen", f"{out_dir}/kept"
    state_schema = "payload string, received_at timestamp"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("line_id", "payload", "received_at")
        # within the batch, in receive order: a line repeats an earlier one when the same
        # payload was received less than ``horizon`` before it
        w = Window.partitionBy("payload").orderBy("received_at", "line_id")
        prev = F.lag("received_at").over(w)
        fresh = lines.withColumn("_prev", prev).where(
            F.col("_prev").isNull() | (F.col("_prev") < F.col("received_at") - F.expr(f"INTERVAL {int(horizon.total_seconds())} SECONDS"))
        ).drop("_prev")
        seen = state_before(spark, state_path, state_schema, batch_id)
        fresh = fresh.join(seen.withColumnRenamed("received_at", "_last"), "payload", "left").where(
            F.col("_last").isNull() | (F.col("_last") < F.col("received_at") - F.expr(f"INTERVAL {int(horizon.total_seconds())} SECONDS"))
        ).select(*lines.columns)
        write_batch(fresh, sink, batch_id)
        newest = batch.agg(F.max("received_at")).first()[0]
        keep_from = newest - horizon if newest is not None else None
        state = batch.select("payload", "received_at").unionByName(seen.select("payload", "received_at"))
        if keep_from is not None:
            state = state.where(F.col("received_at") >= F.lit(keep_from))
        write_state(state.groupBy("payload").agg(F.max("received_at").alias("received_at")), state_path, batch_id)

    run_batches(stream_source(spark, base, "landing_events", max_files), handle, f"{out_dir}/_checkpoint")
    return read_sink(spark, sink, "line_id bigint, payload string, received_at timestamp")


def running_max_before(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``_max_before``: the maximum ``value_col`` over rows with a strictly smaller
    ``order_col``.  Computed as a prefix maximum over time buckets (a small frame) combined
    with a running maximum inside each bucket, so no single task sees the whole stream."""
    with_b = df.withColumn("_bucket", F.date_trunc("hour", F.col(order_col)))
    per_bucket = with_b.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    prefix = per_bucket.withColumn(
        "_before_bucket", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_before_bucket")
    ordered = with_b.withColumn("_t", F.unix_micros(F.col(order_col)))
    inside = ordered.withColumn(
        "_in_bucket", F.max(value_col).over(Window.partitionBy("_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1))
    )
    joined = inside.join(F.broadcast(prefix), "_bucket", "left")
    return joined.withColumn("_max_before", F.greatest("_before_bucket", "_in_bucket")).drop("_bucket", "_before_bucket", "_in_bucket", "_t")


def hourly_windows(events: DataFrame) -> DataFrame:
    """Number of events, missing amounts and mean amount for each hour of ``event_us``."""
    hour = F.timestamp_micros(F.col("event_us") - F.pmod("event_us", F.lit(HOUR_US)))
    return events.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.avg("amount").alias("mean_amount"),
    )


def stream_profile_windows(spark: SparkSession, base: str, out_dir: str | None = None,
                           delay: dt.timedelta = dt.timedelta(days=2), max_files: int | None = None) -> DataFrame:
    """Hourly event-time windows of order events (distinct payloads): events, missing or
    non-numeric amounts and mean amount.  An event is late, and dropped, when its event time
    is more than ``delay`` older than the largest event time of lines received strictly earlier.

    Events stay in the state until no event of their hour can be on time any more.  Then the hour is written
    to ``windows``, once, and a re-delivery is late itself.  The returned table adds the hours still open.
    Files that arrive in the order of ``received_at`` give the same table however batches cut them."""
    out_dir = out_dir or run_dir(spark, "stream_profile")
    events_path, mark_path, windows_path = f"{out_dir}/_open_events", f"{out_dir}/_newest", f"{out_dir}/windows"
    event_schema = "digest string, event_us bigint, amount double, closed boolean"
    # newest: the largest event time so far; before: the same without the lines received last, at received_us
    mark_schema = "received_us bigint, before bigint, newest bigint, written_by bigint"
    delay_us = delay // dt.timedelta(microseconds=1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = parsed_payload(F.col("payload"))
        order = F.try_variant_get(v, "$.order", "variant")
        timed = batch.select(
            "received_at", F.sha2("payload", 256).alias("digest"),
            F.unix_micros(F.try_variant_get(v, "$.event_time", "timestamp")).alias("event_us"),
            F.coalesce(is_json_object(v) & F.schema_of_variant(order).startswith("OBJECT"), F.lit(False)).alias("is_order"),
            F.try_variant_get(v, "$.order.amount", "double").alias("amount"),
        ).where(F.col("event_us").isNotNull())
        last = state_before(spark, mark_path, mark_schema, batch_id).first() or (LONG_AGO_US,) * 3
        received_us = F.unix_micros("received_at")
        carried = F.when(received_us > last[0], F.lit(last[2])).otherwise(F.lit(last[1]))
        marked = running_max_before(timed, "received_at", "event_us").withColumn("_max_before", F.greatest("_max_before", carried))
        found = marked.agg(F.max(received_us), F.max_by("_max_before", received_us), F.max("event_us")).first()
        newest = last if found[0] is None else (*max(tuple(last[:2]), tuple(found[:2])), max(last[2], found[2]))

        on_time = marked.where(F.col("is_order") & (F.col("event_us") >= F.col("_max_before") - delay_us))
        known = state_before(spark, events_path, event_schema, batch_id).where("not closed")
        columns = ["digest", "event_us", "amount"]
        events = known.select(*columns).unionByName(on_time.select(*columns)).dropDuplicates(["digest"])
        hour_end = F.col("event_us") - F.pmod("event_us", F.lit(HOUR_US)) + HOUR_US
        write_state(events.withColumn("closed", hour_end <= newest[1] - delay_us), events_path, batch_id)
        write_batch(hourly_windows(state_before(spark, events_path, event_schema, batch_id + 1).where("closed")), windows_path, batch_id)
        write_state(spark.createDataFrame([(*newest[:3], batch_id)], mark_schema), mark_path, batch_id)

    run_batches(stream_source(spark, base, "landing_events", max_files), handle, f"{out_dir}/_checkpoint")
    closed = read_sink(spark, windows_path, "window_start timestamp, events bigint, null_amount bigint, mean_amount double")
    last_batch = read_sink(spark, mark_path, mark_schema).agg(F.max("written_by")).first()[0]
    if last_batch is None:
        return closed
    return closed.unionByName(hourly_windows(state_before(spark, events_path, event_schema, last_batch + 1).where("not closed")))


def stream_profile_windows_watermark(spark: SparkSession, base: str, out_dir: str | None = None,
                                     delay: str = "2 days", max_files: int | None = None, max_bytes: int = 128 << 20) -> DataFrame:
    """Hourly event-time profile of order events with Spark's own watermark: late events are
    dropped once the watermark (largest event time of earlier micro-batches minus ``delay``)
    has passed their window, windows are emitted once in append mode, and re-delivered
    payloads are dropped within the watermark.  Windows not yet closed when the input ends
    stay in the checkpointed state and are emitted by a later run.

    Each micro-batch costs a commit of the whole state, so batches are cut by ``max_bytes``: their
    number follows the amount of data, however many files hold it.  ``max_files`` cuts by files instead."""
    out_dir = out_dir or run_dir(spark, "stream_profile_watermark")
    v = parsed_payload(F.col("payload"))
    events = (
        stream_source(spark, base, "landing_events", max_files, max_bytes)
        .select(
            F.unhex(F.sha2("payload", 256)).alias("digest"),  # the state keeps it for each event: far smaller than the payload
            F.try_variant_get(v, "$.event_time", "timestamp").alias("event_time"),
            F.coalesce(is_json_object(v) & F.schema_of_variant(F.try_variant_get(v, "$.order", "variant")).startswith("OBJECT"),
                       F.lit(False)).alias("is_order"),
            F.try_variant_get(v, "$.order.amount", "double").alias("amount"),
        )
        .where(F.col("is_order") & F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["digest"])
    )
    windows = events.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.avg("amount").alias("mean_amount"),
    ).select(F.col("window.start").alias("window_start"), "events", "null_amount", "mean_amount")
    sink = f"{out_dir}/windows"
    q = (windows.writeStream.outputMode("append").format("parquet").option("path", sink)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return read_sink(spark, sink, "window_start timestamp, events bigint, null_amount bigint, mean_amount double")


def stream_incremental_order_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load order lines from landed files into a target keyed by line_id, exactly once: each
    batch keeps one row per new line_id (not yet in the target) and replaces its own partition."""
    out_dir = out_dir or run_dir(spark, "stream_order_lines")
    target = f"{out_dir}/target"
    columns = ["line_id", "order_id", "sku", "qty", "unit_price", "line_amount", "ingested_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns).dropDuplicates(["line_id"])
        earlier = read_sink(spark, target, "line_id bigint", before_batch=batch_id)
        fresh = rows.join(earlier.select("line_id").distinct(), "line_id", "left_anti")
        write_batch(fresh, target, batch_id)

    run_batches(stream_source(spark, base, "order_lines"), handle, f"{out_dir}/_checkpoint")
    return read_sink(spark, target, "line_id bigint").select(*columns)


def stream_scd1_contacts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Upsert contact changes as they stream in.  Each batch appends its changes to the change
    log and recomputes only the contacts it touches from their baseline and full change log,
    so late or replayed changes give the same table as applying all changes in order."""
    out_dir = out_dir or run_dir(spark, "stream_scd1")
    log_path, current_path = f"{out_dir}/change_log", f"{out_dir}/current"
    baseline = latest_contacts(read_table(spark, base, "contacts")).select("contact_id", *CONTACT_ATTRIBUTES, "updated_at")
    change_schema = LANDING_SCHEMAS["contact_changes"].simpleString()[7:-1]
    current_cols = ["contact_id", *CONTACT_ATTRIBUTES, "last_changed_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_path, batch_id)
        log = read_sink(spark, log_path, change_schema, before_batch=batch_id + 1)
        touched = batch.where(F.col("contact_id").isNotNull()).select("contact_id").distinct()
        versions = scd.history(baseline.join(touched, "contact_id", "left_semi"), log.join(touched, "contact_id", "left_semi"),
                               "contact_id", CONTACT_ATTRIBUTES)
        recomputed = scd.current_state(versions, "contact_id", CONTACT_ATTRIBUTES)
        base_state = latest_state(spark, current_path, before_batch=batch_id)
        if base_state is None:
            base_state = scd.current_state(scd.history(baseline, log.limit(0), "contact_id", CONTACT_ATTRIBUTES), "contact_id", CONTACT_ATTRIBUTES)
        state = base_state.select(*current_cols).join(touched, "contact_id", "left_anti").unionByName(recomputed.select(*current_cols))
        write_batch(state, current_path, batch_id)

    run_batches(stream_source(spark, base, "contact_changes"), handle, f"{out_dir}/_checkpoint")
    return latest_state(spark, current_path).select(*current_cols)

