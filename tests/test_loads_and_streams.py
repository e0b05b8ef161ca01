"""Loads and streaming jobs on the smallest tables: streams must end where the batch jobs end,
loads must balance and be idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from sieve.plans import contacts, lines, orders
from sieve.sources.landing import read_table
from sieve.streaming import jobs


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_scd1_equals_batch_upsert(spark, small, out_dir):
    cols = ["contact_id", "full_name", "email", "phone", "city", "state_code", "last_changed_at"]
    batch = contacts.contact_current_state(spark, small, f"{out_dir}/batch")
    streamed = jobs.stream_scd1_contacts(spark, small, f"{out_dir}/stream")
    assert rows(streamed, cols) == rows(batch, cols)


def test_stream_incremental_load_is_one_row_per_line(spark, small, out_dir):
    first = jobs.stream_incremental_order_lines(spark, small, out_dir)
    source = read_table(spark, small, "order_lines")
    assert first.count() == source.select("line_id").distinct().count()
    again = jobs.stream_incremental_order_lines(spark, small, out_dir)  # restart on the same checkpoint
    assert again.count() == first.count()


def test_stream_dedup_keeps_first_delivery(spark, small, out_dir):
    kept = jobs.stream_dedup_events(spark, small, out_dir)
    events = read_table(spark, small, "landing_events")
    firsts = events.groupBy("payload").agg(F.min_by("line_id", F.struct("received_at", "line_id")).alias("line_id"))
    assert sorted(r.line_id for r in kept.collect()) == sorted(r.line_id for r in firsts.collect())


def test_stream_validate_counts_every_line(spark, small, out_dir):
    totals = jobs.stream_validate_landing_events(spark, small, out_dir)
    assert totals.agg(F.sum("lines")).first()[0] == read_table(spark, small, "landing_events").count()


def test_order_load_balances(spark, small, out_dir):
    stages = {r.stage: (r.row_count, r.balanced) for r in orders.order_load_reconciliation(spark, small, out_dir).collect()}
    assert stages["source"][0] == stages["quarantined"][0] + stages["deduplicated"][0] + stages["written"][0]
    assert all(b for _, b in stages.values())
    clean = orders.clean_orders_load(spark, small, f"{out_dir}/again")
    assert clean.count() == clean.select("order_id").distinct().count() == stages["written"][0]


def test_incremental_load_watermark(spark, small, out_dir):
    loaded = lines.incremental_order_lines(spark, small, out_dir)
    source = read_table(spark, small, "order_lines")
    expected = source.where(F.col("ingested_at") > F.lit(lines.DEFAULT_WATERMARK)).select("line_id").distinct().count()
    assert loaded.count() == expected
    second = lines.incremental_order_lines(spark, small, out_dir)  # the watermark moved: nothing new
    assert second.count() == 0
