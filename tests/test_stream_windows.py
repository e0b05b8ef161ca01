"""Streams give one result however the input is cut into batches."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sieve.streaming import jobs

UTC = dt.timezone.utc
START = dt.datetime(2025, 3, 1, tzinfo=UTC)
DAY = dt.timedelta(days=1)


def made_up_lines() -> list[tuple]:
    """Order events invented for this test, with late ones, re-deliveries and times that several lines share."""
    rng = random.Random(5)
    lines = []
    for i in range(300):
        received = START + dt.timedelta(hours=i // 3)
        happened = received - dt.timedelta(minutes=rng.choice([0, 5, 90, 60 * 47, 60 * 49, 60 * 100]))
        amount = rng.choice([10, "12.5", "invalid", None])
        payload = json.dumps({"event_time": happened.strftime("%Y-%m-%dT%H:%M:%SZ"), "order": {"order_id": i, "amount": amount}})
        lines.append((received, payload))
        if i % 4 == 0:
            lines.append((received + dt.timedelta(hours=rng.choice([0, 1, 30, 80])), payload))
    lines += [(START + DAY, "{"), (START + DAY, None), (START + DAY, '{"event_time": "2025-03-02T00:00:00Z"}')]
    lines.sort(key=lambda line: line[0])
    return [(i, "made_up.jsonl", i, payload, received) for i, (received, payload) in enumerate(lines)]


def write_in_parts(lines: list[tuple], folder: str, parts: int, done: int = 0) -> None:
    os.makedirs(f"{folder}/landing_events.parquet", exist_ok=True)
    names = ["line_id", "src_file", "line_no", "payload", "received_at"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.timestamp("us", "UTC")]
    size = -(-len(lines) // parts)
    for part in range(parts):
        columns = zip(*lines[part * size:(part + 1) * size])
        path = f"{folder}/landing_events.parquet/part-{done + part:03d}.parquet"
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names), path)
        os.utime(path, (1_700_000_000 + done + part,) * 2)


def expected_windows(lines: list[tuple]) -> dict:
    seen, windows = set(), {}
    timed = [(received, json.loads(p)) for *_, p, received in lines if p and p != "{"]
    for received, event in timed:
        happened = dt.datetime.fromisoformat(event["event_time"])
        newest = max((dt.datetime.fromisoformat(e["event_time"]) for r, e in timed if r < received), default=happened)
        key = json.dumps(event)
        if "order" in event and happened >= newest - 2 * DAY and key not in seen:
            seen.add(key)
            windows.setdefault(happened.replace(minute=0, second=0), []).append(event["order"]["amount"])
    result = {}
    for hour, amounts in windows.items():
        known = [float(a) for a in amounts if a not in (None, "invalid")]
        result[hour] = (len(amounts), len(amounts) - len(known), round(sum(known) / len(known), 6) if known else None)
    return result


def as_windows(df) -> dict:
    rows = df.selectExpr("unix_seconds(window_start) AS s", "events", "null_amount", "round(mean_amount, 6) AS mean").collect()
    found = {dt.datetime.fromtimestamp(r.s, UTC): (r.events, r.null_amount, r["mean"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("parts", [1, 2, 10])
def test_windows_do_not_depend_on_batches(spark, out_dir, parts):
    lines = made_up_lines()
    write_in_parts(lines, out_dir, parts)
    found = jobs.stream_profile_windows(spark, out_dir, f"{out_dir}/run", max_files=1)
    assert as_windows(found) == expected_windows(lines)


def test_windows_after_a_restart(spark, out_dir):
    lines = made_up_lines()
    write_in_parts(lines[:200], out_dir, 2)
    first = as_windows(jobs.stream_profile_windows(spark, out_dir, f"{out_dir}/run", max_files=1))
    assert first == expected_windows(lines[:200])
    write_in_parts(lines[200:], out_dir, 3, done=2)
    assert as_windows(jobs.stream_profile_windows(spark, out_dir, f"{out_dir}/run", max_files=1)) == expected_windows(lines)
    # each closed window was written once, and only events that may still be repeated are kept
    closed = spark.read.parquet(f"{out_dir}/run/windows")
    assert 0 < closed.count() == closed.select("window_start").distinct().count()
    assert spark.read.parquet(f"{out_dir}/run/_open_events/place=0").where("not closed").count() < 170


@pytest.mark.parametrize("parts", [1, 6])
def test_first_deliveries_do_not_depend_on_batches(spark, out_dir, parts):
    lines = [line for line in made_up_lines() if line[3] is not None]
    write_in_parts(lines, out_dir, parts)
    expected, last = [], {}
    for line_id, _, _, payload, received in lines:
        if payload not in last or last[payload] < received - DAY:
            expected.append(line_id)
        last[payload] = received
    kept = jobs.stream_dedup_events(spark, out_dir, f"{out_dir}/run", max_files=1)
    assert sorted(r.line_id for r in kept.collect()) == expected
    # the state holds the last day only
    assert spark.read.parquet(f"{out_dir}/run/_seen/place=0").count() < 150


def test_no_events(spark, out_dir):
    write_in_parts([(1, "made_up.jsonl", 1, "{", START)], out_dir, 1)
    assert jobs.stream_profile_windows(spark, out_dir, f"{out_dir}/run").count() == 0


def test_batches_with_a_watermark_follow_the_amount_of_data(spark, tmp_path):
    """Files that arrive together are one batch, so none of their hours comes too late."""
    lines = made_up_lines()
    write_in_parts(lines, str(tmp_path / "in"), 6)
    found = jobs.stream_profile_windows_watermark(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    events = [json.loads(p) for *_, p, _ in lines if p and "order" in p]
    times = {e["order"]["order_id"]: dt.datetime.fromisoformat(e["event_time"]) for e in events}
    closed = max(times.values()) - 2 * DAY
    hours = [t.replace(minute=0) for t in times.values()]
    expected = {h.replace(tzinfo=None): hours.count(h) for h in hours if h + dt.timedelta(hours=1) <= closed}
    assert {row.window_start: row.events for row in found.collect()} == expected
    assert len([f for f in os.listdir(tmp_path / "out/_checkpoint/commits") if f.isdigit()]) <= 2
