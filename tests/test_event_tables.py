"""Nested payloads taken apart and put together again."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from sieve.plans.event_tables import event_feed_to_tables
from sieve.sources.landing import LANDING_SCHEMAS, read_table

# Payloads made up for this test.
GOOD = [
    '{}', '{"event": "a", "n": 1.50, "big": 12345678901234567890123, "e": 1e3, "zero": -0.0, "none": null, "yes": true}',
    '{"lines": [{"sku": "x", "parts": [{"p": 1}, {}]}, {"sku": "é\\n", "of": {"parts": [{"q": [1, {"z": 2}]}]}}], "order": {"items": [{"a": {"b": {}}}]}}',
    '{"lines": [], "mixed": [1, {"a": 2.0}], "Lines": [{"sku": 5}], "event": [{"x": "\\ud83d\\ude00"}], "": {"": ""}, "line_id": "y"}',
]
BAD = {
    None: "empty", "  ": "empty", "[1]": "no_object", '{"a": 1': "malformed", '{"a.b": 1}': "dot_in_key", '{"x": [{"a": 1, "a": 2}]}': "repeated_key",
    '{"a": NaN}': "malformed", '{"a": "\\ud83d"}': "malformed", '{"a": 1e999999999}': "number_too_long",
}


def rebuilt(records: list) -> dict:
    """Put each value back where its table, positions and name say it was."""
    root: dict = {}
    homes = {("event", ()): root}
    for r in sorted(records, key=lambda r: len(r.positions)):
        if r.positions:
            parents = [(t, p) for t, p in homes if p == tuple(r.positions[:-1]) and (not p or r.table_name.startswith(f"{t}."))]
            table, at = max(parents, key=lambda x: len(x[0]))
            *way, last = (r.table_name[len(table) + 1:] if at else r.table_name).split(".")
            home = homes[table, at]
            for step in way:
                home = home.setdefault(step, {})
            elements = home.setdefault(last, [])
            elements += [{} for _ in range(r.positions[-1] + 1 - len(elements))]
            homes[r.table_name, tuple(r.positions)] = elements[r.positions[-1]]
        for name, kind, value in r.fields:
            *way, last = name.split(".")
            home = homes[r.table_name, tuple(r.positions)]
            for step in way:
                home = home.setdefault(step, {})
            home[last] = value if kind in ("string", "null") else json.loads(value, parse_float=Decimal)
    return root


def test_payloads_can_be_rebuilt(spark, small, out_dir):
    real = [r.payload for r in read_table(spark, small, "landing_events").select("payload").collect()]
    payloads = [*GOOD, *BAD, *real]
    rows = [(i, "made_up.jsonl", i, payload, None) for i, payload in enumerate(payloads)]
    spark.createDataFrame(rows, LANDING_SCHEMAS["landing_events"]).write.parquet(f"{out_dir}/landing_events.parquet")
    found: dict = {}
    for r in event_feed_to_tables(spark, out_dir, f"{out_dir}/run").collect():
        assert [f.name for f in r.fields] == sorted(f.name for f in r.fields)
        found.setdefault(r.line_id, []).append(r)
    bad = {r.line_id: r.problem for r in spark.read.parquet(f"{out_dir}/run/quarantine").collect()}
    assert {payloads[i]: problem for i, problem in bad.items() if i < len(GOOD) + len(BAD)} == BAD
    assert set(found) | set(bad) == set(range(len(payloads))) and not set(found) & set(bad)
    for i, records in found.items():
        assert rebuilt(records) == json.loads(payloads[i], parse_float=Decimal)

    values = {(f.name, f.kind): f.value for f in next(r for r in found[1]).fields}
    assert values == {("event", "string"): "a", ("n", "number"): "1.5", ("big", "number"): "12345678901234567890123", ("e", "number"): "1000",
                      ("zero", "number"): "0", ("none", "null"): None, ("yes", "boolean"): "true"}


def test_tables_are_typed_and_linked(spark, small, out_dir):
    records = event_feed_to_tables(spark, small, out_dir)
    lines, events = (spark.read.parquet(f"{out_dir}/tables/{name}") for name in ("lines", "event"))
    assert dict(lines.dtypes)["price"] == "double" and dict(events.dtypes)["order_amount"] == "string"
    assert lines.count() == records.where("table_name = 'lines'").count() > 0
    parents = events.select("line_id", F.col("positions").alias("parent_positions"))
    assert lines.join(parents, ["line_id", "parent_positions"], "left_anti").count() == 0
