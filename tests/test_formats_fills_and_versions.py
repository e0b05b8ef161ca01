"""Identifier formats, ranges by kind, fills, exact quantiles, as-of joins, field drift and the
product load, on small tables with expected rows written by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from sieve.operators.asof import join_as_of
from sieve.operators.cleaning import fill_missing
from sieve.operators.drift import json_field_drift, json_field_profile
from sieve.operators.formats import identifier_problems, outside_range
from sieve.operators.quantiles import exact_quantiles
from sieve.plans.products import apply_lookups, typed_products


def test_identifier_problems(spark):
    good = "12345678-1234-4234-a234-123456789abc"
    rows = [(1, good, "https://a.example"), (2, good, "a.example"), (3, good[:-1], None), (4, None, "HTTP://b.example")]
    found = identifier_problems(spark.createDataFrame(rows, "id long, partner_uuid string, website string"), "id", ["partner_uuid"])
    assert {r[:3] for r in found.collect()} == {
        (1, "partner_uuid", "duplicate"), (2, "partner_uuid", "duplicate"), (2, "website", "invalid"), (3, "partner_uuid", "invalid"),
    }


def test_readings_outside_the_range_of_their_kind(spark):
    rows = [("latitude", 90.0), ("latitude", 90.5), ("humidity", -1.0), ("humidity", float("nan")), ("percentage", float("inf")), ("longitude", None), ("other", 1e9)]
    found = outside_range(spark.createDataFrame(rows, "kind string, x double"), F.col("kind"), F.col("x"))
    assert {tuple(r) for r in found.collect()} == {("latitude", 90.5, -90.0, 90.0), ("humidity", -1.0, 0.0, 100.0), ("percentage", float("inf"), 0.0, 100.0)}


def test_fill_missing_is_stable(spark):
    rows = [(1, "a", 2.0, None), (2, None, float("nan"), "x"), (3, "", 4.0, ""), (4, "b", float("inf"), None), (5, "c", None, None)]
    once = fill_missing(spark.createDataFrame(rows, "n long, k string, price double, note string"), ["price"], {"note": ""}, ["k"])
    assert [tuple(r) for r in once.orderBy("n").collect()] == [
        (1, "a", 2.0, "", False), (2, None, 3.0, "x", True), (3, "", 4.0, "", False), (4, "b", float("inf"), "", False), (5, "c", 3.0, "", False),
    ]
    assert sorted(fill_missing(once, ["price"], {"note": ""}, ["k"]).collect()) == sorted(once.collect())


def test_exact_quantiles_equal_numpy(spark):
    rng = random.Random(5)
    many = [(rng.lognormvariate(0, 3), float(rng.choice([1, 1, 1, 7, 9])), None) for _ in range(30_000)]
    for rows in (many, many[:7], many[:1]):
        df = spark.createDataFrame(rows, "a double, b double, c double")
        found = exact_quantiles(df, {c: F.col(c) for c in df.columns}, [0.0, 0.05, 0.5, 0.95, 1.0])
        for i, c in enumerate("ab"):
            assert np.allclose(found[c], np.quantile([r[i] for r in rows], [0.0, 0.05, 0.5, 0.95, 1.0]), rtol=1e-12)
        assert found["c"] is None


def test_as_of_join(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    versions = [(7, "Pune", day(5), day(10)), (7, "Surat", day(10), day(20)), (7, "never", day(20), day(20))]
    facts = [(1, 7, day(5)), (2, 7, day(10)), (3, 7, day(1)), (4, 7, day(25)), (5, 8, day(5)), (6, None, day(5)), (7, 7, None)]
    found = join_as_of(
        spark.createDataFrame(facts, "id long, key long, at timestamp"), "at", "key",
        spark.createDataFrame(versions, "key long, city string, valid_from timestamp, valid_to timestamp"), ["city"],
    )
    assert {(r.id, r.city, r.is_backfilled) for r in found.collect()} == {
        (1, "Pune", False), (2, "Surat", False), (3, "Pune", True), (4, None, False), (5, None, False), (6, None, False), (7, None, False),
    }
    assert found.count() == len(facts)


def test_field_drift_between_periods(spark):
    first = ['{"a": %d, "b": "x", "o": {"p": 1}, "gone": null}' % n for n in (10, 11, 12)]
    second = ['{"a": %d, "b": 5, "o": {"p": 1, "q": []}}' % n for n in (20, 21, 22)]
    rows = [(1, p) for p in first] + [(3, p) for p in second] + [(3, "[1]"), (3, '{"a": '), (2, None)]
    found = {r.field: r for r in json_field_drift(json_field_profile(spark.createDataFrame(rows, "m int, p string"), F.col("m"), F.col("p"))).collect()}
    assert {k: (r.period, r.schema_drift, r.severity) for k, r in found.items()} == {
        "a": (3, None, "medium"), "b": (3, None, "medium"), "o.p": (3, None, "none"), "o.q": (3, "added", "high"), "gone": (3, "removed", "high"),
    }
    assert found["a"].mean_drift and not found["a"].type_drift and not found["a"].std_drift and found["b"].type_drift


def test_product_lookups_change_the_result(spark):
    row = ("s ", " <b>Red</b>  pen ", "TOYS", "1,234.565", "", 0.0, "2025-02-30", None)
    feed = spark.createDataFrame([row], "sku string, title string, category string, price string, uom string, weight_kg double, launched_on string, updated_at timestamp")
    lookup = lambda *rows: spark.createDataFrame(list(rows), "column_name string, value string")
    typed = typed_products(feed)
    one = apply_lookups(typed, lookup(("weight_kg", "0")), lookup(("uom", "Unknown"))).first()
    assert (one.sku, one.title, one.category, one.uom, str(one.price), one.weight_kg, one.launched_on) == ("s", "Red pen", "Toys", "Unknown", "1234.57", None, None)
    other = apply_lookups(typed, lookup(("weight_kg", "5")), lookup(("uom", "pcs"))).first()
    assert (other.uom, other.weight_kg) == ("pcs", 0.0)
