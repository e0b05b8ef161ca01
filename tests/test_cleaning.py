"""Cleaning steps on small built frames with odd rows."""

from __future__ import annotations

import math

import numpy as np

from sieve.functions import text
from sieve.operators import cleaning
from sieve.operators.cleaning import Step


def test_boolean_mappings(spark):
    df = spark.createDataFrame([(v,) for v in ["Yes", " y ", "TRUE", "Active", "no", "0", "maybe", None]], "v string")
    got = [(r.b, r.f) for r in df.select(cleaning.to_boolean("v").alias("b"), cleaning.boolean_flag("v").alias("f")).collect()]
    assert got == [(True, 1), (True, 1), (True, 1), (True, 1), (False, 0), (False, 0), (None, 0), (None, 0)]


def test_replace_map_and_markup(spark):
    df = spark.createDataFrame([(v,) for v in [" inr", "Rs.", "₹", "usd", "$", "EUR ", None]], "v string")
    mapping = {"inr": "INR", "rs": "INR", "rs.": "INR", "₹": "INR", "usd": "USD", "$": "USD"}
    assert [r[0] for r in df.select(cleaning.replace_map("v", mapping)).collect()] == ["INR", "INR", "INR", "USD", "USD", "EUR", None]
    titles = spark.createDataFrame([(v,) for v in ["<b>Tea &amp; Mug</b>", "!!!", "  Lamp   Led ", None]], "v string")
    assert [r[0] for r in titles.select(text.strip_markup("v")).collect()] == ["Tea Mug", None, "Lamp Led", None]


def test_fill_with_median(spark):
    rows = [(1, 1.0), (2, None), (3, 3.0), (4, float("nan")), (5, 10.0)]
    out = cleaning.fill_with_median(spark.createDataFrame(rows, "id int, x double"), ["x"]).orderBy("id").collect()
    median = float(np.median([1.0, 3.0, 10.0]))
    assert [r.x for r in out] == [1.0, median, 3.0, median, 10.0]
    assert [r.is_missing_x for r in out] == [False, True, False, True, False]


def test_treat_outliers(spark):
    values = [10.0, 11.0, 12.0, 13.0, 14.0, 1000.0, None]
    out = cleaning.treat_outliers(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x double"), "x").orderBy("id").collect()
    q1, med, q3 = np.percentile([v for v in values if v is not None], [25, 50, 75])
    hi = q3 + 1.5 * (q3 - q1)
    assert math.isclose(out[5].clipped, hi) and out[5].capped == med and out[5].x_outlier_flagged is True
    assert out[6].clipped is None and out[6].x_outlier_flagged is False
    assert [r.x_outlier_flagged for r in out[:5]] == [False] * 5


def test_referential_modes(spark):
    child = spark.createDataFrame([(1, "A"), (2, "Z"), (3, None)], "line_id int, order_id string")
    parents = spark.createDataFrame([("A",)], "order_id string")
    modes = cleaning.referential_modes(child, parents, "order_id")
    as_rows = {m: sorted((r.line_id, r.order_id, r.is_orphan) for r in df.collect()) for m, df in modes.items()}
    assert as_rows["flag"] == [(1, "A", False), (2, "Z", True), (3, None, False)]
    assert as_rows["reject_orphans"] == [(1, "A", False), (3, None, False)]
    assert as_rows["null_fill_fk"] == [(1, "A", False), (2, None, True), (3, None, False)]
    assert as_rows["unknown_member"] == [(1, "A", False), (2, "UNKNOWN", True), (3, None, False)]


def test_apply_steps_plan(spark):
    # made-up contact rows for the test
    df = spark.createDataFrame([(" Ann ", " A@X.TEST ", "n/a", "1"), ("Bob", "bad", "+91 98765 43210", "yes")],
                               "name string, email string, phone string, flag string")
    plan = [
        Step("trim", "name"),
        Step("sanitize_email", "email"),
        Step("placeholder_to_null", "phone"),
        Step("normalize_phone", "phone"),
        Step("standardize_boolean", "flag"),
        Step("enforce_domain", "name", {"values": ["ann", "bob"], "never_drop": True}),
    ]
    out = [tuple(r) for r in cleaning.apply_steps(df, plan).collect()]
    assert out == [("ann", "a@x.test", None, 1), ("bob", None, "9876543210", 1)]
