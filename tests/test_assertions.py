"""Assertions written as text, and the rows that violate rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sieve.functions.assertions import Refused, as_condition
from sieve.plans import rules

NAN = float("nan")
ROWS = [(1, "Ab", 1.5, True), (2, " x ", NAN, False), (3, None, None, None), (4, "é1", -2.0, True), (5, "", 0.0, False), (None, "a@b.", 3.0, None)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "k bigint, t string, x double, f boolean").withColumn("n", F.monotonically_increasing_id())


@pytest.mark.parametrize("text, expected", [
    ("t.str.contains('@')", [False, False, None, False, False, True]),
    ("t.str.match('[a-z]')", [False, False, None, False, False, True]),
    ("not t.str.endswith('.') and t.str.startswith('A')", [True, False, None, False, False, False]),
    ("t.str.strip().str.len() == 1", [False, True, None, False, False, False]),
    ("t.str.isalpha() or t.str.strip().str.isspace()", [True, False, None, False, False, False]),
    ("x * 2 + 1 >= 1 / 2", [True, None, None, False, True, True]),
    ("k / x > 0", [True, None, None, False, None, None]),
    ("0 <= x < 3", [True, None, None, False, True, False]),
    ("x.isnull() or k.notna()", [True, True, True, True, True, False]),
    ("k.isin([1, 4, -1])", [True, False, False, True, False, None]),
    ("f", [True, False, None, True, False, None]),
    ("f or x == -2", [True, None, None, True, False, None]),
    ("x != None", [None] * 6),
])
def test_allowed_forms(table, text, expected):
    # numbers that follow from the order of rows: one row for each of ROWS
    assert [r.holds for r in table.orderBy("n").select(as_condition(text, table).alias("holds")).collect()] == expected


@pytest.mark.parametrize("text", [
    "t.apply(print)", "__import__('os').getcwd()", "missing > 1", "t > 1", "x", "t.str.contains('(')", "x +", "", "t.str.len", "f & f", "k ** 2 > 1",
    "t.str.contains(t)", "t.str.contains('a', case=False)", "k in [1]", "(lambda: True)()", "k.isin(['a'])", "x.str.len() > 1", "[x for x in t]", "t.__class__",
])
def test_all_else_is_refused(table, text):
    with pytest.raises(Refused):
        as_condition(text, table)


def test_checks_of_landing_tables(spark, small, out_dir):
    found = {r.assertion_no: (r.status, r.violations) for r in rules.text_assertion_checks(spark, small, out_dir=out_dir).collect()}
    assert found[6] == ("refused", None) and [found[i][0] for i in range(1, 6)] == ["checked"] * 5
    headers = spark.read.parquet(f"{small}/order_headers.parquet")
    assert found[4][1] == headers.where("refund_amount IS NOT NULL AND discount_amount IS NOT NULL").count() > 0
    failed = spark.read.parquet(f"{out_dir}/failed_rows/contacts")
    assert failed.where("assertion_no = 1").count() == found[1][1]


def test_as_many_violating_rows_as_violations(spark, small):
    rows = rules.rule_violation_rows(spark, small).collect()
    counts = {r.rule_id: r.violations for r in rules.rule_value_checks(spark, small).collect() if r.violations}
    assert counts and counts == {i: sum(r.rule_id == i for r in rows) for i in {r.rule_id for r in rows}}
    first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    order = [(r.rule_id, first(r.row_key), first(r.text_value), first(r.number_value)) for r in rows]
    assert order == sorted(order)
