"""Rule predicates, suggested rules and version diffs."""

from __future__ import annotations

from sieve.operators.drift import version_diff
from sieve.plans import rules


def count(df, rule):
    return df.where(rules.rule_predicate(df, rule)).count()


def test_rule_predicates(spark):
    df = spark.createDataFrame([
        (" Shipped ", "120", "SO1", None, None, 5.0, 3.0, "2024-01-05", "2024-01-03"),
        ("lost", "1,500", "XX", "a@b.c", None, None, None, "2024-01-01", "2024-01-02"),
        (None, "abc", " SO2", None, "99", 1.0, None, None, "2024-01-01"),
    ], "status string, amount string, order_id string, email string, phone string, refund double, discount double, placed string, shipped string")
    assert count(df, {"column_name": "status", "rule_type": "one_of", "params": {"values": ["shipped", "pending"]}}) == 1
    assert count(df, {"column_name": "amount", "rule_type": "range", "params": {"min": 0, "max": 1000}}) == 1
    assert count(df, {"column_name": "order_id", "rule_type": "regex", "params": {"pattern": "SO[0-9]"}}) == 1
    assert count(df, {"column_name": "email", "rule_type": "not_null", "params": {}}) == 2
    assert count(df, {"column_name": "email", "rule_type": "at_least_one", "params": {"columns": ["email", "phone"]}}) == 1
    assert count(df, {"column_name": "refund", "rule_type": "mutual_exclusion", "params": {"columns": ["refund", "discount"]}}) == 1
    assert count(df, {"column_name": "shipped", "rule_type": "date_order", "params": {"before": "placed"}}) == 1
    assert count(df, {"column_name": "refund", "rule_type": "formula", "params": {"expr": "refund < 4"}}) == 1
    assert count(df, {"column_name": "amount", "rule_type": "non_negative", "params": {}}) == 0


def test_missing_and_undefined_numbers(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (99.0,)], "qty double")
    assert count(df, {"column_name": "qty", "rule_type": "range", "params": {"min": 0, "max": 10}}) == 1
    assert count(df, {"column_name": "qty", "rule_type": "formula", "params": {"expr": "qty < 10"}}) == 2
    assert count(df, {"column_name": "qty", "rule_type": "assertion", "params": {"expr": "qty < 10"}}) == 3


def test_suggested_rules_hold_in_nearly_all_rows(spark):
    rows = [(f"SO{i}", f"2025-01-{i % 20 + 1:02d}", f"2025-02-{i % 20 + 1:02d}", float(i), -1.0 if i % 2 else 1.0, None) for i in range(40)]
    rows[0] = ("SO0", "2025-03-01", "2025-02-01", -5.0, 1.0, None)  # one row breaks both rules
    df = spark.createDataFrame(rows, "order_id string, ordered string, shipped string, qty double, balance double, empty double")
    got = {(r["rule_type"], r["column_name"], r["params"].get("before")) for r in rules.suggest_rules(df, "t")}
    assert got == {("date_order", "shipped", "ordered"), ("non_negative", "qty", None)}


def test_version_diff(spark):
    a = spark.createDataFrame([(1, "x", "low"), (2, "y", "low"), (3, "z", None)], "rule_id int, rule_type string, severity string")
    b = spark.createDataFrame([(1, "x", "high"), (3, "z", None), (4, "w", "low")], "rule_id int, rule_type string, severity string")
    got = sorted((r.rule_id, r.change, r.changed_fields) for r in version_diff(a, b, "rule_id", ["rule_type", "severity"]).collect())
    assert got == [(1, "changed", ["severity"]), (2, "removed", []), (4, "added", [])]
