"""Checks whose cost has to follow the number of rows, on rows made up for these tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from sieve.functions.text import WS, strip
from sieve.operators import checks, cleaning, drift


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_profile_counts_values_without_repeating_wide_rows(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, None, float("nan")), (2, "b", 4.0), (2, "c", None), (None, "d", 1.0)]
    df = spark.createDataFrame(rows, "day int, name string, amount double")
    profile = drift.daily_profile(df, F.col("day"), ["name", "amount"], ["amount"])
    found = {(r.batch_date, r.column_name): (r.rows, r.nulls, r.distinct, r["mean"]) for r in profile.collect()}
    assert found == {
        (1, "name"): (3, 1, 1, None), (1, "amount"): (3, 0, 2, 0.0), (2, "name"): (2, 0, 2, None),
        (2, "amount"): (2, 1, 1, 4.0), (None, "name"): (1, 0, 1, None), (None, "amount"): (1, 0, 1, 1.0),
    }
    assert "Expand" not in plan(profile)


def test_daily_profile_counts_one_column_at_a_time(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "a", 3), (2, None, 3)], "day int, name string, amount int")
    profile = drift.daily_profile(df, F.col("day"), ["name", "amount"], [])
    assert sorted((r.batch_date, r.column_name, r.rows, r.nulls, r.distinct) for r in profile.collect()) == [
        (1, "amount", 2, 0, 2), (1, "name", 2, 0, 1), (2, "amount", 1, 0, 1), (2, "name", 1, 1, 0)]
    assert "Generate" not in plan(profile)  # rows are not turned into one row for each column


def test_long_texts_are_searched_in_linear_time(spark):
    df = spark.createDataFrame([("a" * 400_000,), ("write to b@made-up.example",), (None,)], "note string")
    began = time.monotonic()
    hits = {r.kind: r.hits for r in checks.free_text_pii(df, "notes", "note").collect()}
    assert hits == {"email": 1, "phone": 0, "aadhaar": 0, "pan": 0}
    assert time.monotonic() - began < 20


def test_orphan_modes_share_one_join(spark):
    child = spark.createDataFrame([(1, "a"), (2, "x"), (3, None)], "line int, key string")
    modes = cleaning.referential_modes(child, spark.createDataFrame([("a",)], "key string"), "key")
    assert {m: sorted(map(tuple, df.select("line", "is_orphan").collect())) for m, df in modes.items()}["flag"] == [(1, False), (2, True), (3, False)]
    assert not any("Join" in plan(df) for df in modes.values())


def test_strip_removes_all_white_space_characters(spark):
    texts = spark.createDataFrame([(chr(i) + "a b" + chr(i) * 2,) for i in range(1, 0xD800)], "t string")
    differ = texts.where(strip("t") != F.regexp_replace("t", rf"(?U)^{WS}+|{WS}+$", ""))
    assert differ.count() == 0
