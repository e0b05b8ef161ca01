"""Deduplication, repeat flags and slowly changing dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sieve.operators import duplicates


def test_latest_per_key_tie_breaks(spark):
    rows = [("A", 1, 1, "x"), ("a ", 2, 1, "y"), ("A", 2, 2, "z"), ("B", 5, 5, "b"), (None, 9, 9, "n"), ("B", 5, 5, "b")]
    df = spark.createDataFrame(rows, "k string, u int, i int, v string")
    kept = duplicates.latest_per_key(df, F.lower(F.trim("k")), [F.col("u"), F.col("i")])
    assert sorted((r.k, r.v) for r in kept.collect()) == [("A", "z"), ("B", "b")]


def test_flag_repeats_one_unflagged_per_group(spark):
    hot = [(1, "same")] * 500
    rows = hot + [(2, "x"), (2, "x"), (3, None), (3, None), (4, "y")]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    flagged = duplicates.flag_repeats(df, block=7)
    per_group = flagged.groupBy("a", "b").agg(F.count_if(~F.col("_is_duplicate")).alias("kept"), F.count(F.lit(1)).alias("n"))
    got = {(r.a, r.b): (r.kept, r.n) for r in per_group.collect()}
    assert got == {(1, "same"): (1, 500), (2, "x"): (1, 2), (3, None): (1, 2), (4, "y"): (1, 1)}


def test_duplicate_summary(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (None, "z"), (None, "z")]
    got = duplicates.duplicate_summary(spark.createDataFrame(rows, "k int, v string"), "t", "k").collect()[0]
    assert (got.dup_key_rows, got.dup_rows, got.surplus_rows) == (5, 6, 3)


def ts(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day)
