"""Priority columns and sample values."""

from __future__ import annotations

from sieve.operators import profile


def test_priority_order(spark):
    """Distinct and complete columns first, constant and empty ones last."""
    rows = [(i, f"c{i % 5}", "same", None, f"u{i}" if i % 2 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "id int, city string, fixed string, empty string, half string")
    ranked = [r["column_name"] for r in profile.priority_columns(df).orderBy("rank").collect()]
    assert ranked == ["id", "half", "city", "empty", "fixed"]


def test_sample_values_bounded_and_sorted(spark):
    rows = [(i % 30, None if i % 7 == 0 else f"v{i % 25:02d}") for i in range(200)]
    df = spark.createDataFrame(rows, "k int, s string")
    got = {r.column_name: r.samples for r in profile.sample_values(df, ["k", "s"], k=5).collect()}
    assert got["k"] == ["0", "1", "10", "11", "12"]
    assert got["s"] == ["v00", "v01", "v02", "v03", "v04"]
