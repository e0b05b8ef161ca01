"""Profiles and checks against brute-force pandas/numpy versions on small built frames."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sieve.operators import checks, distribution, profile


def frame(spark):
    rows = [
        (1, "a", 1.0), (2, "a", 2.0), (3, "b", None), (4, None, float("nan")), (5, "b", 10.0),
        (6, "c", 3.0), (7, "c", 4.0), (8, "c", 5.0), (9, "A", 6.0), (9, "a", 100.0),
    ]
    return spark.createDataFrame(rows, "k bigint, s string, x double")


def test_column_profile_counts(spark):
    out = {r.column_name: r for r in profile.column_profile(frame(spark), "t").collect()}
    assert out["k"].row_count == 10 and out["k"].distinct_count == 9 and out["k"].candidate_key is False
    assert out["s"].null_count == 1 and out["s"].distinct_count == 4
    assert out["x"].null_count == 1  # NaN is not null
    assert out["x"].data_type == "double" and math.isclose(out["s"].null_fraction, 0.1)


def test_numeric_profile_matches_numpy(spark):
    df = frame(spark)
    got = {r.column_name: r for r in profile.numeric_profile(df, "t", ["x"]).collect()}["x"]
    x = np.array([1.0, 2.0, 10.0, 3.0, 4.0, 5.0, 6.0, 100.0])
    n = len(x)
    assert got.n == n
    assert math.isclose(got.median, float(np.percentile(x, 50)))
    assert math.isclose(got.p5, float(np.percentile(x, 5)))
    assert math.isclose(got.p95, float(np.percentile(x, 95)))
    assert math.isclose(got.std, float(np.std(x, ddof=1)))
    m2, m3, m4 = ((x - x.mean()) ** 2).mean(), ((x - x.mean()) ** 3).mean(), ((x - x.mean()) ** 4).mean()
    assert math.isclose(got.skew, m3 / m2 ** 1.5 * math.sqrt(n * (n - 1)) / (n - 2), rel_tol=1e-9)
    assert math.isclose(got.kurtosis, m4 / m2 ** 2 - 3, rel_tol=1e-9)


def test_duplicate_values_and_top_values(spark):
    df = frame(spark)
    dup = {r.column_name: r.duplicate_value_rows for r in profile.duplicate_value_rows(df, "t").collect()}
    pdf = df.toPandas()
    for c in ["k", "s"]:
        counts = pdf[c].astype(object).where(pdf[c].notna(), "<null>").value_counts()
        assert dup[c] == int(counts[counts > 1].sum())
    top = [(r.rank, r.value, r["count"]) for r in profile.top_values(df, "t", ["s"]).orderBy("rank").collect()]
    assert top == [(1, "a", 3), (2, "c", 3), (3, "b", 2), (4, "A", 1)]


def test_text_hygiene_brute_force(spark):
    # made-up values for the test, with padding, blanks and markup
    values = [" x", "y ", "", "   ", "a  b", "<p>hi</p>", "---", "ok", None, "é"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = checks.text_hygiene(df, "t").collect()[0]
    present = [v for v in values if v is not None]
    assert got.padded == sum(1 for v in present if v != v.strip() and v.strip() != v)
    assert got.blank == sum(1 for v in present if v.strip() == "")
    assert got.empty == 1 and got.double_space == 2 and got.html == 1 and got.non_ascii == 1
    assert got.punct_only == 2  # "---" and "   ": non-empty without letters or digits


def test_iqr_rows_match_pandas(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.normal(100, 10, 200)) + [1000.0, -500.0]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id bigint, v double")
    got = sorted(int(r.row_key) for r in distribution.iqr_outlier_rows(df, "t", {"v": F.col("v")}, F.col("id")).collect())
    s = pd.Series(vals)
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert got == sorted(int(i) for i in s.index[(s < lo) | (s > hi)])


def test_date_validity_counts(spark):
    values = ["2025-02-30", "1800-05-05", "2030-01-01", "junk", "1900-01-01", "0000-00-00", "2024-05-05", None, " "]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = checks.date_validity(df, "t", ["d"]).collect()[0]
    assert (got.non_null, got.unparseable, got.impossible, got.future, got.ancient) == (7, 1, 2, 1, 1)
