"""The sketch-based profile stays within its stated error against exact answers."""

from __future__ import annotations

import numpy as np

from sieve.operators import profile


def test_approximate_profile_error_bounds(spark):
    rng = np.random.default_rng(5)
    values = rng.lognormal(3, 1, 50_000)
    ids = rng.integers(0, 20_000, 50_000)
    df = spark.createDataFrame([(int(i), float(v)) for i, v in zip(ids, values)], "k bigint, v double")
    got = {r.column_name: r for r in profile.approximate_profile(df).collect()}
    exact_distinct = len(set(ids.tolist()))
    assert abs(got["k"].approx_distinct - exact_distinct) <= 0.05 * exact_distinct
    ordered = np.sort(values)
    n = len(ordered)
    for q, name in [(0.05, "approx_p5"), (0.5, "approx_median"), (0.95, "approx_p95")]:
        rank = np.searchsorted(ordered, getattr(got["v"], name))
        assert abs(rank - q * n) <= 0.01 * n
