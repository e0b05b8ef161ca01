"""Running totals, rank correlations and compared distributions against plain calculations."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sieve.operators import ranks

NAN = float("nan")


def test_running_totals_over_ranges(spark):
    values = [(g, x, x % 7) for g in "ab" for x in range(2000)]
    found = ranks.running_totals(spark.createDataFrame(values, "g string, x int, n bigint"), "g", ["x"], ["n"]).collect()
    assert len(found) == 4000
    total = {x: sum(i % 7 for i in range(x + 1)) for x in range(2000)}
    assert all(r.upto_n == total[r.x] for r in found)


def test_rank_correlations_equal_plain_ones(spark):
    rng = random.Random(3)
    number = lambda: rng.choice([None, NAN, -0.0, 0.0, 1.0, 5.0, rng.gauss(0, 1), rng.gauss(0, 1e6)])
    rows = [(number(), number(), number(), 7.0, None, i if i in (3, 4) else None) for i in range(500)]
    rows = [(a, None if a is None or a != a else a ** 3, *rest) for a, _, *rest in rows]
    names = ["e", "b", "c", "constant", "empty", "two"]
    found = ranks.rank_correlations(spark.createDataFrame(rows, "e double, b double, c double, constant double, empty double, two int"), names)
    frame = pd.DataFrame(rows, columns=names, dtype=float)
    result = {(r.col_a, r.col_b): (r.n, r.rho) for r in found.collect()}
    assert set(result) == set(combinations(sorted(names), 2))
    for (a, b), (n, rho) in result.items():
        both = frame[[a, b]].dropna()
        assert n == len(both)
        r = both[a].rank().corr(both[b].rank()) if both[a].nunique() > 1 and both[b].nunique() > 1 else None
        assert rho is None if r is None else math.isclose(rho, r, abs_tol=1e-9)
    assert result["b", "e"][1] == pytest.approx(1)


def test_rank_correlations_of_no_rows(spark):
    assert [tuple(r) for r in ranks.rank_correlations(spark.createDataFrame([], "a int, b double"), ["a", "b"]).collect()] == [("a", "b", 0, None)]


def largest_gap(a: list, b: list) -> float | None:
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    return max(abs(share(a, v) - share(b, v)) for v in {*a, *b}) if a and b else None


def test_compared_distributions_equal_plain_ones(spark):
    rng = random.Random(4)
    rows = [(
        i % 3 == 0 if i % 50 else None, rng.choice([None, 1, 2, 3 + i % 3]), rng.choice([NAN, None, rng.gauss(i % 3, 1)]),
        rng.choice(["é", "z", "Z", "\U0001f600", "￿", ""]), bool(i % 2), "x" if i % 3 else None,
    ) for i in range(400)]
    df = spark.createDataFrame(rows, "late boolean, k bigint, x double, t string, f boolean, one_side string")
    found = {r.column_name: r for r in ranks.compare_distributions(df, F.col("late")).collect()}
    assert set(found) == set(df.columns)
    for i, name in enumerate(df.columns):
        sides = [[row[i] for row in rows if row[0] is side] for side in (False, True)]
        known = [[v for v in side if v is not None and v == v] for side in sides]
        for side, values, missing in zip(sides, known, (found[name].missing_a, found[name].missing_b)):
            assert missing == pytest.approx(1 - len(values) / len(side))
        assert found[name].distance == (None if largest_gap(*known) is None else pytest.approx(largest_gap(*known)))


def test_compared_distributions_of_no_rows(spark):
    df = spark.createDataFrame([], "late boolean, k int")
    assert sorted(map(tuple, ranks.compare_distributions(df, F.col("late")).collect())) == [("k", None, None, None), ("late", None, None, None)]
