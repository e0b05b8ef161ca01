"""Checks of columns return one row for each column of a table without rows."""

from __future__ import annotations

import pytest

from sieve.operators import checks, profile


@pytest.mark.parametrize("operator, columns, figures", [
    (profile.column_profile, "abc", {"row_count": 0, "null_count": 0, "null_fraction": None, "distinct_count": 0}),
    (profile.numeric_profile, "bc", {"n": 0, "mean": None, "median": None, "p5": None, "zeros": 0}),
    (profile.duplicate_value_rows, "abc", {"duplicate_value_rows": 0}),
    (profile.type_hints, "a", {}),
    (checks.text_hygiene, "a", {"html": 0, "control": 0}),
    (checks.placeholder_and_sentinels, "abc", {"placeholders": 0, "sentinels": 0}),
    (checks.sensitive_columns, "a", {"match_rate": None, "sensitive": False}),
])
def test_one_row_for_each_column(spark, operator, columns, figures):
    rows = [r.asDict() for r in operator(spark.createDataFrame([], "a string, b double, c bigint"), "t").collect()]
    assert sorted(r["column_name"] for r in rows) == list(columns)
    assert all({k: r[k] for k in figures} == figures for r in rows)
