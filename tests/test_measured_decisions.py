"""Decisions taken from measured data, and tables without values or rows."""

from __future__ import annotations

import datetime as dt

import pytest

from sieve.functions.ids import VERHOEFF_P, aadhaar_valid
from sieve.operators import checks, profile, semantics
from sieve.plans import lines, orders
from sieve.sources.catalog import RejectedQuery, check_select
from sieve.sources.sinks import write_table


def test_permutation_table_is_the_second_row_applied_again():
    step = [1, 5, 7, 6, 2, 8, 3, 0, 9, 4]
    row = list(range(10))
    for expected in VERHOEFF_P:
        assert expected == row
        row = [row[step[i]] for i in range(10)]


def test_aadhaar_of_known_numbers(spark):
    """Made-up numbers; 236 with check digit 3 is the textbook example of the scheme."""
    rows = spark.createDataFrame([("2363 ",), (None,), ("123456789012",)], "a string")
    assert [r[0] for r in rows.select(aadhaar_valid("a")).collect()] == [False, None, False]


def test_columns_without_values_do_not_end_a_job(spark):
    empty = spark.createDataFrame([(1, None, None)], "id int, note string, price double")
    assert {r["semantic_type"] for r in semantics.semantic_types(empty, "t").collect()} == {"unknown"}
    profile.type_hints(empty, "t").collect()
    checks.sensitive_columns(empty, "t").collect()


def test_semantic_types_take_the_best_match(spark):
    columns = {
        "mail": ["a@b.c", "d@e.f", "no"], "day": ["2025-01-02", "2025-02-03", "x"], "flag": ["yes", "no", "yes"],
        "text": ["a b c d e f", "g h i j k l m", "n o p q r s"], "kind": ["red", "green", "blue"], "link": ["https://a.b/c"] * 3,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    got = {r["column_name"]: r["semantic_type"] for r in semantics.semantic_types(df, "t").collect()}
    assert got == {"mail": "email", "day": "date", "flag": "boolean_like", "text": "free_text", "kind": "categorical", "link": "url"}


def test_first_run_without_new_rows(spark, out_dir):
    source = spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "k long, at timestamp")
    for _ in range(2):
        assert lines.incremental_load(spark, source, "k", "at", f"{out_dir}/target", f"{out_dir}/control").count() == 0


def test_lost_rows_unbalance_a_load(spark):
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "order_id string")
    balanced = lambda written: {r["balanced"] for r in orders.reconciliation(ids("a", "a", "b", "x"), ids("x"), ids("a", "a", "b"), written).collect()}
    assert balanced(ids("a", "b")) == {True} and balanced(ids("a")) == {False}


@pytest.mark.parametrize("sql", ["select reflect('java.lang.System', 'exit', 0)", "select * from parquet.`/etc`", "select 1; select 2"])
def test_unsafe_selects_are_refused(sql):
    with pytest.raises(RejectedQuery):
        check_select(sql)


def test_harmless_functions_are_allowed():
    assert check_select("select replace(name, 'a', 'b') from t")


def test_formats_that_cannot_hold_a_table_fall_back(spark, out_dir):
    assert write_table(spark.createDataFrame([(1, "a")], "k int, v string"), f"{out_dir}/t", fmt="text") == "parquet"
