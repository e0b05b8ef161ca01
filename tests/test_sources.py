"""File readers, JSON flattening, guarded SQL, schema tools and name checks."""

from __future__ import annotations

import json
import os

import pytest

from sieve.operators import checks
from sieve.sources import catalog, files


def test_lenient_jsonl_keeps_every_line(spark, out_dir):
    path = os.path.join(out_dir, "feed.jsonl")
    # made-up feed lines for the test: two objects, one truncated line, one bare number
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "name": "a"}\n{"id": 2, "name": "b"}\n{"id": 3, "na\n42\n')
    got = files.read_jsonl_lenient(spark, path).collect()
    assert len(got) == 4
    assert [r.is_corrupt for r in got] == [False, False, True, True]
    assert json.loads(got[2].record) == {"value": '{"id": 3, "na'}


def test_flatten_first_record_array(spark, out_dir):
    path = os.path.join(out_dir, "doc.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"source": "erp", "batch": 7, "data": {"orders": [{"id": 1, "amt": 2.5}, {"id": 2, "amt": 4.0}]}}, fh)
    flat = files.flatten_json(spark.read.option("multiLine", "true").json(path))
    assert sorted(flat.columns) == ["amt", "id", "meta_batch", "meta_source"]
    assert sorted((r.id, r.amt, r.meta_source) for r in flat.collect()) == [(1, 2.5, "erp"), (2, 4.0, "erp")]


def test_read_folder_by_extension(spark, out_dir):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    df.write.option("header", "true").csv(os.path.join(out_dir, "a.csv"))
    df.write.json(os.path.join(out_dir, "b.jsonl"))
    df.write.parquet(os.path.join(out_dir, "c.parquet"))
    got = {r.dataset: (r.format, r.rows) for r in files.folder_summary(files.read_folder(spark, out_dir)).collect()}
    assert got == {"a.csv": ("csv", 2), "b.jsonl": ("jsonl", 2), "c.parquet": ("parquet", 2)}


@pytest.mark.parametrize("sql", [
    "DROP TABLE t", "SELECT 1; DROP TABLE t", "INSERT INTO t SELECT 1", "CACHE TABLE t", "with x as (select 1) insert into t select 1",
])
def test_guard_rejects_non_queries(spark, sql):
    with pytest.raises(catalog.RejectedQuery):
        catalog.guarded_select(spark, sql, {})


def test_guard_runs_select_with_limit(spark):
    t = spark.range(100).withColumnRenamed("id", "n")
    got = catalog.guarded_select(spark, "SELECT n FROM t WHERE n > 5 -- drop is fine in a comment", {"t": t}, max_rows=7)
    assert got.count() == 7
    assert catalog.guarded_select(spark, "select 'drop' as w", {}).first().w == "drop"


def test_schema_diff_and_conformance(spark):
    a = spark.createDataFrame([], "id bigint, name string, age int")
    b = spark.createDataFrame([], "id bigint, age bigint, city string")
    got = sorted(tuple(r) for r in catalog.schema_diff(spark, a, b).collect())
    assert got == [("age", "type_changed", "int", "bigint"), ("city", "added", None, "string"), ("name", "removed", "string", None)]
    declared = a.schema
    actual = spark.createDataFrame([], "name string, id bigint, extra string")
    status = {r.column_name: r.status for r in catalog.conformance(spark, "t", declared, actual).collect()}
    assert status == {"id": "moved", "name": "moved", "age": "missing", "extra": "extra"}


def test_name_tokens(spark):
    # made-up names for the test
    names = ["ASHA RAO", "Ravi Iyer", "Meera Meera Nair", "Kiran Das", "Zoë Khan", "Arjun Sethi", None]
    got = checks.name_tokens(spark.createDataFrame([(n,) for n in names], "full_name string"), "t", ["full_name"]).first()
    assert (got.n, got.all_caps, got.repeated_token, got.mixed_case_flag) == (6, 1, 1, True)
    assert got.repeated_token_flag is False  # fewer than ten names


@pytest.mark.parametrize("sql", [
    "select * from t, parquet.`{0}`", "select * from `parquet`.`{0}`", "select * from t where n in (select n from parquet.`{0}`)",
    "with x as (select * from parquet.`{0}`) select * from x", "with `parquet, {0}` as (select 1) select * from parquet.`{0}`",
    "select (select max(n) from `PARQUET`.`{0}`)", "select * from other_view",
])
def test_guard_reads_registered_views_only(spark, out_dir, sql):
    spark.range(3).toDF("n").write.parquet(f"{out_dir}/secret")
    spark.range(3).createOrReplaceTempView("other_view")
    with pytest.raises(catalog.RejectedQuery):
        catalog.guarded_select(spark, sql.format(f"{out_dir}/secret"), {"t": spark.range(2).toDF("n")})


def test_guard_allows_views_everywhere(spark):
    sql = "with x as (select n from T where n > 0) select a.n from x a join t b on a.n = b.n where exists (select 1 from x where x.n = b.n)"
    assert [r.n for r in catalog.guarded_select(spark, sql, {"t": spark.range(2).toDF("n")}).collect()] == [1]


def test_unreadable_files_end_the_read(spark, out_dir):
    """The workbook is made up: only its name matters."""
    spark.range(3).write.json(f"{out_dir}/rows.jsonl")
    assert set(files.read_folder(spark, out_dir)) == {"rows.jsonl"}
    with open(f"{out_dir}/book.xlsx", "w") as f:
        f.write("x")
    with pytest.raises(ValueError, match="book.xlsx"):
        files.read_folder(spark, out_dir)
