"""Cleaning by found issues against plain Python, on odd texts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sieve.functions.text import PLACEHOLDERS
from sieve.plans import issue_cleaning
from sieve.sources.landing import LANDING_SCHEMAS, read_table

# Made up for this test: tags within tags, control characters within tags, scripts other than Latin.
ODD_TEXTS = [
    None, "", " ", "plain", "plain", " padded  twice ", "a b", "tab\tline\nend", "\x00", "x\x07y", "<b>bold</b>", "<<b>i>deep", "<\x01b>hidden",
    "<<<b>b>b> N/A </b>", "a < b > c", "<open", "</i", "--", "N/A", "n/a ", "Тест", "测试", "١٢", "!?", "Test", "<b>-</b>", "x</b</b>y", "½",
]
TAG = r"<[a-zA-Z][^>]*>|</[a-zA-Z]+>"


def cleaned(text: str | None) -> tuple[str | None, list[str]]:
    if text is None:
        return None, []
    actions = []
    v = re.sub(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]", "", text)
    while re.search(TAG, v):
        v = re.sub(TAG, "", v)
    if v != text:
        actions.append("regex_replace")
    joined = " ".join(v.split())
    if joined != v:
        actions.append("trim")
    if not any(ch.isalnum() for ch in joined) or joined.lower() in PLACEHOLDERS:
        return None, [*actions, "nullify_punctuation"]
    return joined, actions


def test_cleaning_equals_plain_python(spark, out_dir):
    odd = spark.createDataFrame([(f"S{i}", text, "kg") for i, text in enumerate(ODD_TEXTS)], "sku string, title string, uom string")
    for name in issue_cleaning.TABLES:
        rows = odd if name == "product_feed" else spark.createDataFrame([], "sku string")
        columns = [rows[f.name] if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMAS[name]]
        rows.select(*columns).write.parquet(f"{out_dir}/{name}.parquet")
    found = issue_cleaning.clean_by_found_issues(spark, out_dir, f"{out_dir}/run").collect()

    expected = [cleaned(text) for text in ODD_TEXTS]
    clean = {r.sku: r.title for r in spark.read.parquet(f"{out_dir}/run/clean/product_feed").collect()}
    assert clean == {f"S{i}": value for i, (value, _) in enumerate(expected)}
    changed = [(new, old) for (new, _), old in zip(expected, ODD_TEXTS) if new != old]
    assert [tuple(r) for r in found] == [(
        "product_feed", "title", ["regex_replace", "trim", "nullify_punctuation"], len(changed),
        sum(new is None for new, _ in changed), len({new for new, _ in expected} - {None}),
    )]
    assert spark.read.parquet(f"{out_dir}/run/issues_left").count() == 0


def test_second_run_changes_nothing(spark, small, out_dir):
    assert issue_cleaning.clean_by_found_issues(spark, small, f"{out_dir}/first").count() > 0
    for name in issue_cleaning.TABLES:
        spark.read.parquet(f"{out_dir}/first/clean/{name}").write.parquet(f"{out_dir}/again/{name}.parquet")
        assert read_table(spark, f"{out_dir}/again", name).count() == read_table(spark, small, name).count()
    assert issue_cleaning.clean_by_found_issues(spark, f"{out_dir}/again", f"{out_dir}/second").count() == 0
