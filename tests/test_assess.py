"""The assessment covers every landing table."""

from __future__ import annotations

import json

import pytest

from sieve.operators import checks, distribution, profile
from sieve.plans.assess import assess_landing_tables
from sieve.sources.landing import LANDING_TABLES, read_table


@pytest.fixture(scope="module")
def issues(spark, small):
    return assess_landing_tables(spark, small).toPandas()


def _count(issues, dataset: str, column: str, issue_type: str) -> int:
    found = issues[(issues.dataset == dataset) & (issues.column_name == column) & (issues.issue_type == issue_type)]
    return int(found["count"].sum())


def test_every_table_has_issues_and_a_score(issues):
    assert set(issues.dataset) == set(LANDING_TABLES)
    assert issues.dataset_score.between(0, 100).all()


def test_contact_changes_are_checked(spark, small, issues):
    changes, contacts = (read_table(spark, small, t).toPandas() for t in ("contact_changes", "contacts"))
    op = changes.op.fillna("").str.strip().str.upper()
    assert _count(issues, "contact_changes", "op", "unknown_operation") == (~op.isin(["I", "U", "D", "UPDATE"])).sum()
    known = set(contacts.contact_id.dropna()) | set(changes.contact_id[op == "I"].dropna())
    orphans = (changes.contact_id.notna() & ~changes.contact_id.isin(known)).sum()
    found = issues[(issues.dataset == "contact_changes") & (issues.issue_type == "orphan")]
    assert found["count"].sum() == orphans


def test_shares_come_with_their_rows(spark, issues):
    shares = issues[issues.issue_type.isin(["low_variance", "systematic_placeholder", "mixed_numeric_text"])]
    assert len(shares) and (shares["count"] > 0).all()
    # Made up for the test: a column of numbers and words, and one with a frequent placeholder.
    df = spark.createDataFrame([(str(i) if i % 5 < 3 else "few", "xxx" if i % 4 == 0 else f"x{i}", "same") for i in range(100)], "a string, b string, c string")
    assert [(r["column_name"], r["rows"]) for r in checks.mixed_numeric_text(df, "t").collect()] == [("a", 40)]
    assert [(r["column_name"], r["rows"]) for r in distribution.systematic_placeholders(df, "t").collect()] == [("b", 25)]
    assert [(r["column_name"], r["rows"]) for r in profile.low_variance(df, "t").collect()] == [("c", 100)]
