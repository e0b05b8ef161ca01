"""Records grouped by shared values, against union-find.  All people here are made up."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from sieve.operators.components import group_by_shared_values
from sieve.plans import persons


def plain_groups(rows: list[tuple]) -> dict[int, int]:
    parent = {r[0]: r[0] for r in rows}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    first: dict[tuple, int] = {}
    for number, *values in rows:
        for column, value in enumerate(values):
            if value is not None:
                a, b = root(first.setdefault((column, value), number)), root(number)
                parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_union_find(spark, seed):
    rng = random.Random(seed)
    some = lambda n: rng.choice([None, str(rng.randrange(n))])
    rows = [(i, some(400), some(300)) for i in range(500)]
    rows += [(1000 + i, f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(300)]  # a long chain
    rows += [(5000 + i, "shared by very many", None) for i in range(2000)]
    rng.shuffle(rows)
    found = group_by_shared_values(spark.createDataFrame(rows, "id long, email string, phone string"), "id", ["email", "phone"])
    assert {r["id"]: r["group_id"] for r in found.collect()} == plain_groups(rows)


def test_no_records_and_no_values(spark):
    assert group_by_shared_values(spark.createDataFrame([], "id long, email string"), "id", ["email"]).collect() == []
    alone = group_by_shared_values(spark.createDataFrame([(2, None), (1, None)], "id long, email string"), "id", ["email"])
    assert sorted(map(tuple, alone.collect())) == [(1, 1), (2, 2)]


def test_fields_come_from_the_latest_contact_that_has_them(spark):
    day = lambda n: datetime(2025, 1, n)
    rows = [(3, "Old Name", "a@x.org", None, "KA", date(2020, 1, 1), day(1)), (1, "", None, "9800000001", None, date(2021, 1, 1), day(5)),
            (2, "New Name", None, "9800000002", None, None, day(3)), (4, "Tied Name", None, None, None, None, day(3)), (9, None, None, None, None, None, None)]
    contacts = spark.createDataFrame(rows, "contact_id long, full_name string, email string, phone string, state_code string, joined_on date, updated_at timestamp")
    person_of = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 1), (9, 9)], "contact_id long, person_id long")
    found = {r.person_id: tuple(r)[1:] for r in persons.merge_persons(contacts, person_of).collect()}
    assert found == {1: (4, "New Name", "a@x.org", "9800000001", "KA", date(2020, 1, 1)), 9: (1, None, None, None, None, None)}


def test_persons_share_no_address_or_number(spark, small, out_dir):
    found = persons.golden_contacts(spark, small, out_dir).cache()
    person_of = spark.read.parquet(f"{out_dir}/person_of_contact")
    assert found.agg({"contact_count": "sum"}).first()[0] == person_of.count() == person_of.select("contact_id").distinct().count()
    for column in ("email", "phone"):
        contacts = spark.read.parquet(f"{out_dir}/contacts_clean").where(f"{column} is not null").join(person_of, "contact_id")
        assert contacts.groupBy(column).agg({"person_id": "max"}).count() == contacts.select(column, "person_id").distinct().count()
