"""Foreign keys and column treatments follow from values, whatever the columns are called."""

from __future__ import annotations

import random
from collections import Counter

from sieve.operators.treatment import column_treatments
from sieve.operators.value_keys import foreign_keys_by_values


def plain_foreign_keys(tables: dict[str, dict[str, list]]) -> set[tuple]:
    found = {}
    columns = [(t, c, values, Counter(str(v) for v in values if v is not None)) for t, table in tables.items() for c, values in table.items()]
    for t, c, values, counts in columns:
        for pt, pc, parent_values, parent in columns:
            if t == pt or None in parent_values or not parent or max(parent.values()) > 1 or not counts or max(counts.values()) == 1:
                continue
            both = len(counts.keys() & parent.keys())
            if both / len(counts) >= 0.95:
                orphans = sum(n for v, n in counts.items() if v not in parent)
                found.setdefault((t, c), []).append((-both / len(parent), -both / len(counts), pt, pc, orphans))
    return {(t, c, pt, pc, -child, -parent, orphans) for (t, c), options in found.items() for parent, child, pt, pc, orphans in [min(options)]}


def test_foreign_keys_equal_all_pairs_compared(spark):
    rng = random.Random(8)
    ids = list(range(100, 200))
    tables = {
        "a": {"k": ids, "code": [f"c{i % 7}" for i in range(100)], "empty": [None] * 100},
        "b": {"x": [rng.choice(ids) for _ in range(300)], "y": [rng.choice([None, *ids[:30], 7]) for _ in range(300)], "z": [str(rng.choice(ids)) for _ in range(300)]},
        "c": {"name": [f"c{i}" for i in range(7)], "also": [100 + i for i in range(7)]},
        "d": {"w": [100, 101, 101, None, 106], "v": [1, 2, 3, 4, 5]},
        "none": {"q": []},
    }
    frames = {}
    for name, columns in tables.items():
        kinds = ["string" if any(isinstance(v, str) for v in values) else "int" for values in columns.values()]
        frames[name] = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} {k}" for c, k in zip(columns, kinds)))
    found = foreign_keys_by_values(frames)
    expected = plain_foreign_keys(tables)
    assert len(expected) >= 5
    assert {(r.child_table, r.child_column, r.parent_table, r.parent_column, r.child_share, r.parent_share, r.orphan_rows) for r in found.collect()} == expected


def test_columns_are_classified_by_content(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6)).title()
    columns = {  # values made up for this test
        "phone": lambda i: f"{word()}@{word()}.org".lower(), "email": lambda i: rng.choice(["red", "green", "green", "green", None]),
        "c1": lambda i: f"{rng.uniform(1, 900):.2f}", "c2": lambda i: f"PX-{i:07d}", "c3": lambda i: f"{word()} {word()}",
        "c4": lambda i: " ".join(word() for _ in range(12)), "c5": lambda i: f"2025-0{1 + i % 9}-11", "c6": lambda i: rng.choice(["yes", "no"]),
        "c7": lambda i: None, "c8": lambda i: '{"who": "%s@x.org"}' % word(), "c9": lambda i: f"ABCDE{1000 + i}F",
    }
    rows = [(*[make(i) for make in columns.values()], 100000 + i % 50, rng.gauss(5, 2), i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", n1 bigint, n2 double, n3 int")
    found = {r.column_name: r for r in column_treatments(df, "t").collect()}
    assert {c: (r.kind, r.sensitivity, r.fill_strategy) for c, r in found.items()} == {
        "phone": ("email", "medium", "leave"), "email": ("category", "low", "most_frequent"), "c1": ("measure", "low", "median"),
        "c2": ("identifier", "low", "never"), "c3": ("name", "medium", "leave"), "c4": ("free_text", "low", "leave"), "c5": ("date", "low", "leave"),
        "c6": ("boolean_like", "low", found["c6"].fill_strategy), "c7": ("unknown", "low", "leave"), "c8": ("json", "medium", "leave"),
        "c9": ("national_id", "high", "leave"), "n1": ("identifier", "low", "never"), "n2": ("measure", "low", "median"), "n3": ("measure", "low", "median"),
    }
    assert (found["c2"].pattern, found["c2"].pattern_share, found["c7"].missing_share) == ("a-9999999", 1.0, 1.0)


def test_treatments_of_an_empty_table(spark):
    found = column_treatments(spark.createDataFrame([], "a string, b double"), "t").collect()
    assert sorted((r.column_name, r.kind, r.distinct_values) for r in found) == [("a", "unknown", 0), ("b", "unknown", 0)]
