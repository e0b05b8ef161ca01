"""Near-duplicate pairs against brute force; relationships on small built tables."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from sieve.operators import neardup


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_matches_dynamic_programming():
    rng = random.Random(3)
    for _ in range(500):
        a = "".join(rng.choice("ab c|") for _ in range(rng.randint(0, 30)))
        b = "".join(rng.choice("ab c|") for _ in range(rng.randint(0, 30)))
        assert neardup.lcs_length(a, b) == lcs_dp(a, b)


def brute_force_pairs(rows, threshold=0.92):
    texts = {}
    for cid, text in rows:
        if cid is not None:
            texts.setdefault(cid, set()).add(" ".join(sorted(text.split())))
    best = {}
    for (ia, ta), (ib, tb) in itertools.combinations(sorted(texts.items()), 2):
        for sa in ta:
            for sb in tb:
                sim = 2 * lcs_dp(sa, sb) / (len(sa) + len(sb)) if sa or sb else 1.0
                if sim >= threshold:
                    best[(ia, ib)] = max(best.get((ia, ib), 0.0), sim)
    return best


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(11)
    first = ["Asha", "Ravi", "Meera", "Kiran", "Zoë", "Arjun", "Divya", "Farhan", "Gauri", "Hema"]
    last = ["Rao", "Iyer", "Khan", "Patil", "Nair", "Joshi", "Das", "Sethi"]
    cities = ["Pune", "Kochi", "Indore", "Surat", "Nagpur"]
    rows = []
    cid = 1000
    # made-up contacts for the test; some get a near copy under a new id
    for _ in range(120):
        name = f"{rng.choice(first)} {rng.choice(last)}"
        email = f"{name.lower().replace(' ', '.')}{rng.randint(10, 99)}@mail.test"
        phone = "9" + "".join(str(rng.randint(0, 9)) for _ in range(9))
        text = " | ".join([name, email, phone, rng.choice(cities)])
        rows.append((cid, text))
        if rng.random() < 0.3:
            i = rng.randrange(len(text))
            rows.append((cid + 1, text[:i] + text[i + 1:]))  # one character dropped
        if rng.random() < 0.1:
            rows.append((cid + 2, text))  # identical text, other id
        if rng.random() < 0.1:
            rows.append((cid, text))  # the same id twice
        cid += 10
    rows.append((None, "no id | x | y | z"))
    df = spark.createDataFrame(rows, "contact_id bigint, t string")
    got = {(r.id_a, r.id_b): r.similarity for r in neardup.near_duplicate_pairs(df, "contact_id", F.col("t")).collect()}
    expected = brute_force_pairs(rows)
    assert expected, "the built data must contain near duplicates"
    for pair, sim in got.items():
        assert pair in expected and abs(expected[pair] - sim) < 1e-9
    assert len(set(got) & set(expected)) >= 0.9 * len(expected)


def test_only_texts_nearly_alike_become_candidates(spark):
    rng = random.Random(5)
    # made-up contacts for the test: few names and one city and mail domain, so that most texts share many shingles
    texts = set()
    for _ in range(400):
        name = rng.choice(["Asha Rao", "Ravi Iyer", "Meera Khan"])
        phone = "".join(str(rng.randint(0, 9)) for _ in range(24))
        texts.add(" ".join(sorted(f"{name} {name.lower().replace(' ', '.')}@mail.test {phone} Pune".split())))
    near = {t.replace("Pune", "Pune1") for t in sorted(texts)[:40]}
    df = spark.createDataFrame([(t,) for t in sorted(texts | near)], "s string")
    hashed = {r.tid: r.s for r in df.select("s", F.xxhash64("s").alias("tid")).collect()}
    found = [(hashed[r.ta], hashed[r.tb]) for r in neardup.candidate_pairs(df, 0.92, 40, 4).collect()]
    assert len({frozenset(p) for p in found if p[0].replace("Pune1", "Pune") == p[1].replace("Pune1", "Pune")}) == len(near)
    assert len(found) < 800  # of 26,000 pairs with the same name
