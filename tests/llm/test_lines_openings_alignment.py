"""Shared lines, shared openings and token alignment, against plain versions of each.

All texts, ids and chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sieve.llm import alignment, line_copies, openings, sketch

SPACES = " \t\n\r\x0b\x0c"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- lines ---------------------------------------------------------------------------------------


def plain_lines(docs: list[tuple], shortest: int, documents: int) -> list[tuple]:
    holders = defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    for doc_id, text in docs:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        goes = lambda x: doc_id is not None and len(key(x)) >= shortest and len(holders[key(x)]) >= documents and doc_id != max(holders[key(x)])
        kept = [x for x in lines if not goes(x)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_shared_lines_match_a_plain_version(spark):
    rng = random.Random(3)
    common = [f"{word} line that many of the documents have {i}" for i, word in enumerate(["Näive", "SHOUTED", "plain", "spaced"])]
    docs = [(i, "\n".join(rng.choice([*common, "short", "", f"a line of its own in document {i} number {rng.random()}"]) for _ in range(rng.randrange(12)))) for i in range(300)]
    docs += [(i, f"\t {common[0].lower()}\x0b\r\n{common[1]}") for i in range(300, 2000)]  # one line in most documents
    docs += [(7, common[2]), (7, common[2]), (None, common[0]), (2001, None), (2002, ""), (2003, "x" * 39), (2004, "\n".join([common[3]] * 5000))]
    found = line_copies.drop_common_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == plain_lines(docs, 40, 5)


def test_lines_at_the_edges_of_tasks(spark):
    """Few hashes over many tasks, so that most of them go on in others."""
    docs = [(i, "\n".join(f"line number {i % n} that is shared by some documents" for n in (1, 2, 150))) for i in range(600)]
    before = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        for documents in (1, 4, 5, 301):
            found = line_copies.drop_common_lines(spark.createDataFrame(docs, "doc_id long, text string"), documents=documents)
            assert sorted(map(tuple, found.collect()), key=str) == plain_lines(docs, 40, documents)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before[0])
        spark.conf.set("spark.sql.shuffle.partitions", before[1])


def test_no_documents_give_no_lines(spark):
    assert line_copies.drop_common_lines(spark.createDataFrame([], "doc_id long, text string, keep string, line int")).collect() == []


# --- openings ------------------------------------------------------------------------------------


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, below = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv_id)
            if d:
                below[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv_id)
    out = []
    for node, own in members.items():
        subtree = [x for x in members if x[: len(node)] == node]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in subtree if x)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(below[node]), sum(not below[x] for x in subtree), saved, digest))
    return sorted(out, key=str)


def tree_rows(found) -> list[tuple]:
    return sorted(map(tuple, found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256").collect()), key=str)


@pytest.mark.parametrize("bits", [None, 18])
def test_openings_match_a_plain_tree(spark, monkeypatch, bits):
    if bits:  # a sketch that tells nothing apart: results stay the same
        monkeypatch.setattr(openings, "sketch_of", lambda hashes, bits: np.full((2, (1 << 18) // 8), 255, np.uint8))
    rng = random.Random(5)
    conversations = {-4: [("user", "é")], 8: [], 9: []}
    for c in range(10, 160):
        conversations[c] = [(rng.choice("ua"), rng.choice(["hi", "hello there", "", "ñ"])) for _ in range(rng.randrange(7))]
    for c in range(9000, 13500, 9):  # a large group of equal conversations
        conversations[c] = [("u", "same question"), ("a", "same answer")]
    conversations[20000] = [("u", str(i)) for i in range(3000)]
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 0, "u", "of no conversation"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    if bits is None:
        del conversations[20000]
        turns, ids = turns.where("conv_id is null or conv_id < 20000"), ids.where("conv_id < 20000")
        assert tree_rows(openings.opening_tree(turns, ids)) == plain_tree(conversations)
    else:
        found = openings.opening_tree(turns, ids)
        assert found.count() == 3000 + len(plain_tree({c: x for c, x in conversations.items() if c < 20000}))


def test_openings_of_odd_turns(spark):
    rows = [(1, None, None, None, "x"), (1, 2, "u", "a", "x"), (1, 2, "u", "a", "x"), (2, 0, "", "", "y"), (2, 1, "u", "a", "y")]
    found = openings.opening_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"))
    assert tree_rows(found) == plain_tree({1: [("", ""), ("u", "a"), ("u", "a")], 2: [("", ""), ("u", "a")]})
    assert openings.opening_tree(found.select("conv_id", "depth").limit(0).selectExpr("conv_id", "depth turn", "'' role", "'' text")).collect() == []


def test_sketch_never_estimates_too_low(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-(2**63), 2**63, 50_000)
    values[:20_000] = values[20_000:40_000]
    found = sketch.sketch_of(spark.createDataFrame([(int(x),) for x in values], "h long").repartition(4), 19)
    assert sketch.may_repeat(found, values[:40_000]).all()
    assert sketch.may_repeat(found, values[40_000:]).mean() < 0.1


# --- alignment -----------------------------------------------------------------------------------


def plain_alignment(texts: list[str | None], pair: alignment.TokenizerPair) -> list[tuple]:
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a = whole.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        if b"".join(pair.a_bytes[i] for i in a) != b"".join(pair.b_bytes[i] for i in b):
            a, b = [], []
        ends = lambda ids, table: np.cumsum([len(table[i]) for i in ids]).tolist()
        a_ends, b_ends = ends(a, pair.a_bytes), ends(b, pair.b_bytes)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b_id), n in counts.items():
        best[b_id] = max(best[b_id], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(i, n_a, n_b, len(g), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest(g)) for i, (n_a, n_b, g, links) in enumerate(rows)]


def test_alignment_matches_a_plain_version(spark):
    rng = random.Random(9)
    letters = "aaeinrst  \n.,'ÀéßЖ中😀 \t<|endoftext|>12"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]
    texts += [None, "", " ", "  two  spaces ", "sign ▁ for a space", "<|endoftext|> and </s>", "same words", "same words", "unbelievable " * 3000]
    pair = alignment.TokenizerPair(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' a_ids").repartition(3)
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    found = alignment.with_link_counts(alignment.linked_tokens(docs, *files), *files)
    columns = ["doc_id", "n_a", "n_b", "n_links", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = plain_alignment(texts, pair)
    assert sorted(map(tuple, found.select(*columns).collect())) == expected
    for row in alignment.align_tokens(docs, *files).collect():
        groups, a, b = [], iter(row.a_ids), iter(row.b_ids)
        for n, m in zip(row.a_sizes, row.b_sizes):
            groups.append(",".join(str(next(a)) for _ in range(n)) + "|" + ",".join(str(next(b)) for _ in range(m)))
        assert expected[row.doc_id][-1] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_long_runs_of_white_space_are_encoded(spark):
    pair = alignment.TokenizerPair(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    assert b"".join(pair.a_bytes[i] for i in pair.encode_a("a" + " " * 150_000 + "b")) == b"a" + b" " * 150_000 + b"b"


def test_no_documents_give_no_alignment(spark):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.linked_tokens(empty, *files), *files).collect() == []
