"""Corpus operators against plain versions of the same rules, on small built texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sieve.llm import components, exact_copies, licenses, mixing, near_copies, outliers, passages, pieces, shards, token_files, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, score string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def split(text):
    return [w for w in SPACE.split(text or "") if w]


def odd_texts():
    """Made-up rows: null, empty, white space, non-ASCII space, ties, copies, a long text."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "ε", "zeta#", "eta.", "$$$", "theta iota", "\x1ckappa"]
    texts = [None, "", " \t\n", "a", "a b", "a\tb ", "A b", "ab", "one two three", "one two three one two three", "x\ny\nx\n\n x\nx"]
    texts += [" ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(rng.randrange(1, 260))) for _ in range(40)]
    passage = " ".join(f"p{i}" for i in range(70))
    texts += [texts[12] + " " + passage, passage + "\n" + texts[13], passage, passage + " tail", texts[20], texts[20] + " ", texts[21].replace(" ", "  ")]
    texts += [" ".join(str(rng.randrange(50)) for _ in range(30_000))]
    return texts


@pytest.fixture(scope="module")
def rows():
    langs, sources = ["en", "de", None], ["a", "b", "c", None]
    return [(i * 3 % 1000, t, langs[i % 3], sources[i % 4], 1, "clash", "clash", "clash") for i, t in enumerate(odd_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], COLUMNS)
    model = toxicity.train(toxicity.labelled_texts(none, spark.createDataFrame([], "doc_id long, toxic int")))
    results = [
        toxicity.with_toxicity(none, model), outliers.judge_texts(none), licenses.scan_licenses(none), mixing.mix(none), exact_copies.label_copies(none),
        exact_copies.drop_copies(none), near_copies.drop_near_copies(none), passages.cut_repeated_passages(none), pieces.encode_and_decode(none, model_file()),
        token_files.token_file_digests(token_files.write_token_files(none, tokenizer_file())), shards.number_within(none.withColumn("shard", F.lit(1)), "shard", ["doc_id"]),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_rows_without_ids_are_kept_apart(spark):
    """Null ids and wholly repeated rows."""
    texts = ["same text here", "same text here", "another text there", None]
    none = spark.createDataFrame([(None, t, None, None, 1, "", "", "") for t in texts] + [(7, "same text here", None, None, 1, "", "", "")] * 2, COLUMNS)
    labelled = exact_copies.label_copies(none).collect()
    assert len(labelled) == 6 and sum(r["kept"] for r in labelled) == 3
    assert {r["keep_id"] for r in labelled if r["group_size"] == 4} == {7}
    assert sorted(r["text"] or "" for r in exact_copies.drop_copies(none).collect()) == ["", "another text there", "same text here"]
    assert sorted(r["text"] or "" for r in near_copies.drop_near_copies(none).collect()) == ["", "another text there", "same text here"]
    assert passages.cut_repeated_passages(none).count() == 6
    assert licenses.scan_licenses(none).count() == outliers.judge_texts(none).count() == 6
    files = token_files.write_token_files(none, tokenizer_file())
    assert token_files.token_file_digests(files).where("doc_id is null").count() == 4
    assert mixing.mix(none).count() == 6  # a single source is taken once


# Exact copies


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), doc_id))
    found = by_id(exact_copies.label_copies(docs))
    assert len(found) == len(rows)
    for content, members in groups.items():
        for _, doc_id in members:
            r = found[doc_id]
            keep = min(members)[1]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(members), doc_id == keep)
            assert r["text_sha256"] == hashlib.sha256(content.encode()).hexdigest()
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {min(m)[1] for m in groups.values()}


# Near copies


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = split(words)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_near_copies(spark, docs, rows):
    found = by_id(near_copies.near_copy_groups(docs))
    prints = [plain_fingerprint(r[1]) for r in rows]
    assert [found[r[0]]["fingerprint"] % 2**64 for r in rows] == prints
    roots = plain_components(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2])
    least = defaultdict(lambda: 10**9)
    for r, root in zip(rows, roots):
        least[root] = min(least[root], r[0])
    assert [found[r[0]]["component_id"] for r in rows] == [least[x] for x in roots]


@pytest.mark.parametrize("block", [8192, 7])
def test_links_connect_all_fingerprints_within_the_radius(spark, block):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(150)] + [0, 2**64 - 1, 1, 2**63]
    for _ in range(500):
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = sorted(set(values), key=lambda x: x - 2**64 if x >= 2**63 else x)
    signed = [x - 2**64 if x >= 2**63 else x for x in values]
    links = near_copies.near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 2, block)
    assert links.count() < 10 * len(values)
    place = {x: i for i, x in enumerate(signed)}
    assert all((values[place[r["a"]]] ^ values[place[r["b"]]]).bit_count() <= 2 for r in links.collect())
    expected = plain_components(len(values), [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2])
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert [roots.get(x, x) for x in signed] == [signed[i] for i in expected]


def test_long_chains_form_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (1001, 1001)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.connected_components(chain).collect()}
    assert roots == {**{i: 0 for i in range(1, 300)}, 1001: 1000}


# Repeated passages


@pytest.mark.parametrize("window,width_bits", [(50, 20), (5, 18)])
def test_repeated_passages(docs, rows, window, width_bits):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = split(text)
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), doc_id)
    found = by_id(passages.cut_repeated_passages(docs, window, width_bits))
    removed = 0
    for doc_id, text, *_ in rows:
        words = split(text)
        cut = {j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < doc_id for j in range(i, i + window)}
        kept = " ".join(w for i, w in enumerate(words) if i not in cut)
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"], found[doc_id]["kept_text"]) == (len(words), len(cut), kept)
        removed += len(cut)
    assert removed > 200


# Quality


def plain_statistics(text):
    words, text = split(text), text or ""
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        lines += bool(split(line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), sum(c in outliers.SYMBOLS for c in text), lines, len(repeated)


def test_text_statistics(docs, rows):
    found = by_id(outliers.judge_texts(docs))
    for doc_id, text, *_ in rows:
        r, expected = found[doc_id], plain_statistics(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r["base_failed"] and r["kept"])


def test_outliers_do_not_hide_each_other(spark):
    """A fifth of all texts full of symbols would widen a plain covariance until they fit in."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9)))
    texts = [(i, " ".join(word() + ("###" if i % 5 == 0 else "") for _ in range(rng.randrange(60, 200))), "en", "a") for i in range(300)]
    judged = outliers.judge_texts(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {i for i in range(0, 300, 5)}


def test_distances_are_mahalanobis(spark):
    rng = np.random.default_rng(1)
    values = rng.multivariate_normal([1, 2, 3, 4], np.eye(4) + 0.5, 400)
    frame = spark.createDataFrame([("g", *map(float, v)) for v in values], "g string, " + ", ".join(f"{x} double" for x in outliers.VECTOR))
    state = outliers._factor(outliers._moments(frame, ["g"]))
    got = sorted(r[0] for r in outliers._match(frame, state, ["g"]).select(outliers._distance()).collect())
    cov = np.cov(values.T, bias=True)
    cov[np.diag_indices(4)] = cov.diagonal() * outliers._CONSISTENCY + [f**2 for _, f in outliers.VECTOR.values()]
    off = values - values.mean(axis=0)
    assert np.allclose(got, sorted(np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off)))


# Licenses


def test_license_phrases_and_suppression(spark):
    texts = {
        1: "Released UNDER the MIT-License, (c) 2020. Under the mit license!",
        2: "Licensed under the Apache License, Version 2.0. CC BY-NC 4.0",
        3: "no notice at all: smit licenses",
        4: None,
        5: "SPDX-License-Identifier: GPL-2.0-or-later",
        6: "éunder the mit license under the mit licenseé",
    }
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    places = {i: [(x["label"], x["start"]) for x in r["phrases"]] for i, r in found.items()}
    assert places == {1: [("mit", 1), ("mit", 7)], 2: [("apache-2", 3), ("cc-by-nc", 8)], 3: [], 4: [], 5: [], 6: []}
    labels = {i: [x["label"] for x in r["detections"]] for i, r in found.items()}
    assert labels[1] == ["mit", "mit"] and labels[5] == ["gpl-2"] and labels[3] == labels[4] == []
    assert found[2]["n_words"] == 13


def examples(parsed):
    """Texts that match a pattern: each of its choices, with and without what is optional."""
    found = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "IN":
            more = [chr(v[0] if isinstance(v, tuple) else v) for _, v in value]
        elif kind == "MAX_REPEAT":
            more = ["", *examples(value[2])]
        elif kind == "SUBPATTERN":
            more = examples(value[3])
        elif kind == "BRANCH":
            more = [x for choice in value[1] for x in examples(choice)]
        else:
            more = [""]
        found = [x + y for x in found for y in more]
    return found


def test_keywords_never_hide_a_match():
    rules = [(keyword, rule) for keyword, found in licenses.signatures().items() for rule in found]
    assert len(rules) > 200
    for keyword, rule in rules:
        for text in examples(re._parser.parse(rule.pattern.pattern)):
            text = text.encode("latin-1")
            assert rule.pattern.fullmatch(text) and keyword in text.split(), (rule.label, text)


def test_suppression_against_plain_version():
    rng = random.Random(4)
    for _ in range(300):
        found = {licenses.Detection("x", rng.randrange(1, 4), s := rng.randrange(20), s + rng.randrange(1, 8)) for _ in range(12)}
        kept = licenses._outermost(found)
        inside = lambda a, b: a != b and b.start <= a.start and a.end <= b.end and b.priority >= a.priority
        assert set(kept) == {a for a in found if not any(inside(a, b) for b in found)}


# Shards


def test_shards_move_records_only_into_the_new_one(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    weights = [1.0, 2.0, 1.0, 4.0]
    dealt = rows.select("doc_id", shards.rendezvous_shard(F.col("doc_id"), weights).alias("shard"), shards.rendezvous_shard(F.col("doc_id"), [*weights, 2.0]).alias("grown"))
    counts = Counter()
    numbered = shards.number_within(dealt, "shard", ["doc_id"]).collect()
    for r in numbered:
        assert r["grown"] in (r["shard"], 4)
        counts[r["shard"]] += 1
    assert all(abs(counts[i] / 20_000 - w / 8) < 0.02 for i, w in enumerate(weights))
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in numbered if r["shard"] == shard) == list(range(n))


# Mixing


def plain_targets(sizes, weights, cap):
    left, free, targets = sum(sizes), set(range(len(sizes))), {}
    while free:
        share = left / sum(weights[i] for i in free)
        over = [i for i in free if share * weights[i] >= cap * sizes[i]]
        if not over:
            return targets | {i: share * weights[i] for i in free}
        for i in over:
            targets[i] = cap * sizes[i]
            left -= targets[i]
            free.discard(i)
    return targets


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(["w"] * int(rng.lognormvariate(3, 1))), rng.choice(["a"] * 30 + ["b", "c", "D", "é", None])) for i in range(3000)]
    sized = mixing.measured(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    taken = mixing.with_copies(sized, mixing.mixing_plan(sized)).collect()
    sizes, got, targets, longest = Counter(), Counter(), {}, Counter()
    for r in taken:
        sizes[r["source"]] += r["_size"]
        got[r["source"]] += r["_size"] * r["_copies"]
        targets[r["source"]] = r["_target"]
        longest[r["source"]] = max(longest[r["source"]], r["_size"])
        assert 0 <= r["_copies"] <= 3
    order = ["D", "a", "b", "c", "é", None]
    expected = plain_targets([sizes[s] for s in order], [1, 2, 3, 1, 2, 3], 3)
    for i, source in enumerate(order):
        assert targets[source] == pytest.approx(expected[i])
        assert abs(got[source] - targets[source]) <= longest[source] / 2 + 1
    again = mixing.with_copies(sized.repartition(7), mixing.mixing_plan(sized.repartition(3))).collect()
    assert {r["doc_id"]: r["_copies"] for r in again} == {r["doc_id"]: r["_copies"] for r in taken}


def test_mixed_rows_keep_their_columns(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 3 * docs.count()


# Tokens


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("ids", [[5], [0], [7] * 1000, [0, 2**32 - 1], list(range(1024)), [*range(900), 10**6, 2**31]])
def test_blocks_round_trip(ids):
    assert token_files.unpack_block(token_files.pack_block(np.array(ids, np.uint32))).tolist() == ids


def test_token_files_hold_all_documents_in_order(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    found, start = by_id(token_files.token_file_digests(token_files.write_token_files(docs, tokenizer_file()))), 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        r = found[doc_id]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_equal_the_library(docs, rows):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file())
    found = by_id(pieces.encode_and_decode(docs, model_file()))
    for doc_id, text, *_ in rows:
        ids = model.encode(text or "")
        assert (found[doc_id]["ids"], found[doc_id]["decoded"]) == (ids, model.decode(ids))


def test_pieces_of_odd_characters():
    import sentencepiece

    model, coder, rng = sentencepiece.SentencePieceProcessor(model_file=model_file()), pieces.PieceCoder(model_file()), random.Random(6)
    parts = ["a", " ", "  ", "the", "ing", "é", "中", "\n", "\t", "▁", "𝒳", "0", "</s>", "ﬁ", "́", "\x00", "--", "____", "return", "<0x41>"]
    for text in [" " * n + end for n in range(40) for end in ("", "x", "中")] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]:
        ids = model.encode(text)
        assert coder.encode(text) == ids and coder.decode(ids) == model.decode(ids), repr(text)


def test_near_copies_with_one_id_for_several_texts(spark):
    """Texts made up for the test: each unrelated text stays, whatever its id."""
    a, b, c = (" ".join(f"{x}{i * i}" for i in range(60)) for x in ("red", "green", "blue"))
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, b), (2, c), (3, a), (None, c)], "doc_id long, text string")
    kept = near_copies.drop_near_copies(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, a), (1, b), (2, c)])


# Toxicity


def test_toxicity_of_unseen_texts(spark):
    """Made-up insults with changing endings among made-up prose."""
    rng = random.Random(9)
    syllables = ["an", "to", "re", "li", "mo", "sa", "ne", "ku"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 4)))
    text = lambda toxic: " ".join("zorgf" + rng.choice(syllables) if toxic and rng.random() < 0.04 else word() for _ in range(150))
    docs = spark.createDataFrame([(i, text(i % 7 == 0)) for i in range(900)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(900)] + [(3, None), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    scored = toxicity.with_toxicity(docs.union(spark.createDataFrame([(901, None), (902, "")], docs.schema)), model).where(~toxicity.in_training_folds() | F.col("doc_id").isin(901, 902))
    for r in scored.collect():
        assert 0 <= r["score"] <= 1 and (r["score"] >= 0.3) == (r["doc_id"] % 7 == 0 and r["doc_id"] < 900 and "zorgf" in r["text"])


def test_toxic_texts_are_found_in_each_language(spark, data_dir):
    """Texts that the model has not seen, at the score from which documents count as toxic."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    unseen = docs.where(~toxicity.in_training_folds()).join(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    scored = toxicity.with_toxicity(unseen, toxicity.train(toxicity.labelled_texts(docs, labels))).select("lang", "toxic", "score").toPandas()
    f1 = lambda x: 2 * ((x.score >= toxicity.TOXIC_FROM) & (x.toxic == 1)).sum() / ((x.score >= toxicity.TOXIC_FROM).sum() + x.toxic.sum())
    assert f1(scored) > 0.9
    by_language = {lang: f1(x) for lang, x in scored.groupby("lang")}
    assert set(by_language) == {"en", "fr", "de", "es"} and min(by_language.values()) > 0.65, by_language


def test_model_is_a_probability_ratio():
    """With one history, both classes' probabilities must add up to one."""
    counts = np.array([5, 3, 0, 1])
    backoff = np.array([0.4, 0.3, 0.2, 0.1])
    assert toxicity._smoothed(counts, np.zeros(4, int), backoff).sum() == pytest.approx(1)


def test_words_have_the_ids_that_whole_texts_give_them():
    import pyarrow as pa

    # Made up for the test: case, accents, special tokens, control characters and white space of several kinds.
    texts = ["", None, " \n", "A É <|endoftext|> <|ENDOFTEXT|> é Éx", "İstanbul ΣΑΣ ß ÷a× Ÿ", "Don't.'S 12,5 ½ [X]_^`{|}~", "a\x85b　c \x1cD\x1f x\x00Y", "K Å ﬁ", *map(chr, range(1, 0x250))]
    encoder = token_files._Ids(tokenizer_file())
    ids, counts = encoder.of(pa.array(texts, pa.string()))
    expected = [x.ids for x in encoder.tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
