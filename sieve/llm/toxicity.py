"""Toxicity of texts by class-conditional Kneser-Ney models.

Two character models, one of toxic and one of ordinary texts, give the likelihood of each word.
Both back off to the same lower orders, which count in how many contexts a sequence occurs in
either class; so a rare expression that neither class knows well says little about either, and
an insult with an unseen ending is still known by its stem.

A toxic text is mostly made of ordinary words.  Its likelihood is therefore that of a mixture, in
which a small share of words comes from the toxic model and the rest from the ordinary one.  The
difference of the two log-likelihoods is normalised by the square root of the number of words,
as the noise of a sum grows, and turned into a score between 0 and 1.

How much evidence a toxic text gives depends on the language and on how many labels there are.  So
the limit is set by labelled texts that the model has not seen: each of three parts of them is
judged by a model of the other two, and the score ``TOXIC_FROM`` is laid where precision and recall
(F1) of all three together are best.

Letters are folded into 31 symbols and a word end, so a model has at most 32^5 entries however
large the corpus is.  All labelled texts are counted.  Null and empty texts get the score of no
evidence; without labels of both classes every text gets it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.session import cut_lineage

#: Texts with at least this score count as toxic.
TOXIC_FROM = 0.3
ORDER = 5
_SYMBOLS = 32
_DISCOUNT = 0.75
_TOXIC_SHARE = 0.005
#: How sharply the score turns with the evidence, and the evidence from which a text counts as
#: toxic where no labels tell.
_SLOPE, _DEFAULT_CUT = 6.0, 0.25
_PARTS = 3
_COUNTS = [f"{label}_{part}" for part in range(_PARTS) for label in ("ordinary", "toxic")]
#: Evidence is counted in steps of this size, up to a highest one.
_STEP, _LAST_STEP = 0.001, 100_000
_WORD = re.compile(r"[^\W\d_]+")
_MOST_WORDS, _LETTERS_AT_ONCE = 200_000, 1 << 20


class Ratios(NamedTuple):
    """How much likelier a symbol is in toxic texts, as logarithms: by counted sequence, and by the
    beginning of those that neither class has.  Sequences and beginnings are sorted."""

    grams: np.ndarray
    counted: np.ndarray
    beginnings: np.ndarray
    unseen: np.ndarray


class Model(NamedTuple):
    """What tells the classes apart, if both have texts, and the evidence from which a text counts as toxic."""

    ratios: Ratios | None
    cut: float = _DEFAULT_CUT


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sequences that end at each letter and at the end of every word, as numbers, and where each
    word begins in them.  Letters a to z are 1 to 26, all others 27 to 31, and a word end is 0."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
    symbols = np.where((letters >= ord("a")) & (letters <= ord("z")), letters - ord("a") + 1, np.where(letters > 0, 27 + letters % 5, 0))
    starts = np.concatenate([[0], np.flatnonzero(letters == 0)[:-1] + 1])
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams[back:] += np.where(place[back:] >= back, symbols[:-back], 0) * _SYMBOLS**back
    return grams, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each gram by part and label, from the rows (text, toxic, part) of a task, in
    several lots."""

    def lot(words: list[Counter]) -> pa.RecordBatch:
        found = []
        for counted in words:
            grams, starts = word_grams(list(counted))
            found.append((grams, np.repeat(np.fromiter(counted.values(), np.int64, len(counted)), np.diff(starts, append=len(grams)))))
        seen = np.unique(np.concatenate([grams for grams, _ in found]))
        columns = [np.bincount(np.searchsorted(seen, grams), n, len(seen)).astype(np.int64) for grams, n in found]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (seen, *columns)], ["gram", *_COUNTS])

    words = [Counter() for _ in _COUNTS]
    for batch in batches:
        for text, toxic, part in zip(*(batch[x].to_pylist() for x in ("text", "toxic", "part"))):
            words[2 * part + toxic].update(_WORD.findall((text or "").lower()))
            if sum(map(len, words)) > _MOST_WORDS:
                yield lot(words)
                words = [Counter() for _ in _COUNTS]
    yield lot(words)


def _smoothed(counts: np.ndarray, history: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each entry; histories without counts leave it to the backoff."""
    total = np.bincount(history, counts)[history]
    kinds = np.bincount(history, counts > 0)[history]
    return np.where(total > 0, (np.maximum(counts - _DISCOUNT, 0) + _DISCOUNT * kinds * backoff) / np.maximum(total, 1), backoff)


def log_ratios(grams: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each counted sequence, how much likelier its last symbol is in toxic texts."""
    levels, longer = [], grams
    for order in range(ORDER - 1, 0, -1):  # in how many contexts a shorter sequence occurs
        shorter, contexts = np.unique(longer % _SYMBOLS**order, return_counts=True)
        levels.append((shorter, contexts))
        longer = shorter
    known, chance = np.zeros(1, np.int64), np.full(1, 1 / _SYMBOLS)
    for order, (entries, contexts) in enumerate(reversed(levels), 1):
        backoff = chance[np.searchsorted(known, entries % _SYMBOLS ** (order - 1))]
        known, chance = entries, _smoothed(contexts, entries // _SYMBOLS, backoff)
    backoff, history = chance[np.searchsorted(known, grams % _SYMBOLS ** (ORDER - 1))], grams // _SYMBOLS
    return np.log(_smoothed(toxic, history, backoff) / _smoothed(ordinary, history, backoff))


def _backoff_share(counts: np.ndarray, history: np.ndarray) -> np.ndarray:
    """What each history leaves to its backoff."""
    total = np.bincount(history, counts)
    return np.where(total > 0, _DISCOUNT * np.bincount(history, counts > 0) / np.maximum(total, 1), 1)


def unseen_log_ratios(grams: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The beginnings of all counted sequences, and how much likelier a symbol that neither class has
    there is in toxic texts: both classes take it from the same backoff, by different shares."""
    histories, history = np.unique(grams // _SYMBOLS, return_inverse=True)
    return histories, np.log(_backoff_share(toxic, history) / _backoff_share(ordinary, history))


def _ratios(grams: np.ndarray, counts: np.ndarray) -> Ratios | None:
    """Log ratios from counts (ordinary, toxic); none if a class has no texts."""
    if not counts.sum(axis=0).all():
        return None
    seen = counts.any(axis=1)
    grams, counts = grams[seen], counts[seen].T
    beginnings, unseen = unseen_log_ratios(grams, *counts)
    return Ratios(grams.astype(np.int32), log_ratios(grams, *counts).astype(np.float32), beginnings.astype(np.int32), unseen.astype(np.float32))


def train(labelled: DataFrame) -> Model:
    """The model from rows (text, toxic), where toxic is 0 or 1.  Equal texts are in one part."""
    part = F.crc32(F.coalesce("text", F.lit("")).cast("binary")) % _PARTS
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), part.cast("int").alias("part")).where("toxic in (0, 1)")
    rows = cut_lineage(rows, "labelled_texts")
    counts = rows.mapInArrow(_count, ", ".join(f"{x} long" for x in ["gram", *_COUNTS])).groupBy("gram")
    found = counts.agg(*(F.sum(x).alias(x) for x in _COUNTS)).toPandas().sort_values("gram")  # at most 32^5 rows
    grams, by_part = found.gram.to_numpy(), found[_COUNTS].to_numpy(np.int64).reshape(-1, _PARTS, 2)
    total = by_part.sum(axis=1)
    ratios = _ratios(grams, total)
    if ratios is None:
        return Model(None)
    return Model(ratios, best_cut(_unseen_evidence(rows, [_ratios(grams, total - by_part[:, i]) for i in range(_PARTS)])))


def _unseen_evidence(rows: DataFrame, others: list[Ratios | None]) -> pd.DataFrame:
    """Number of ordinary and toxic texts by step of evidence, each judged by the model of the
    parts that it is not in."""
    shared = rows.sparkSession.sparkContext.broadcast([x and tuple(x) for x in others])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others, found = [x and Ratios(*x) for x in shared.value], Counter()
        for batch in batches:
            part, toxic = batch["part"].to_numpy(), batch["toxic"].to_numpy()
            for i, ratios in enumerate(others):
                rows = np.flatnonzero(part == i)
                evidence = text_evidence(batch["text"].take(pa.array(rows)).to_pylist(), ratios)
                found.update(zip(np.clip(evidence / _STEP, 0, _LAST_STEP).astype(int).tolist(), toxic[rows].tolist()))
        columns = [[k[0] for k in found], [n * (1 - k[1]) for k, n in found.items()], [n * k[1] for k, n in found.items()]]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["step", "ordinary", "toxic"])

    tallied = rows.mapInArrow(tally, "step long, ordinary long, toxic long").groupBy("step")
    return tallied.agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas()  # a row for each step at most


def best_cut(steps: pd.DataFrame) -> float:
    """The evidence that parts toxic from ordinary texts with the highest F1, halfway between the
    texts on its two sides.  It is above zero, where texts without any evidence are."""
    steps = steps.sort_values("step", ascending=False)
    step, toxic = steps.step.to_numpy(), steps.toxic.to_numpy()
    f1 = np.where(step > 0, 2 * toxic.cumsum() / ((steps.ordinary + steps.toxic).to_numpy().cumsum() + toxic.sum()), 0)
    if not f1.any():
        return _DEFAULT_CUT
    best = int(f1.argmax())
    below = step[best + 1] + 1 if best + 1 < len(step) else 0
    return float(step[best] + below) / 2 * _STEP


def word_evidence(words: list[str], ratios: Ratios) -> np.ndarray:
    """What each word adds to the evidence."""
    grams, starts = word_grams(words)
    if not len(grams):
        return np.empty(0)

    def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: np.ndarray | float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], other)

    grams = grams.astype(np.int32)
    unseen = looked_up(ratios.beginnings, ratios.unseen, grams // _SYMBOLS, 0.0)
    ratio = np.add.reduceat(looked_up(ratios.grams, ratios.counted, grams, unseen).astype(np.float64), starts)
    return np.logaddexp(np.log1p(-_TOXIC_SHARE), np.log(_TOXIC_SHARE) + ratio)


def text_evidence(texts: list[str | None], ratios: Ratios | None) -> np.ndarray:
    """The evidence for each text, worked out once for each distinct word of a portion of them."""
    evidence, start = np.zeros(len(texts)), 0
    if ratios is None:
        return evidence
    while start < len(texts):
        words, letters, end = [], 0, start
        while end < len(texts) and letters < _LETTERS_AT_ONCE:
            words.append(_WORD.findall((texts[end] or "").lower()))
            letters, end = letters + len(texts[end] or ""), end + 1
        distinct = list(set(chain.from_iterable(words)))
        of = dict(zip(distinct, word_evidence(distinct, ratios).tolist()))
        evidence[start:end] = [sum(map(of.__getitem__, x)) / max(len(x), 1) ** 0.5 for x in words]
        start = end
    return evidence


def scores_of(evidence: np.ndarray, cut: float) -> np.ndarray:
    """Scores between 0 and 1 that reach ``TOXIC_FROM`` at the cut."""
    odds = TOXIC_FROM / (1 - TOXIC_FROM) * np.exp(np.clip(_SLOPE * (evidence - cut), -500, 500))
    return odds / (1 + odds)


def with_toxicity(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the score of each text in the column ``name``, which replaces one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast((model.ratios and tuple(model.ratios), model.cut))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ratios, cut = shared.value
        for texts in batches:
            yield pd.Series(scores_of(text_evidence(texts.tolist(), ratios and Ratios(*ratios)), cut))

    return docs.withColumn(name, score(docs[text_col]))


def in_training_folds(doc_id: str = "doc_id"):
    """Whether labels of a document may be learned from: a quarter of all is held out by id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the documents with a label in the training folds; a document with
    several labels counts as toxic if one says so."""
    known = labels.where(in_training_folds() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Labels grow with the corpus, so they are not broadcast at any size.
    return docs.where(in_training_folds()).select("doc_id", "text").join(known.hint("merge"), "doc_id").select("text", "toxic")
