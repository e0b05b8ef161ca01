"""Removal of lines that many documents share.

A long line that enough documents have stays in one of them, the one with the largest id, and goes
from all others.  Lines count as equal if they differ in letter case (A-Z) and outer white space at
most.

1. The 128-bit hashes of all long lines are dealt out by ranges of hash and document and sorted by
   hash, document and position.  A common line thus spreads over many tasks.
2. Each task streams over its lines.  The first occurrences stay, later ones are marked.  Only the
   first and the last line of a task may go on in others: their marks wait for the counts of all
   tasks, two for each.
3. The marks of a document become a compressed bitmap of the lines to keep.  Texts are read again
   only to apply it.

Null texts have one empty line.  Documents are told apart by id: rows with equal ids are one
document, whatever their texts.  Rows without an id keep all lines and count for nothing.  Texts of
any length are used whole; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.text import SPACES
from sieve.session import cut_lineage

_KEYS = ["high", "low", "doc_id", "text_hash", "line"]
_MARKS = "high long, low long, doc_id long, text_hash long, line int, open boolean, documents int"


def _hash_lines(shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, lines, counts = [], [], []
            for text in batch["text"].to_pylist():
                before = len(lines)
                for i, line in enumerate((text or "").split("\n")):
                    line = line.strip(SPACES)
                    if len(line) >= shortest:
                        digests.append(xxhash.xxh3_128_digest(line.encode().lower()))  # of bytes: only A-Z change
                        lines.append(i)
                counts.append(len(lines) - before)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            rows = pa.array(np.repeat(np.arange(len(counts)), counts))
            columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(lines, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, _KEYS)

    return find


class _Hash:
    """The lines of one hash, met in order: those of the largest document id first."""

    def __init__(self, least: int, leading: bool) -> None:
        self.least, self.leading = least, leading
        self.documents, self.at, self.first, self.held = 0, None, None, []

    def add(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
        """Lines that go, and those that may, if the hash began in another task."""
        ids = rows[:, 2]
        if not self.documents:
            self.first = rows[0]
        self.documents += int((ids[1:] != ids[:-1]).sum()) + (self.at != ids[0])
        self.at = ids[-1]
        self.held.append(rows if self.leading else rows[ids != self.first[2]])
        if self.leading or self.documents >= self.least:
            yield from ((x, self.leading) for x in self.held)
            self.held = []


def _shared_lines(rows: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """The lines that go, where each hash is here as a whole."""
    ids, sizes = rows[:, 2], np.diff(starts, append=len(rows))
    other = np.append(True, ids[1:] != ids[:-1])
    other[starts] = True
    documents = np.add.reduceat(other.astype(np.int64), starts)
    return rows[(np.repeat(documents, sizes) >= least) & (ids != np.repeat(ids[starts], sizes))]


def _marks(sure: list[np.ndarray], unsure: list[np.ndarray], counted: list[_Hash]) -> pa.RecordBatch:
    rows = np.concatenate([np.empty((0, len(_KEYS)), np.int64), *sure, *unsure, *(x.first[None] for x in counted)])
    lines, n_sure = len(rows) - len(counted), sum(map(len, sure))
    documents = [None] * lines + [x.documents for x in counted]
    columns = [*(pa.array(rows[:, i]) for i in range(4)), pa.array(rows[:, 4].astype(np.int32)), pa.array(np.arange(len(rows)) >= n_sure), pa.array(documents, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, [*_KEYS, "open", "documents"])


def _mark(least: int):
    """Marks the lines that go.  Of the first and the last hash of a task, also gives the number of
    documents here, in a row of its own with the largest id of them."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, key = None, None
        for batch in batches:
            rows = np.column_stack([batch[x].to_numpy() for x in _KEYS])
            if not len(rows):
                continue
            starts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            sure, unsure, counted = [], [], []
            inner = rows[starts[1] : starts[-1]] if len(starts) > 2 else rows[:0]
            if len(inner):
                sure.append(_shared_lines(inner, starts[1:-1] - starts[1], least))
            for part in [rows[: starts[1]], rows[starts[-1] :]] if len(starts) > 1 else [rows]:
                if key != part[0, :2].tolist():
                    if here and here.leading:
                        counted.append(here)
                    here, key = _Hash(least, leading=here is None), part[0, :2].tolist()
                for found, may_go in here.add(part):
                    (unsure if may_go else sure).append(found)
            yield _marks(sure, unsure, counted)
        if here:
            yield _marks([], here.held, [here])

    return mark


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for lines in batch["lines"]:
            gone = lines.values.to_numpy()
            keep = np.ones(int(gone.max()) // 8 * 8 + 8, bool)
            keep[gone] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(bitmaps, pa.binary())], ["doc_id", "text_hash", "keep"])


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def keep_bitmaps(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """The documents that lose lines: doc_id, text_hash and keep, a compressed bitmap with a bit for
    each line up to the last one that goes, set for lines that stay.  Lines go if they have
    ``shortest`` characters and are in so many ``documents``."""
    lines = _rows(docs).where("doc_id is not null").mapInArrow(_hash_lines(shortest), "high long, low long, doc_id long, text_hash long, line int")
    newest = F.col("doc_id").desc()
    dealt = lines.repartitionByRange("high", "low", newest).sortWithinPartitions("high", "low", newest, "text_hash", "line")
    marks = cut_lineage(dealt.mapInArrow(_mark(documents), _MARKS), "line_marks")
    common = marks.where("documents is not null").groupBy("high", "low").agg(F.sum("documents").alias("all"), F.max("doc_id").alias("kept_in")).where(F.col("all") >= documents)
    unsure = marks.where("open and documents is null").join(F.broadcast(common), ["high", "low"]).where("doc_id < kept_in")  # two hashes a task at most
    gone = marks.where("not open").select("doc_id", "text_hash", "line").union(unsure.select("doc_id", "text_hash", "line"))
    grouped = gone.groupBy("doc_id", "text_hash").agg(F.collect_list("line").alias("lines"))
    return grouped.mapInArrow(_bitmaps, "doc_id long, text_hash long, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, dropped, kept = [], [], []
        for text, keep in zip(batch["text"].to_pylist(), batch["keep"].to_pylist()):
            text = text or ""
            total.append(text.count("\n") + 1)
            gone = 0
            if keep is not None:
                lines = text.split("\n")
                stays = np.ones(len(lines), bool)
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).astype(bool)[: len(lines)]
                stays[: len(bits)] = bits
                gone = int(len(lines) - stays.sum())
                text = "\n".join([lines[i] for i in np.flatnonzero(stays)])
            dropped.append(gone)
            kept.append(text)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "kept_text"])


def drop_common_lines(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_lines, n_dropped and kept_text, the lines that stay."""
    marked = _rows(docs).join(keep_bitmaps(docs, shortest, documents).hint("merge"), ["doc_id", "text_hash"], "left")
    return marked.mapInArrow(_apply, "doc_id long, n_lines long, n_dropped long, kept_text string")
