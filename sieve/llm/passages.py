"""Removal of long passages that an earlier document already has.

A window of 50 words is removed from a document if a document with a smaller id has it too.  Few
windows repeat, so a count-min sketch first tells which may:

1. Every window is represented by the smallest hash among its eight-word sequences.  Neighbouring
   windows mostly share it, and equal windows always do, so counting the places of these
   representatives never counts a window too low.  Each task counts its own in a sketch; the
   sketches are merged by ranges of cells.
2. A second pass takes up only windows whose representative may repeat.  Runs of windows with one
   representative are compared whole at first.  Where a run is new, its windows are compared one
   by one.  Windows are told apart by two 64-bit hashes of their words.
3. The words covered by repeated windows are cut out of the texts.

The sketch has a fixed size, so it can be sent to every task; when a corpus outgrows it, more
windows pass the first step and the result stays the same.  Null texts have no words; rows
without an id are left whole and remove nothing; of rows with equal ids, none removes words of
the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.session import cut_lineage

_SEQUENCE = 8
_ROWS = 2
_SLICE_BITS = 18
_BASE, _WORD_BASE = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def _powers(base: np.uint64, n: int, known: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a number and of its inverse, modulo 2^64."""
    if base not in known or len(known[base][0]) < n:
        size = max(1 << 17, 2 * n)
        known[base] = tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, x, np.uint64))]) for x in (base, np.uint64(pow(int(base), -1, 1 << 64))))
    return known[base]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _spans(values: np.ndarray, base: np.uint64, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of ``values``, equal for equal content."""
    power, inverse = _powers(base, len(values))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * power[: len(values)])])
    return _mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word."""
    letters = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return _spans(letters.astype(np.uint64) + np.uint64(1), _WORD_BASE, edges[::2], edges[1::2])


def representatives(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the word sequences in it."""
    length = min(_SEQUENCE, window)
    start = np.arange(len(words) - length + 1)
    least, have, want = _spans(words, _BASE, start, start + length), 1, window - length + 1
    while have < want:  # the smallest of ever wider ranges
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def _runs(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of windows with equal representatives."""
    edges = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]])
    return edges[:-1], edges[1:]


def _cells(least: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    return (_mix(least + np.uint64(row * 0x632BE59BD9B4E019)) >> np.uint64(64 - width_bits)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [x or b"" for x in batch["text"].cast(pa.binary()).to_pylist()]


def _sketch(window: int, width_bits: int):
    """For each slice of the sketch, the cells that the texts of a task count in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in _texts(batch):
                words = word_hashes(text)
                if len(words) >= window:
                    least = representatives(words, window)
                    found.append(least[_runs(least)[0]])
            if not found:
                continue
            least = np.concatenate(found)
            slices, cells = [], []
            for row in range(_ROWS):
                cell = np.sort(_cells(least, row, width_bits))
                edges = np.flatnonzero(np.diff(cell >> _SLICE_BITS)) + 1
                for part in np.split(cell, edges):
                    slices.append((row << (width_bits - _SLICE_BITS)) + int(part[0] >> _SLICE_BITS))
                    cells.append((part & ((1 << _SLICE_BITS) - 1)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(cells, pa.binary())], ["slice", "cells"])

    return count


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice, a bit for every cell that was counted twice or more."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, cells in zip(batch["slice"].to_pylist(), batch["cells"].to_pylist()):
            if place not in once:
                once[place], twice[place] = np.zeros(1 << _SLICE_BITS, bool), np.zeros(1 << _SLICE_BITS, bool)
            cell = np.frombuffer(cells, np.uint32)
            twice[place][cell[once[place][cell]]] = True
            twice[place][cell[1:][cell[1:] == cell[:-1]]] = True  # cells are sorted
            once[place][cell] = True
    yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array([np.packbits(x).tobytes() for x in twice.values()], pa.binary())], ["slice", "bits"])


def repeated_cells(docs: DataFrame, window: int, width_bits: int) -> np.ndarray:
    """The merged sketch as bits, one array for each of its rows."""
    parts = docs.select("text").mapInArrow(_sketch(window, width_bits), "slice int, cells binary")
    merged = parts.repartition("slice").mapInArrow(_merge, "slice int, bits binary")
    bits = np.zeros((_ROWS << (width_bits - _SLICE_BITS), (1 << _SLICE_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():  # as many rows as the sketch has slices
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(_ROWS, -1)


def _candidates(window: int, width_bits: int, shared):
    """The runs of windows that may repeat: doc_id, text_hash, start (word), representative, hash
    of the run, hashes of its windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            row_of, at, name, whole, windows = [], [], [], [], []
            for place, text in enumerate(_texts(batch)):
                words = word_hashes(text)
                if len(words) < window:
                    continue
                least = representatives(words, window)
                start, end = _runs(least)
                maybe = np.ones(len(start), bool)
                for row in range(_ROWS):
                    cell = _cells(least[start], row, width_bits)
                    maybe &= (bits[row][cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)
                start, end = start[maybe], end[maybe]
                if not len(start):
                    continue
                first = np.arange(len(least))
                each = _spans(words, _BASE, first, first + window).view(np.int64)
                row_of += [place] * len(start)
                at += start.tolist()
                name.append(least[start].view(np.int64))
                whole.append(_spans(words, _BASE, start, end + window - 1).view(np.int64))
                windows += [each[s:e] for s, e in zip(start, end)]
            join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in windows], dtype=np.int64)]).astype(np.int32)
            rows = pa.array(row_of, pa.int64())
            columns = [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(at, pa.int32()), pa.array(join(name)), pa.array(join(whole)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(join(windows)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "start", "name", "run", "windows"])

    return find


def repeated_spans(docs: DataFrame, window: int = 50, width_bits: int = 27) -> DataFrame:
    """(doc_id, start, end) of word ranges that documents with smaller ids have too; ranges may
    overlap."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, width_bits))
    runs = docs.mapInArrow(_candidates(window, width_bits, shared), "doc_id long, text_hash long, start int, name long, run long, windows array<long>")
    runs = cut_lineage(runs, "repeated_runs")
    first = runs.groupBy("name", "run").agg(F.min("doc_id").alias("first"))
    several = first.groupBy("name").agg((F.count("*") > 1).alias("several"))  # a lone run shares its windows with no other
    new = F.col("doc_id") == F.col("first")
    kept = ["doc_id", "text_hash", "start", "name", F.size("windows").alias("n"), F.when(new, F.col("windows")).alias("windows")]
    runs = runs.join(first.join(several, "name"), ["name", "run"]).where(~new | F.col("several")).select(*kept)
    runs = cut_lineage(runs, "repeated_runs")
    whole = runs.where("windows is null").select("doc_id", "text_hash", "start", (F.col("start") + F.col("n") + window - 1).alias("end"))
    single = runs.where("windows is not null").select("doc_id", "text_hash", "name", "start", F.posexplode("windows").alias("nth", "hash"))
    earliest = single.groupBy("name", "hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    parts = single.join(earliest, ["name", "hash"]).where("first < doc_id")
    return whole.union(parts.select("doc_id", "text_hash", F.col("start") + F.col("nth"), F.col("start") + F.col("nth") + window))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(_texts(batch), batch["spans"].to_pylist()):
            words = text.split()  # of bytes: only ASCII white space splits
            total.append(len(words))
            if spans:
                keep = np.zeros(len(words) + 1, np.int64)
                np.add.at(keep, [x["start"] for x in spans], 1)
                np.add.at(keep, [x["end"] for x in spans], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(keep)[:-1] == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        columns = [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def cut_repeated_passages(docs: DataFrame, window: int = 50, width_bits: int = 27) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_words, n_removed and kept_text, the words that
    stay joined by single spaces."""
    keys = ["doc_id", "text_hash"]
    spans = repeated_spans(docs, window, width_bits).groupBy(*keys).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").join(spans, keys, "left")
    return rows.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")
