"""License notices in texts, by ordered signatures.

A text is reduced to its words (letters, digits and everything beyond ASCII) in lower case.  Of
some two hundred signatures only those are tried whose keyword is among the words.  Where one
detection lies within another of the same or a higher priority, it is suppressed; so "the MIT
license" within "released under the MIT license" counts once.

A few phrases are always reported, wherever their words stand one after another, and are never
suppressed.  Null texts count as empty; texts without a notice have no detections.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sieve.llm.license_rules import GRANTS, IDENTIFIERS, NAMES

#: Phrases that are always reported, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_WORD_BYTES = bytes(ord(c.lower()) if c.isalnum() or ord(c) > 127 else 32 for c in map(chr, range(256)) if ord(c) < 128) + bytes(range(128, 256))


class Signature(NamedTuple):
    label: str
    priority: int  # 3 is the highest
    keyword: bytes
    pattern: re.Pattern


class Detection(NamedTuple):
    label: str
    priority: int
    start: int  # in words
    end: int


def _pattern(words: str) -> re.Pattern:
    return re.compile(rf"(?<!\S)(?:{words})(?!\S)".encode())


@cache
def signatures() -> dict[bytes, list[Signature]]:
    """All signatures by keyword."""
    found: dict[bytes, list[Signature]] = {}
    for priority, section in ((3, IDENTIFIERS), (2, GRANTS), (1, NAMES)):
        for line in section.strip().splitlines():
            label, keyword, words = line.split(" | ")
            found.setdefault(keyword.encode(), []).append(Signature(label, priority, keyword.encode(), _pattern(words)))
    return found


@cache
def _phrases() -> list[tuple[bytes, str, re.Pattern]]:
    return [(words.split()[-2].encode(), label, _pattern(words)) for words, label in PHRASES.items()]


def text_words(text: str | bytes | None) -> list[bytes]:
    """The words of a text in lower case."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_WORD_BYTES).split()


def detect(words: list[bytes]) -> tuple[list[Detection], list[Detection]]:
    """The places of the phrases, and the detections that are left of all signatures."""
    present = set(words)
    rules = [rule for keyword in signatures().keys() & present for rule in signatures()[keyword]]
    phrases = [x for x in _phrases() if x[0] in present]
    if not rules and not phrases:
        return [], []
    joined = b" ".join(words)

    def places(label: str, priority: int, pattern: re.Pattern) -> Iterator[Detection]:
        for match in pattern.finditer(joined):
            start = joined.count(b" ", 0, match.start())
            yield Detection(label, priority, start, start + match[0].count(b" ") + 1)

    always = [x for _, label, pattern in phrases for x in places(label, 4, pattern)]
    found = {x for rule in rules for x in places(rule.label, rule.priority, rule.pattern)}
    return sorted(always, key=lambda x: x.start), _outermost(found)


def _outermost(found: set[Detection]) -> list[Detection]:
    """Without the detections within others that come before them: by priority, then length."""
    left: list[Detection] = []
    for priority in sorted({x.priority for x in found}, reverse=True):
        level = sorted((x for x in found if x.priority == priority), key=lambda x: (x.start, -x.end, x.label))
        left = _merged(left, level)
    return left


def _merged(before: list[Detection], level: list[Detection]) -> list[Detection]:
    """Both lists are sorted by start.  One of ``level`` goes if any detection that starts no
    later reaches as far."""
    kept, reach, i = [], -1, 0
    for x in level:
        while i < len(before) and before[i].start <= x.start:
            reach = max(reach, before[i].end)
            i += 1
        if x.end > reach:
            kept.append(x)
            reach = x.end
    return sorted(before + kept, key=lambda x: (x.start, -x.end))


_PLACES = "array<struct<label: string, priority: int, start: int, end: int>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("label", pa.string()), ("priority", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        counts, always, found = [], [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            words = text_words(text)
            phrases, detections = detect(words)
            counts.append(len(words))
            always.append([x._asdict() for x in phrases])
            found.append([x._asdict() for x in detections])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(always, kind), pa.array(found, kind)], ["doc_id", "n_words", "phrases", "detections"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_words, phrases (their places) and detections,
    each with label, priority, start and end in words."""
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_scan, f"doc_id long, n_words long, phrases {_PLACES}, detections {_PLACES}")
