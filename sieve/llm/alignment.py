"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text into tokens.  Where a token of each ends at the same byte,
the text can be cut for both; the two tokens that end there are linked.  How often two ids are
linked in all texts tells which tokens stand for each other.

1. The token ends of all documents of a batch are merged in lockstep: one state vector holds a
   place in either list of ends for every document, each step moves the places that are behind,
   and documents that are done leave the vector.  Long documents are spread over several places of
   the vector, so no text holds up the others.
2. Linked ids are counted in each task, and the counts are added up.  Of two tokens that end
   together, one ends in the whole other.  So every pair that can occur has a number, which is below
   the length of the two vocabularies in bytes, and a table of all counts can be sent to every task.

Special tokens are read as plain text.  Null and empty texts have no tokens, nor have texts that
either tokenizer changes, such as those holding the sign that stands for a space in pieces.  Texts
of any length are aligned whole.  Repeated rows are aligned and counted each time; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: How byte-level tokenizers of this kind cut a text before they merge bytes.
_WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PROBE = "It's 12 o'clock,  naïve\n\n\tXÆ-12 <|x|>!  "
#: White space of this length exhausts the stack of the fast encoder.
_MUCH_SPACE = 100_000
_SPACE_RUN = re.compile(r"\s{%d}" % _MUCH_SPACE)
_BYTES_AT_ONCE = 1 << 20
_STRETCH = 256


def _sums(values: np.ndarray) -> np.ndarray:
    """Running totals from 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def common_ends(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the ascending arrays ``a`` and ``b`` that hold the same number.  ``starts`` are the
    places in ``a`` where documents begin."""
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    i = np.union1d(starts[starts < len(a)], np.arange(0, len(a), _STRETCH))
    last_i = np.append(i[1:], len(a))
    last_j = np.searchsorted(b, a[last_i - 1], side="right")
    j = np.concatenate([[0], last_j[:-1]]).astype(np.int64)[: len(i)]
    while len(i):
        at_a, at_b = a[i], b[j]
        same = at_a == at_b
        cut_a[i[same]] = cut_b[j[same]] = True
        i, j = i + (at_a <= at_b), j + (at_b <= at_a)
        going = (i < last_i) & (j < last_j)
        if not going.all():
            i, j, last_i, last_j = i[going], j[going], last_i[going], last_j[going]
    return np.flatnonzero(cut_a), np.flatnonzero(cut_b)


def _byte_of() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for: printable ones for
    themselves, the others in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(0x100 + i): x for i, x in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (a) and one with pieces (b)."""

    def __init__(self, byte_level_file: str, piece_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallel part
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        byte_of, special = _byte_of(), self.a.get_added_tokens_decoder()
        names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_bytes = [name.encode() if i in special else bytes(map(byte_of.__getitem__, name)) for i, name in enumerate(names)]
        ranks = {x: i for i, x in enumerate(self.a_bytes) if i not in special}
        self.fast = tiktoken.Encoding("a", pat_str=_WORD, mergeable_ranks=ranks, special_tokens={})
        if self.fast.encode_ordinary(_PROBE) != self.a.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{byte_level_file} is no byte-level tokenizer of the usual kind")
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(x[1:-1], 16)]) if self.b.is_byte(i) else x.replace(SPACE, " ").encode() for i, x in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.b_is_byte = np.array([self.b.is_byte(i) for i in range(self.b.vocab_size())])
        # A pair is numbered by its longer token and the length of the other one; a byte without a piece has length 0.
        self.a_from = _sums(self.a_lengths + 1)
        self.b_from = self.a_from[-1] + _sums(self.b_lengths)

    def pair_numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A number for each pair of ids whose tokens end together."""
        a_length, b_length = self.a_lengths[a], self.b_lengths[b]
        return np.where(b_length <= a_length, self.a_from[a] + b_length * ~self.b_is_byte[b], self.b_from[b] + a_length).astype(np.int32)

    def paired_b(self) -> np.ndarray:
        """For each number of a pair its id of tokenizer b, or -1 where there is none."""
        of = np.full(self.b_from[-1], -1)
        pieces = {x: i for i, x in enumerate(self.b_bytes) if not self.b_is_byte[i]}
        single = {x: i for i, x in enumerate(self.b_bytes) if self.b_is_byte[i]}
        for token, start in zip(self.a_bytes, self.a_from.tolist()):
            of[start] = single.get(token[-1:], -1)
            of[start + 1 : start + 1 + len(token)] = [pieces.get(token[-n:], -1) for n in range(1, len(token) + 1)]
        of[self.b_from[0] :] = np.repeat(np.arange(len(self.b_lengths)), self.b_lengths)
        return of

    def encode_a(self, text: str) -> list[int]:
        if len(text) > _MUCH_SPACE and _SPACE_RUN.search(text):
            return self.a.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, texts: list[str | None]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts one after another, and where each text begins in them."""
        a = [self.encode_a(f" {x}") if x else [] for x in texts]
        b = self.b.encode([x or "" for x in texts], num_threads=1)
        for i, text in enumerate(texts):
            if text and not b"".join(map(self.a_bytes.__getitem__, a[i])) == f" {text}".encode() == b"".join(map(self.b_bytes.__getitem__, b[i])):
                a[i] = b[i] = []
        laid_out = lambda ids: (np.fromiter(chain.from_iterable(ids), np.int32), _sums(np.fromiter(map(len, ids), np.int64, len(ids))))
        return laid_out(a), laid_out(b)

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both tokenizers and the number of tokens of each in every group between two
        cuts: for all texts one after another, and where each text begins in them."""
        (a, a_starts), (b, b_starts) = self.encode(texts)
        a_cuts, b_cuts = common_ends(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]), a_starts)
        groups = np.searchsorted(a_cuts, a_starts)
        return [a, b, np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)], [a_starts, b_starts, groups, groups]


@cache
def _pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    """One for all tasks that a Python process runs."""
    return TokenizerPair(byte_level_file, piece_file)


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))


def _aligned(batches: Iterator[pa.RecordBatch], pair: TokenizerPair) -> Iterator[tuple[pa.Array, list[np.ndarray], list[np.ndarray]]]:
    """Ids and alignment of the rows, in portions of bounded size or of one text."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64)
        edges = [0, *(np.flatnonzero(np.diff(size // _BYTES_AT_ONCE)) + 1).tolist(), len(size)]
        for part in (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]) if end > start):
            yield part["doc_id"], *pair.align(part["text"].to_pylist())


def _rows(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("cast(doc_id as long) doc_id", "text")


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): a_ids and b_ids, its tokens by both tokenizers, and
    a_sizes and b_sizes, the number of tokens of each between one common end and the next.  The
    text has a space before it."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, values, starts in _aligned(batches, _pair(byte_level_file, piece_file)):
            yield pa.RecordBatch.from_arrays([doc_id, *map(_lists, starts, values)], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return _rows(docs).mapInArrow(align, "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")


def group_digests(values: list[np.ndarray], starts: list[np.ndarray]) -> list[str]:
    """A SHA-256 digest for each text of its groups, written as ids (``1,2|7;3|8,9``); empty for texts
    without tokens."""
    a, b, a_sizes, b_sizes = values
    if not len(a):
        return [""] * (len(starts[0]) - 1)
    a_ends, b_ends = _sums(a_sizes), _sums(b_sizes)
    a_at, b_at = np.arange(len(a)) + np.repeat(b_ends[:-1], a_sizes), np.arange(len(b)) + np.repeat(a_ends[1:], b_sizes)
    order = np.empty(len(a) + len(b), np.int64)
    order[a_at], order[b_at] = 3 * a, 3 * b
    order[a_at[a_ends[1:] - 1]] += 1
    order[b_at[b_ends[1:] - 1]] += 2
    written = _written_ids(int(max(a.max(), b.max())).bit_length()).take(pa.array(order))
    place = np.frombuffer(written.buffers()[1], np.int64)[starts[0] + starts[1]].tolist()
    text = memoryview(written.buffers()[2])
    return [hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(place, place[1:])]


@cache
def _written_ids(bits: int) -> pa.Array:
    """All ids of so many bits, each followed by a comma, a bar and a semicolon."""
    return pa.array((f"{i}{mark}" for i in range(1 << bits) for mark in ",|;"), pa.large_binary())


def linked_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_a and n_b (tokens), links (numbers of the linked pairs
    of ids, one for each group) and groups_sha256, a digest of the ids in all groups."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_level_file, piece_file)
        for doc_id, values, starts in _aligned(batches, pair):
            a, b, a_sizes, b_sizes = values
            links = pair.pair_numbers(a[np.cumsum(a_sizes) - 1], b[np.cumsum(b_sizes) - 1])
            columns = [doc_id, pa.array(np.diff(starts[0])), pa.array(np.diff(starts[1])), _lists(starts[2], links), pa.array(group_digests(values, starts), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "links", "groups_sha256"])

    return _rows(docs).mapInArrow(link, "doc_id long, n_a long, n_b long, links array<int>, groups_sha256 string")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch["links"].flatten().to_numpy(), minlength=len(counts))
        found[: len(counts)] += counts
        counts = found
    pairs = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int32()), pa.array(counts[pairs])], ["pair", "n"])


def with_link_counts(linked: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``linked`` with n_links, count_sum (how often the ids of its links are linked in all texts) and
    n_best (links whose ids are linked as often as any with that id of the second tokenizer)."""
    of_b = _pair(byte_level_file, piece_file).paired_b()
    counts, most = np.zeros(len(of_b), np.int64), np.zeros(of_b.max() + 1, np.int64)
    found = linked.select("links").mapInArrow(_count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()  # a row for each pair at most
    counts[found["pair"]] = found["n"]
    np.maximum.at(most, of_b[found["pair"]], found["n"])
    shared = linked.sparkSession.sparkContext.broadcast((counts, counts == most[of_b]))

    @F.pandas_udf("n_links long, count_sum long, n_best long")
    def count(links: pd.Series) -> pd.DataFrame:
        counts, best = shared.value
        return pd.DataFrame([(len(x), counts[x].sum(), best[x].sum()) for x in links], columns=["n_links", "count_sum", "n_best"])

    return linked.withColumn("counted", count("links")).select(*linked.columns, "counted.*")
