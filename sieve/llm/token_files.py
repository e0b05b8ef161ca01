"""Token ids in compact binary files, as patched frame-of-reference blocks.

A file holds the ids of many documents one after another, in ascending order of document id:

    blocks   up to 1024 ids each: minimum (u32), width (u8), ids (u16), exceptions (u16); the ids
             less the minimum, packed at the width in which nine tenths of them fit; then place
             (u16) and upper bits (u32) of each exception
    index    start of each block (u64), then id (i64) and number of ids (u64) of each document
    footer   numbers of blocks and documents (u64 each) and the mark "PFOR"

All numbers but the packed ones are little-endian.  Any block can be found and read alone.

Tasks write files under names of their own and report them when done, so files of lost or
repeated tasks are never read.  The folder must be open to all executors, by a path that Arrow
can open.  Null texts count as empty and have the end id alone; rows without an id come first.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import cut_lineage, run_dir

BLOCK = 1024
_FITTING = 0.9
_HEAD, _HEAD_SIZE = "<IBHH", struct.calcsize("<IBHH")
_FOOTER, _FOOTER_SIZE = "<QQ4s", struct.calcsize("<QQ4s")
_MARK = b"PFOR"
_NO_ID = -(2**63)
_MOST_CACHED = 1_000_000
_BYTES_AT_ONCE, _WORDS_AT_ONCE = 1 << 23, 10_000
#: Words that the tokenizer's normalisation leaves as they are.
_PLAIN = re.compile("[!-@[-~ß-öø-ÿ]+")
#: Special tokens and accents of their own: such texts are left to the tokenizer.  All others are put in lower case
#: first, as it does too, so that fewer words differ.
_CASE_MATTERS = "<[|]|[\u0300-\u037f]"


def _cell(width: int) -> int:
    """Bytes of the numbers from which so many bits are taken."""
    return 2 if width <= 16 else 4


def pack_block(ids: np.ndarray) -> bytes:
    least = int(ids.min())
    above = (ids - np.uint32(least)).astype(np.uint32)
    fitting = int(_FITTING * (len(ids) - 1))
    width = int(np.partition(above, fitting)[fitting]).bit_length()
    cell = _cell(width)
    bits = np.unpackbits(above.astype(f">u{cell}").view(np.uint8)).reshape(-1, 8 * cell)[:, 8 * cell - width :]
    upper = above.astype(np.uint64) >> np.uint64(width)
    places = np.flatnonzero(upper)
    return b"".join((struct.pack(_HEAD, least, width, len(ids), len(places)), np.packbits(bits).tobytes(), places.astype("<u2").tobytes(), upper[places].astype("<u4").tobytes()))


def unpack_block(data: memoryview | bytes) -> np.ndarray:
    least, width, n, exceptions = struct.unpack_from(_HEAD, data)
    size = (n * width + 7) // 8
    cell = _cell(width)
    bits = np.zeros((n, 8 * cell), np.uint8)
    bits[:, 8 * cell - width :] = np.unpackbits(np.frombuffer(data, np.uint8, size, _HEAD_SIZE), count=n * width).reshape(n, width)
    ids = np.packbits(bits).view(f">u{cell}").astype(np.uint32)
    places = np.frombuffer(data, "<u2", exceptions, _HEAD_SIZE + size)
    ids[places] |= (np.frombuffer(data, "<u4", exceptions, _HEAD_SIZE + size + 2 * exceptions).astype(np.uint64) << np.uint64(width)).astype(np.uint32)
    return ids + np.uint32(least)


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


class _Ids:
    """The ids of texts.  Tokens never span white space, so each distinct word is encoded once."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallel part
        from tokenizers import Tokenizer, normalizers

        self.tokenizer, self.plain = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
        apart = [i for x in self.tokenizer.encode_batch(["a", "b"], add_special_tokens=False) for i in x.ids]
        if self.tokenizer.encode("A  b\n", add_special_tokens=False).ids != apart:
            raise ValueError("only tokenizers that drop white space and ignore case can be used")
        self.plain.normalizer = normalizers.Sequence([])  # for words that are normalised already
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > _MOST_CACHED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        plain = [w for w in new if _PLAIN.fullmatch(w)]
        for tokenizer, part in ((self.plain, plain), (self.tokenizer, [w for w in new if not _PLAIN.fullmatch(w)])):
            for some in (part[i : i + _WORDS_AT_ONCE] for i in range(0, len(part), _WORDS_AT_ONCE)):
                for word, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                    self.known[word] = array("I", found.ids).tobytes()

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each text has."""
        texts = texts.fill_null("")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, _CASE_MATTERS), texts, pc.ascii_lower(texts)))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        ids = [self.known[w] for w in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        by_word = pa.ListArray.from_arrays(pa.array(_sums(lengths), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.uint32)))
        ends = _sums(lengths[words.indices.to_numpy()])[_sums(pc.list_value_length(split).to_numpy())]
        return by_word.take(words.indices).flatten().to_numpy(), np.diff(ends)


def _sums(values: np.ndarray) -> np.ndarray:
    """Running totals from 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded size, or of one text."""
    size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64)
    edges = [0, *(np.flatnonzero(np.diff(size // _BYTES_AT_ONCE)) + 1).tolist(), len(size)]
    return (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]) if end > start)


@cache
def _ids(tokenizer_file: str) -> _Ids:
    """One for all tasks that a Python process runs."""
    return _Ids(tokenizer_file)


def _write(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ids(tokenizer_file)
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, first = f"{uuid.uuid4().hex}.pfor", None
        starts, docs, sizes, at, rest = [], [], [], 0, np.empty(0, np.uint32)
        with system.open_output_stream(f"{root}/{name}") as out:

            def write_blocks(ids: np.ndarray) -> None:
                nonlocal at
                for i in range(0, len(ids), BLOCK):
                    starts.append(at)
                    at += out.write(pack_block(ids[i : i + BLOCK]))

            for part in (x for batch in batches for x in _portions(batch)):
                first = first or (part["doc_id"][0].as_py(), part["tie"][0].as_py())
                ids, counts = encoder.of(part["text"])
                docs += part["doc_id"].fill_null(_NO_ID).to_pylist()
                sizes += (counts + 1).tolist()
                ids = np.concatenate([rest, np.insert(ids, np.cumsum(counts), end_id)])
                full = len(ids) - len(ids) % BLOCK
                write_blocks(ids[:full])
                rest = ids[full:]
            write_blocks(rest)
            out.write(np.array(starts, "<u8").tobytes() + np.array(docs, "<i8").tobytes() + np.array(sizes, "<u8").tobytes() + struct.pack(_FOOTER, len(starts), len(docs), _MARK))
        if first:
            columns = [pa.array([x], kind) for x, kind in ((name, pa.string()), (first[0], pa.int64()), (first[1], pa.int64()), (sum(sizes), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["file", "first_id", "first_tie", "n_tokens"])

    return write


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) into files of a new folder.  Gives one row for
    each file: path, start (ids in all files before it) and n_tokens."""
    folder = folder or run_dir(docs.sparkSession, "token_files")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    files = ordered.mapInArrow(_write(folder, tokenizer_file, end_id), "file string, first_id long, first_tie long, n_tokens long")
    files = cut_lineage(files, "token_files")
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "first_tie").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(F.concat(F.lit(f"{folder}/"), "file").alias("path"), F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in order: id and token ids."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        size = file.size()
        n_blocks, n_docs, mark = struct.unpack(_FOOTER, file.read_at(_FOOTER_SIZE, size - _FOOTER_SIZE))
        if mark != _MARK:
            raise ValueError(f"{path} is not a token file")
        index = size - _FOOTER_SIZE - 8 * (n_blocks + 2 * n_docs)
        data = file.read_at(8 * (n_blocks + 2 * n_docs), index)
        starts = np.append(np.frombuffer(data, "<u8", n_blocks), np.uint64(index)).astype(np.int64)
        docs, sizes = np.frombuffer(data, "<i8", n_docs, 8 * n_blocks), np.frombuffer(data, "<u8", n_docs, 8 * (n_blocks + n_docs))
        block, ready = 0, np.empty(0, np.uint32)
        for doc_id, n in zip(docs.tolist(), sizes.tolist()):
            parts, have = [ready], len(ready)
            while have < n:
                parts.append(unpack_block(file.read_at(int(starts[block + 1] - starts[block]), int(starts[block]))))
                have += len(parts[-1])
                block += 1
            joined = np.concatenate(parts) if len(parts) > 1 else ready
            ready = joined[n:]
            yield None if doc_id == _NO_ID else doc_id, joined[:n]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            rows = []
            for doc_id, ids in read_token_file(path):
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(files: DataFrame) -> DataFrame:
    """What the files hold: for each document its start among all ids, n_tokens and ids_crc32."""
    return files.repartition(max(files.count(), 1)).mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
