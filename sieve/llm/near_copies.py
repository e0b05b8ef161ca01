"""Near-duplicate texts by SimHash, compared exactly.

A fingerprint has a bit for each bit that is set in over half the hashes of a text's word
shingles.  Fingerprints that differ in few bits are linked, and linked texts form groups.

No link is missed: fingerprints are laid out in tiles by the population counts of their four
quarters.  The counts of two fingerprints differ by at most as much as the fingerprints do, so
only tiles whose counts differ by no more than the radius are compared, with exclusive-or and
bit counts over whole arrays.  There are at most 17^4 tiles; large ones are cut into blocks.
From each pair of tiles come only the links that join groups not joined before, so a dense
group gives about as many links as it has members.

Null texts and texts without words have the fingerprint zero.  An empty table gives an empty
result; rows without an id get the group of their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.llm.components import connected_components
from sieve.session import cut_lineage

_HASH_SEED = 42
_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one text, as a signed number."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    shingles = [b" ".join(x) for x in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    hashed = np.fromiter((xxhash.xxh64_intdigest(x, _HASH_SEED) for x in shingles), ">u8", len(shingles))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashed), _AT_ONCE):
        counts += np.unpackbits(hashed[i : i + _AT_ONCE].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashed)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(x, shingle) for x in texts], dtype="int64")

    return of(text)


def _tile(fingerprint: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]


def _tile_number(counts: list[Column]) -> Column:
    return sum((c * 32**i for i, c in enumerate(counts[1:], 1)), counts[0])


def _compare(radius: int):
    """Links between the fingerprints that are at home in a tile and those that visit it.  Rows
    come sorted by tile and block, the ones at home first."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, home, joined = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            found_a, found_b = [], []
            key = (batch["tile"].to_numpy().astype(np.int64) << 32) | batch["block"].to_numpy()
            value, visits = batch["fingerprint"].to_numpy().view(np.uint64), batch["visits"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (visits[1:] != visits[:-1])) + 1).tolist(), len(key)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if key[start] != here:
                    here, home, joined = key[start], np.empty(0, np.uint64), np.empty(0, np.int64)
                if not visits[start]:
                    home = np.concatenate([home, value[start:end]])
                    joined = np.arange(len(home))
                    continue
                for i in range(start, end if len(home) else start, 256):
                    guests = value[i : min(i + 256, end)]
                    near = np.bitwise_count(guests[:, None] ^ home) <= radius
                    for g in np.flatnonzero(near.any(axis=1)):
                        at = np.flatnonzero(near[g] & (home != guests[g]))
                        groups, first = np.unique(joined[at], return_index=True)
                        found_a += [guests[g]] * len(first)
                        found_b += home[at[first]].tolist()
                        if len(groups) > 1:
                            joined[np.isin(joined, groups)] = groups[0]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (found_a, found_b)], ["a", "b"])

    return link


def near_links(fingerprints: DataFrame, radius: int = 2, block: int = 8192) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``radius`` bits."""
    placed = fingerprints.select("fingerprint").distinct().withColumn("counts", F.array(*_tile(F.col("fingerprint"))))
    at = [F.col("counts")[i] for i in range(4)]
    steps = [x for x in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, x)) <= radius and x >= (0, 0, 0, 0)]  # of two opposite steps, one
    tiles = placed.groupBy(_tile_number(at).alias("tile")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    tiles = F.broadcast(tiles)  # at most 17^4 rows
    home = placed.select("fingerprint", _tile_number(at).alias("tile")).join(tiles, "tile")
    home = home.select("tile", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int").alias("block"), "fingerprint", F.lit(False).alias("visits"))
    beside = F.array(*(F.when(_inside(at, x), _tile_number([c + d for c, d in zip(at, x)])) for x in steps))
    guests = placed.select("fingerprint", F.explode(beside).alias("tile")).join(tiles, "tile")
    guests = guests.select("tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "fingerprint", F.lit(True).alias("visits"))
    laid_out = home.union(guests).repartition("tile", "block").sortWithinPartitions("tile", "block", "visits")
    return laid_out.mapInArrow(_compare(radius), "a long, b long")


def _inside(counts: list[Column], step: tuple[int, ...]) -> Column:
    """Whether a tile beside this one exists; counts run from 0 to 16."""
    inside = F.lit(True)
    for c, d in zip(counts, step):
        inside = inside & (c + d).between(0, 16)
    return inside


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """For each row its id, fingerprint (number), root (fingerprint that names the group) and
    component_id (the smallest id in the group)."""
    marked = cut_lineage(docs.select(id_col, fingerprint(docs[text_col], shingle).alias("fingerprint")), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = connected_components(near_links(marked, radius)).select(F.col("node").alias("fingerprint"), "root")
    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.select("fingerprint", "root").join(groups, "root"), "fingerprint").select(id_col, "fingerprint", "root", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest id, or, where no
    row of a group has an id, one with the fingerprint that names the group."""
    groups = cut_lineage(near_copy_groups(docs, id_col, text_col, shingle, radius), "near_copy_groups")
    marked = docs.select(docs[id_col].alias("id"), fingerprint(docs[text_col], shingle).alias("fingerprint"), F.struct("*").alias("row"))
    # An id can stand for several texts, so a row is picked by its id and its fingerprint.
    kept = groups.where(F.col(id_col) == F.col("component_id")).groupBy("root").agg(F.first(id_col).alias("id"), F.min("fingerprint").alias("fingerprint"))
    named = marked.join(kept, ["id", "fingerprint"], "left_semi").dropDuplicates(["id", "fingerprint"])
    lone = groups.where("component_id is null").select(F.col("root").alias("fingerprint")).distinct()
    nameless = marked.where("id is null").join(lone, "fingerprint", "left_semi").dropDuplicates(["fingerprint"])
    return named.unionByName(nameless).select("row.*")
