"""The tree of all openings of conversations.

Each distinct sequence of first turns is a node; its members are the conversations that begin with
it.  Texts of shared openings need to be processed only once, which ``saved`` adds up.

1. Every opening gets a 128-bit digest, chained from turn to turn.  Texts are read only for that.
2. A count-min sketch of the digests is sent to every task.  An opening that it counts once belongs
   to one conversation, and so do all longer ones: their nodes are given out where they are.
3. Only openings that may be shared are shuffled and grouped exactly.  Each node is owned by the
   smallest of its members.  What a conversation owns from some turn on is one running sum; adding
   up the sums of its members gives the totals of a node's whole subtree.

Nodes that hold over a thousandth of all rows are joined by broadcast, of which there are at most a
thousand; no task gathers the members of one.  Turns are ordered by ``turn``, nulls first, then by
role and text; null roles and texts count as empty.  Rows without a conversation id belong to none and
are left out.  Repeated rows are turns of their own.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.sketch import may_repeat, sketch_bits, sketch_of
from sieve.llm.text import filled
from sieve.session import cut_lineage

_HOT_SHARE = 1000
_BLOCK_BITS = 12
_ROOT = bytes(16)
_PREFIX = {"conv_id": pa.int64(), "depth": pa.int64(), "high": pa.int64(), "low": pa.int64(), "above": pa.int64(), "size": pa.int64(), "ends": pa.bool_()}
_NODE = ["high", "low"]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all openings.  Rows come sorted by conversation and place; those without a turn
    only name a conversation."""
    here, digest, depth, size, above = None, _ROOT, 0, 0, _ROOT
    for batch in batches:
        done, digests = [], []

        def give(ends: bool) -> None:
            done.append((here, depth, size, ends))
            digests.append(digest + above[8:])

        for conv_id, turn, n in zip(*(x.to_pylist() for x in batch.columns)):
            if conv_id != here:
                if here is not None:
                    give(True)
                here, digest, depth, size, above = conv_id, _ROOT, 0, 0, _ROOT
            if turn is not None:
                give(False)
                above, digest = digest, hashlib.blake2b(digest + turn, digest_size=16).digest()
                depth, size = depth + 1, n
        yield _prefix_batch(done, digests)
    if here is not None:
        yield _prefix_batch([(here, depth, size, True)], [digest + above[8:]])


def _prefix_batch(rows: list[tuple], digests: list[bytes]) -> pa.RecordBatch:
    conv_id, depth, size, ends = zip(*rows) if rows else ((),) * 4
    parts = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip((conv_id, depth, *parts, size, ends), _PREFIX.values())], list(_PREFIX))


def _openings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = filled(F.col("role")), filled(F.col("text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), "turn", role.alias("role"), content.alias("content"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("kind"))
        rows = rows.unionByName(named, allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "content")
    kinds = ", ".join(f"{name} {'boolean' if kind == pa.bool_() else 'long'}" for name, kind in _PREFIX.items())
    return ordered.select("conv_id", "content", "size").mapInArrow(_chain, kinds)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the ids of each node, which come in blocks, in order."""
    here, digest = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(x.to_pylist() for x in batch.columns)):
            if (high, low) == here:
                digest.update(b",")
            else:
                if here:
                    done.append((*here, digest.hexdigest()))
                here, digest = (high, low), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip([*_NODE, "ends_sha256"], x)) for x in done], _DIGESTS)
    if here:
        yield pa.RecordBatch.from_pylist([dict(zip([*_NODE, "ends_sha256"], (*here, digest.hexdigest())))], _DIGESTS)


_DIGESTS = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])


def _ending_ids(shared: DataFrame) -> DataFrame:
    """For each node at which conversations end, a digest of their ids.  Ids are joined in blocks of
    up to 4096 first, so the blocks of a common node are made in many tasks."""
    block = F.shiftright("conv_id", _BLOCK_BITS).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    blocks = shared.where("ends").groupBy(*_NODE, block).agg(ids)
    ordered = blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids")
    return ordered.mapInArrow(_digest_ids, "high long, low long, ends_sha256 string")


def _with_owners(shared: DataFrame) -> DataFrame:
    """Each row with what all members of its node have in common: owner, members and childless."""
    nodes = cut_lineage(shared.groupBy(*_NODE).agg(F.min("conv_id").alias("owner"), F.count("*").alias("members"), F.min("ends").alias("childless")), "opening_nodes")
    hot = F.col("members") * _HOT_SHARE > shared.count()
    met = shared.join(F.broadcast(nodes.where(hot)), _NODE, "left")
    rest = met.where("owner is null").drop("owner", "members", "childless").join(nodes.where(~hot).hint("merge"), _NODE)
    return met.where("owner is not null").unionByName(rest)


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of ``turns`` (conv_id, turn, role, text): conv_id (its smallest member),
    depth (turns), parent_conv_id, n_convs (members), n_children, n_leaves (nodes of its subtree
    without children), saved (over its subtree, bytes of the last text for each member but one) and
    ends_sha256 (digest of the ids of members without further turns, joined by commas).
    ``conversations`` (conv_id) may name conversations without any turn."""
    openings = cut_lineage(_openings(turns, conversations), "openings")
    sketch = openings.sparkSession.sparkContext.broadcast(sketch_of(openings.select("low"), sketch_bits(openings.count())))

    @F.pandas_udf("boolean")
    def repeats(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_repeat(sketch.value, hashes.to_numpy()))

    below_shared = (F.col("depth") == 0) | repeats("above")
    own = openings.where(~below_shared)
    shared = cut_lineage(openings.where(below_shared), "shared_openings")

    back = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    from_here = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mine, next_depth = F.col("owner") == F.col("conv_id"), F.lag("depth").over(back)
    next_mine = F.coalesce((next_depth != F.col("depth") + 1) | (F.lag("owner").over(back) == F.col("conv_id")), F.lit(True))
    parent = F.when(F.lead("depth").over(back) == F.col("depth") - 1, F.lead("owner").over(back)).otherwise(F.col("conv_id"))
    leaf = next_depth.isNull() & (~F.col("ends") | (F.col("childless") & mine))
    saved = F.when(mine, (F.col("members") - 1) * F.col("size")).otherwise(0)
    number = lambda x: x.cast("long")
    paths = _with_owners(shared).select(
        *_NODE, "conv_id", "depth", mine.alias("mine"), parent.alias("parent"), number(~F.col("ends") & next_mine).alias("child"), number(leaf).alias("leaf"), saved.alias("own_saved")
    )
    sums = paths.select(*_NODE, "conv_id", "depth", F.when(F.col("mine") & (F.col("depth") > 0), F.col("parent")).alias("parent"), "child", F.sum("leaf").over(from_here).alias("leaves"), F.sum("own_saved").over(from_here).alias("saved"))
    rows = sums.unionByName(_ending_ids(shared), allowMissingColumns=True)
    grouped = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent_conv_id"),
        F.count("conv_id").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved"),
        F.coalesce(F.max("ends_sha256"), _digest_of(F.lit(""))).alias("ends_sha256"),
    )
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    alone = own.select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), number(~F.col("ends")).alias("n_children"), one.alias("n_leaves"), none.alias("saved"), _digest_of(F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise("")).alias("ends_sha256"))
    return grouped.drop(*_NODE).unionByName(alone)


def _digest_of(text: Column) -> Column:
    return F.sha2(text, 256)
