"""Assignment of documents to weighted shards by rendezvous hashing.

Each record key draws a score for every shard, and the shard with the highest score gets the
record.  Scores depend on the key and the shard alone, so a new shard takes records only into
itself, and no others move.  A shard of twice the weight gets twice the records.

Rows with equal keys share a shard; a null key is a key.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import cut_lineage

_ROWS_AT_ONCE = 50_000
_LEAST_GROUPS = 16


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard of a key; shard i has ``weights[i]``."""

    def score(shard: int) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(2**53)
        return F.lit(float(weights[shard])) / -F.ln(draw)

    return F.array_max(F.array(*(F.struct(score(i).alias("score"), F.lit(i).alias("shard")) for i in range(len(weights)))))["shard"]


def number_within(rows: DataFrame, shard: str, order: list[str], name: str = "slot", seed: int = 7) -> DataFrame:
    """``rows`` with their place in their shard, from 0 without gaps.

    Rows are dealt at random into groups of bounded size and numbered there; each group starts
    where the one before it ends.  So no task holds a whole shard, and the order within a shard
    is shuffled as training wants it.  The dealt rows are written first: the numbers then hold
    even if an executor is lost."""
    groups = F.greatest(F.lit(_LEAST_GROUPS), F.lit(rows.count() // _ROWS_AT_ONCE))
    dealt = cut_lineage(rows.withColumn("_group", F.floor(F.rand(seed) * groups).cast("int")), "shards")
    starts = dealt.groupBy(shard, "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(shard, "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_group").orderBy(*order)) - 1
    return dealt.withColumn("_place", place).join(starts, [shard, "_group"]).withColumn(name, F.col("_start") + F.col("_place")).drop("_group", "_start", "_place")
