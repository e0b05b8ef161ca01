"""Groups of records that share a value, however long the chain between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.session import cut_lineage


def _node(kind: int, number: Column, value: Column) -> Column:
    """A record (0, id, '') or a value (n, 0, text); records are smaller than values."""
    return F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("id"), value.cast("string").alias("value"))


def _link_to_smallest(links: DataFrame, above: bool) -> DataFrame:
    """Links (high, low) from the nodes that meet at a node to the smallest of them all: from those
    above the node, or from the node and those below it."""
    met = links.select(F.col("high").alias("at"), F.col("low").alias("other"))
    if above:
        met = met.union(met.select("other", "at"))
    smallest = met.groupBy("at").agg(F.min("other").alias("low")).select("at", F.least("at", "low").alias("low"))
    moved = met.join(smallest, "at").where(F.col("other") > F.col("at") if above else F.col("other") > F.col("low")).select(F.col("other").alias("high"), "low")
    return (moved if above else moved.union(smallest.select(F.col("at").alias("high"), "low"))).distinct()


def group_by_shared_values(records: DataFrame, id_col: str, value_cols: list[str]) -> DataFrame:
    """(id, group_id) for each record of ``records``, which has one row for each id.  Records with an
    equal, non-null value in the same column are in one group, and so are records that others
    connect.  group_id is the smallest id of the group.

    Records are linked with their values, not with each other, so a value that very many records
    share gives as many links as records.  Each round moves links towards the smallest node around,
    until every node is linked with the smallest of its group alone.  Rounds grow with the logarithm
    of the longest chain, and links never grow in number."""
    record, none = _node(0, F.col(id_col), F.lit("")), F.lit(0)
    by_column = [records.where(F.col(c).isNotNull()).select(_node(i, none, F.col(c)).alias("high"), record.alias("low")) for i, c in enumerate(value_cols, 1)]
    links, before = cut_lineage(reduce(DataFrame.union, by_column).distinct(), "shared_values"), None
    while True:
        links = cut_lineage(_link_to_smallest(_link_to_smallest(links, above=True), above=False), "shared_values")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    groups = links.where("high.kind = 0").select(F.col("high.id").alias(id_col), F.col("low.id").alias("group_id"))
    return records.select(F.col(id_col).cast("long").alias(id_col)).join(groups, id_col, "left").withColumn("group_id", F.coalesce("group_id", id_col))
