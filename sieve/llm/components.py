"""Connected components of a large graph, by alternating star contraction.

Each round points every node at the smallest node it knows of, once over its larger and once
over its smaller neighbours, until the links form stars.  The number of rounds grows with the
logarithm of the graph.  Neighbours meet in aggregations and joins, never in lists, so a node
with very many links is no burden.  Rounds are cut by written tables, which survive lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.session import cut_lineage


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every linked node but the roots; a root is the smallest node of its
    component.  Links of a node with itself or with null are ignored."""
    stars = cut_lineage(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "components"
    )
    mark = _mark(stars)
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        stars = cut_lineage(
            larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root")).union(least).distinct(), "components"
        )
        before, mark = mark, _mark(stars)
        if mark == before:
            return stars
