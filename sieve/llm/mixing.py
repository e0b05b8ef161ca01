"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words.  All its documents are taken as many whole times as
the target certainly allows, and the rest of the target is filled by a sample without repeats.
For that sample a document draws random odds, which are divided by the odds of its inclusion
probability; documents are taken in this order until the words left are used up.  Longer
documents get a lower probability of an extra copy, balanced so that the expected number of
words stays the same: one very long text then seldom upsets a small source.

The order needs no sort of a whole source: words are summed by ranges of the rank, and only the
range in which the target is reached is sorted.  What a document gets follows from its id, its
text and a seed, so reruns agree.  Null texts have no words and come along at no cost; a null source is a
source of its own and the last in order; rows that are wholly equal get equal copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.text import filled, words
from sieve.session import cut_lineage

_RANGES = 1024


def measured(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with _size (words) and _draw (random, between 0 and 1)."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], filled(docs["text"])), 11) + 0.5) / float(2**53)
    return docs.select("*", F.size(words(docs["text"])).cast("long").alias("_size"), draw.alias("_draw"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: int) -> DataFrame:
    """One row for each source: source_size, and target, its weighted share of all words.  A
    target ends at ``cap`` times the source; what it gives up is shared among the others."""
    totals = sizes.groupBy("source").agg(
        F.sum("_size").alias("source_size"), F.max("_size").alias("longest"), F.sum(F.col("_size") * F.log1p("_size")).alias("log_size")
    )
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth % len(weights) + 1)).withColumn("most", cap * F.col("source_size"))
    # Sources reach their cap in the order of most / weight: level is the share for a weight of one if all before are at theirs.
    upwards = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    after, every = upwards.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = F.coalesce(F.sum("most").over(upwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(every) - before) / F.sum("weight").over(after)
    levelled = weighted.withColumn("level", level).withColumn("free", F.col("most") / F.col("weight") > F.col("level"))
    shared = F.max(F.when(F.col("free"), F.col("level"))).over(every)
    return levelled.select(
        "source", "source_size", "longest", "log_size", F.when(F.col("free"), shared * F.col("weight")).otherwise(F.col("most")).cast("double").alias("target")
    )


def _rank(draw: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, folded into 0 to 1."""
    odds = draw / (1 - draw) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds)).otherwise(F.lit(1.0))


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """One row for each source, with all that ``with_copies`` needs.  ``sizes`` has source,
    _size and _draw, and is read several times."""
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = source_targets(sizes, weights, cap).select("*", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("part"))
    plan = plan.select(
        "source", "source_size", "target", "whole", "part",
        F.log1p("longest").alias("log_longest"),
        F.coalesce(F.try_divide(F.col("log_size"), F.col("source_size") * F.log1p("longest")), F.lit(0.0)).alias("centre"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"),
    )
    plan = cut_lineage(plan, "mixing_plan")
    ranked = _ranked(sizes, plan).select("source", "_size", "_rank", F.floor(F.col("_rank") * _RANGES).cast("int").alias("range"))
    upwards = Window.partitionBy("source").orderBy("range")
    sums = ranked.groupBy("source", "range").agg(F.sum("_size").alias("words")).withColumn("after", F.sum("words").over(upwards))
    reached = _join(sums, plan.select("source", "left")).where("after > left and after - words <= left")
    reached = reached.groupBy("source").agg(F.min("range").alias("range"), F.min_by(F.col("after") - F.col("words"), "range").alias("before"), F.first("left").alias("left"))
    last = _join(ranked.withColumnRenamed("range", "own"), reached).where("own = range")
    running = F.sum("_size").over(Window.partitionBy("source").orderBy("_rank"))  # equal ranks count together
    ties = F.sum("_size").over(Window.partitionBy("source", "_rank"))
    nearer = last.select("source", "_rank", (2 * (F.col("before") + running) - ties <= 2 * F.col("left")).alias("nearer"))
    cuts = nearer.groupBy("source").agg(F.max(F.when(F.col("nearer"), F.col("_rank"))).alias("last_rank"))
    ends = _join(reached.select("source", "range"), cuts).select("source", F.coalesce("last_rank", F.col("range") / _RANGES - 1e-12).alias("end"))
    return cut_lineage(_join(plan, ends, "left").withColumn("end", F.coalesce("end", F.lit(1.0))), "mixing_plan")


def _join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """By source, where null is a source too."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def _ranked(docs: DataFrame, plan: DataFrame) -> DataFrame:
    planned = _join(docs, plan.select("source", *(F.col(x).alias(f"_{x}") for x in plan.columns if x != "source")))
    length = F.coalesce(F.try_divide(F.log1p("_size"), "_log_longest"), F.lit(0.0))
    chance = F.col("_part") + F.col("_part") * (1 - F.col("_part")) * (F.col("_centre") - length)
    return planned.withColumn("_rank", _rank(F.col("_draw"), chance))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (as from ``measured``) with _copies, how often the mix takes each, and _target
    and _source_size of its source."""
    ranked = _ranked(docs, plan)
    extra = (F.col("_part") > 0) & (F.col("_rank") <= F.col("_end"))
    helpers = ["_whole", "_part", "_log_longest", "_centre", "_left", "_rank", "_end"]
    return ranked.withColumn("_copies", (F.col("_whole") + extra.cast("int")).cast("int")).drop(*helpers)


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: int = 3, seed: int = 1) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    sized = measured(docs, seed)
    plan = mixing_plan(cut_lineage(sized.select("source", "_size", "_draw"), "mixing_sizes"), weights, cap)
    repeated = with_copies(sized, plan).where("_copies > 0").withColumn("_nth", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*(repeated[c] for c in docs.columns))
