"""Places of values in the order of a whole column, without one task that holds the column.

The values are cut into ranges, one for each task.  The sums of the ranges say what lies before each of them,
and within a range an ordinary window does the rest.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.operators.metrics import union_all
from sieve.session import cut_lineage


def running_totals(counts: DataFrame, group: str, order: list[str], sums: list[str]) -> DataFrame:
    """``counts`` with ``upto_<c>`` for each column in ``sums``: its total over the rows of the same ``group`` up to and
    including this one, in ``order``.  No two rows of a group may be equal in all of ``order``."""
    # written, since a second run of the same plan could cut the ranges elsewhere
    ranges = cut_lineage(counts.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranges.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    inside = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.join(before, [group, "_range"]).withColumns({f"upto_{c}": F.col(f"_before_{c}") + F.sum(c).over(inside) for c in sums})
    return placed.select(*counts.columns, *[f"upto_{c}" for c in sums])


def rank_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Spearman's rank correlation of each pair of numeric ``columns``: col_a, col_b, n, rho.

    A pair counts the rows where neither value is null or NaN, and ranks are formed among exactly these; equal
    values share the mean of their ranks.  rho is null where a column has fewer than two different values there.

    Each distinct value gets one rank for each other column, which its rows then look up."""
    columns = sorted(columns)
    numbers = range(len(columns))
    value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    rows = cut_lineage(df.select(*[value(c).alias(f"x{i}") for i, c in enumerate(columns)]), "figures")

    # with_j: rows with this value in which column j has a value too
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"x{i}").alias("x")) for i in numbers])
    present = [F.col(f"x{j}").isNotNull().alias(f"has{j}") for j in numbers]
    counts = rows.select(F.inline(entries), *present).where("x IS NOT NULL").groupBy("i", "x").agg(*[F.count_if(f"has{j}").alias(f"with{j}") for j in numbers])
    upto = running_totals(counts, "i", ["x"], [f"with{j}" for j in numbers])
    ranks = cut_lineage(upto.select("i", "x", F.array(*[F.col(f"upto_with{j}") - (F.col(f"with{j}") - 1) / 2 for j in numbers]).alias("ranks")), "ranks")

    ranked = rows
    for i in numbers:
        ranked = ranked.join(ranks.where(F.col("i") == i).select(F.col("x").alias(f"x{i}"), F.col("ranks").alias(f"r{i}")), f"x{i}", "left")
    rank = lambda i, j: F.when(F.col(f"x{j}").isNotNull(), F.col(f"r{i}")[j])
    varies = lambda x: F.min(x) < F.max(x)  # a deviation of equal ranks can be off from 0
    found = ranked.agg(*[e.alias(f"{name}_{i}_{j}") for i, j in combinations(numbers, 2) for name, e in {
        "n": F.count(rank(i, j)),
        "cov": F.covar_pop(rank(i, j), rank(j, i)),
        "spread": F.when(varies(rank(i, j)) & varies(rank(j, i)), F.stddev_pop(rank(i, j)) * F.stddev_pop(rank(j, i))),
    }.items()])

    def pair(i: int, j: int) -> Column:
        rho = F.col(f"cov_{i}_{j}") / F.col(f"spread_{i}_{j}")
        within = F.when(rho.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho)))
        return F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"), F.col(f"n_{i}_{j}").alias("n"), within.alias("rho"))

    return found.select(F.inline(F.array(*[pair(i, j) for i, j in combinations(numbers, 2)])))


def compare_distributions(df: DataFrame, in_b: Column) -> DataFrame:
    """How each column of ``df`` differs between the rows where ``in_b`` is false (a) and true (b): column_name, the
    shares of missing values (null or NaN) missing_a and missing_b, and distance.

    distance is the largest difference, for any value, between the two shares of values up to and including it:
    0 for equal distributions, 1 for ranges that don't overlap.  It is exact.  Text is ordered by code point.  Shares
    are null for a side without rows, and the distance for a side without values.  Rows where ``in_b`` is null are left out."""
    marked = df.withColumn("_in_b", in_b).where("_in_b IS NOT NULL")

    def entry(name: str, kind: str) -> Column:
        c, none = F.col(f"`{name}`"), F.lit(None)
        whole = F.unix_micros(c) if kind == "timestamp" else c.cast("bigint") if kind in ("bigint", "int", "smallint", "tinyint", "boolean") else none
        number = F.nanvl(c.cast("double"), none.cast("double")) if kind in ("double", "float") else none
        text = c if kind == "string" else none
        if all(x is none for x in (whole, number, text)):
            raise ValueError(f"{name}: values of type {kind} have no order here")
        return F.struct(F.lit(name).alias("column_name"), whole.cast("bigint").alias("whole"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    value = ["whole", "number", "text"]
    stacked = marked.select("_in_b", F.inline(F.array(*[entry(*c) for c in df.dtypes])))
    counts = cut_lineage(stacked.groupBy("column_name", *value).agg(F.count_if(~F.col("_in_b")).alias("a"), F.count_if("_in_b").alias("b")), "value_counts")
    known = F.coalesce(F.col("whole").isNotNull() | F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    totals = counts.groupBy("column_name").agg(*[e for s in "ab" for e in (
        F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"known_{s}"), F.sum(s).alias(f"rows_{s}"))])
    upto = running_totals(counts.where(known), "column_name", value, ["a", "b"])
    share = lambda s: F.col(f"upto_{s}") / F.nullif(F.col(f"known_{s}"), F.lit(0))
    distances = upto.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.max(F.abs(share("a") - share("b"))).alias("distance"))
    missing = lambda s: ((F.col(f"rows_{s}") - F.col(f"known_{s}")) / F.nullif(F.col(f"rows_{s}"), F.lit(0))).alias(f"missing_{s}")
    names = union_all([df.sparkSession.range(1).select(F.lit(c).alias("column_name")) for c in df.columns])
    return names.join(totals, "column_name", "left").join(distances, "column_name", "left").select("column_name", missing("a"), missing("b"), "distance")
