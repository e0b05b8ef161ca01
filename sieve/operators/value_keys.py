"""Foreign keys found by the values that columns hold; their names play no part."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.operators.metrics import stack_values, union_all
from sieve.session import cut_lineage

KEY_TYPES = (T.StringType, T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def foreign_keys_by_values(tables: dict[str, DataFrame], min_share: float = 0.95) -> DataFrame:
    """One row for each child column whose distinct values occur in a parent column of another table, at least to
    ``min_share``: child_table, child_column, parent_table, parent_column, child_share, parent_share, orphan_rows.

    Text and integer columns are compared as text.  A parent has no nulls and no value twice, a child has some value
    twice.  Of several parents the one whose values the child uses most is named, then the one that
    holds most of the child's, then the first by name.

    Each distinct value is brought together once with all columns that hold it.  Values held by the same columns
    are then counted together, so pairs of columns are formed from a few such sets and not for each value."""
    stacked = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, KEY_TYPES)]
        if columns:
            stacked.append(stack_values(df, columns).select(F.struct(F.lit(name).alias("table"), F.col("column_name").alias("column")).alias("c"), "value"))
    counts = cut_lineage(union_all(stacked).groupBy("c", "value").agg(F.count(F.lit(1)).alias("n")), "value_counts")
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    columns = counts.groupBy("c").agg(
        F.count("value").alias("n_values"), F.sum(known).alias("n_rows"),
        F.coalesce(F.max(known) > 1, F.lit(False)).alias("repeats"), F.bool_or(F.col("value").isNull()).alias("has_null"),
    )

    held = counts.where("value IS NOT NULL").groupBy("value").agg(F.collect_list(F.struct("c", "n")).alias("held"))
    by_set = held.select(F.array_sort(F.transform("held", lambda h: h["c"])).alias("holders"), F.inline("held"))
    shared = by_set.groupBy("holders", "c").agg(F.count(F.lit(1)).alias("both"), F.sum("n").alias("rows_held"))
    pairs = shared.select("c", F.explode("holders").alias("p"), "both", "rows_held").where("c.table != p.table")
    overlaps = pairs.groupBy("c", "p").agg(F.sum("both").alias("both"), F.sum("rows_held").alias("rows_held"))

    child = columns.where("repeats").select("c", F.col("n_values").alias("child_values"), "n_rows")
    parent = columns.where("NOT repeats AND NOT has_null").select(F.col("c").alias("p"), F.col("n_values").alias("parent_values"))
    found = overlaps.join(child, "c").join(parent, "p").select(
        F.col("c.table").alias("child_table"), F.col("c.column").alias("child_column"), F.col("p.table").alias("parent_table"), F.col("p.column").alias("parent_column"),
        (F.col("both") / F.col("child_values")).alias("child_share"), (F.col("both") / F.col("parent_values")).alias("parent_share"),
        (F.col("n_rows") - F.col("rows_held")).alias("orphan_rows"),
    ).where(F.col("child_share") >= min_share)
    best = Window.partitionBy("child_table", "child_column").orderBy(F.desc("parent_share"), F.desc("child_share"), "parent_table", "parent_column")
    return found.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place")
