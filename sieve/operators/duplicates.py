"""Duplicate keys, duplicate rows, deduplication and duplicate flags.

Hot groups are the rule, not the exception, in landing data (one guest account or one hot
sku can hold a large share of rows).  So:

* counts use grouped aggregation, which pre-aggregates map-side;
* "keep the latest row per key" is an aggregation of ``max(struct(order keys..., row))`` —
  also map-side combined — instead of a window over the whole group;
* flagging repeats counts identical rows and expands the counts again, so no task sorts a
  whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def duplicate_summary(df: DataFrame, dataset: str, key: str) -> DataFrame:
    """dup_key_rows, dup_rows (rows equal to another row in every column, null = null) and
    surplus_rows (rows minus distinct rows) of a table."""
    # three aggregation levels in one chain: identical rows -> key groups -> table; each level
    # combines map-side, and a key group carries what its row groups contribute
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    by_key = by_row.groupBy(key).agg(
        F.sum("n").alias("key_n"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("dup_n"),
        F.sum(F.col("n") - 1).alias("surplus_n"),
    )
    return by_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("key_n") > 1), F.col("key_n"))), F.lit(0)).cast("bigint").alias("dup_key_rows"),
        F.coalesce(F.sum("dup_n"), F.lit(0)).cast("bigint").alias("dup_rows"),
        F.coalesce(F.sum("surplus_n"), F.lit(0)).cast("bigint").alias("surplus_rows"),
    ).select(F.lit(dataset).alias("dataset"), "dup_key_rows", "dup_rows", "surplus_rows")


def latest_per_key(df: DataFrame, key: Column, order: list[Column]) -> DataFrame:
    """Keep one row per non-null ``key``: the greatest by ``order`` (compared left to right).

    Implemented as ``max(struct(order..., row))`` per key: the aggregation combines map-side,
    so a key with millions of versions shuffles one candidate per task.  Rows equal in all
    order columns and in every other column are indistinguishable, so the result is exact.
    """
    cols = df.columns
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("_row"))
    best = df.where(key.isNotNull()).groupBy(key.alias("_key")).agg(F.max(packed).alias("_best"))
    return best.select("_best._row.*")


def flag_repeats(df: DataFrame, flag: str = "_is_duplicate", keys: list[str] | None = None, block: int = 10_000) -> DataFrame:
    """All rows plus ``flag``: false for exactly one row of every group of rows equal in
    ``keys`` (default: all columns; null equals null), true for the others.

    Equal rows are counted, which combines map-side, and each count is expanded again in
    blocks.  No row needs an id, so a retried task can't change the outcome.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    others = [c for c in df.columns if c not in (keys or df.columns)]
    first = F.lit(True)
    if others:
        least = counted.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(F.min(F.struct(*others)).alias("_least"))
        counted = counted.join(least, [counted[k].eqNullSafe(least[f"_key_{k}"]) for k in keys])
        first = F.struct(*others).eqNullSafe(F.col("_least"))
    blocks = counted.withColumn("_first", first).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / block))))
    left = F.least(F.lit(block).cast("long"), F.col("_n") - F.col("_block") * block)
    expanded = blocks.withColumn("_nth", F.explode(F.sequence(F.lit(1).cast("long"), left)))
    return expanded.select(*df.columns, (~(F.col("_first") & (F.col("_block") == 0) & (F.col("_nth") == 1))).alias(flag))


def business_key_summary(df: DataFrame, dataset: str, key: str, placeholders: list[str]) -> DataFrame:
    """Missing keys (null or placeholder), duplicate keys and surplus duplicate rows of a
    business key, compared trimmed."""
    k = F.col(key).cast("string")
    trimmed = F.regexp_replace(k, r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$", "")
    missing = k.isNull() | F.lower(trimmed).isin(placeholders)
    keyed = df.select(F.when(~missing, trimmed).alias("k"))
    by_key = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return by_key.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("n") - 1)), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    ).select(F.lit(dataset).alias("dataset"), F.lit(key).alias("key_column"), "missing_keys", "duplicate_keys", "duplicate_rows")
