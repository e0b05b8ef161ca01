"""Sinks: table writes, append with schema checks, format fallbacks.

Tables are folders of Parquet files written by Spark's partitioned writer.  A job that writes
and then hands its result on reads the written table back, so downstream work starts from
the committed files rather than recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Formats that hold any table; everything else falls back to Parquet.
WRITABLE_FORMATS = ["parquet", "csv", "json", "orc"]


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``; returns the format actually written."""
    fmt = fmt.lower()
    actual = fmt if fmt in WRITABLE_FORMATS else "parquet"
    writer = df.write.mode(mode).format(actual)
    if actual == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return actual


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Persist ``df`` as Parquet at ``path`` and continue from the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def schema_check(target: DataFrame, batch: DataFrame, non_nullable: list[str], merge: bool = False) -> DataFrame:
    """One row: outcome of appending ``batch`` to ``target``.

    'rejected_schema' when column names or types differ (unless ``merge`` allows new batch
    columns), 'rejected_nulls' when a non-nullable target column would receive nulls, else
    'appended'.  null_violations counts batch rows with a null in a non-nullable column."""
    t_types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    b_types = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    if merge:
        same = all(b_types[c] == t for c, t in t_types.items() if c in b_types)
    else:
        same = list(t_types.items()) == list(b_types.items())
    null_any = F.lit(False)
    for c in non_nullable:
        if c in b_types:
            null_any = null_any | F.col(c).isNull()
    stats = batch.agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_any).alias("null_violations"))
    outcome = F.when(F.lit(not same), "rejected_schema").when(F.col("null_violations") > 0, "rejected_nulls").otherwise("appended")
    return stats.select(
        outcome.alias("outcome"),
        F.when(outcome == "appended", F.col("rows")).otherwise(0).cast("bigint").alias("appended_rows"),
        F.col("null_violations").cast("bigint"),
    )


def append_with_schema_check(target_path: str, target: DataFrame, batch: DataFrame, non_nullable: list[str], merge: bool = False) -> DataFrame:
    """Append ``batch`` to the table at ``target_path`` only when ``schema_check`` passes; with
    ``merge`` new batch columns are added to the table (missing ones filled with null)."""
    result = schema_check(target, batch, non_nullable, merge).cache()
    outcome = result.first()["outcome"]
    if outcome == "appended":
        if merge:
            batch.unionByName(target.limit(0), allowMissingColumns=True).write.mode("append").option("mergeSchema", "true").parquet(target_path)
        else:
            batch.write.mode("append").parquet(target_path)
    return result
