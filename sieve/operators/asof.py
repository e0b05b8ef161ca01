"""Joining facts with the version of a dimension row that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_as_of(facts: DataFrame, time: str, key: str, versions: DataFrame, attributes: list[str]) -> DataFrame:
    """``facts`` with ``attributes``, version_from and is_backfilled from ``versions`` (key,
    attributes, valid_from, valid_to).

    The version with valid_from <= time < valid_to counts, the latest if several do.  A fact older
    than all versions of its key takes the earliest and is marked as backfilled.  Facts without any
    version keep nulls.  The rows of ``facts`` must differ from each other; each comes out once."""
    spans = versions.where("valid_from < valid_to").select(
        F.col(key).alias("_key"), "valid_from", "valid_to", F.struct(F.col("valid_from").alias("version_from"), *attributes).alias("_version")
    )
    covers = (facts[key] == spans["_key"]) & (spans["valid_from"] <= facts[time]) & (facts[time] < spans["valid_to"])
    matched = facts.join(spans, covers, "left").groupBy(*[facts[c] for c in facts.columns]).agg(F.max("_version").alias("_valid"))
    earliest = spans.groupBy("_key").agg(F.min("_version").alias("_earliest"))
    older = F.coalesce(F.col(time) < F.col("_earliest.version_from"), F.lit(False))
    version = F.when(older, F.col("_earliest")).otherwise(F.col("_valid"))
    joined = matched.join(earliest, matched[key] == earliest["_key"], "left").select(*facts.columns, version.alias("_version"), older.alias("is_backfilled"))
    return joined.select(*facts.columns, *[f"_version.{a}" for a in attributes], "_version.version_from", "is_backfilled")
