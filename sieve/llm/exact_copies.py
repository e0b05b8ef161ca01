"""Exact deduplication of texts that differ in white space at most.

Copies are combined in three steps, so that no task ever holds a large group of them: each task
first combines the copies in its own rows, then the survivors of one digest meet in a number of
salted groups, and last the winners of those groups meet.  Every step groups by the whole
normalised text beside its digest, so texts count as equal only if they are.

Of equal texts, the row with the longest original text stays, then the one with the smallest id.
Null texts count as empty.  Rows without an id lose against rows with one.  Of rows that are
repeated with id and text, one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.llm.text import SPACES, filled, without

_STEP = Decimal(2**65)
_TOP_ID = Decimal(2**63)


def _rank(text: Column, doc_id: Column) -> Column:
    """Original length and id as one number, larger for the row that stays: aggregations keep
    numbers in place, where a struct would force them to sort whole texts."""
    by_id = F.coalesce(F.lit(_TOP_ID) - doc_id.cast("decimal(19,0)"), F.lit(Decimal(0)))
    return F.char_length(filled(text)).cast("decimal(10,0)") * F.lit(_STEP) + by_id


def _id_of(rank: Column) -> Column:
    by_id = rank % F.lit(_STEP)
    return F.when(by_id > 0, (F.lit(_TOP_ID) - by_id).cast("long"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row for each distinct normalised text: text_sha256, best (rank of the row that
    stays), group_size."""
    content = without(docs[text_col], SPACES)
    return (
        docs.select(content.alias("content"), _rank(docs[text_col], docs[id_col]).alias("best"), F.pmod(F.xxhash64(docs[id_col]), F.lit(salts)).alias("salt"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .groupBy("text_sha256", "salt", "content")
        .agg(F.max("best").alias("best"), F.count("*").alias("group_size"))
        .groupBy("text_sha256", "content")
        .agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size"))
        .drop("content")
    )


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row for each row of ``docs``: its id, keep_id (id of the row that stays), group_size,
    kept and text_sha256."""
    rows = (
        docs.select(docs[id_col], F.sha2(without(docs[text_col], SPACES), 256).alias("text_sha256"), _rank(docs[text_col], docs[id_col]).alias("own"))
        .groupBy(id_col, "text_sha256", "own")
        .agg(F.count("*").alias("n"))
    )
    return (
        rows.join(copy_groups(docs, id_col, text_col, salts), "text_sha256")
        .select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("nth"))
        .select(id_col, _id_of(F.col("best")).alias("keep_id"), "group_size", ((F.col("own") == F.col("best")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    ranked = docs.select(
        F.sha2(without(docs[text_col], SPACES), 256).alias("_sha256"), _rank(docs[text_col], docs[id_col]).alias("_best"), F.struct("*").alias("_row")
    )
    winners = copy_groups(docs, id_col, text_col, salts).select(F.col("text_sha256").alias("_sha256"), F.col("best").alias("_best"))
    return ranked.join(winners, ["_sha256", "_best"]).dropDuplicates(["_sha256", "_best"]).select("_row.*")
