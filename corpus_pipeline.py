"""A training corpus from raw documents, in five stages.

Toxic documents go, exact and near copies are reduced to one document each, sources are mixed to
their target weights, and the result is encoded.  Each stage works on all documents that the one
before it kept and is written as Parquet before the next begins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm import exact_copies, mixing, near_copies, pieces, toxicity
from sieve.llm.queries import TOXIC_FROM, tokenizer_path
from sieve.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit; models are trained on their labels."""
    model = toxicity.train(toxicity.labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = toxicity.with_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(scored["score"] < TOXIC_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    return pieces.encode_and_decode(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda kept, stage: cut_lineage(stage[1](spark, kept, sf_dir), stage[0]), STAGES, docs)
