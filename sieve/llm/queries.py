"""Jobs over a folder of corpus tables: ``documents`` (doc_id, text, lang, source) and ``labels``
(doc_id, toxic).  Each takes (spark, folder) and covers every document and its whole text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm import alignment, exact_copies, licenses, line_copies, mixing, near_copies, outliers, passages, pieces, shards, token_files, toxicity
from sieve.llm.text import filled
from sieve.llm.toxicity import TOXIC_FROM
from sieve.session import cut_lineage

SHARDS = 24


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from models of the labelled ones in the training folds."""
    docs = _documents(spark, folder)
    model = toxicity.train(toxicity.labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (~toxicity.in_training_folds()).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the fixed quality limits and are no outliers of their language and source."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return outliers.judge_texts(_documents(spark, folder)).select(*columns)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: number and places of the fixed phrases, and all labels."""
    found = licenses.scan_licenses(_documents(spark, folder))
    labels = lambda *places: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{x}.label") for x in places)))), ",")
    strongest = F.coalesce(F.array_max(F.concat(F.col("phrases.priority"), F.col("detections.priority"))), F.lit(0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "detections").alias("labels"),
        (strongest / 4).alias("score"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    text = filled(F.col("text"))
    rows = _documents(spark, folder).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    shard = lambda n: shards.rendezvous_shard(F.col("doc_id"), [1.0] * n)
    dealt = rows.select("*", F.lit("key").alias("law"), shard(SHARDS).alias("shard"), shard(SHARDS + 1).alias("grown_shard"))
    numbered = shards.number_within(dealt, "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    sized = cut_lineage(mixing.measured(_documents(spark, folder).select("doc_id", "text", "source")).drop("text"), "mixing_sizes")
    taken = mixing.with_copies(sized, mixing.mixing_plan(sized))
    return taken.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long passages that earlier ones have: counts and a digest."""
    cut = passages.cut_repeated_passages(_documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids in binary files, and what the files hold."""
    return token_files.token_file_digests(token_files.write_token_files(_documents(spark, folder), tokenizer_path("word_bpe_49k.json")))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    coded = pieces.encode_and_decode(_documents(spark, folder), tokenizer_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    return exact_copies.label_copies(_documents(spark, folder))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_copies.near_copy_groups(_documents(spark, folder))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    tokenizers = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    linked = cut_lineage(alignment.linked_tokens(_documents(spark, folder), *tokenizers), "linked_tokens")
    counted = alignment.with_link_counts(linked, *tokenizers)
    return counted.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long lines that many documents share: counts and a digest."""
    kept = line_copies.drop_common_lines(_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
