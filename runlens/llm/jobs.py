"""Corpus jobs: each takes ``(spark, tables_dir)`` and works on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import (
    bpe, exact_dedup, filter_audit, language_model, line_dedup, minhash, mixing, quality, sharding, top_k, toxicity, vector_codes,
)
from runlens.session import stored
from runlens.sources.tables import read_table


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread the documents over 16 shards that can grow one at a time."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mark_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark equal texts; the row with the largest id of each group stays."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"), keep="largest")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix of the sources takes of each document."""
    chosen = mixing.copies_per_document(read_table(spark, tables_dir, "documents"))
    return chosen.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """The part of the labelled documents that a ``doc_id`` belongs to, from 0 to ``folds - 1``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def encode_texts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every text to token ids and decode them again; digests of both tell runs apart."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(documents, tokenizer_file, decoded_column="text").select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def rate_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    learnt = read_table(spark, tables_dir, "labels").where(fold(5) != 0)
    scored = quality.score_quality(read_table(spark, tables_dir, "documents"), learnt)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def rate_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels, and its toxic words."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    field = toxicity.fit_field(documents, read_table(spark, tables_dir, "labels").where(fold(3) != 1))
    return toxicity.score_toxicity(documents, field).select(
        "doc_id", (fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "toxic_spans")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their runs of four words."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stand in an earlier one."""
    cut = line_dedup.drop_repeated_runs(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "removed_lines", "text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every twentieth embedding."""
    found = top_k.top_k(read_table(spark, tables_dir, "embeddings"), is_query="id % 20 = 0", k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code every embedding in 16 bytes, with the error that leaves, also summed over its label."""
    coded, books = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded)
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    entries = ",".join(map(str, books.entries.ravel().tolist())) if books else ""
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.sha2(F.lit(entries), 256).alias("codebooks_sha256"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text under a model of words learnt from four fifths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return language_model.score_texts(documents, fold(5) != 1).select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, for every order and step."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
