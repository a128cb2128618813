"""From raw documents to token ids, in five stages over whole tables.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with
the columns of ``documents``; the last one returns their token ids instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import bpe, jobs, line_dedup, minhash, mixing, toxicity
from runlens.session import new_work_dir
from runlens.sources.tables import read_table

#: Toxicity from which a document goes.
TOXIC = 0.7


def _carried(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no name can clash with a result."""
    rest = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))


def _restored(carried: DataFrame, columns: list[str]) -> DataFrame:
    return carried.select(*[F.col(c if c in ("doc_id", "text") else f"rest.{c}") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the field, learnt from the labelled documents, finds toxic."""
    field = toxicity.fit_field(docs, read_table(spark, tables_dir, "labels"))
    return _restored(toxicity.score_toxicity(_carried(docs), field).where(F.col("toxicity") < TOXIC), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents of which nothing is left."""
    cut = line_dedup.drop_repeated_runs(_carried(docs))
    cut = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return _restored(cut, docs.columns).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    gone = minhash.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("id"), "text_hash").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    left = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (rows["text_hash"] == gone["text_hash"]), "left_anti")
    return left.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    tokenizer = jobs.default_tokenizer()
    keyed = docs.select("doc_id", "lang", "source", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    decoded = bpe.encode_documents(keyed, tokenizer, decoded_column="text")
    return decoded.select("doc_id", "lang", "source", "n_tokens", "ids",
                          (F.sha2("text", 256) == F.col("text_sha256")).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
