"""Exact duplicates: groups of documents whose texts are the same bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.session import stored


def mark_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Rows are grouped by a 128-bit hash of the text. The distinct texts of every
    hash are compared byte for byte; where a hash covers more than one text, its
    rows are grouped by the text itself, so a collision never merges documents.

    Only hashes and ids are shuffled to form the groups. The byte comparison
    removes copies within each input partition before it shuffles texts, so a
    text held by a third of all rows arrives at most once per partition.

    Returns ``id_column``, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``. A null text counts as empty. Of rows that repeat
    both id and text exactly one stays. Null ids lose against any other id.
    An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).alias("_id"), text.alias("_text"))
    hashed = texts.withColumn("_hash", content_hash(F.col("_text")))
    rows = stored(
        hashed.select("_id", "_hash", F.sha2("_text", 256).alias("text_sha256"),
                      F.monotonically_increasing_id().alias("_row"))
    )
    collided = stored(
        hashed.select("_hash", "_text").distinct().groupBy("_hash").count()
        .where("count > 1").select("_hash")
    )
    if collided.isEmpty():
        marked = _mark(rows, "_hash", keep)
    else:
        apart = stored(
            hashed.join(collided, "_hash", "left_semi")
            .select("_id", "_text", F.sha2("_text", 256).alias("text_sha256"),
                    F.monotonically_increasing_id().alias("_row"))
        )
        marked = _mark(rows.join(collided, "_hash", "left_anti"), "_hash", keep).unionByName(
            _mark(apart, "_text", keep))
    return marked.withColumnRenamed("_id", id_column)


def _mark(rows: DataFrame, group: str, keep: str) -> DataFrame:
    """Size and surviving row of each group, joined back to its rows."""
    order = F.struct(F.col("_id").isNotNull().alias("known"), F.col("_id").alias("id"), F.col("_row").alias("row"))
    if keep == "smallest":
        order = F.struct(F.col("_id").isNull().alias("unknown"), F.col("_id").alias("id"), F.col("_row").alias("row"))
    best = F.min(order) if keep == "smallest" else F.max(order)
    groups = rows.groupBy(group).agg(F.count("*").alias("group_size"), best.alias("_best"))
    return rows.join(groups, group).select(
        "_id",
        F.col("_best.id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_best.row")).alias("kept"),
        "text_sha256",
    )
