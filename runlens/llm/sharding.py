"""Stable shards for documents by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import stored


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key, as an int.

    A key jumps ahead from shard to shard and stays where the next jump would
    leave the range. From shard ``at`` it jumps to ``(at + 1) / u``, rounded down,
    where ``u`` in (0, 1] is drawn by hashing the key with ``at``. The jumps do not
    depend on the number of shards, so with one more shard a key stays or moves to
    the new one. Keys may be of any type; null keys share one shard.
    """
    def jump(state: Column, _: Column) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        ahead = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / drawn)
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), ahead.alias("next"))).otherwise(state)

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)), F.struct(zero.alias("at"), zero.alias("next")),
        jump, lambda state: state["at"].cast("int"))


def number_rows(rows: DataFrame, group: str, number: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a bigint column.

    A group is never gathered in one task: rows are numbered within their input
    partition, and each partition starts where the earlier ones ended. The rows
    are written to shared storage first, so every pass sees one order.
    """
    placed = stored(
        rows.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(group, "_part").count().select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_row")) - 1
    return (
        placed.withColumn("_within", within)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(number, (F.col("_start") + F.col("_within")).cast("bigint"))
        .drop("_group", "_of", "_start", "_within", "_part", "_row")
    )


def shard_documents(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document in a shard and give it a slot there.

    Returns the id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard``,
    ``slot`` (0 upwards within the shard, without gaps) and ``grown_shard`` (the
    shard if there were one more). The id alone decides the shard: rows that
    repeat an id go together, null ids share one shard, and a null text has no
    bytes. Every row gets a slot of its own. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = documents.select(
        F.col(id_column),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(id_column), shards).alias("shard"),
        jump_shard(F.col(id_column), shards + 1).alias("grown_shard"),
    )
    return number_rows(placed, "shard", "slot")
