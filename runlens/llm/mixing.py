"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import stored

#: Weights dealt to the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: A target is at most this many times the size of its source.
MAX_REPEATS = 3
#: Seeds tried per source; the draw that comes nearest to the target is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target size per source, from one row ``(source, source_size)`` each.

    The sources share the total size by weight, but none gets more than
    ``max_repeats`` times what it has; what that leaves over is shared again by
    weight. All targets then equal ``min(cap, level * weight)`` for one level.
    With the sources sorted by ``cap / weight``, the level that the sources from
    any row onwards could fill peaks exactly where no cap is exceeded any more.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    total = F.sum("source_size").over(Window.partitionBy())
    fills_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(fills_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fills_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighted.withColumn("level", (total - full) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levelled.select("source", "source_size", F.least(F.col("cap"), level * F.col("weight")).alias("target"))


def mixing_rates(
    sized: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seeds: int = SEEDS,
) -> DataFrame:
    """Target, repetition rate and seed per source, from documents with a ``size``.

    The extra copy of a document is a draw, and chance can miss the target of a
    source with few or very uneven documents. The sizes are therefore added up
    for several seeds at once, and each source gets the one that comes nearest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
    targets = stored(source_targets(sizes, weights, max_repeats).withColumn("rate", F.coalesce(rate, F.lit(1.0))))
    taken = [F.sum(F.col("size") * copies(F.lit(seed))) for seed in range(seeds)]
    misses = F.array(*[F.struct(F.abs(words - F.first("target")).alias("miss"), F.lit(seed).alias("seed"))
                       for seed, words in enumerate(taken)])
    nearest = with_rates(sized, targets).groupBy("source").agg(F.array_min(misses)["seed"].alias("seed"))
    return stored(with_rates(targets, nearest))


def with_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Join a table of one row per source to rows with a ``source``, null included."""
    named = rates.withColumnRenamed("source", "_source")
    return documents.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def copies(seed: Column) -> Column:
    """Copies that the mix takes of a document: its rate rounded down, plus one
    with the remaining fraction as its probability. A hash of the document and the
    seed makes the draw, so reruns agree."""
    drawn = F.pmod(F.xxhash64("doc_id", "source", "text_hash", seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
    whole = F.floor("rate")
    return (whole + (drawn < F.col("rate") - whole).cast("int")).cast("int")


def copies_per_document(documents: DataFrame, **options) -> DataFrame:
    """Per document its ``size`` in words, the ``source_size`` and ``target`` of its
    source, and ``copies``, how often the mix takes it.

    Needs ``doc_id``, ``text`` and ``source``. Null sources form one source. Texts
    without words have size 0 and follow the rate of their source. Rows that repeat
    id, source and text share one draw. An empty table gives no rows.
    """
    sized = _sized(documents)
    return with_rates(sized, mixing_rates(sized, **options)).select(
        "doc_id", "source", "size", "source_size", "target", copies(F.col("seed")).alias("copies"))


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: all columns of every document, as often as the mix takes it.

    Sources are few, so the documents stay where they are: only the rates travel."""
    rates = mixing_rates(_sized(documents), **options).select("source", "rate", "seed")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    taken = with_rates(rows, rates).withColumn("copies", copies(F.col("seed"))).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def _sized(documents: DataFrame) -> DataFrame:
    return stored(documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size")))
