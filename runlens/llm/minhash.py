"""Near duplicates: documents whose sets of word shingles overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import extended, slices
from runlens.llm.components import connected_components
from runlens.session import stored

#: Bands, and minima in each. Two sets that overlap by 0.8 share a band with a
#: probability of 1 - (1 - 0.8**6)**42, which misses 3 in a million.
BANDS, ROWS = 42, 6
#: Sketch bits in which sets that overlap by 0.8 differ: 25 of 252 on average, with a
#: deviation of 4.8. Pairs that differ in more than this are not compared further.
SKETCH_DIFFERENCE = 50
#: Members up to which a bucket is small, and holders up to which a shingle is rare. Small
#: buckets and rare shingles lead a class to fewer others than this.
FEW = 50
#: Odd multipliers and offsets of the universal hash functions x -> a * x + b mod 2**64.
_RANDOM = np.random.default_rng(20)
MULTIPLIERS = _RANDOM.integers(0, 2**64, BANDS * ROWS, np.uint64) | np.uint64(1)
OFFSETS = _RANDOM.integers(0, 2**64, BANDS * ROWS, np.uint64)
MIXERS = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
#: Shingles hashed at a time, which bounds the memory that a long text takes.
CHUNK = 4096


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    Words are split at ASCII white space, with A-Z in lower case. A text with fewer
    words gives one shingle of all its words; one without words gives none."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.array([*map(xxhash.xxh3_64_intdigest, found)], np.uint64)
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        part = (mixed ^ hashes[k:len(hashes) - width + 1 + k]) * MIXERS[k % len(MIXERS)]
        mixed = part ^ (part >> np.uint64(32))
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over a set that isn't empty."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), CHUNK):
        part = shingles[start:start + CHUNK]
        np.minimum(least, (MULTIPLIERS[:, None] * part[None, :] + OFFSETS[:, None]).min(1), out=least)
    return least


def signatures(documents: DataFrame, words: int, id_column: str, text_column: str) -> DataFrame:
    """Per document: size and 128-bit hash of its shingle set, one key per band, and a
    sketch of one bit per hash function."""
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    schema = texts.select("id", "text_hash").schema
    schema = extended(schema, "size bigint, set_hash binary, bands array<bigint>, sketch array<bigint>")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: list[tuple] = []
            for text in batch.column(2).to_pylist():
                shingles = shingle_set(text, words)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                least = minima(shingles)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = (key ^ least[k::ROWS]) * MIXERS[k]
                    key ^= key >> np.uint64(32)
                bits = np.packbits(np.append((least >> np.uint64(63 - 20)) & np.uint64(1), [0] * (-len(least) % 64)).astype(bool))
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), key.view(np.int64), bits.view(np.int64)))
            size, set_hash, bands, sketch = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(size, pa.int64()), pa.array(set_hash, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.list_(pa.int64()))], names=schema.names)

    return texts.mapInArrow(sign, schema)


def shingle_sets(documents: DataFrame, words: int, text_column: str) -> DataFrame:
    """Hash and members of the shingle set of every document that has one."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s for s in (shingle_set(t, words) for t in batch.column(0).to_pylist()) if len(s)]
            yield pa.RecordBatch.from_arrays([
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
                pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], names=["set_hash", "shingles"])

    return documents.select(text_column).mapInArrow(shingle, "set_hash binary, shingles array<bigint>")


def near_duplicates(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``percent`` or more.

    Returns per document its id, ``n_shingles``, ``component_id`` (the smallest id it
    is linked to, directly or through others), ``kept`` (whether that is its own) and
    ``text_hash`` (``xxhash64``), which tells rows that repeat an id apart: of those, the
    one with the smallest hash is kept. Null ids count as the largest.

    Documents with equal sets form a class, and only classes are compared. Those that
    share a band of minima meet in a bucket:

    1. every class is compared with one leader of its bucket, and the links found
       join classes into components;
    2. in large buckets that still hold several components, every class is compared with a
       second leader, the one with the most common shingles: it is the closest to the
       text that the others were changed from;
    3. classes of different components that still share a bucket are then compared with
       each other, so that no link is lost. Two sets of a large bucket either share a
       rare shingle, which leads from one to the other, or overlap by common shingles
       alone, which rules out all classes with too few of those. In small buckets, the
       shingles that no other class has do the same.

    A large group of near copies so costs a few comparisons per member instead of one per
    pair, also where many members differ just too much to be linked.

    Pairs must agree in size and sketch, and are then confirmed on their full sets.

    Null and empty texts are linked with nothing. Rows that repeat an id are compared
    by their texts like any others; other columns are ignored; an empty table gives no rows.
    """
    signed = stored(signatures(documents, words, id_column, text_column), "zstd")
    own = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    alike = F.any_value(F.struct("size", "bands", "sketch")).alias("of")
    classes = stored(
        signed.where("size > 0").groupBy("set_hash").agg(F.min(own).alias("first"), alike)
        .select(F.monotonically_increasing_id().alias("node"), "set_hash", "first", "of.*"))
    members = classes.select("node", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1")
    # sizes and sketches are added only where classes meet
    sketches = classes.select("node", "size", *[F.col("sketch")[k].alias(f"sketch_{k}") for k in range(-(-BANDS * ROWS // 64))])
    buckets = stored(members.join(leaders, "bucket").join(sketches, "node"), "zstd")

    led = buckets.where("node = leader").drop("leader", "members")
    close = stored(_pairs(buckets.where("node != leader"), led, percent, F.lit(True)))
    met = classes.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "set_hash", "first")
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    picked = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    texts = _likely(texts, met.select("first.text_hash"), F.col("text_hash")).join(met.select("first"), picked).select("text")
    # grouped by what they are then joined by, so that the sets are shuffled once
    sets = stored(
        shingle_sets(texts, words, "text").groupBy("set_hash").agg(F.first("shingles").alias("shingles"))
        .join(met.select("node", "set_hash"), "set_hash").select("node", "shingles"))
    links = stored(_confirmed(close, sets, percent))

    crowded = _undecided(buckets.where("members > 2"), connected_components(links))
    # all that follows compares members of these buckets only, so the other sets are left behind here
    among = crowded.select("node").distinct()
    sets = stored(_likely(sets, among, F.xxhash64("node")).join(among, "node"))
    held = sets.select("node", F.explode("shingles").alias("shingle"))
    holders = stored(held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1"))
    counts = stored(
        held.join(holders, "shingle").groupBy("node")
        .agg(F.count("*").alias("shared"), F.count_if(F.col("holders") > FEW).alias("common")))

    large = crowded.where(F.col("members") > FEW).join(counts, "node")
    central = large.groupBy("bucket").agg(F.max_by("node", F.struct("common", "node")).alias("center"))
    large = stored(large.join(central, "bucket"))
    apart = F.col("l.component") != F.col("r.component")
    closer = stored(_pairs(large, large.where("node = center"), percent, apart))
    links = stored(links.union(_confirmed(closer, sets, percent)))

    crowded = _undecided(crowded.drop("component"), connected_components(links)).join(counts, "node")
    able = F.when(F.col("members") > FEW, F.col("common")).otherwise(F.col("shared"))
    hopeful = stored(crowded.withColumn("able", able).where(F.col("able") * 100 >= F.col("size") * percent))
    enough = F.least("l.able", "r.able") * (100 + percent) >= (F.col("l.size") + F.col("r.size")) * percent
    once = apart & (F.col("l.node") < F.col("r.node"))
    by_bucket = _pairs(hopeful, hopeful, percent, once & enough)
    rare = held.join(holders.where(F.col("holders") <= FEW), "shingle").select("node", F.col("shingle").alias("bucket"))
    scattered = crowded.where(F.col("members") > FEW).drop("bucket", "members", "shared", "common").dropDuplicates(["node"])
    rare = stored(rare.join(scattered, "node"))
    rest = by_bucket.union(_pairs(rare, rare, percent, once)).distinct()
    rest = stored(rest.join(close.union(closer), ["a", "b"], "left_anti"))

    components = connected_components(links.union(_confirmed(rest, sets, percent)))
    named = components.join(classes.select("node", "set_hash", "first"), "node")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = named.join(smallest, "component").select("set_hash", "smallest")
    alone = classes.join(linked, "set_hash", "left_anti").select("set_hash", F.col("first").alias("smallest"))
    component = F.coalesce("smallest", own)
    return signed.select("id", "text_hash", "size", "set_hash").join(linked.union(alone), "set_hash", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component["id"].alias("component_id"),
        component.eqNullSafe(own).alias("kept"), "text_hash")


def _pairs(left: DataFrame, right: DataFrame, percent: int, condition: Column) -> DataFrame:
    """Distinct pairs of classes that share a bucket and may overlap by ``percent``."""
    differ = sum(F.bit_count(F.col(f"l.sketch_{k}").bitwiseXOR(F.col(f"r.sketch_{k}"))) for k in range(-(-BANDS * ROWS // 64)))
    sizes = F.least("l.size", "r.size") * 100 >= F.greatest("l.size", "r.size") * percent
    same = F.col("l.bucket") == F.col("r.bucket")
    return (
        left.alias("l").join(right.alias("r"), same & condition & sizes & (differ <= SKETCH_DIFFERENCE))
        .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct())


def _likely(rows: DataFrame, wanted: DataFrame, hashed: Column) -> DataFrame:
    """The rows whose 64-bit hash may be among those wanted, so that few others are shuffled to find out.

    ``hashed`` gives the hash in both frames. Hashes are marked in a bitmap of 2**26 bits. However many
    there are, it has at most 2**20 rows of two numbers, which every task can hold. Unwanted rows that hit a mark stay."""
    word, bit = F.shiftrightunsigned(hashed, 44), hashed.bitwiseAND(63).cast("int")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("marks"))
    return rows.join(F.broadcast(stored(marks)), word == F.col("word")).where(F.getbit("marks", bit) == 1).drop("word", "marks")


def _undecided(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """The members of all buckets that hold several components, with their ``component``."""
    placed = stored(buckets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    several = placed.groupBy("bucket").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    return stored(placed.join(several.select("bucket"), "bucket", "left_semi"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by ``percent`` or more."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    total = F.size("shingles_a") + F.size("shingles_b") - shared
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .where(shared * 100 >= total * percent).select("a", "b")
    )
