"""Log probabilities of texts under a hierarchical Pitman-Yor model of words.

Every word is a dish, and it is served in the restaurant of the word before it: each word
has a restaurant of its own. All restaurants share a parent, which knows how common each
word is. A restaurant orders a dish from the parent once per table that serves it.

Texts are worked through in blocks. A block sends each pair of words once, with its count,
to the bucket of the second word, and gets one probability back for it. All seats for a
word lie in one bucket. How many customers and tables a restaurant has is added up in
another one, its home, and sent back to the buckets that serve a dish of it. No table of
all words is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from runlens.llm.batches import extended, slices
from runlens.session import stored

#: Customers that sit down one at a time; later ones come in groups of a part of those seated.
SINGLY = 32
#: Words in a block of texts, and bytes of text for each bucket of words.
BLOCK_WORDS, BUCKET_BYTES = 1 << 20, 16 << 20
#: Restaurants are told apart by the first 48 bits of a word's hash, words by all 64.
RESTAURANT = np.uint64((1 << 48) - 1)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers or floats in few bytes: first bytes of all values, then second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).reshape(count)


def unpacked(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """The values of all rows, one after the other."""
    return np.concatenate([np.zeros(0, kind), *(unpack(data, kind) for data in column.to_pylist())])


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables taken by the customers of each dish, who sit down one after the other.

    One takes a new table with a chance of ``weight`` against what the seated ones weigh,
    their number less ``discount`` per table. After ``SINGLY`` customers, groups of
    1 / ``SINGLY`` of those seated share a chance."""
    tables = np.minimum(customers, 1)
    live, seated = np.flatnonzero(customers > 1), 1
    while len(live):
        step = max(1, seated // SINGLY)
        chance = weight[live] / (weight[live] + seated - discount * tables[live])
        tables[live] += random.binomial(np.minimum(customers[live] - seated, step), chance)
        seated += step
        live = live[customers[live] > seated]
    return tables


def predicted(customers: np.ndarray, tables: np.ndarray, everyone: np.ndarray | int, all_tables: np.ndarray | int,
              above: np.ndarray | float, discount: float, strength: float) -> np.ndarray:
    """Probability that a restaurant serves a dish next, given that of its parent (``above``)."""
    return (customers - discount * tables + (strength + discount * all_tables) * above) / (strength + everyone)


class Root(NamedTuple):
    """The parent of all restaurants: its customers and tables, and what stays the same in all sweeps."""

    customers: int
    tables: int
    known_words: int
    discounts: tuple[float, float]
    strength: float

    @property
    def any_word(self) -> float:
        """Probability of each known word, and of one unknown word, before anyone is seated."""
        return 1 / (self.known_words + 1)


class Seating:
    """Who sits where for the words of one bucket, in the restaurants and at the root.

    A single customer of a dish always has one table. So only dishes with more customers are
    listed (``word``, ``customers``), and single ones are counted per word (``single``)."""

    def __init__(self, word: np.ndarray, customers: np.ndarray, single: np.ndarray, seated: np.ndarray | None = None):
        self.word, self.customers, self.single = word, customers, single
        self.tables = np.ones(len(word), np.int64) if seated is None else seated[:len(word)]
        self._order()
        self.root_tables = np.minimum(self.root_customers, 1) if seated is None else seated[len(word):]

    def _order(self) -> None:
        """Every table is a customer at the root."""
        self.root_customers = self.single + np.bincount(self.word, self.tables, len(self.single)).astype(np.int64)

    @property
    def seated(self) -> np.ndarray:
        return np.concatenate([self.tables, self.root_tables])

    def common(self, root: Root) -> np.ndarray:
        """Probability of each word at the root."""
        return predicted(
            self.root_customers, self.root_tables, root.customers, root.tables, root.any_word, root.discounts[1], root.strength)

    def sweep(self, all_tables: np.ndarray, root: Root, random: np.random.Generator) -> None:
        """Seat the customers of every dish afresh, given all other dishes and the root.

        ``all_tables`` are those of the restaurant of each dish."""
        own, parent = root.discounts
        weight = (root.strength + own * all_tables) * self.common(root)[self.word]
        self.tables = seat(self.customers, weight, own, random)
        self._order()
        weight = np.full(len(self.single), (root.strength + parent * root.tables) * root.any_word)
        self.root_tables = seat(self.root_customers, weight, parent, random)


class Cells:
    """The pairs of words that blocks sent to one bucket, each once."""

    def __init__(self, pairs: pa.Table):
        steps = [np.cumsum(unpack(data, np.uint64)) for data in pairs["words"].to_pylist()]
        before = [np.cumsum(unpack(data, np.uint64)) & RESTAURANT for data in pairs["restaurants"].to_pylist()]
        words, word = np.unique(np.concatenate(steps), return_inverse=True)
        self.restaurants, restaurant = np.unique(np.concatenate(before), return_inverse=True)
        cells, self.asked = np.unique(word << 32 | restaurant, return_inverse=True)
        self.word, self.restaurant = cells >> 32, cells & (1 << 32) - 1
        self.customers = np.bincount(self.asked, unpacked(pairs["customers"]), len(cells)).astype(np.int64)
        self.live = self.customers > 1
        self.single = np.bincount(self.word[self.customers == 1], minlength=len(words))
        self.sizes = [len(part) for part in steps]

    def seating(self, seated: np.ndarray | None = None) -> Seating:
        return Seating(self.word[self.live], self.customers[self.live], self.single, seated)


def text_blocks(documents: DataFrame, buckets: int, block_words: int) -> DataFrame:
    """Blocks of texts (``id``, ``learn``, ``text``), each as one row with its documents and, per
    bucket, a row with its distinct pairs of words.

    ``tokens`` are places in the pairs of the block, which are sorted by the hashes of the word
    and of the one before. ``words`` and ``restaurants`` hold the steps from hash to hash. The
    ``key`` is the bucket or, for documents, a negative number of the block's own."""
    id_type = documents.schema["id"].dataType
    schema = StructType([StructField("ids", ArrayType(id_type)), *StructType.fromDDL(
        "key bigint, block bigint, lengths binary, tokens binary, words binary, restaurants binary, customers binary").fields])

    def block(number: int, ids: list, learn: list, texts: list[list[bytes]]) -> Iterator[dict]:
        known: dict[bytes, int] = {b"": 0}  # also the end of a text, and what comes before its first word
        lengths = np.array([len(words) + 1 for words in texts], np.int64)
        word = np.zeros(int(lengths.sum()), np.int64)
        ends = np.cumsum(lengths)
        for words, end in zip(texts, ends, strict=True):
            word[end - len(words) - 1:end - 1] = [known.setdefault(w, len(known)) for w in words]
        hashes = np.array([*map(xxhash.xxh3_64_intdigest, known)], np.uint64)
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        word = rank[word]
        before = np.concatenate([rank[:1], word[:-1]])
        pairs, tokens = np.unique(word << 32 | before, return_inverse=True)
        seen = np.bincount(tokens, np.repeat(np.array(learn, float), lengths), len(pairs)).astype(np.int64)
        hashes = hashes[order]
        of_pair, restaurants = hashes[pairs >> 32], hashes[pairs & (1 << 32) - 1] >> np.uint64(16)
        cuts = np.searchsorted(place(of_pair >> np.uint64(32), buckets), np.arange(buckets + 1))
        yield {"key": -1 - number, "block": number, "ids": ids, "lengths": pack(lengths), "tokens": pack(tokens.astype(np.int32))}
        for k in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[k], cuts[k + 1])
            yield {
                "key": int(k), "block": number, "words": pack(np.diff(of_pair[part], prepend=np.uint64(0))),
                "restaurants": pack(np.diff(restaurants[part], prepend=np.uint64(0)) & RESTAURANT), "customers": pack(seen[part])}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        number, size = TaskContext.get().partitionId() << 32, 0
        ids, learn, texts = [], [], []

        def finished() -> Iterator[pa.RecordBatch]:
            for row in block(number, ids, learn, texts):
                yield pa.RecordBatch.from_pylist([row], arrow)

        for batch in slices(batches, 64):
            for key, use, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids.append(key)
                learn.append(use)
                texts.append((text or "").encode().lower().split())
                size += len(texts[-1]) + 1
                if size >= block_words:
                    yield from finished()
                    number, size, ids, learn, texts = number + 1, 0, [], [], []
        if ids:
            yield from finished()

    return documents.select("id", "learn", "text").mapInArrow(split, schema)


def place(first_bits: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket for the first 32 bits of a hash. Buckets follow the order of the hashes."""
    return (first_bits * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


SENT = "bucket bigint, home bigint, tables binary, sums array<bigint>"


def open_restaurants(pairs: DataFrame, buckets: int) -> DataFrame:
    """The first seats of every bucket: one table per dish.

    A row without ``home`` holds the seats of the bucket with its dishes (``cells``). The others tell the
    homes which restaurants the bucket has to do with, and their customers and tables in it."""
    def first(pairs: pa.Table) -> pa.Table:
        cells, bucket = Cells(pairs), pairs["key"][0].as_py()
        seating, count = cells.seating(), len(cells.restaurants)
        single = np.bincount(cells.restaurant[cells.customers == 1], minlength=count)
        live = cells.restaurant[cells.live]
        levels = cells.customers, seating.root_customers
        sums = [int(cells.customers.sum()), int(seating.root_customers.sum()), int(seating.root_tables.sum()),
                *(int((level == k).sum()) for level in levels for k in (1, 2))]
        rows = [{"bucket": bucket, "tables": pack(seating.seated), "sums": sums,
                 "cells": [*map(pack, (seating.word, live, seating.customers, seating.single, single))]}]
        customers = np.bincount(cells.restaurant, cells.customers, count).astype(np.int64)
        tables = single + np.bincount(live, minlength=count)
        cuts = np.searchsorted(place(cells.restaurants >> np.uint64(16), buckets), np.arange(buckets + 1))
        for home in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[home], cuts[home + 1])
            steps = np.diff(cells.restaurants[part], prepend=np.uint64(0))
            rows.append({"bucket": bucket, "home": int(home), "restaurants": pack(steps),
                         "customers": pack(customers[part]), "tables": pack(tables[part])})
        return pa.Table.from_pylist(rows, to_arrow_schema(schema))

    schema = StructType.fromDDL(SENT + ", restaurants binary, customers binary, cells array<binary>")
    return pairs.groupBy("key").applyInArrow(first, schema)


def add_up(homes: DataFrame, sent: DataFrame) -> DataFrame:
    """Totals of the restaurants over all buckets, for each bucket in the order in which it sent its ``tables``."""
    def total(asked: pa.Table, sent: pa.Table) -> pa.Table:
        asked, sent = asked.sort_by("asker"), sent.sort_by("bucket")
        parts = [np.cumsum(unpack(data, np.uint64)) for data in asked["restaurants"].to_pylist()]
        restaurant = np.unique(np.concatenate(parts), return_inverse=True)[1]
        totals = np.bincount(restaurant, unpacked(sent["tables"])).astype(np.int64)[restaurant]
        answers = np.split(totals, np.cumsum([len(part) for part in parts])[:-1])
        return pa.table({"bucket": asked["asker"], "home": asked["key"], "tables": pa.array([*map(pack, answers)], pa.binary())})

    return homes.groupBy("key").cogroup(sent.groupBy("home")).applyInArrow(total, "bucket bigint, home bigint, tables binary")


def _received(rows: pa.Table) -> tuple[np.ndarray | None, list[np.ndarray]]:
    """The seats that a bucket kept, and the totals that each home sent it."""
    rows = rows.sort_by([("home", "ascending")]).to_pylist()
    kept = [unpack(row["tables"]) for row in rows if row["home"] is None]
    return kept[0] if kept else None, [unpack(row["tables"]) for row in rows if row["home"] is not None]


def sweep_buckets(cells: DataFrame, state: DataFrame, root: Root, number: int) -> DataFrame:
    """Seat everyone afresh; returns the seats and, for the homes, the tables of each restaurant."""
    def sweep(cells: pa.Table, state: pa.Table) -> pa.Table:
        bucket = cells["key"][0].as_py()
        word, restaurant, customers, by_word, by_restaurant = map(unpack, cells["cells"][0].as_py())
        seated, totals = _received(state)
        seating = Seating(word, customers, by_word, seated)
        seating.sweep(np.concatenate(totals)[restaurant], root, np.random.default_rng([bucket, number]))
        tables = by_restaurant + np.bincount(restaurant, seating.tables, len(by_restaurant)).astype(np.int64)
        homes = sorted(home for home in state["home"].to_pylist() if home is not None)
        parts = np.split(tables, np.cumsum([len(part) for part in totals])[:-1])
        sums = [int(seating.root_customers.sum()), int(seating.root_tables.sum())]
        return pa.Table.from_pylist(
            [{"bucket": bucket, "tables": pack(seating.seated), "sums": sums},
             *({"bucket": bucket, "home": home, "tables": pack(part)} for home, part in zip(homes, parts, strict=True))],
            arrow)

    arrow = to_arrow_schema(StructType.fromDDL(SENT))
    return cells.groupBy("key").cogroup(state.groupBy("bucket")).applyInArrow(sweep, SENT)


def _sums(sent: DataFrame, count: int) -> list[int]:
    return [value or 0 for value in sent.agg(*[F.sum(F.col("sums")[k]) for k in range(count)]).first()]


def score_texts(
    documents: DataFrame,
    learn: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    burn_in: int = 1,
    samples: int = 3,
    strength: float = 1.0,
    block_words: int = BLOCK_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Log probability of every text under a model learnt from the rows where ``learn`` holds.

    A-Z are read in lower case, words are split at ASCII white space, and the end of a
    text counts as a token. Seats are sampled in ``burn_in + samples`` sweeps; predictive
    probabilities are averaged over the last ``samples`` of them.

    Returns the id, ``n_tokens``, ``n_known`` (tokens that occur in the texts learnt from),
    ``train_tokens``, ``base_score`` (log10 probability if words came independently, each
    with half a count added), ``score`` (log10, of the model) and ``perplexity`` per token.

    Null texts count as empty: they have only their end. Rows that repeat an id are scored
    and learnt from like any others, null ``learn`` means no. An empty table gives no rows.
    With nothing to learn from, all tokens are unknown and have probability 1.
    """
    chosen = documents.select(
        F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // bucket_bytes

    def dealt(rows: DataFrame) -> DataFrame:
        """Rows that stay where their key is, so that later steps bring only small tables to them.

        They are kept in memory outside the heap, if the session has any, so that they take none from
        other work. Otherwise they are read from the files of the same shuffle again."""
        return rows.repartition(2 * buckets, "key").persist(StorageLevel(False, True, True, False))

    blocks = dealt(text_blocks(chosen, buckets, block_words))
    pairs = blocks.where("key >= 0").select("key", "block", "words", "restaurants", "customers")
    opened = stored(open_restaurants(pairs, buckets))
    cells = dealt(opened.where("home is null").select(F.col("bucket").alias("key"), "cells"))
    homes = dealt(opened.where("home is not null").select(F.col("home").alias("key"), F.col("bucket").alias("asker"), "restaurants"))

    tokens, ordered, tables, *counts = _sums(opened, 7)
    discounts = tuple(min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.5 for once, twice in (counts[:2], counts[2:]))
    root = Root(ordered, tables, tables, discounts, strength)
    half = 0.5 * (root.known_words + 1)

    def state_of(sent: DataFrame) -> DataFrame:
        kept = sent.where("home is null").select("bucket", "home", "tables")
        return kept.union(stored(add_up(homes, sent.where("home is not null").select("home", "bucket", "tables"))))

    everyone = add_up(homes, opened.where("home is not null").select("home", "bucket", F.col("customers").alias("tables")))
    state, sampled, roots = state_of(opened), everyone.withColumn("sweep", F.lit(0)), {}
    for number in range(1, 1 + burn_in + samples):
        sent = stored(sweep_buckets(cells, state, root, number))
        state, root = state_of(sent), root._replace(**dict(zip(("customers", "tables"), _sums(sent, 2), strict=True)))
        if number > burn_in:
            sampled, roots[number] = sampled.union(state.withColumn("sweep", F.lit(number))), root

    def answer(pairs: pa.Table, sampled: pa.Table) -> pa.Table:
        cells, sweep = Cells(pairs), sampled["sweep"].to_numpy()
        customers = np.concatenate(_received(sampled.filter(pa.array(sweep == 0)))[1])[cells.restaurant]
        chance, tables = np.zeros(len(cells.word)), np.minimum(cells.customers, 1)
        for number, root in roots.items():
            seated, totals = _received(sampled.filter(pa.array(sweep == number)))
            seating = cells.seating(seated)
            tables[cells.live] = seating.tables
            chance += predicted(cells.customers, tables, customers, np.concatenate(totals)[cells.restaurant],
                                seating.common(root)[cells.word], root.discounts[0], strength) / samples
        of_word = np.bincount(cells.word, cells.customers)[cells.word].astype(np.int64)
        logs, cuts = np.log10(chance).astype(np.float32), np.cumsum(cells.sizes)[:-1]
        blocks = pairs["block"].to_numpy()
        return pa.table({
            "key": -1 - blocks, "bucket": np.full(len(blocks), pairs["key"][0].as_py()),
            "logs": pa.array([pack(logs[asked]) for asked in np.split(cells.asked, cuts)], pa.binary()),
            "counts": pa.array([pack(of_word[asked]) for asked in np.split(cells.asked, cuts)], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        logs, counts = unpacked(answers["logs"], np.float32), unpacked(answers["counts"])
        lengths, of_token = unpacked(texts["lengths"]), unpacked(texts["tokens"], np.int32)
        document = np.repeat(np.arange(len(lengths)), lengths)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(document, values[of_token], len(lengths))

        found = total(logs.astype(float))
        return pa.table({
            id_column: texts["ids"].combine_chunks().flatten(), "n_tokens": lengths, "n_known": total(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(lengths), tokens), "base_score": total(np.log10((counts + 0.5) / (tokens + half))),
            "score": found, "perplexity": 10 ** np.minimum(-found / lengths, 300)})

    answers = pairs.groupBy("key").cogroup(sampled.groupBy("bucket")).applyInArrow(
        answer, "key bigint, bucket bigint, logs binary, counts binary")
    texts = blocks.where("key < 0").select("key", "ids", "lengths", "tokens")
    schema = extended(documents.select(id_column).schema, "n_tokens bigint, n_known bigint, train_tokens bigint, "
                                                          "base_score double, score double, perplexity double")
    scores = stored(texts.groupBy("key").cogroup(answers.groupBy("key")).applyInArrow(score, schema))
    for rows in (blocks, cells, homes):
        rows.unpersist()
    return scores
