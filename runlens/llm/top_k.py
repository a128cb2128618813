"""Exact search for the vectors with the largest inner products, by ball trees."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import stored

#: Vectors per shard, per leaf of its tree, and queries per block.
SHARD_ROWS, LEAF_ROWS, BLOCK_ROWS = 8_192, 128, 512
#: How many times more shards each round of a search visits than the one before.
ROUND_GROWTH = 4
#: Whole numbers up to this size are exact as doubles.
EXACT = 2**53


class BallTree:
    """A tree of balls around nearby vectors; each leaf holds a slice of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int, int]] = []
        centres, radii = [], []
        waiting = [(0, len(ids), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            node, own = len(self.nodes), vectors[order[start:end]].astype(float)
            centre = own.mean(0)
            distance = np.sqrt(((own - centre) ** 2).sum(1))
            centres.append(centre)
            radii.append(distance.max())
            self.nodes.append((start, end, -1, -1))
            if parent >= 0:
                s, e, left, _ = self.nodes[parent]
                self.nodes[parent] = (s, e, node, -1) if left < 0 else (s, e, left, node)
            if end - start > LEAF_ROWS and distance.max() > 0:
                # halve along the line between two far points
                one = own[distance.argmax()]
                other = own[((own - one) ** 2).sum(1).argmax()]
                order[start:end] = order[start:end][np.argsort(own @ (other - one), kind="stable")]
                middle = (start + end) // 2
                waiting += [(start, middle, node), (middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of the query, id and score of the best ``k`` vectors of each query.

        ``own`` has the ids of the queries, which aren't their own matches. ``least`` is a
        score known to be reached ``k`` times elsewhere; lower ones are of no use. Nodes
        are visited in the order of the best score they could hold, and a query skips
        those that can't reach its k-th score. Equal scores go to the smaller id.
        """
        lengths = np.sqrt((queries.astype(float) ** 2).sum(1))
        scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        largest = lengths.max(initial=0) * np.sqrt((self.vectors.astype(float) ** 2).sum(1)).max(initial=0)
        kind = float if largest < EXACT else np.int64
        floor = least.copy()

        def offer(node: int, active: np.ndarray) -> None:
            bound = queries[active].astype(float) @ self.centres[node] + lengths[active] * self.radii[node]
            bound += 1e-6 * (1 + np.abs(bound))
            reach = bound >= floor[active]
            if reach.any():
                heapq.heappush(waiting, (-bound[reach].max(), node, active[reach], bound[reach]))

        waiting: list[tuple[float, int, np.ndarray, np.ndarray]] = []
        offer(0, np.arange(len(queries)))
        while waiting:
            _, node, active, bound = heapq.heappop(waiting)
            active = active[bound >= floor[active]]
            start, end, left, right = self.nodes[node]
            if not len(active):
                continue
            if left >= 0:
                offer(left, active)
                offer(right, active)
                continue
            found = np.rint(queries[active].astype(kind) @ self.vectors[start:end].T.astype(kind)).astype(np.int64)
            near = np.broadcast_to(self.ids[start:end], found.shape)
            found = np.where(near == own[active, None], np.iinfo(np.int64).min, found)
            found, near = np.hstack([scores[active], found]), np.hstack([ids[active], near])
            best = np.lexsort((near, ~found), axis=1)[:, :k]
            scores[active], ids[active] = np.take_along_axis(found, best, 1), np.take_along_axis(near, best, 1)
            floor[active] = np.maximum(floor[active], scores[active, -1].astype(float))
        query, rank = np.nonzero((scores > np.iinfo(np.int64).min) & (scores >= least[:, None]))
        return query, ids[query, rank], scores[query, rank]


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with each component as ``floor(scale * x)``.

    Leaves out null ids and vectors that are null or hold null, infinite or NaN components."""
    x = F.transform(vector_column, lambda c: c.cast("double") * scale)
    whole = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(F.col(id_column).isNotNull() & whole).select(
        F.col(id_column).cast("bigint").alias("id"), F.transform(x, lambda c: F.floor(c)).alias("vector"))


def top_k(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    scale: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself excluded.

    ``is_query`` is a condition on ``id`` that picks the queries from the same table.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; with equal scores the
    smaller id comes first, and with fewer vectors all are returned.

    All vectors are dealt into shards with a ball tree each, the queries into blocks.
    A block first searches one shard, then four others, then sixteen, and so on. The k-th
    scores found so far go along to each round, whose shards then skip most balls. A round
    returns about as many candidates as the one before, so their number grows with the
    logarithm of the number of shards. Of equal vectors only the rows with the ``k + 1``
    smallest ids are searched: a query can return no others, and a very common vector
    would otherwise tie with itself in every shard.

    Short vectors count as if they ended in zeros. Of rows that repeat an id, each one
    is a candidate and a query. An empty table gives no rows.
    """
    whole = stored(whole_vectors(vectors, id_column, vector_column, scale))
    equal = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    useful = stored(whole.withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= k + 1).drop("place"))
    rows, width = useful.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = max(1, -(-rows // SHARD_ROWS))

    def packed(number_rows: int, build):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                for start in range(0, batch.num_rows, number_rows):
                    held.append(batch.slice(start, number_rows))
                    if sum(b.num_rows for b in held) >= number_rows:
                        yield row(held)
                        held = []
            if held:
                yield row(held)

        def row(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            matrix = np.zeros((table.num_rows, width), np.int64)
            for n, vector in enumerate(table["vector"].to_pylist()):
                matrix[n, :len(vector)] = vector
            return pa.RecordBatch.from_arrays(
                [pa.array([pickle.dumps(build(table["id"].to_numpy(), matrix))], pa.binary())], names=["data"])

        return pack

    trees = stored(
        useful.repartition(shards, F.xxhash64("id")).mapInArrow(packed(2 * SHARD_ROWS, BallTree), "data binary")
        .select(F.monotonically_increasing_id().alias("tree"), "data"))
    number = (F.row_number().over(Window.orderBy("tree")) - 1).alias("shard")
    trees = stored(trees.join(F.broadcast(trees.select("tree", number)), "tree"))
    shards = max(1, trees.count())
    asked = whole.where(is_query)
    blocks = stored(
        asked.repartition(max(1, -(-asked.count() // BLOCK_ROWS))).mapInArrow(
            packed(BLOCK_ROWS, lambda ids, matrix: (ids, matrix)), "data binary")
        .select(F.monotonically_increasing_id().alias("block"), F.col("data").alias("queries"))
        .withColumn("home", F.pmod(F.xxhash64("block"), F.lit(shards))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, queries, least, block in zip(*(batch.column(n).to_pylist() for n in ("data", "queries", "least", "block")), strict=True):
                ids, matrix = pickle.loads(queries)
                floor = np.full(len(ids), -np.inf)
                for known in least or ():
                    floor[known["position"]] = known["least"]
                query, near, score = pickle.loads(data).search(ids, matrix, k, floor)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(query), block)), pa.array(query), pa.array(ids[query]), pa.array(near), pa.array(score)],
                    names=["block", "position", "query_id", "id", "score"])

    found = "block bigint, position bigint, query_id bigint, id bigint, score bigint"
    order = Window.partitionBy("block", "position").orderBy(F.col("score").desc(), "id")
    best = whole.sparkSession.createDataFrame([], found)
    # packed rows are far larger than their files, so they are joined by shuffles, never sent through the driver
    dealt = trees.repartition(2 * shards, "shard").hint("merge")
    start, end = 0, 1
    while start < shards:
        known = (
            best.groupBy("block", "position").agg(F.min("score").alias("least"), F.count("*").alias("count"))
            .where(F.col("count") >= k).groupBy("block").agg(F.collect_list(F.struct("position", "least")).alias("least")))
        turn = F.explode(F.sequence(F.lit(start), F.lit(min(end, shards) - 1)))
        more = (
            blocks.join(known.hint("merge"), "block", "left").withColumn("turn", turn)
            .withColumn("shard", F.pmod(F.col("home") + F.col("turn"), F.lit(shards)).cast("int"))
            .repartition(2 * shards, "shard").join(dealt, "shard")
            .select("data", "queries", "least", "block").mapInArrow(search, found))
        best = stored(best.union(more).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank"))
        start, end = end, end + ROUND_GROWTH * (end - start)
    return best.withColumn("rank", F.row_number().over(order)).select("query_id", "rank", "id", "score")
