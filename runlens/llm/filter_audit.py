"""How text filters interact: what each one removes, in every order they could run in.

Documents are counted once by which filters they fail. These counts form a tensor with
one axis of length 2 (pass, fail) per filter, and every figure of every order is a sum
over some of its cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.batches import extended, slices

FILTERS = "ABCDE"
#: Least number of words (A), least share of distinct words (B) and largest share of capitals (C), in percent.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Characters that a clean text doesn't hold (D).
SYMBOLS = b"#$%&*|"
#: What a selector takes along an axis of the tensor.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def failed_filters(text: str) -> int:
    """Filters A to D that a text fails, as bits with A the lowest. Only ASCII white space parts words."""
    coded = text.encode()
    words = coded.split()
    capitals = len(coded) - len(coded.translate(None, CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS * len(text)) << 2
        | (len(coded.translate(None, SYMBOLS)) < len(coded)) << 3
    )


def document_failures(documents: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """Per document its id, ``part``, the filters of A to D it fails (``mask``), and a digest of its whole text."""
    chosen = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.col(text_column).alias("text"))
    schema = extended(chosen.select("id", "part").schema, "mask int, digest binary")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())], names=schema.names)

    return chosen.mapInArrow(check, schema)


def failure_counts(failures: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """Documents by ``part`` and failed filters (``mask``, now with E): how many, and how many good and toxic ones.

    Documents of equal text, part and labels are counted together before texts are
    compared, so a text that a third of all rows share is a few rows by then."""
    good_and_toxic = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    own = F.struct(F.col("id").isNull().alias("unnamed"), "id")
    alike = (
        failures.join(good_and_toxic, "id", "left").fillna(False, ["good", "toxic"])
        .groupBy("digest", "part", "mask", "good", "toxic", "id").agg(F.count("*").alias("rows"))
        .groupBy("digest", "part", "mask", "good", "toxic")
        .agg(F.sum("rows").alias("rows"), F.min(F.struct(own.alias("own"), "rows")).alias("first"))
    )
    # the rows of the smallest id pass filter E, all others of the same text fail it
    is_first = F.col("first.own") == F.min("first.own").over(Window.partitionBy("digest"))
    alike = alike.withColumn("unique", F.when(is_first, F.col("first.rows")).otherwise(0))
    counted = alike.select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct(F.col("mask"), F.col("unique").alias("rows")),
            F.struct((F.col("mask") + 16).alias("mask"), (F.col("rows") - F.col("unique")).alias("rows")))).alias("cell"))
    rows = F.col("cell.rows")
    return counted.groupBy("part", F.col("cell.mask").alias("mask")).agg(
        F.sum(rows).alias("rows"), F.sum(F.when(F.col("good"), rows).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), rows).otherwise(0)).alias("toxic"))


def order_steps() -> list[tuple[str, int]]:
    """Every order of the filters with each of its steps, from 1."""
    return [("".join(order), step) for order in permutations(FILTERS) for step in range(1, len(FILTERS) + 1)]


def audit_figures(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Figures of every order and step from the counts of one part.

    ``counts`` is ``[3, 32]``: documents, good and toxic ones by failed filters. Each is
    reshaped to 2x2x2x2x2, and a selector per axis and step takes pass, fail or all."""
    steps = order_steps()
    tensors = counts.reshape(3, 2, 2, 2, 2, 2)  # axes E, D, C, B, A, as A is the lowest bit

    def contract(choose) -> np.ndarray:
        select = np.array([[choose(order.index(name) + 1, step) for order, step in steps] for name in reversed(FILTERS)])
        return np.einsum("tedcba,xe,xd,xc,xb,xa->tx", tensors, *select)

    removed, good_lost, toxic_lost = contract(lambda at, step: PASS if at < step else FAIL if at == step else ALL)
    failing = contract(lambda at, step: FAIL if at == step else ALL)[0]
    own = np.array([FILTERS.index(order[step - 1]) for order, step in steps])
    return {
        "kept": contract(lambda at, step: PASS if at <= step else ALL)[0],
        "removed": removed,
        "redundant": failing - removed,
        "unique_fails": contract(lambda at, step: FAIL if at == step else PASS)[0],
        "good_lost": good_lost,
        "toxic_lost": toxic_lost,
        "shapley": np.bincount(own, removed, len(FILTERS)).astype(np.int64)[own],
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "lang",
) -> DataFrame:
    """One row per part, order of the five filters and step: what this step keeps, removes and loses.

    A document fails A with under 200 words, B if under half of its words are distinct, C
    with over 3 % capitals, D if it holds any of ``#$%&*|``, and E if a smaller id has the
    same text. ``redundant`` counts what an earlier step removed already, ``unique_fails``
    what no other filter catches, ``good_lost`` and ``toxic_lost`` removed documents with
    these labels, and ``shapley`` what the filter removes over all orders together.

    Null texts count as empty, null parts as the empty string. Rows that repeat the
    smallest id of a text all pass E; null ids count as the largest. Unlabelled documents
    and null labels are neither good nor toxic. An empty table gives no rows.
    """
    counts = failure_counts(document_failures(documents, id_column, text_column, part_column), labels, id_column)
    # at most one cell for each of the 32 ways to fail
    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "rows", "good", "toxic")).alias("cells"))
    orders, steps = zip(*order_steps(), strict=True)
    columns = "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, " \
        "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counted = np.zeros((3, 32), np.int64)
                for cell in cells:
                    counted[:, cell["mask"]] = cell["rows"], cell["good"], cell["toxic"]
                figures = audit_figures(counted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(steps)), pa.array(orders), pa.array(steps, pa.int32()), *map(pa.array, figures.values())],
                    names=["part", "filter_order", "step", *figures])

    return per_part.mapInArrow(audit, columns)
