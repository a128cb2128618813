"""Short codes for vectors: each part of a vector is named by the codebook entry nearest to it.

All work is on integers, so codes, errors and codebooks are exact and do not depend on
how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import extended, slices
from runlens.session import stored

#: Largest integer component, plus or minus. Beyond it squared distances could leave 64 bits.
LARGEST = 1 << 27
#: Rows encoded at a time, which bounds the dictionaries and tables in memory.
ROWS = 1024


class Codebooks:
    """Entries of every part position, as an integer array ``[parts, entries, width]``."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every part, ties to the lower index, and the squared distance left, summed over parts.

        Each dimension gets a dictionary of the distinct integers in it, and a table of
        their squared differences to all entries. The distances of a part are then rows
        gathered from these tables by dictionary code and added up."""
        parts, count, width = self.entries.shape
        codes, error = np.zeros((len(vectors), parts), np.int64), np.zeros(len(vectors), np.int64)
        for part in range(parts):
            distance = np.zeros((len(vectors), count), np.int64)
            for k in range(width):
                values, code = np.unique(vectors[:, part * width + k], return_inverse=True)
                table = (values[:, None] - self.entries[part, :, k]) ** 2
                distance += table[code]
            codes[:, part] = distance.argmin(1)
            error += distance.min(1)
        return codes, error

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for, in integers."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)


def integer_vectors(vectors: DataFrame, vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """Vectors as ``integers``, ``floor(scale * x)`` of each component, beside all other columns.

    Vectors that are null, empty, or hold null, NaN or infinite components are dropped."""
    x = F.col(vector_column).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = vectors.where((F.size(x) > 0) & usable)
    return kept.withColumn("integers", F.transform(x, lambda v: F.floor(v * scale)))


def fit_codebooks(rows: DataFrame, id_column: str, parts: int, entries: int, rounds: int) -> Codebooks:
    """Learn the codebooks from ``integers`` of all rows.

    They start as the parts of the ``entries`` smallest ids. In every round each task
    sums its parts by nearest entry, so that only ``parts * entries`` sums per task are
    shuffled, whatever the number of equal vectors; entries become the floor of the mean
    of their parts, and unused ones stay."""
    first = rows.select(id_column, "integers").orderBy(id_column, "integers").limit(entries).toArrow()
    start = _array(first["integers"].combine_chunks(), len(first["integers"][0]))
    if start.shape[1] % parts:
        raise ValueError(f"Vectors must have a number of components that {parts} divides.")
    width = start.shape[1] // parts
    books = Codebooks(start.reshape(len(start), parts, width).swapaxes(0, 1).copy())
    for _ in range(rounds):
        sums = _sums_by_entry(rows, books).groupBy("cell").agg(
            F.sum("members").alias("members"), *[F.sum(F.col("total")[k]).alias(f"total_{k}") for k in range(width)])
        moved = books.entries.reshape(-1, width).copy()
        for row in sums.collect():  # at most parts * entries rows
            moved[row["cell"]] = [row[f"total_{k}"] // row["members"] for k in range(width)]
        books = Codebooks(moved.reshape(books.entries.shape))
    return books


def _sums_by_entry(rows: DataFrame, books: Codebooks) -> DataFrame:
    parts, count, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros(parts * count, np.int64), np.zeros((parts * count, width), np.int64)
        for batch in slices(batches, ROWS):
            vectors = _array(batch.column(0), parts * width)
            cell = books.encode(vectors)[0] + np.arange(parts) * count
            members += np.bincount(cell.ravel(), minlength=len(members))
            np.add.at(totals, cell.ravel(), vectors.reshape(-1, width))
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(members[used]), pa.array([*totals[used]], pa.list_(pa.int64()))],
            names=["cell", "members", "total"])

    return rows.select("integers").mapInArrow(add_up, "cell bigint, members bigint, total array<bigint>")


def _array(column: pa.Array, width: int) -> np.ndarray:
    """Arrow lists of equal length as rows of an array."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) != len(column) * width or (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError(f"All vectors must have {width} components.")
    if len(flat) and (flat.max() > LARGEST or flat.min() < -LARGEST):
        raise ValueError(f"Components beyond {LARGEST} after scaling can't be coded exactly.")
    return flat.reshape(-1, width)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, Codebooks | None]:
    """All usable vectors with ``codes`` (one entry index per part) and ``error``, and the codebooks.

    ``error`` is the squared distance, in units of ``1 / scale``, between a vector and what
    its codes stand for. Other columns stay, those named ``codes``, ``error`` or
    ``integers`` are replaced. Rows that repeat an id are coded like any others.

    Null and empty vectors and those with null, NaN or infinite components are left out. Without any
    usable vector there are no rows and no codebooks. Vectors of different lengths, and
    components too large for exact distances, raise an error.
    """
    kept = [c for c in vectors.columns if c not in ("codes", "error", "integers", vector_column)]
    rows = stored(integer_vectors(vectors, vector_column, scale).select(*kept, "integers"))
    schema = extended(rows.select(*kept).schema, "codes array<int>, error bigint")
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], schema), None
    books = fit_codebooks(rows, id_column, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            codes, error = books.encode(_array(batch.column(len(kept)), books.entries.shape[0] * books.entries.shape[2]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, range(len(kept))), pa.array([*codes.astype(np.int32)], pa.list_(pa.int32())), pa.array(error)],
                names=schema.names)

    return rows.mapInArrow(encode, schema), books
