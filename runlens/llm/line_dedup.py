"""Passages that repeat across documents: every later copy of a run of words goes.

A run of words has a fingerprint: the smallest hash of the shorter runs in it. Equal runs
have equal ones wherever they stand. Neighbouring runs that share theirs form a stretch,
and stretches are compared first, as wholes. Single runs are compared only where stretches
differ but have a fingerprint in common, which is where a repeated passage begins or ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import extended, slices
from runlens.session import stored

#: Words that a repeated run has at least.
RUN_WORDS = 50
#: Odd multipliers that mix two hashes.
MIXERS = np.random.default_rng(50).integers(0, 2**64, 2, np.uint64) | np.uint64(1)

#: The lower half of a hash.
LOWER = np.uint64(2**32 - 1)


def over_runs(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """``combine`` over every run of ``width`` values, by joining shorter runs that may overlap."""
    held = 1
    while held < width:
        step = min(held, width - held)
        values = combine(values[:-step], values[step:])
        held += step
    return values


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes, in which the order counts."""
    both = (left ^ (right * MIXERS[0])) * MIXERS[1]
    return both ^ (both >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    return np.array([*map(xxhash.xxh3_64_intdigest, (text or "").split())], np.uint64)


def stretches(text: str | None, run_words: int) -> list[np.ndarray]:
    """Where the first and the last run of each stretch start, its fingerprint, and a hash of all its words."""
    words = word_hashes(text)
    if len(words) < run_words:
        return [np.zeros(0, np.int64)] * 4
    short = (run_words + 1) // 2
    shorter, runs = over_runs(words, short, mixed), over_runs(words, run_words, mixed)
    # the upper half of a hash decides, then the place, so that equal runs choose alike
    placed = (shorter & ~LOWER) | np.arange(len(shorter), dtype=np.uint64)
    least = (over_runs(placed, run_words - short + 1, np.minimum) & LOWER).astype(np.int64)
    first = np.flatnonzero(np.diff(least, prepend=-1))
    last = np.append(first[1:], len(runs)) - 1
    whole = mixed(mixed(runs[first], runs[last]), (last - first).astype(np.uint64))
    return [first, last, shorter[least[first]].view(np.int64), whole.view(np.int64)]


def _rows(batch: pa.RecordBatch, found: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """One row per value found in the texts of a batch, behind the ``id`` and ``text_hash`` of the text."""
    row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
    values = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), *values], names=names)


def repeated_runs(documents: DataFrame, run_words: int = RUN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs to delete per document (``id``, ``text_hash``, ``runs``), as numbers of the
    words with which the ``first`` and the ``last`` of several neighbouring runs start.

    Of equal runs, the one in the document with the smallest id, and there the first, stays.
    Each part of a passage goes that has any earlier copy, and no pairs of copies are formed."""
    keyed = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    key = keyed.select("id", "text_hash").schema
    cut_up, single = extended(key, "first bigint, last bigint, print bigint, whole bigint"), extended(key, "first bigint, run bigint")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _rows(batch, [stretches(t, run_words) for t in batch.column(2).to_pylist()], cut_up.names)

    def single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 50):
            found = []
            for text, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                starts = np.concatenate([np.arange(part["first"], part["last"] + 1) for part in parts])
                found.append([starts, over_runs(word_hashes(text), run_words, mixed)[starts].view(np.int64)])
            yield _rows(batch, found, single.names)

    every = stored(keyed.mapInArrow(cut, cut_up))
    shared = stored(every.groupBy("print").count().where("count > 1").select("print"))
    met = stored(every.join(shared, "print"))
    place = F.struct("id", "text_hash", "first", "last")
    kinds = stored(met.groupBy("whole").agg(F.min("print").alias("print"), F.min(place).alias("kept"), F.count("*").alias("copies")))
    copied = met.join(kinds.where("copies > 1").select("whole", "kept"), "whole").where(~place.eqNullSafe(F.col("kept")))

    unlike = kinds.groupBy("print").count().where("count > 1").select("print")
    parts = stored(
        kinds.join(unlike, "print").select("kept.*").groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("first", "last")).alias("parts")))
    texts = keyed.alias("d").join(parts.alias("p"), F.col("d.id").eqNullSafe(F.col("p.id")) & (F.col("d.text_hash") == F.col("p.text_hash")))
    runs = stored(texts.select("d.*", "parts").mapInArrow(single_runs, single))
    place = F.struct("id", "text_hash", "first")
    earliest = runs.groupBy("run").agg(F.min(place).alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    later = runs.join(earliest, "run").where(~place.eqNullSafe(F.col("kept")))
    return stored(
        copied.select("id", "text_hash", "first", "last").union(later.select("id", "text_hash", "first", F.col("first").alias("last")))
        .groupBy("id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def without_words(text: str, gone: np.ndarray) -> tuple[str, int]:
    """A text without the words marked in ``gone``, and how many lines went with them.

    A line goes when all its words do, and an empty one when the words on both sides do."""
    lines = text.split("\n")
    if gone.all():
        return "", len(lines)
    kept, at = [], 0
    for line in lines:
        starts = [m.start() for m in re.finditer(r"\S+", line)]
        own = gone[at:at + len(starts)]
        at += len(starts)
        if not starts:
            if not gone[max(at - 1, 0):at + 1].all():
                kept.append(line)
        elif not own.any():
            kept.append(line)
        elif not own.all():
            ends = [*starts[1:], len(line)]
            left = line[:starts[0]] + "".join([line[a:b] for a, b, out in zip(starts, ends, own, strict=True) if not out])
            kept.append(left.rstrip() if own[-1] else left)
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_runs(
    documents: DataFrame, run_words: int = RUN_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All documents without their repeated runs, and ``removed_lines``, how many lines went whole.

    A run of at least ``run_words`` words stays where it stands first, by id and then by
    place, and goes everywhere else, within a document too; of words that go on repeating
    themselves, the first round stays. Runs may begin and end inside a line, whose other
    words then stay. White space between words doesn't count when comparing. The other
    lines keep their text and order. A copy of a whole document ends up empty.

    Null and empty texts stay as they are. Rows that repeat both id and text are edited
    alike. Null ids count as the smallest. A column ``removed_lines`` is replaced; an
    empty table gives no rows.
    """
    runs = repeated_runs(documents, run_words, id_column, text_column)
    columns = [c for c in documents.columns if c != "removed_lines"]
    rows = documents.select(F.struct(*columns).alias("row"), F.col(id_column).alias("own_id"), F.xxhash64(text_column).alias("own_hash"))
    joined = rows.join(runs, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    edited = joined.select("row.*", F.col("runs").alias("removed_lines"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index(text_column)
        for batch in slices(batches):
            texts, counts = batch.column(at).to_pylist(), []
            for k, own in enumerate(batch.column(len(columns)).to_pylist()):
                lines = 0
                if own:
                    gone = np.zeros(len(texts[k].split()), bool)
                    for run in own:
                        gone[run["first"]:run["last"] + run_words] = True
                    texts[k], lines = without_words(texts[k], gone)
                counts.append(lines)
            arrays = [*map(batch.column, range(len(columns))), pa.array(counts, pa.int32())]
            arrays[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "removed_lines"])

    return edited.mapInArrow(edit, extended(documents.select(*columns).schema, "removed_lines int"))
