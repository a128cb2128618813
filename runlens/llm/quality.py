"""Text quality: gradient-boosted trees over statistics of whole documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import extended
from runlens.session import stored

#: Groups of symbols whose share of the text is counted.
SYMBOLS = (".,;:", "!?", "|", "#$%&*@~^=+<>\\", "()[]{}\"'", "-_/", "0123456789", "\n")
STATISTICS = (
    "words", "word_length", "upper_words", "capital_words", "distinct_words", "repeated_words",
    "longest_repeat", "symbol_words", "distinct_lines", "words_per_line", *(f"symbols_{k}" for k in range(len(SYMBOLS))),
)
#: Labelled rows that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
ENDS_IN_SYMBOL = re.compile(r"[^\w\s.,;:)\"'](?=\s|$)")


def text_statistics(text: str) -> list[float]:
    """Statistics of one text in the order of ``STATISTICS``; all 0 without words.

    Shares are taken over the whole text, so they mean the same at any length."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, lines = len(words), text.split("\n")
    again = list(map(eq, words[1:], words))
    longest = run = 0
    if True in again:
        for same in again:
            run = run + 1 if same else 0
            longest = max(longest, run)
    return [
        np.log1p(n), len(text) / n, sum(map(str.isupper, words)) / n, sum(map(str.istitle, words)) / n,
        len(set(words)) / n, sum(again) / n, longest / n, len(ENDS_IN_SYMBOL.findall(text)) / n,
        len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        *(sum(map(text.count, symbols)) / len(text) for symbols in SYMBOLS),
    ]


def document_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``statistics`` (array of float) of every document; null texts count as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.float32()))], names=[id_column, "statistics"])

    chosen = documents.select(id_column, text_column)
    return chosen.mapInArrow(measure, extended(chosen.select(id_column).schema, "statistics array<float>"))


class BoostedTrees:
    """Binary classifier of gradient-boosted trees grown on histograms.

    All trees are complete to the same depth and lie in three flat arrays: node
    ``k`` of a tree has the children ``2k + 1`` and ``2k + 2``. Rows go down all trees
    at once. A node that should not split sends every row to the left."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least
        inner = (1 << depth) - 1
        self.feature = np.zeros((trees, inner), np.int64)
        self.threshold = np.full((trees, inner), np.inf)
        self.value = np.zeros((trees, 1 << depth))
        self.start = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit to labels 0 and 1. With one class only, the score is its smoothed share."""
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.start = float(np.log(share / (1 - share)))
        if len({*labels.tolist()}) < 2:
            return self
        n, width = rows.shape
        edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, self.bins)[1:-1])) for k in range(width)]
        binned = np.stack([np.searchsorted(e, rows[:, k], "left") for k, e in enumerate(edges)], axis=1)
        raw = np.full(n, self.start)
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-raw))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(n, np.int64)
            for level in range(self.depth):
                self._split(tree, level, node, binned, edges, slope, curve)
                k = node + (1 << level) - 1
                value = rows[np.arange(n), self.feature[tree, k]]
                node = 2 * node + (value > self.threshold[tree, k])
            leaves = 1 << self.depth
            gain, weight = np.bincount(node, slope, leaves), np.bincount(node, curve, leaves)
            self.value[tree] = self.rate * gain / (weight + self.least)
            raw += self.value[tree, node]
        return self

    def _split(self, tree, level, node, binned, edges, slope, curve) -> None:
        """Choose feature and threshold for every node of a level from histograms."""
        nodes, best = 1 << level, np.full(1 << level, 1e-6)
        for k, edge in enumerate(edges):
            if not len(edge):
                continue
            width = len(edge) + 1
            cell = node * width + binned[:, k]
            left_slope = np.bincount(cell, slope, nodes * width).reshape(nodes, width).cumsum(1)
            left_curve = np.bincount(cell, curve, nodes * width).reshape(nodes, width).cumsum(1)
            slopes, curves = left_slope[:, -1:], left_curve[:, -1:]
            gain = (left_slope**2 / (left_curve + self.least) + (slopes - left_slope)**2 / (curves - left_curve + self.least)
                    - slopes**2 / (curves + self.least))[:, :-1]
            at = gain.argmax(1)
            better = gain[np.arange(nodes), at] > best
            best = np.where(better, gain[np.arange(nodes), at], best)
            here = np.flatnonzero(better)
            self.feature[tree, here + nodes - 1] = k
            self.threshold[tree, here + nodes - 1] = edge[at[here]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree, node = np.arange(self.trees), np.zeros((len(rows), self.trees), np.int64)
        for _ in range(self.depth):
            value = np.take_along_axis(rows, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[tree, node])
        leaf = node - ((1 << self.depth) - 1)
        return 1 / (1 + np.exp(-(self.start + self.value[tree, leaf].sum(1))))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Score every document from 0 to 1: the probability of label 1.

    ``labels`` holds the ids and labels to learn from. At most ``sample_rows``
    labelled documents, picked by a hash of their id, are fitted on the driver; only
    their statistics travel. Ids, languages and sources play no part in a score.

    Null labels are ignored. Empty and null texts get a score too. Every row of
    ``documents`` gives one row; an empty table gives none.
    """
    measured = stored(document_statistics(documents, id_column, text_column))
    known = labels.where(F.col(label_column).isNotNull()).groupBy(id_column).agg(F.max(label_column).alias("label"))
    sample = (
        measured.join(known, id_column).select("label", "statistics")
        .orderBy(F.xxhash64(F.col(id_column)), "label", "statistics").limit(sample_rows).toArrow()
    )
    model = BoostedTrees().fit(
        np.array(sample["statistics"].to_pylist(), float).reshape(-1, len(STATISTICS)),
        np.array(sample["label"].to_pylist(), float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], names=[id_column, "score"])

    return measured.mapInArrow(score, extended(measured.select(id_column).schema, "score double"))
