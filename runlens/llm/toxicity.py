"""Toxic passages: a linear-chain conditional random field over the words of a text.

Labels mark whole documents, while the field learns from marked words. So words are
marked first: in toxic documents, those whose form (the word or one of its
beginnings) hardly occurs in clean ones. The field then learns from these marks, and
from their neighbours, how likely each word is part of a toxic passage.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import extended, slices
from runlens.llm.minhash import shingle_set

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as forms of a word.
BEGINNINGS = (3, 4, 5, 6)
#: Toxic and clean labelled documents that the field is fitted on, at most.
SAMPLE_TOXIC, SAMPLE_CLEAN = 2_000, 4_000
#: How much likelier a form is in toxic than in clean documents to mark a word, and the
#: least log likelihood ratio against chance, which keeps rare words from being marked.
LEAST_RATIO, LEAST_EVIDENCE = 4.0, 11.0
#: Words a Python worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Words of all texts that the field is fitted on, at most. The last ones by hash of the id are left out.
SAMPLE_WORDS = 8_000_000
#: Words that go through the chain at a time, unless one text has more.
CHUNK = 1 << 18
#: Texts of the sample that are taken apart at a time while fitting.
FITTED_TEXTS = 200
#: Smallest shingle hashes by which copies in the sample are told.
COPY_HASHES = 16


def word_forms(word: str) -> list[str]:
    """The word in lower case and its beginnings, each marked as such."""
    word = word.lower()
    return ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def chain_marginals(evidence: np.ndarray, starts: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the state toxic (1, not 0) of every word, by forward-backward.

    ``evidence`` is each word's log odds for toxic, ``starts`` marks the first word of
    each text; ``first`` and ``moves`` are positive weights of the first state and of
    each change of state.

    A start forgets what came before, so all texts form one chain. It is cut into
    about sqrt(n) blocks of equal length, and each step handles one word of every
    block: first the product of each block, then the state at each border, then the
    words between.
    """
    n = len(evidence)
    length = int(np.ceil(np.sqrt(max(n, 1))))
    blocks = -(-n // length)
    spare = length * blocks - n
    odds = np.exp(np.clip(np.concatenate([evidence, np.zeros(spare)]), -30, 30))
    begin = np.concatenate([starts, np.ones(spare, bool)])

    def by_step(weights: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(weights.reshape(blocks, length).T)

    # weights of a change from state i to state j at each word
    w00, w10 = (by_step(np.where(begin, first[0], moves[i, 0]) / (1 + odds)) for i in (0, 1))
    w01, w11 = (by_step(np.where(begin, first[1], moves[i, 1]) * odds / (1 + odds)) for i in (0, 1))

    p00, p01, p10, p11 = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for k in range(length):
        p00, p01 = p00 * w00[k] + p01 * w10[k], p00 * w01[k] + p01 * w11[k]
        p10, p11 = p10 * w00[k] + p11 * w10[k], p10 * w01[k] + p11 * w11[k]
        total = p00 + p01 + p10 + p11
        p00, p01, p10, p11 = p00 / total, p01 / total, p10 / total, p11 / total
    into, out_of = np.full(blocks, 0.5), np.full(blocks, 0.5)
    for b in range(1, blocks):
        x = into[b - 1]
        clean, toxic = (1 - x) * p00[b - 1] + x * p10[b - 1], (1 - x) * p01[b - 1] + x * p11[b - 1]
        into[b] = toxic / (clean + toxic)
    for b in range(blocks - 2, -1, -1):
        x = out_of[b + 1]
        clean, toxic = p00[b + 1] * (1 - x) + p01[b + 1] * x, p10[b + 1] * (1 - x) + p11[b + 1] * x
        out_of[b] = toxic / (clean + toxic)

    seen = np.empty((length, blocks))
    for k in range(length):
        clean, toxic = (1 - into) * w00[k] + into * w10[k], (1 - into) * w01[k] + into * w11[k]
        seen[k] = into = toxic / (clean + toxic)
    for k in range(length - 1, -1, -1):
        toxic = seen[k] * out_of
        seen[k] = toxic / (toxic + (1 - seen[k]) * (1 - out_of))
        clean, toxic = w00[k] * (1 - out_of) + w01[k] * out_of, w10[k] * (1 - out_of) + w11[k] * out_of
        out_of = toxic / (clean + toxic)
    return seen.T.reshape(-1)[:n]


class ToxicField:
    """The fitted field: weights of word forms and state changes, and the document score."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.bias = -4.0
        self.first = np.array([1.0, 0.02])
        self.moves = np.array([[1.0, 0.02], [0.5, 0.5]])
        self.scale = np.array([-2.0, 1.0, 1.0])
        self.known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def fit(self, texts: list[str], labels: np.ndarray, weight: np.ndarray, rounds: int = 15) -> ToxicField:
        """Learn from documents labelled 0 or 1. ``weight`` is how many documents each one stands for.

        The field is fitted on every other document, and the document score on the
        rest, so that the score knows how sure the field is about new texts. Of near
        copies only the first counts, or any word of a copied toxic text would seem toxic."""
        own = first_copies(texts)
        texts, labels, weight = [texts[k] for k in own], labels[own], weight[own]
        if len({*labels.tolist()}) < 2:
            self.scale = np.array([4.0 if labels.sum() else -4.0, 0.0, 0.0])
            return self
        half = np.arange(len(texts)) % 2 == 0
        self._fit_words([texts[k] for k in np.flatnonzero(half)], labels[half], rounds)
        rest = np.flatnonzero(~half)
        signs = [self.signs([texts[k] for k in rest[a:a + FITTED_TEXTS]]) for a in range(0, len(rest), FITTED_TEXTS)]
        self._fit_score(np.concatenate([np.zeros((0, 2)), *signs]), labels[rest], weight[rest])
        return self

    def _fit_words(self, texts: list[str], labels: np.ndarray, rounds: int) -> None:
        index: dict[str, int] = {}
        words = [np.array([index.setdefault(w, len(index)) for w in WORD.findall(t)], np.int32) for t in texts]
        ends = np.cumsum([len(some) for some in words])
        document = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends, prepend=0))
        flat = np.concatenate([np.zeros(0, np.int32), *words])
        form_index: dict[str, int] = {}
        forms = [[form_index.setdefault(f, len(form_index)) for f in word_forms(w)] for w in index]
        form = np.array([f for some in forms for f in some], np.int64)
        of_word = np.repeat(np.arange(len(index)), [len(some) for some in forms])

        # documents of each kind that hold a form
        toxic, clean = np.zeros((2, len(form_index)))
        for part in np.split(np.arange(len(flat)), ends[FITTED_TEXTS - 1:-1:FITTED_TEXTS]):
            held = _distinct(np.stack([document[part], flat[part]]).astype(np.int64))
            pairs = _distinct(_expand(held, form, of_word))
            toxic += np.bincount(pairs[1], labels[pairs[0]], len(form_index))
            clean += np.bincount(pairs[1], 1 - labels[pairs[0]], len(form_index))
        telling = _telling(toxic, clean, labels.mean())
        marked_word = np.bincount(of_word, telling[form], len(index)) > 0
        marks = (marked_word[flat] & (labels == 1)[document]).astype(np.int8)

        starts = np.diff(document, prepend=-1) != 0
        weights, squares = np.zeros(len(form_index) + 1), np.full(len(form_index) + 1, 1e-8)
        weights[-1] = self.bias
        known_moves = (marks[:-1] * 2 + marks[1:])[~starts[1:]]
        counts = np.bincount(known_moves, minlength=4).reshape(2, 2) + 1.0
        self.moves = counts / counts.sum(1, keepdims=True)
        # the evidence already holds how rare toxic words are
        self.moves = self.moves / self.moves.mean(0)
        self.first = np.ones(2)
        for _ in range(rounds):
            evidence = np.bincount(of_word, weights[form], len(index)) + weights[-1]
            chance = self._marginals(evidence[flat], starts)
            by_word = np.bincount(flat, marks - chance, len(index))
            slope = np.append(np.bincount(form, by_word[of_word], len(form_index)), by_word.sum()) - 0.05 * weights
            squares += slope**2
            weights += 0.5 * slope / np.sqrt(squares)
        self.bias = float(weights[-1])
        self.weights = {f: float(weights[k]) for f, k in form_index.items() if abs(weights[k]) > 1e-3}

    def _fit_score(self, signs: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
        """Logistic regression of the label on the signs of each document.

        Each Newton step is halved until the likelihood rises, so the fit can't run away
        when toxic and clean documents lie close together."""
        rows = np.column_stack([np.ones(len(signs)), signs])

        def likelihood(scale: np.ndarray) -> float:
            return float(weight @ (labels * (rows @ scale) - np.logaddexp(0, rows @ scale)) - 0.05 * scale @ scale)

        scale = np.zeros(3)
        reached = likelihood(scale)
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(rows @ scale, -30, 30)))
            slope = rows.T @ (weight * (labels - chance)) - 0.1 * scale
            curve = (rows * (weight * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(3)
            step = np.linalg.solve(curve, slope)
            while (now := likelihood(scale + step)) < reached and np.abs(step).max() > 1e-9:
                step /= 2
            if now <= reached:
                break
            scale, reached = scale + step, now
        self.scale = scale

    def chances(self, words: list[list[str]]) -> np.ndarray:
        """Probability of toxic for every word of the texts, one text after the other."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        for word in {w for some in words for w in some} - self.known.keys():
            self.known[word] = self.bias + sum([self.weights.get(f, 0.0) for f in word_forms(word)])
        lengths = np.array([len(some) for some in words])
        evidence = np.fromiter((self.known[w] for some in words for w in some), float, int(lengths.sum()))
        starts = np.zeros(len(evidence), bool)
        starts[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        return self._marginals(evidence, starts)

    def _marginals(self, evidence: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Chain marginals of whole texts, about ``CHUNK`` words at a time. No text is cut."""
        begins = np.flatnonzero(starts)
        cuts = [*np.unique(begins[np.searchsorted(begins, np.arange(0, len(evidence), CHUNK), "right") - 1]), len(evidence)]
        return np.concatenate([np.zeros(0), *(
            chain_marginals(evidence[a:b], starts[a:b], self.first, self.moves) for a, b in zip(cuts, cuts[1:]))])

    def signs(self, texts: list[str]) -> np.ndarray:
        """Per text, the toxic words to expect: how many, and how many against its length."""
        words = [WORD.findall(t) for t in texts]
        return self._signs(words, self.chances(words))

    def _signs(self, words: list[list[str]], chance: np.ndarray) -> np.ndarray:
        lengths = np.array([len(some) for some in words], np.int64)
        document = np.repeat(np.arange(len(words)), lengths)
        expected = np.bincount(document, chance, len(words))
        return np.column_stack([np.log(expected + 0.01), np.log((expected + 0.01) / (lengths + 10))])

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict]]]:
        """Score of each text, and where its toxic words are (character offsets)."""
        words = [WORD.findall(t) for t in texts]
        chance = self.chances(words)
        signs = self._signs(words, chance)
        scores = 1 / (1 + np.exp(-np.clip(self.scale[0] + signs @ self.scale[1:], -30, 30)))
        spans: list[list[dict]] = [[] for _ in texts]
        ends = np.cumsum([len(some) for some in words])
        for k in np.flatnonzero(signs[:, 0] >= np.log(0.5)):
            own = chance[ends[k] - len(words[k]):ends[k]]
            spans[k] = [{"start": m.start(), "end": m.end(), "probability": float(p)}
                        for m, p in zip(WORD.finditer(texts[k]), own, strict=True) if p >= 0.5]
        return scores, spans


def first_copies(texts: list[str]) -> np.ndarray:
    """Places of the texts that share less than half of their smallest shingle hashes with each one before."""
    holders: dict[int, list[int]] = {}
    kept = []
    for k, text in enumerate(texts):
        smallest = shingle_set(text, 5)[:COPY_HASHES].tolist()
        shared = Counter(holder for h in smallest for holder in holders.get(h, ()))
        if 2 * max(shared.values(), default=0) < max(1, len(smallest)):
            kept.append(k)
            for h in smallest:
                holders.setdefault(h, []).append(k)
    return np.array(kept, np.int64)


def _telling(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Which forms tell toxic documents apart, by how many documents of each kind hold them.

    ``share`` is the part of toxic documents among all."""
    held = toxic + clean
    part = toxic / held
    evidence = toxic * np.log(np.maximum(part, 1e-12) / share) + clean * np.log(np.maximum(1 - part, 1e-12) / (1 - share))
    ratio = (toxic / share) / ((clean + 0.5) / (1 - share))
    return (ratio >= LEAST_RATIO) & (evidence >= LEAST_EVIDENCE)


def _distinct(pairs: np.ndarray) -> np.ndarray:
    """Distinct columns of a ``[2, n]`` array of small numbers."""
    width = int(pairs[1].max(initial=0)) + 1
    keys = np.unique(pairs[0] * width + pairs[1])
    return np.stack([keys // width, keys % width])


def _expand(held: np.ndarray, form: np.ndarray, of_word: np.ndarray) -> np.ndarray:
    """Pairs of document and form from pairs of document and word."""
    counts = np.bincount(of_word)
    first = np.cumsum(counts) - counts
    times = counts[held[1]]
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.stack([np.repeat(held[0], times), form[np.repeat(first[held[1]], times) + within]])


def fit_field(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_toxic: int = SAMPLE_TOXIC,
    sample_clean: int = SAMPLE_CLEAN,
    sample_words: int = SAMPLE_WORDS,
) -> ToxicField:
    """Fit the field on at most ``sample_toxic`` and ``sample_clean`` labelled documents,
    picked by a hash of their id, with ``sample_words`` words in all.

    One task fits it, so no text reaches the driver. Null texts count as empty. Without
    any labelled document, all documents get the score of a clean one."""
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.max(label_column).alias("label"))
    total = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = None
    for label, most in ((1, sample_toxic), (0, sample_clean)):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64(id_column), id_column).limit(most)
        picked = some if picked is None else picked.union(some)
    # the picked ids are few by the two limits; of rows that repeat an id one text is taken
    sample = (
        documents.select(id_column, text_column).join(F.broadcast(picked), id_column)
        .groupBy(id_column, "label").agg(F.min(text_column).alias("text"))
        .repartition(1).sortWithinPartitions(F.xxhash64(id_column), id_column).select("label", "text")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, texts, left = [], [], sample_words
        for batch in slices(batches):
            for mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                left -= len(WORD.findall(text or ""))
                if left >= 0:
                    marks.append(float(mark))
                    texts.append(text or "")
        count = Counter(marks)
        stands_for = np.array([total.get(int(mark), 0) / count[mark] for mark in marks])
        field = ToxicField().fit(texts, np.array(marks), stands_for)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(field)], pa.binary())], names=["field"])

    fitted = sample.mapInArrow(fit, "field binary").first()
    return pickle.loads(fitted["field"]) if fitted else ToxicField().fit([], np.zeros(0), np.zeros(0))


def score_toxicity(
    documents: DataFrame, field: ToxicField, text_column: str = "text", rows: int = 200
) -> DataFrame:
    """All documents with ``toxicity`` (0 to 1) and ``toxic_spans`` (offsets and probability of toxic words).

    Whole texts are scored; null and empty ones get the score of a text without toxic
    words. Columns of these two names are replaced; an empty table gives no rows.
    """
    sent = documents.sparkSession.sparkContext.broadcast(field)
    kept = [c for c in documents.columns if c not in ("toxicity", "toxic_spans")]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            scores, found = sent.value.score([t or "" for t in batch.column(text_column).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(scores), pa.array(found, spans)],
                names=[*kept, "toxicity", "toxic_spans"])

    schema = extended(
        documents.select(*kept).schema, "toxicity double, toxic_spans array<struct<start:int,end:int,probability:double>>")
    return documents.select(*kept).mapInArrow(score, schema)
