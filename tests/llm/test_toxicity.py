"""The toxicity fit where classes lie close together, and scores that don't depend on other texts."""

import random

import numpy as np
import pytest

from runlens.llm import toxicity


@pytest.mark.parametrize("seed", range(40))
def test_the_score_never_runs_away(seed):
    """Made-up signs of which the toxic ones are only slightly larger: few clean documents may be flagged."""
    pick = np.random.default_rng(seed)
    labels = (pick.random(800) < pick.uniform(0.02, 0.5)).astype(float)
    apart = pick.uniform(0, 2)
    signs = pick.normal(0, pick.uniform(0.01, 3), (800, 2)) - 4 + labels[:, None] * apart
    field = toxicity.ToxicField()
    field._fit_score(signs, labels, np.where(labels == 1, pick.uniform(0.2, 5), 1.0))
    scores = 1 / (1 + np.exp(-(field.scale[0] + signs @ field.scale[1:])))
    weight = labels.mean() / (1 - labels.mean())
    assert (scores[labels == 0] >= 0.7).mean() < max(0.02, 3 * weight), field.scale


def test_a_text_scores_the_same_in_any_company(monkeypatch):
    monkeypatch.setattr(toxicity, "CHUNK", 50)
    pick = random.Random(2)
    words = [f"word{k}" for k in range(200)]
    field = toxicity.ToxicField()
    field.weights = {"=" + w: pick.uniform(-3, 5) for w in words}
    field.moves = np.array([[1.0, 0.1], [0.4, 8.0]])
    texts = ["", "?!", *(" ".join(pick.choices(words, k=n)) for n in (3, 40, 49, 500, 1, 51, 7))]
    together = field.signs(texts)
    assert np.allclose(together, np.concatenate([field.signs([t]) for t in texts]), rtol=1e-9, atol=1e-12)


def test_unlabelled_corpora_and_a_word_limit(spark):
    documents = spark.createDataFrame([(k, None if k == 3 else f"plain words number {k}") for k in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, toxic int")
    nothing = toxicity.fit_field(documents, labels.limit(0))
    assert all(r.toxicity < 0.7 for r in toxicity.score_toxicity(documents, nothing).collect())
    assert toxicity.score_toxicity(documents, toxicity.fit_field(documents, labels, sample_words=30)).count() == 20
