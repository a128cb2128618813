"""Text scores of the language model on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import language_model


def made_up_texts(count, seed=1):
    """Texts in which the word before tells much about the next one."""
    pick = random.Random(seed)
    follow = {f"w{k}": [f"w{(k * 7 + j) % 200}" for j in range(1, 4)] for k in range(200)}
    texts = []
    for _ in range(count):
        word, words = "w1", []
        for _ in range(pick.randint(1, 80)):
            word = pick.choice(follow[word]) if pick.random() < 0.9 else pick.choice([*follow])
            words.append(word)
        texts.append(" ".join(words))
    return texts


def test_counts_equal_a_plain_recount_and_the_model_beats_single_words(spark):
    texts = [None, "", "  \n", "THE The the", "never seen Éa éa", *made_up_texts(600)]
    rows = [(k, t, k % 5 != 1, 0.0) for k, t in enumerate(texts)] + [(7, texts[7], None, 0.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double").repartition(5)
    scored = language_model.score_texts(documents, F.col("learn"), block_words=2000, bucket_bytes=9000)
    got = sorted(scored.collect(), key=lambda r: r.doc_id)

    tokens = {k: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for k, t, *_ in rows}
    counts = Counter(w for k, _, learn, _ in rows if learn for w in tokens[k])
    total = sum(counts.values())
    assert [r.doc_id for r in got] == sorted(k for k, *_ in rows)
    for r in got:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        assert math.isclose(r.perplexity, 10 ** (-r.score / r.n_tokens), rel_tol=1e-9)
    held_out = [r for r in got if r.doc_id % 5 == 1 and r.doc_id > 5]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)
    again = language_model.score_texts(documents, F.col("learn"), block_words=2000, bucket_bytes=9000)
    assert sorted(again.select("doc_id", F.round("score", 6)).collect()) == sorted(scored.select("doc_id", F.round("score", 6)).collect())


def test_probabilities_of_all_words_sum_to_one():
    """In every restaurant, one without customers too, all known words and one unknown word share the whole."""
    pick = np.random.default_rng(4)
    word, restaurant = (a.ravel() for a in np.meshgrid(np.arange(51), np.arange(4), indexing="ij"))
    customers = pick.integers(0, 400, len(word)) * (pick.random(len(word)) < 0.3)
    customers[restaurant == 0] += 1
    customers[(restaurant == 3) | (word == 50)] = 0
    live, single = customers > 1, np.bincount(word[customers == 1], minlength=51)
    seating = language_model.Seating(word[live], customers[live], single)
    tables = np.minimum(customers, 1)
    for number in range(4):
        tables[live] = seating.tables
        root = language_model.Root(seating.root_customers.sum(), seating.root_tables.sum(), 50, (0.6, 0.4), 1.0)
        everyone, all_tables = (np.bincount(restaurant, values, 4)[restaurant] for values in (customers, tables))
        chance = language_model.predicted(customers, tables, everyone, all_tables, seating.common(root)[word], 0.6, 1.0)
        assert all(math.isclose(chance[restaurant == r].sum(), 1, rel_tol=1e-9) for r in range(4))
        seating.sweep(all_tables[live], root, np.random.default_rng(number))
        for t, c in ((seating.tables, seating.customers), (seating.root_tables, seating.root_customers)):
            assert (t <= c).all() and (t >= np.minimum(c, 1)).all()


def test_words_with_equal_endings_predict_their_own_next_word(spark):
    """After "waiting" comes "room" and after "boiling" comes "water", never the other way round."""
    texts = ["waiting room", "boiling water"] * 200 + ["waiting water", "boiling room"]
    documents = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    scored = language_model.score_texts(documents, F.col("doc_id") < 400, block_words=100, bucket_bytes=1000)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert min(score[0], score[1]) > max(score[400], score[401]) + 1.5


def test_number_of_tables_has_the_expected_mean():
    """Groups of customers must fill about as many tables as single ones."""
    one_by_one = np.ones(4000)
    random_numbers = np.random.default_rng(0)
    for seated in range(1, 3000):
        one_by_one += random_numbers.random(4000) < 5 / (5 + seated - 0.5 * one_by_one)
    expected = one_by_one.mean()
    grouped = language_model.seat(np.full(4000, 3000), np.full(4000, 5.0), 0.5, np.random.default_rng(1)).mean()
    assert abs(grouped - expected) < 0.02 * expected


@pytest.mark.parametrize("learn", [True, False])
def test_empty_tables_and_nothing_to_learn_from(spark, learn):
    documents = spark.createDataFrame([("a", "x y"), (None, None)], "doc_id string, text string")
    assert language_model.score_texts(documents.limit(0), F.lit(learn)).count() == 0
    rows = language_model.score_texts(documents, F.lit(learn)).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {"a": 3, None: 1}
    assert learn or all(r.score == r.base_score == 0 and r.n_known == 0 for r in rows)
