"""All stages of the corpus pipeline over made-up documents, and what each one leaves."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = [f"word{k}" for k in range(900)]
#: Invented words that stand for insults.
INSULTS = ["zounderkite", "gobermouch", "muckspout"]


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    clean = {k: prose(k, 120) for k in range(300)}
    toxic = {k: prose(k, 60) + " " + " ".join(random.Random(k).choices(INSULTS, k=4)) + " " + prose(-k, 40) for k in range(300, 400)}
    passage = prose(7777, 80)
    passages = {k: f"{prose(k, 90)}\n{passage}\n{prose(-k, 30)}" for k in (500, 501)}
    base = prose(600, 400).split()
    # every 48th word differs, so no passage of 50 words repeats, while most runs of 5 words do
    copy = [f"new{k}" if k % 48 == 20 else w for k, w in enumerate(base)]
    near = {600: " ".join(base), 601: " ".join(copy)}
    texts = clean | toxic | passages | near | {700: "", 701: None}
    rows = [(k, t, "en", "ab"[k % 2], len(t or ""), 1.5, "x", k) for k, t in texts.items()]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity double, removed_lines string, id long")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in [*clean, *toxic]], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    docs, left = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = docs
        assert name == "encoding" or docs.columns == documents.columns
    ids = {name: {r.doc_id for r in docs.select("doc_id").collect()} for name, docs in left.items()}
    assert ids["toxicity"] == texts.keys() - toxic.keys()
    assert ids["line_dedup"] == ids["toxicity"]
    after = {r.doc_id: r for r in left["line_dedup"].collect()}
    assert passage in after[500].text and passage.split()[40] + " " + passage.split()[41] not in after[501].text
    assert after[501].n_chars == len(after[501].text) and after[501].toxicity == 1.5 and after[501].removed_lines == "x"
    assert ids["near_dedup"] == ids["line_dedup"] - {601}
    assert ids["mixing"] <= ids["near_dedup"] and len(ids["mixing"]) > 0.5 * len(ids["near_dedup"])
    assert left["encoding"].where(~F.col("restored")).count() == 0 and left["encoding"].count() == left["mixing"].count()
